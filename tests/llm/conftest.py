"""Fixture for creating small test DataFrames with multiple partitions."""

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    def create_df(schema, rows, files=2, folder=None):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        folder = folder or tmp_path_factory.mktemp("table")
        folder.mkdir(exist_ok=True)
        for part in range(files):
            records = [dict(zip(arrow_schema.names, row)) for row in rows[part::files]]
            parquet.write_table(
                pa.Table.from_pylist(records, arrow_schema), folder / f"{part}.parquet"
            )
        return spark.read.schema(schema).parquet(str(folder))

    return create_df
