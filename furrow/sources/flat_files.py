"""Read and write spreadsheet-compatible CSV files that round-trip without data loss.

Nulls are written as empty cells and empty strings as ``""``. Quotes are escaped by doubling, and
whitespace and line breaks are preserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow import storage

# Spreadsheet row limit (2^20), minus one row for the header.
MAX_SHEET_DATA_ROWS = 1_048_575

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    rows_per_file: int = MAX_SHEET_DATA_ROWS,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` as CSV to a new or empty ``folder``. Files are written in parallel, each with a header."""
    storage.require_empty(df.sparkSession, folder)
    writer = df.write.mode("append").partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file, **options).csv(
        folder
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files or folders. A header or value that does not match ``schema`` fails the job."""
    # Spark reads any cell equal to nullValue as null, which by default includes quoted empty strings.
    # Use a sentinel that appears in no file, so that only unquoted empty cells become null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            nullValue=null_sentinel,
            enforceSchema=False,
            mode="FAILFAST",
            **options,
        )
        .csv(path)
    )


def validate_unique_names(df: DataFrame) -> DataFrame:
    """Check that the first column of a manually maintained table is unique and non-null, and return the table.

    A duplicate join key would duplicate every observation or ledger key that matches it.
    """
    key = df.columns[0]
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.isnull(key) | (F.col("count") > 1))
        .orderBy(key)
        .first()
    )
    if violation is None:
        return df
    name, count = violation
    raise ValueError(
        f"a row has no {key}"
        if name is None
        else f"the {key} {name!r} is listed {count} times"
    )
