"""Discover the schemas of many Parquet files by reading their footers on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import storage


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``columns`` of each Parquet file in ``paths``, which may be files or folders.

    ``columns`` is a schema string that is equal for files with the same column names and types. It is null
    if pyarrow cannot open the file, for example on a file system that is configured only for Spark.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(list(paths))
    )
    paths_df = files_df.select("path", F.col("_metadata.file_path").alias("uri"))
    return paths_df.mapInArrow(_read_footers, "path string, columns string")


def _read_footers(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in listings:
        columns = pa.array(
            map(_read_file_schema, batch["uri"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"path": batch["path"], "columns": columns})


def _read_file_schema(uri: str) -> str | None:
    try:
        file_system, path = storage.resolve_arrow_path(uri)
        file_schema = parquet.read_schema(path, filesystem=file_system)
    except (OSError, pa.ArrowException):
        return None
    return ", ".join(f"{field.name} {field.type}" for field in file_schema)
