"""Shared helpers for corpus operators: row keys, temporary column names and materializing intermediate results."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.workspace import materialize

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_BROADCAST_BYTES_PER_ENTRY = 128


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or non-unique. Only duplicate rows share a key.

    The key is a struct, so it is never null and null IDs compare as equal in joins.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(
    df: DataFrame, num_entries: int, limit_bytes: int = 64 << 20
) -> DataFrame:
    """Add a broadcast hint if the estimated size fits in ``limit_bytes``, assuming each entry holds a few numbers."""
    return (
        F.broadcast(df)
        if num_entries * _BROADCAST_BYTES_PER_ENTRY <= limit_bytes
        else df
    )


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, cleaning up its upstream shuffle files.

    Those files are no longer needed, but Spark would otherwise keep them until the next JVM garbage collection.
    Arrow batches are kept small because both the JVM and Python retain off-heap buffers sized to the largest batch.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STORE_SETTINGS}
    for name, value in _STORE_SETTINGS.items():
        conf.set(name, value)
    try:
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def release_memory() -> None:
    """Return this Python worker's unused memory to the operating system.

    Workers are reused across tasks, and their allocators would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
