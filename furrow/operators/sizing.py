"""Size estimates for choosing between a cheap plan for small inputs and one that scales to any size.

Estimates use both the byte size and the row count of a DataFrame's source tables, because a small
compressed file can hold millions of duplicate rows. They bound the output size only if the plan does not
multiply rows; materialize the output of an explode before checking its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from furrow.workspace import materialize

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_READ_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_INPUT_SETTING = "spark.furrow.smallInputSize"
_SMALL_INPUT_DEFAULT = "16m"

# Parquet can compress a row to less than a bit, but in memory a row takes at least this many bytes.
_MIN_BYTES_PER_ROW = 16
_TABLE_CACHE_SIZE = 1024
_UNKNOWN_BYTES = 1 << 60

_row_counts: dict[tuple[int, int], int] = {}


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the sources of ``rows``. Unknown sizes are treated as very large."""
    return sum(size_bytes for _, size_bytes in _get_leaf_sources(rows))


def is_full_table_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is an unfiltered scan of one table, so its size is measured, not an upper bound."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the larger of the total source size and the minimum in-memory size of the source rows."""
    sources = _get_leaf_sources(rows)
    row_count = sum(
        _get_cached_row_count(rows.sparkSession, *source) for source in sources
    )
    return max(
        sum(size_bytes for _, size_bytes in sources), row_count * _MIN_BYTES_PER_ROW
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _fits_within_limit(rows, get_broadcast_threshold(rows.sparkSession))


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough for a single task, even if all rows fall in one group."""
    return _fits_within_limit(rows, get_small_input_threshold(rows.sparkSession))


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed to keep each within the small-input threshold, or 1 if unknown."""
    threshold = get_small_input_threshold(rows.sparkSession)
    if threshold <= 0 or estimate_source_bytes(rows) >= _UNKNOWN_BYTES:
        return 1
    return max(1, math.ceil(estimate_size_bytes(rows) / threshold))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that is broadcast."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_small_input_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of an input that is treated as small."""
    return _parse_bytes(
        spark, spark.conf.get(SMALL_INPUT_SETTING, _SMALL_INPUT_DEFAULT)
    )


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return the value of a Spark size setting in bytes."""
    return _parse_bytes(spark, spark.conf.get(conf_key))


def measured(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` if its input is large, so size checks use its own size rather than the input's."""
    return summary if fits_single_task(summary) else materialize(summary)


def _fits_within_limit(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether ``rows`` fits in ``max_bytes``, counting rows only if the source files are small enough."""
    return (
        estimate_source_bytes(rows) <= max_bytes
        and estimate_size_bytes(rows) <= max_bytes
    )


def _get_leaf_sources(rows: DataFrame) -> list[tuple[object, int]]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (leaf, int(leaf.stats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def _get_cached_row_count(spark: SparkSession, source: object, size_bytes: int) -> int:
    """Return the row count of ``source``, cached because a job checks the same few tables repeatedly."""
    cache_key = source.semanticHash(), size_bytes
    row_count = _row_counts.get(cache_key)
    if row_count is None:
        if len(_row_counts) >= _TABLE_CACHE_SIZE:
            _row_counts.clear()
        jdf = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, source
        )
        row_count = _row_counts[cache_key] = (
            DataFrame(jdf, spark).select()._jdf.queryExecution().toRdd().count()
        )
    return row_count


def _parse_bytes(spark: SparkSession, size_str: str) -> int:
    """Parse a size string such as ``10m`` into bytes. A negative value disables the corresponding check."""
    if size_str.startswith("-"):
        return -1
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size_str)
