"""Partitioning and task sizing utilities. These affect data distribution only, never results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.sizing import (
    PARTITIONS_SETTING,
    SCAN_SETTING,
    SHUFFLE_READ_SETTING,
    fits_broadcast,
    get_conf_bytes,
    get_small_input_threshold,
    estimate_source_bytes,
    estimate_task_count,
)
from furrow.workspace import materialize

SALT_COLUMN = "_lot"

_MIN_BYTES_PER_TASK = 96 * 1024
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_HOT_KEYS_PER_TASK = 64


@contextmanager
def short_scans(spark: SparkSession, small_inputs: int = 1) -> Iterator[None]:
    """Cap scan partitions at ``small_inputs`` times the small-input threshold for actions inside the block.

    Observations are about twenty times larger in memory than in Parquet. With Spark's default 128 MB partitions,
    a task that sorts or aggregates its rows, as every partitioned write does, would spill to disk.
    """
    with _conf_at_most(
        spark, SCAN_SETTING, small_inputs * get_small_input_threshold(spark)
    ):
        yield


@contextmanager
def short_shuffle_reads(spark: SparkSession) -> Iterator[None]:
    """Like :func:`short_scans`, but cap coalesced shuffle partitions. Intended for very narrow rows."""
    with _conf_at_most(spark, SHUFFLE_READ_SETTING, get_small_input_threshold(spark)):
        yield


@contextmanager
def short_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit each partition of ``rows`` to roughly the small-input threshold for actions inside the block.

    Scan and shuffle read sizes are capped, and the shuffle partition count scales with the input. With a fixed
    count, each task's sort or aggregation would grow with the input until it spilled.
    """
    spark = rows.sparkSession
    with short_scans(spark), short_shuffle_reads(spark), _conf_at_least(
        spark, PARTITIONS_SETTING, estimate_task_count(rows)
    ):
        yield


def _conf_at_most(
    spark: SparkSession, setting: str, max_bytes: int
) -> AbstractContextManager[None]:
    return (
        _override_conf(spark, setting, max_bytes)
        if 0 < max_bytes < get_conf_bytes(spark, setting)
        else nullcontext()
    )


def _conf_at_least(
    spark: SparkSession, setting: str, min_value: int
) -> AbstractContextManager[None]:
    return (
        _override_conf(spark, setting, min_value)
        if min_value > int(spark.conf.get(setting))
        else nullcontext()
    )


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark reads in only a task or two, to parallelize expensive per-row work."""
    size_bytes = estimate_source_bytes(rows)
    spark = rows.sparkSession
    if size_bytes > get_small_input_threshold(spark):
        return rows
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        rows.repartition(num_tasks)
        if num_tasks > max(1, len(rows.inputFiles()))
        else rows
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a window or list aggregation, using enough partitions to keep each one small.

    Unlike :func:`short_tasks`, this is part of the query plan, so it still applies when the result is evaluated later.
    """
    num_tasks = estimate_task_count(rows)
    if num_tasks == 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def rebalance_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Colocate rows by ``partition_col`` before a partitioned write.

    Otherwise every task would write a small file for every value. Rebalancing splits a skewed value across tasks.
    """
    return rows.hint("rebalance", partition_col)


def rebalance_if_scattered(scan_df: DataFrame, partition_col: str) -> DataFrame:
    """Apply :func:`rebalance_for_write` to a direct file scan unless it is already well clustered.

    An incrementally loaded table usually stores each date or batch in a few adjacent files. Scanning
    only the partition column detects this and avoids shuffling all the other columns.
    """
    task_counts_df = scan_df.groupBy(
        partition_col, F.spark_partition_id().alias("task")
    ).count()
    return (
        scan_df
        if WriteLayout.of(task_counts_df, partition_col).is_in_place
        else rebalance_for_write(scan_df, partition_col)
    )


def with_salt(scan_df: DataFrame) -> DataFrame:
    """Add ``SALT_COLUMN``, a pseudorandom value that differs even between duplicate rows.

    The salt is a hash of the row's position in its file scan, so it is stable across task retries.
    """
    return scan_df.withColumn(SALT_COLUMN, F.xxhash64(F.monotonically_increasing_id()))


@dataclass(frozen=True)
class WriteLayout:
    """Plan for distributing a write partitioned by ``column`` across ``tasks``, by row count rather than bytes.

    ``is_in_place`` is true if the scan tasks already have few partition values each and balanced row counts.
    """

    column: str
    shares: DataFrame
    tasks: int
    rows_per_task: int
    is_in_place: bool

    @classmethod
    def of(cls, task_counts_df: DataFrame, partition_col: str) -> WriteLayout:
        """Build a layout from the row ``count`` per scan ``task`` and partition value."""
        task_stats_df = task_counts_df.groupBy("task").agg(
            F.count("*").alias("files"), F.sum("count").alias("rows")
        )
        agg_exprs = (F.count("*"), F.sum("files"), F.sum("rows"), F.max("rows"))
        distinct_count = task_counts_df.agg(F.count_distinct(partition_col)).scalar()
        summary_df = task_stats_df.agg(*map(F.zeroifnull, agg_exprs)).withColumn(
            "values", distinct_count
        )
        num_scan_tasks, num_files, total_rows, max_task_rows, num_values = (
            summary_df.first()
        )
        parallelism = task_counts_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(parallelism, total_rows // _MIN_ROWS_PER_TASK),
            total_rows // _MAX_ROWS_PER_TASK,
        )
        is_in_place = (
            num_files <= 2 * (num_scan_tasks + num_values)
            and max_task_rows * max(num_scan_tasks, min(num_tasks, parallelism))
            <= 2 * total_rows
        )
        return cls(
            partition_col,
            task_counts_df,
            num_tasks,
            math.ceil(total_rows / num_tasks),
            is_in_place,
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition into equal-sized ranges ordered by partition value, so a skewed value spans multiple tasks.

        ``rows`` must be salted by :func:`with_salt`. The salt sets each row's offset within its value's range.
        """
        with_ranges_df = rows.join(self._stretches(), self.column)
        return with_ranges_df.repartitionById(
            self.tasks, self._task(F.col(SALT_COLUMN))
        ).select(*rows.columns)

    def deal_and_attach(
        self, rows: DataFrame, lookup_df: DataFrame, join_key: str, counts_df: DataFrame
    ) -> DataFrame:
        """Repartition as in :meth:`deal` and left join ``lookup_df`` in a single shuffle.

        ``lookup_df`` must have at most one row per partition value and ``join_key``. A key's rows and its lookup
        row hash to the same offset in the value's range. A hot key, identified by its ``count`` in ``counts_df``,
        is salted across the whole range, and its lookup row is replicated to every task in that range.
        """
        on = [self.column, join_key]
        ranges_df = self._stretches()
        hot_keys_df = counts_df.filter(
            F.col("count") * _MAX_HOT_KEYS_PER_TASK > self.rows_per_task
        )
        hot_keys_df = F.broadcast(hot_keys_df.select(F.struct(*on).alias("_hot_key")))

        def add_routing_columns(df: DataFrame) -> DataFrame:
            return df.join(ranges_df, self.column).join(
                hot_keys_df, F.struct(*on) == F.col("_hot_key"), "left"
            )

        is_hot = F.isnotnull("_hot_key")
        hashed_task_id = self._task(F.xxhash64(join_key))
        task_id = F.when(is_hot, self._task(F.col(SALT_COLUMN))).otherwise(
            hashed_task_id
        )
        lookup_task_ids = F.when(
            is_hot, F.sequence(self._task(F.lit(0)), self._task(F.lit(-1)))
        ).otherwise(F.array(hashed_task_id))
        data_cols = rows.drop(SALT_COLUMN).columns
        lookup_values = F.struct(*lookup_df.drop(*on).columns)
        replicated_lookup_df = add_routing_columns(lookup_df).select(
            *on,
            F.explode(lookup_task_ids).alias("_task"),
            lookup_values.alias("_entry"),
        )
        combined_df = (
            add_routing_columns(rows)
            .select(*data_cols, task_id.alias("_task"))
            .unionByName(replicated_lookup_df, allowMissingColumns=True)
        )
        # A join would reshuffle on its keys. A window reuses the partitioning and leaves rows sorted for the write.
        matched_entry = F.first("_entry", ignorenulls=True).over(
            Window.partitionBy(*on, "_task")
        )
        enriched_df = combined_df.repartitionById(
            self.tasks, F.col("_task")
        ).withColumn("_found", matched_entry)
        return enriched_df.filter(F.isnull("_entry")).select(*data_cols, "_found.*")

    def _task(self, offset: Column) -> Column:
        return F.floor(
            (F.col("_start") + F.pmod(offset, "_size")) / max(1, self.rows_per_task)
        ).cast("int")

    def _stretches(self) -> DataFrame:
        preceding_window = Window.orderBy(self.column).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sizes_df = self.shares.groupBy(self.column).agg(F.sum("count").alias("_size"))
        ranges_df = sizes_df.withColumn(
            "_start", F.zeroifnull(F.sum("_size").over(preceding_window))
        )
        if not fits_broadcast(ranges_df):
            ranges_df = materialize(ranges_df)
        return F.broadcast(ranges_df) if fits_broadcast(ranges_df) else ranges_df
