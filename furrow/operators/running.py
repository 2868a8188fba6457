"""Cumulative sums and maxima over ordered groups of any size.

A window function processes each group in a single task, which does not scale to skewed groups. Large
inputs are instead range-partitioned into evenly sized partitions. Each partition is scanned independently,
and a group that spans partitions carries over the aggregate of its preceding partitions.

``order`` must be unique within a group, because tied rows cannot be split across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.operators.sizing import fits_single_task
from furrow.workspace import materialize

SortOrder = Sequence[Column | str]


def sum_before(
    df: DataFrame, by: Sequence[str], order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, or 0 for the first row."""
    summed_df = _prefix_scan(
        df,
        by,
        order,
        value,
        output_col,
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )
    return summed_df.withColumn(output_col, F.zeroifnull(output_col))


def max_before(
    df: DataFrame, by: Sequence[str], order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows in each group, or null if there is none."""
    return _prefix_scan(df, by, order, value, output_col, F.max, F.greatest)


def with_position(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group."""
    return sum_before(df, by, order, F.lit(1), output_col)


def _preceding_rows_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    if fits_single_task(df):
        return df.withColumn(
            output_col, agg_fn(value).over(_preceding_rows_window(by, order))
        )

    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    join_key = F.struct("_slice", *by)
    # Only a partition's first group can have rows in earlier partitions, so this has at most one row per partition.
    carryover_df = (
        partitioned_df.groupBy("_slice", *by)
        .agg(agg_fn(value).alias("_whole"))
        .select(
            join_key.alias("_piece"),
            agg_fn("_whole")
            .over(_preceding_rows_window(by, ["_slice"]))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partitioned_df.withColumn(
            output_col,
            agg_fn(value).over(_preceding_rows_window([*by, "_slice"], order)),
        )
        .join(F.broadcast(carryover_df), join_key == F.col("_piece"), "left")
        .withColumn(output_col, combine_fn(F.col("_carried"), F.col(output_col)))
        .drop("_slice", "_piece", "_carried")
    )
