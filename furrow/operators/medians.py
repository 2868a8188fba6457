"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.operators.running import sum_before
from furrow.operators.sizing import fits_single_task, measured


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the median of each group's non-null values as ``output_col`` and their count as ``row_count``.

    For an even count, the two middle values are averaged. ``weight`` names an optional frequency column.
    Grouping keys must not be null. Spark's percentile holds a group's values in one task's memory, so
    large inputs are aggregated to counts per value and the median is located using cumulative sums.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values_df = df.select(*by, value.alias("_value"), frequency.alias("_times")).filter(
        F.col("_value").isNotNull()
    )
    counts_df = measured(
        values_df.groupBy(*by, "_value").agg(F.sum("_times").alias("_times"))
    )
    row_count = F.sum("_times").alias("row_count")
    if fits_single_task(counts_df):
        return counts_df.groupBy(*by).agg(
            row_count, F.percentile("_value", 0.5, F.col("_times")).alias(output_col)
        )

    ranked_df = sum_before(counts_df, by, ["_value"], F.col("_times"), "_below")
    ranked_df = join_lookup(ranked_df, counts_df.groupBy(*by).agg(row_count), by)
    count_above = F.col("row_count") - F.col("_below") - F.col("_times")
    middle_values_df = ranked_df.filter(
        2 * F.greatest("_below", count_above) <= F.col("row_count")
    )
    return middle_values_df.groupBy(*by, "row_count").agg(
        F.avg("_value").alias(output_col)
    )
