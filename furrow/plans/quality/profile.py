"""Per-batch summary statistics for the derived features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import finite
from furrow.plans.dataset.features import DERIVED_CONDITIONS, with_features
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables

DERIVED_FEATURES = (*DERIVED_CONDITIONS, "Price_to_Cost_Ratio")


def _build_feature_stats(feature: str) -> Column:
    value = F.col(feature)
    min_value, max_value = F.min(value), F.max(value)
    # Merging partial variances can introduce a small rounding error even when all values are equal.
    stddev = F.when((min_value == max_value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )
    return F.struct(
        F.lit(feature).alias("feature"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("missing_count"),
        F.count_if(value == 0).alias("zero_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.avg(value).alias("mean_value"),
        stddev.alias("stddev_value"),
    )


def profile_features(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row of statistics per batch and feature. Features are aggregated in one pass, then unpivoted."""
    values = with_features(observations, lookups).select(
        "batch_id",
        *(finite(F.col(feature.lower())).alias(feature) for feature in DERIVED_FEATURES)
    )
    stats = values.groupBy("batch_id").agg(
        F.array(*map(_build_feature_stats, DERIVED_FEATURES)).alias("features")
    )
    return stats.select("batch_id", F.inline_outer("features"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four derived features in each batch.

    A spike in ``missing_count`` or ``zero_count`` suggests lookup misses, and an extreme minimum or maximum
    suggests a bad raw value. Nulls, NaN and infinities count as missing and are excluded from the other
    statistics.
    """
    tables = Tables(spark, data_dir)
    return profile_features(tables.market_obs, Lookups.from_tables(tables))
