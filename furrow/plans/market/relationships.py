"""Elasticity of price with respect to arrivals, and price correlations with soil and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import clamp, finite
from furrow.operators.joins import join_lookup
from furrow.plans.dataset.features import CONDITION_FEATURES, with_growing_conditions
from furrow.plans.observations import ARRIVAL, PRICE, filter_valid_prices
from furrow.schemas import SERIES_KEY
from furrow.sources.tables import Tables


def estimate_elasticity(observations: DataFrame) -> DataFrame:
    """Estimate each commodity's within-yard regression slope of log price on log arrivals.

    A single aggregation yields each series' centred sums, which avoids joining means back to the rows.
    """
    trades = (
        filter_valid_prices(observations)
        .filter(F.col(ARRIVAL) > 0)
        .withColumns({"x": F.log(ARRIVAL), "y": F.log(PRICE)})
    )
    series_stats = trades.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("rows"),
        F.regr_sxy("y", "x").alias("sum_xy"),
        F.regr_sxx("y", "x").alias("sum_xx"),
        (F.min(ARRIVAL) < F.max(ARRIVAL)).alias("varies"),
    )
    return (
        series_stats.filter("varies")
        .groupBy("commodity")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("rows").alias("row_count"),
            F.try_divide(F.sum("sum_xy"), F.sum("sum_xx")).alias("elasticity"),
        )
    )


def correlate_features(observations: DataFrame, soil: DataFrame) -> DataFrame:
    """Compute the Pearson correlation with price per commodity and feature, ignoring missing feature values."""
    enriched = with_growing_conditions(
        join_lookup(filter_valid_prices(observations), soil, ["district"])
    )
    feature_values = F.array(
        *(
            finite(F.col(feature.lower()).cast("double"))
            for feature in CONDITION_FEATURES
        )
    )
    pairs = enriched.select(
        "commodity", PRICE, F.posexplode(feature_values).alias("position", "x")
    ).withColumn("y", F.when(F.isnotnull("x"), F.col(PRICE)))
    # Compute the coefficient manually because Spark's corr raises on a constant column in ANSI mode.
    pearson = F.try_divide(
        F.regr_sxy("y", "x"),
        F.sqrt(F.regr_sxx("y", "x")) * F.sqrt(F.regr_syy("y", "x")),
    )
    is_defined = (
        (F.count("x") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    )
    return (
        pairs.groupBy("commodity", "position")
        .agg(
            F.count("x").alias("pair_count"),
            F.when(is_defined, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .withColumn("feature", F.lit(list(CONDITION_FEATURES))[F.col("position")])
        .select("commodity", "feature", "pair_count", "correlation")
    )


def arrival_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in each commodity's price for a 1% increase in arrivals.

    Only within-yard variation is used, so lower prices at larger yards are not mistaken for a supply
    effect. Series with constant arrivals are uninformative and are excluded.
    """
    return estimate_elasticity(Tables(spark, data_dir).market_obs)


def feature_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate soil, weather and derived features with each commodity's price.

    Returns one row per commodity and feature. ``correlation`` is null if fewer than three rows have the
    feature, or if either the feature or the price is constant.
    """
    tables = Tables(spark, data_dir)
    return correlate_features(tables.market_obs, tables.soil_lookup)
