"""Monthly and seasonal summaries of prices and arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.dates import year_month
from furrow.operators.medians import exact_median
from furrow.plans.observations import (
    ARRIVAL,
    PRICE,
    filter_valid_dates,
    filter_valid_prices,
)
from furrow.sources.tables import Tables
from furrow.workspace import materialize


def roll_up_prices(observations: DataFrame, districts: DataFrame) -> DataFrame:
    """Aggregate each commodity's monthly prices and arrivals by district, by state and overall.

    Rows are pre-aggregated per district, so only those totals are joined and expanded into the three grouping sets.
    """
    trades = (
        filter_valid_dates(filter_valid_prices(observations))
        .filter(F.col(ARRIVAL) > 0)
        .withColumn("obs_month", year_month(F.col("obs_date")))
    )
    district_totals = trades.groupBy("commodity", "obs_month", "district").agg(
        F.count("*").alias("rows"),
        F.sum(ARRIVAL).alias("arrival"),
        F.min(PRICE).alias("low"),
        F.max(PRICE).alias("high"),
        F.sum(F.col(PRICE).cast("double") * F.col(ARRIVAL)).alias("turnover"),
    )
    keys = ["commodity", "obs_month", "state_name", "district"]
    rollup_level = F.lit(["district", "state", "all"])[
        F.grouping("district") + F.grouping("state_name")
    ]
    metrics = {
        "row_count": F.sum("rows"),
        "total_arrival": F.sum("arrival"),
        "low_price": F.min("low"),
        "high_price": F.max("high"),
        "weighted_price": F.sum("turnover") / F.sum("arrival"),
    }
    return (
        district_totals.join(districts, "district", "left")
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rollup_level", *keys, *metrics)
    )


def compute_seasonal_index(observations: DataFrame, crops: DataFrame) -> DataFrame:
    """Compute the median price, seasonal index and share of arrivals per commodity and calendar month."""
    keys = ["commodity", "month_no"]
    valid_prices = filter_valid_dates(filter_valid_prices(observations)).withColumn(
        "month_no", F.month("day")
    )
    total_arrival = F.sum(F.greatest(ARRIVAL, F.lit(0)).cast("double")).alias("arrival")
    price_histogram = materialize(
        valid_prices.groupBy(*keys, PRICE).agg(
            F.count("*").alias("rows"), total_arrival
        )
    )
    monthly_arrivals = price_histogram.groupBy(*keys).agg(
        F.sum("arrival").alias("arrival")
    )
    monthly_stats = exact_median(
        price_histogram, keys, F.col(PRICE), "median_price", weight="rows"
    ).join(monthly_arrivals, keys)
    commodity_window = Window.partitionBy("commodity")
    return monthly_stats.join(crops, "commodity", "left").select(
        *keys,
        "season",
        "row_count",
        "median_price",
        (
            100 * F.col("median_price") / F.avg("median_price").over(commodity_window)
        ).alias("seasonal_index"),
        F.try_divide("arrival", F.sum("arrival").over(commodity_window)).alias(
            "arrival_share"
        ),
    )


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly arrivals and arrival-weighted prices by district, by state and overall.

    ``rollup_level`` identifies the level because a null state is ambiguous: districts with an unknown
    state are grouped under null so that totals reconcile across levels. Only rows with a valid price
    and positive arrivals are included.
    """
    tables = Tables(spark, data_dir)
    return roll_up_prices(tables.market_obs, tables.target_districts)


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonality of each commodity's prices and arrivals by calendar month.

    All years are pooled. ``seasonal_index`` is the month's exact median price as a percentage of the
    mean of the commodity's monthly medians.
    """
    tables = Tables(spark, data_dir)
    return compute_seasonal_index(tables.market_obs, tables.crop_metadata)
