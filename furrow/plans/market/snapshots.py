"""Price snapshots: latest prices, weekly changes and the highest-priced yards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.joins import join_lookup
from furrow.operators.layout import short_scans
from furrow.operators.picking import first_per_key, top_per_key
from furrow.plans.observations import (
    ARRIVAL,
    PRICE,
    filter_valid_dates,
    last_prices,
    filter_valid_prices,
)
from furrow.schemas import PAIR_KEY, SERIES_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize


def get_latest_prices(observations: DataFrame) -> DataFrame:
    """Return the latest price per district and commodity with its age in days, ignoring late-arriving older rows."""
    valid_prices = filter_valid_dates(filter_valid_prices(observations)).select(
        *PAIR_KEY, "obs_date", "batch_id", "apmc_name", PRICE, ARRIVAL, "day"
    )
    newest_first = [F.desc("day"), F.desc("batch_id"), "apmc_name"]
    # Split size is a trade-off: each task sorts its whole input, but larger splits shuffle fewer rows per pair.
    with short_scans(observations.sparkSession, small_inputs=3):
        # Materialize so that the global max date comes from this small result instead of a second scan.
        latest = materialize(first_per_key(valid_prices, PAIR_KEY, newest_first))
    return latest.withColumn(
        "age_days", F.datediff(latest.agg(F.max("day")).scalar(), "day")
    ).drop("day")


def find_changes_since_last_run(observations: DataFrame) -> DataFrame:
    """Return the series that were added, dropped or repriced between the two latest dates."""
    latest_dates = (
        observations.select("obs_date").distinct().orderBy(F.desc("obs_date")).take(2)
    )
    current_date, previous_date, *_ = [row.obs_date for row in latest_dates] + [
        None,
        None,
    ]

    def get_latest_record(obs_date: str | None) -> Column:
        return F.max(
            F.when(
                F.col("obs_date") == obs_date,
                F.struct("batch_id", F.col(PRICE).alias("price")),
            )
        )

    previous_price = F.col("previous.price")
    current_price = F.col("current.price")
    change_type = (
        F.when(F.isnull("previous"), "added")
        .when(F.isnull("current"), "dropped")
        .when(~previous_price.eqNullSafe(current_price), "repriced")
    )
    return (
        observations.filter(F.col("obs_date").isin(current_date, previous_date))
        .groupBy(*SERIES_KEY)
        .agg(
            get_latest_record(previous_date).alias("previous"),
            get_latest_record(current_date).alias("current"),
        )
        .filter(change_type.isNotNull())
        .select(
            *SERIES_KEY,
            change_type.alias("change_type"),
            previous_price.alias("previous_price"),
            current_price.alias("current_price"),
            (current_price - previous_price).alias("price_change"),
        )
    )


def rank_yards(
    observations: DataFrame, districts: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the highest-priced yards per state, commodity and day, with their premium over the group's mean price."""
    market_key = ["state_name", "commodity", "obs_date"]
    prices_with_state = join_lookup(
        filter_valid_prices(observations),
        districts.filter(F.isnotnull("state_name")),
        ["district"],
        "inner",
    )
    yard_prices = last_prices(prices_with_state, "state_name")
    market_stats = yard_prices.groupBy(*market_key).agg(
        F.count("*").alias("yard_count"), F.avg(PRICE).alias("mean_price")
    )
    top_yards = top_per_key(
        yard_prices, market_key, [F.desc(PRICE), "district", "apmc_name"], top_n
    )
    premium = F.col(PRICE) / F.col("mean_price")
    return top_yards.join(market_stats, market_key).select(
        *market_key,
        "rank_no",
        "district",
        "apmc_name",
        PRICE,
        "yard_count",
        premium.alias("premium_ratio"),
    )


def latest_price_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price and its staleness for each district and commodity.

    Selects the latest observation date, breaking ties by latest batch and then by yard name. ``age_days``
    is relative to the latest date of any price rather than today, so the result does not depend on when
    the job runs.
    """
    return get_latest_prices(Tables(spark, data_dir).market_obs)


def weekly_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between the last two collection dates.

    Each yard-commodity series is classified as ``added``, ``dropped`` or ``repriced``; unchanged series
    are excluded. A price change to or from null counts as repriced.
    """
    return find_changes_since_last_run(Tables(spark, data_dir).market_obs)


def best_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced yards for each commodity, state and day.

    Each yard is deduplicated to its most recently ingested price. ``premium_ratio`` is that price divided
    by the mean of all ``yard_count`` yards. Districts with an unknown state are excluded.
    """
    tables = Tables(spark, data_dir)
    return rank_yards(tables.market_obs, tables.target_districts)
