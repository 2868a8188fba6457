"""Reports on data that ingestion misses because it collects each key only once and only from the main yard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import seconds_between
from furrow.functions.names import main_yard_name
from furrow.plans.ingest.weather import QUOTE_ORDER
from furrow.plans.observations import ARRIVAL, PRICE, last_prices, filter_valid_prices
from furrow.schemas import PAIR_KEY, SERIES_KEY
from furrow.sources.tables import Tables


def measure_revisions(quotes: DataFrame) -> DataFrame:
    """Compute revision frequency, size and delay per commodity from each yard's first and last price for a day."""
    key_cols = ["quote_date", *SERIES_KEY]
    quote = F.struct(*QUOTE_ORDER, PRICE)
    first_last_quotes = (
        filter_valid_prices(quotes)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min(quote).alias("first"), F.max(quote).alias("last"))
    )
    first, last = F.col("first"), F.col("last")
    is_revised = first[PRICE] != last[PRICE]
    return first_last_quotes.groupBy("commodity").agg(
        F.count("*").alias("key_count"),
        F.count_if(is_revised).alias("revised_keys"),
        F.count_if(last[PRICE] > first[PRICE]).alias("raised_keys"),
        F.avg(F.when(is_revised, F.abs(last[PRICE] / first[PRICE] - 1))).alias(
            "mean_change"
        ),
        F.max(
            F.when(
                is_revised, seconds_between(first["received_at"], last["received_at"])
            )
        ).alias("max_wait_seconds"),
    )


def compare_main_yards(observations: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute the main yard's share of arrivals and relative price per commodity in each of ``districts``."""
    is_main = F.col("apmc_name") == main_yard_name(F.col("district"))
    arrival = F.col(ARRIVAL).cast("double")
    daily_stats = (
        last_prices(observations, ARRIVAL)
        .filter(F.col(ARRIVAL) > 0)
        .groupBy(*PAIR_KEY, "obs_date")
        .agg(
            F.max(F.when(is_main, F.col(PRICE))).alias("main_price"),
            F.sum(F.when(is_main, arrival).otherwise(0.0)).alias("main_arrival"),
            F.sum(arrival).alias("arrival"),
            (
                F.sum(F.when(~is_main, arrival * F.col(PRICE)))
                / F.sum(F.when(~is_main, arrival))
            ).alias("other_price"),
        )
    )
    log_ratio = F.log(F.col("main_price") / F.col("other_price"))
    coverage_stats = daily_stats.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("dates_traded"),
        F.count_if(F.isnull("main_price")).alias("dates_missed"),
        F.count(log_ratio).alias("dates_compared"),
        (F.sum("main_arrival") / F.sum("arrival")).alias("arrival_share"),
        F.exp(F.avg(log_ratio)).alias("price_ratio"),
    )
    return coverage_stats.join(districts, "district", "left_semi")


def quote_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many prices the portal revises after the initial quote.

    The ledger prevents a key from being ingested twice, so revisions that arrive after a run never
    reach its dataset. A key here is a trading day, yard and commodity, and it is revised if its last
    positive price differs from its first. ``mean_change`` is the mean relative size of the revisions,
    and ``max_wait_seconds`` is the longest time between the first and last quote of a revised key.
    """
    return measure_revisions(Tables(spark, data_dir).market_quotes)


def main_yard_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the main yard, the only one that the weekly run ingests, represents its district.

    Uses each yard's latest ingested positive price per date, provided its arrival quantity is positive.
    ``dates_missed`` counts the dates on which only other yards traded. ``price_ratio`` is the geometric
    mean, over ``dates_compared``, of the main yard's price divided by the other yards' arrival-weighted
    price, or null if there are no such dates. Only target districts are reported, because a misspelt
    district has no main yard and would show false gaps.
    """
    tables = Tables(spark, data_dir)
    return compare_main_yards(tables.market_obs, tables.target_districts)
