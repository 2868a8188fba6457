"""Health metrics for the weather feeds and the market portal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import days_after, hour_start
from furrow.operators.joins import cross_join_values
from furrow.operators.running import sum_before
from furrow.plans.ingest.pages import CAPTURE_ORDER, parse_latest_quotes
from furrow.plans.ingest.weather import (
    OUTCOMES,
    PRIMARY_FEED,
    RESPONSE_ORDER,
    parse_responses,
)
from furrow.schemas import PAIR_KEY, WEATHER
from furrow.sources.tables import Tables
from furrow.workspace import materialize


def summarize_calls(responses: DataFrame) -> DataFrame:
    """Count calls by outcome, and districts with no usable response, per feed and hour."""
    calls = (
        parse_responses(responses)
        .select("response_id", "feed", "fetched_at", "district", "outcome")
        .distinct()
    )
    district_counts = calls.groupBy(
        "feed", hour_start(F.col("fetched_at")).alias("hour_start"), "district"
    ).agg(
        F.count("*").alias("calls"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
    )
    return district_counts.groupBy("feed", "hour_start").agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("calls", *OUTCOMES)),
        ((F.sum("calls") - F.sum("ok")) / F.sum("calls")).alias("fallback_rate"),
        F.count_if(F.col("ok") == 0).alias("districts_unserved"),
    )


def recover_fallbacks(
    districts: DataFrame, responses: DataFrame, feed: str = PRIMARY_FEED
) -> DataFrame:
    """Return the latest reading from any feed for district-days whose last call to ``feed`` failed or is missing."""
    weather_date = F.col("fetched_at").cast("date").alias("weather_date")
    latest_responses = (
        parse_responses(responses)
        .groupBy("district", weather_date)
        .agg(
            F.max(
                F.when(F.col("feed") == feed, F.struct(*RESPONSE_ORDER, "outcome"))
            ).alias("last_call"),
            F.max(
                F.when(
                    ~F.col("is_fallback"), F.struct(*RESPONSE_ORDER, "feed", *WEATHER)
                )
            ).alias("reading"),
        )
    )
    grid = cross_join_values(
        districts.select("district"),
        materialize(responses.select(weather_date).distinct()),
    )
    cause = F.coalesce("last_call.outcome", F.lit("not_called"))
    district_days = grid.join(latest_responses, ["district", "weather_date"], "left")
    return district_days.filter(cause != "ok").select(
        "district", "weather_date", cause.alias("cause"), "reading.*"
    )


def summarize_searches(pages: DataFrame) -> DataFrame:
    """Count search outcomes after retries per day and commodity, with one search per district."""
    is_ok = F.col("status") == "ok"
    succeeded = F.col("any_ok")
    searches = (
        parse_latest_quotes(pages)
        .select(*CAPTURE_ORDER, "district", "commodity", "status")
        .distinct()
        .groupBy(
            F.col("captured_at").cast("date").alias("capture_date"),
            "district",
            "commodity",
        )
        .agg(
            F.count("*").alias("pages"),
            F.bool_or(is_ok).alias("any_ok"),
            F.bool_or(F.col("status") == "no_data").alias("any_no_data"),
            F.min_by(is_ok, F.struct(*CAPTURE_ORDER)).alias("first_ok"),
        )
    )
    return searches.groupBy("capture_date", "commodity").agg(
        F.sum("pages").alias("pages"),
        F.count("*").alias("searches"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(~succeeded & F.col("any_no_data")).alias("no_data"),
        F.count_if(~succeeded & ~F.col("any_no_data")).alias("failed"),
        F.count_if(succeeded & ~F.col("first_ok")).alias("recovered"),
    )


def measure_delays(quotes: DataFrame) -> DataFrame:
    """For each delay in days, count the keys whose first quote had that delay and those with a longer one."""
    delay_days = days_after(F.col("quote_date"), F.col("received_at"))
    valid_quotes = quotes.dropna(subset=list(PAIR_KEY)).filter(delay_days >= 0)
    key_delays = valid_quotes.groupBy("quote_date", *PAIR_KEY).agg(
        F.min(delay_days).alias("days_late")
    )
    delay_counts = materialize(
        key_delays.groupBy("days_late").agg(F.count("*").alias("key_count"))
    )
    with_losses = sum_before(
        delay_counts, [], [F.desc("days_late")], F.col("key_count"), "keys_lost"
    )
    return with_losses.withColumn(
        "share_lost", F.col("keys_lost") / delay_counts.agg(F.sum("key_count")).scalar()
    )


def weather_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly health metrics for each weather feed.

    Calls are counted by outcome. ``fallback_rate`` is the fraction that returned no reading, and
    ``districts_unserved`` is the number of districts whose calls in that hour all failed, including retries.
    """
    return summarize_calls(Tables(spark, data_dir).weather_responses)


def fallback_weather_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover actual weather readings for the districts and days where the ingest falls back to constants.

    The ingest uses the day's last call to the primary feed, even if an earlier call or the other feed
    returned a reading. ``cause`` is that call's outcome, or ``not_called``. The other columns hold the
    day's latest usable reading, or null if there was none. Every target district, including any that
    was never queried, is checked on every day with at least one logged call.
    """
    tables = Tables(spark, data_dir)
    return recover_fallbacks(tables.target_districts, tables.weather_responses)


def scrape_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily portal search outcomes for each commodity.

    A search groups a day's page captures for one district and commodity. It counts as ``succeeded`` if any
    page had a quote, otherwise as ``no_data`` if the portal reported no data, and otherwise as ``failed``.
    ``recovered`` counts the successes that needed a retry.
    """
    return summarize_searches(Tables(spark, data_dir).portal_pages)


def quote_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many keys the ingest without a ledger would drop at each lateness threshold.

    A key is a trading day, district and commodity. ``keys_lost`` counts keys with no quote within ``days_late``
    days. Future-dated quotes are excluded because they are rejected at every threshold.
    """
    return measure_delays(Tables(spark, data_dir).market_quotes)
