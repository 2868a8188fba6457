"""Completeness checks by week and by target district-commodity pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.dates import landing_day, parse_day, week_start
from furrow.operators.joins import join_lookup, cross_join_values
from furrow.operators.running import with_position
from furrow.operators.sizing import measured
from furrow.plans.observations import PRICE
from furrow.schemas import OBSERVATION_KEY, PAIR_KEY
from furrow.sources.tables import Tables
from furrow.workspace import materialize


def check_weekly_completeness(observations: DataFrame) -> DataFrame:
    """Return ingest counts for each week from the first batch to the last. ``passed`` is false for empty weeks."""
    batches = materialize(
        observations.select("batch_id")
        .distinct()
        .withColumn("week_start", week_start(landing_day(F.col("batch_id"))))
    ).dropna()
    calendar = batches.select(
        F.explode(
            F.sequence(
                F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")
            )
        ).alias("week_start")
    )
    counts_by_key = (
        join_lookup(observations, batches, ["batch_id"], "inner")
        .groupBy("week_start", *OBSERVATION_KEY)
        .agg(F.count("*").alias("rows"), F.count_if(F.col(PRICE) > 0).alias("priced"))
    )
    is_late = parse_day(F.col("obs_date")) < F.col("week_start")
    weekly_counts = counts_by_key.groupBy("week_start").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.sum(F.col("rows") - F.col("priced")).alias("unpriced_rows"),
        F.sum(F.when(is_late, F.col("rows"))).alias("late_rows"),
    )
    return (
        calendar.join(
            batches.groupBy("week_start").agg(F.count("*").alias("batch_count")),
            "week_start",
            "left",
        )
        .join(weekly_counts, "week_start", "left")
        .fillna(0)
        .withColumn("passed", F.col("row_count") > 0)
    )


def measure_coverage(
    observations: DataFrame, districts: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Count the run dates with a row and with a price for each district-commodity pair, and find its longest gap."""
    dates = measured(observations.select("obs_date").distinct())
    run_dates = materialize(with_position(dates, [], ["obs_date"], "run"))
    run_count = run_dates.count()
    target_obs = join_lookup(observations, commodities, ["commodity"], "inner")
    pair_dates = target_obs.groupBy(*PAIR_KEY, "obs_date").agg(
        F.bool_or(F.col(PRICE) > 0).alias("priced")
    )
    # Each pair now has one row per run date, regardless of its number of market yards.
    priced_run = F.when(F.col("priced"), F.col("run"))
    prior_runs = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_before = (
        priced_run - F.coalesce(F.max(priced_run).over(prior_runs), F.lit(-1)) - 1
    )
    pair_coverage = (
        join_lookup(pair_dates, run_dates, ["obs_date"])
        .withColumn("gap_before", gap_before)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("dates_landed"),
            F.count(priced_run).alias("dates_priced"),
            F.max(F.when(F.col("priced"), F.col("obs_date"))).alias("last_priced_date"),
            F.greatest(F.max("gap_before"), run_count - 1 - F.max(priced_run)).alias(
                "longest_gap"
            ),
        )
    )
    return (
        cross_join_values(districts.select("district"), commodities)
        .join(pair_coverage, list(PAIR_KEY), "left")
        .fillna({"dates_landed": 0, "dates_priced": 0, "longest_gap": run_count})
        .withColumn("dates_missing", run_count - F.col("dates_priced"))
        .select(
            *PAIR_KEY,
            "dates_landed",
            "dates_priced",
            "dates_missing",
            "last_priced_date",
            "longest_gap"
        )
    )


def weekly_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that data landed in each scheduled week, and report its completeness and lateness.

    Weeks start on Sunday, and a row belongs to the week in which its batch was written. A week with no
    runs is included with zero counts and ``passed`` set to false. ``late_rows`` counts rows observed
    before the week in which they landed.
    """
    return check_weekly_completeness(Tables(spark, data_dir).market_obs)


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that produced a price for each target district and commodity.

    Run dates are the distinct observation dates. ``longest_gap`` is the maximum number of consecutive
    run dates without a price, including leading and trailing gaps. Pairs with no observations are
    included.
    """
    tables = Tables(spark, data_dir)
    return measure_coverage(
        tables.market_obs, tables.target_districts, tables.target_commodities
    )
