"""Quarantining of invalid observations and imputation of missing weather."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.agronomy import DEFAULT_WEATHER, is_within_bounds
from furrow.functions.dates import parse_day
from furrow.functions.numbers import finite
from furrow.operators.columns import computed_once
from furrow.operators.joins import join_lookup
from furrow.plans.observations import ARRIVAL, PRICE
from furrow.schemas import OBSERVATION_KEY, WEATHER
from furrow.session import run_concurrently
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path

_DISTRICT_DAY_KEY = ("district", "obs_date")


class CleansingResult(NamedTuple):
    sound: DataFrame
    quarantine: DataFrame


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. Comparisons with null or NaN do not count as failures."""
    min_price = F.col("min_price_rs_qtl")
    modal_price = F.col(PRICE)
    max_price = F.col("max_price_rs_qtl")

    def is_blank(name: str) -> Column:
        return F.trim(name) == ""

    def is_out_of_range(measure: str) -> Column:
        return ~F.isnan(measure) & ~is_within_bounds(measure)

    return {
        "bad_date": parse_day(F.col("obs_date")).isNull(),
        "blank_key": is_blank("district")
        | is_blank("apmc_name")
        | is_blank("commodity"),
        "no_price": modal_price.isNull(),
        "bad_price": F.least(min_price, modal_price, max_price) <= 0,
        "price_order": (min_price > max_price)
        | (modal_price < min_price)
        | (modal_price > max_price),
        "bad_arrival": F.col(ARRIVAL) < 0,
        "bad_weather": is_out_of_range("temperature")
        | is_out_of_range("humidity")
        | is_out_of_range("rainfall"),
    }


def with_failure_reasons(observations: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules each row fails. It is empty for valid rows."""
    failed_rules = (
        F.when(condition, name) for name, condition in _build_validation_rules().items()
    )
    return computed_once(observations, reasons=F.concat_ws(",", *failed_rules))


def filter_valid_rows(observations: DataFrame) -> DataFrame:
    return (
        with_failure_reasons(observations)
        .filter(F.col("reasons") == "")
        .drop("reasons")
    )


def cleanse(observations: DataFrame, output_dir: str) -> CleansingResult:
    """Write valid and invalid rows to the new tables ``sound`` and ``quarantine`` in ``output_dir``.

    The input is scanned once per table, which is cheaper than the sort that a partitioned write requires.
    """
    spark = observations.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    valid_df = filter_valid_rows(observations)
    quarantine_df = with_failure_reasons(observations).filter(F.col("reasons") != "")
    return CleansingResult(
        *run_concurrently(
            spark,
            lambda: write_and_reload(valid_df, "sound"),
            lambda: write_and_reload(quarantine_df, "quarantine"),
        )
    )


def _compute_imputation_values(observations: DataFrame) -> DataFrame:
    """Compute each measure's fill value and its source for every district and date with missing weather."""
    daily_means = observations.groupBy(*_DISTRICT_DAY_KEY).agg(
        F.bool_or("has_gap").alias("has_gap"),
        *(F.avg(measure).alias(measure) for measure in WEATHER),
    )
    # After aggregation, each district has one row per date regardless of its number of yards.
    cumulative_window = (
        Window.partitionBy("district")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_fill_value(measure: str) -> Column:
        latest = F.last(measure, ignorenulls=True).over(cumulative_window)
        source = (
            F.when(F.isnotnull(measure), "same_day")
            .when(latest.isNotNull(), "carried")
            .otherwise("default")
        )
        value = F.coalesce(latest, F.lit(DEFAULT_WEATHER[measure]))
        return F.struct(value.alias("value"), source.alias("source")).alias(
            f"{measure}_stand_in"
        )

    return (
        daily_means.select(
            *_DISTRICT_DAY_KEY, "has_gap", *map(build_fill_value, WEATHER)
        )
        .filter("has_gap")
        .drop("has_gap")
    )


def impute_weather(
    observations: DataFrame, also_from: DataFrame | None = None
) -> DataFrame:
    """Impute missing weather with the district's daily mean, falling back to a forward fill and then a default.

    Only rows with missing values are joined. Complete rows, the great majority, bypass the join.
    Readings in ``also_from`` contribute to the means, but those rows are not returned.
    """
    df = observations.withColumns({name: finite(F.col(name)) for name in WEATHER})
    has_missing = F.isnull("temperature") | F.isnull("humidity") | F.isnull("rainfall")
    complete_df = df.filter(~has_missing).withColumns(
        {f"{name}_source": F.lit("observed") for name in WEATHER}
    )
    sources = {
        f"{name}_source": F.when(
            F.isnull(name), F.col(f"{name}_stand_in.source")
        ).otherwise("observed")
        for name in WEATHER
    }
    values = {name: F.coalesce(name, f"{name}_stand_in.value") for name in WEATHER}
    readings = df.select(*_DISTRICT_DAY_KEY, *WEATHER, has_missing.alias("has_gap"))
    if also_from is not None:
        measures = (finite(F.col(name)) for name in WEATHER)
        readings = readings.union(
            also_from.select(*_DISTRICT_DAY_KEY, *measures, F.lit(False))
        )
    imputed_df = join_lookup(
        df.filter(has_missing), _compute_imputation_values(readings), _DISTRICT_DAY_KEY
    ).withColumns({**sources, **values})
    return complete_df.unionByName(imputed_df.select(*complete_df.columns))


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined observations with every validation rule they fail.

    The rules catch invalid dates, blank keys, missing, non-positive or inconsistent prices, negative
    arrivals and out-of-range weather. Valid rows are written alongside the quarantine table, and every
    input row goes to exactly one of the two.
    """
    return cleanse(
        Tables(spark, data_dir).market_obs, new_scratch_path(spark, "cleansed")
    ).quarantine


def weather_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation with missing weather imputed and the source of each value.

    In order of precedence, the sources are ``observed``, ``same_day`` (the district's daily mean),
    ``carried`` (that mean forward-filled from the nearest earlier date) and ``default``. Later dates and
    imputed values are never used as inputs.
    """
    return impute_weather(
        Tables(spark, data_dir).market_obs.select(
            "batch_id", *OBSERVATION_KEY, *WEATHER
        )
    )
