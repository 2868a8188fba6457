"""Impute soil values for target districts that are missing from the soil lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import finite
from furrow.operators.columns import conform_to_schema
from furrow.operators.joins import join_lookup
from furrow.operators.medians import exact_median
from furrow.operators.picking import first_per_key
from furrow.schemas import SOIL_LOOKUP, SOIL_VALUES
from furrow.sources.tables import Tables

_CLASSES = ("soil_type", "nutrient_balance")


def summarize_state_soils(districts: DataFrame, soil: DataFrame) -> DataFrame:
    """Return each state's count of districts in the lookup, with their categorical modes and numeric medians."""
    matched = districts.filter(F.isnotnull("state_name")).join(soil, "district")

    def compute_mode(col_name: str) -> DataFrame:
        counts = (
            matched.filter(F.col(col_name) != "")
            .groupBy("state_name", col_name)
            .count()
        )
        return first_per_key(counts, ["state_name"], [F.desc("count"), col_name]).drop(
            "count"
        )

    values = matched.unpivot("state_name", list(SOIL_VALUES), "measure", "value")
    medians = (
        exact_median(
            values, ["state_name", "measure"], finite(F.col("value")), "median"
        )
        .groupBy("state_name")
        .pivot("measure", list(SOIL_VALUES))
        .max("median")
    )
    state_stats = matched.groupBy("state_name").agg(
        F.count("*").alias("known_districts")
    )
    for summary in (medians, *map(compute_mode, _CLASSES)):
        state_stats = state_stats.join(summary, "state_name", "left")
    return state_stats


def impute_missing_soils(districts: DataFrame, soil: DataFrame) -> DataFrame:
    """Return the districts missing from ``soil``, with values imputed from their state's modes and medians."""
    missing = districts.join(soil, "district", "left_anti")
    imputed = join_lookup(
        missing, summarize_state_soils(districts, soil), ["state_name"]
    ).fillna({"known_districts": 0})
    rounded = imputed.withColumns(
        {nutrient: F.round(nutrient) for nutrient in ("n", "p", "k")}
    )
    return conform_to_schema(
        rounded, SOIL_LOOKUP, keep=["state_name", "known_districts"]
    )


def soil_lookup_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a lookup row for every target district without soil values.

    These districts have no nutrients, pH or soil features in any weekly dataset. Each proposal uses the most
    frequent soil type and nutrient balance and the median values of the state's ``known_districts``, or null
    if there are none. The first seven columns match the lookup schema, with nutrients rounded to integers, so
    a reviewer can append an accepted proposal directly.
    """
    tables = Tables(spark, data_dir)
    return impute_missing_soils(tables.target_districts, tables.soil_lookup)
