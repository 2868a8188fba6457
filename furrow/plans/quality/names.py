"""Detect lookup misses and standardize district and commodity names."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import nan_as_null
from furrow.operators.fuzzy import match_names
from furrow.operators.joins import join_lookup
from furrow.plans.dataset.features import COST, YIELD
from furrow.schemas import PAIR_KEY
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import materialize


def _count_observed_names(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows by ``field`` (district or commodity), ``name`` and ``group_cols`` in a single scan."""
    names = observations.unpivot(list(group_cols), list(PAIR_KEY), "field", "name")
    return names.groupBy("field", "name", *group_cols).agg(
        F.count("*").alias("row_count")
    )


def _get_lookup_entries(lookups: Lookups) -> DataFrame:
    """Return the names from both lookups, flagging whether each has all the values the features require."""

    def select_entries(lookup: DataFrame, field: str, is_complete: Column) -> DataFrame:
        return lookup.select(
            F.lit(field).alias("field"),
            F.col(field).alias("name"),
            is_complete.eqNullSafe(True).alias("is_complete"),
        )

    has_soil_values = (
        F.isnotnull("n")
        & F.isnotnull("p")
        & F.isnotnull("k")
        & nan_as_null(F.col("ph")).isNotNull()
    )
    has_cost_and_yield = (F.col(COST) > 0) & (nan_as_null(F.col(YIELD)) > 0)
    districts = select_entries(lookups.soil, "district", has_soil_values)
    return districts.unionByName(
        select_entries(lookups.crops, "commodity", has_cost_and_yield)
    )


def find_lookup_misses(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Return observed names whose lookup entry is missing or incomplete, with their row counts."""
    # Pre-aggregate by batch to keep the scan in a hash aggregate; min() on strings would sort every row.
    name_counts = (
        _count_observed_names(observations, "batch_id")
        .groupBy("field", "name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    problem = F.when(F.isnull("is_complete"), "missing").when(
        ~F.col("is_complete"), "incomplete"
    )
    return (
        name_counts.join(_get_lookup_entries(lookups), ["field", "name"], "left")
        .filter(problem.isNotNull())
        .select(
            F.when(F.col("field") == "district", "soil")
            .otherwise("crop")
            .alias("lookup"),
            F.col("name").alias("lookup_key"),
            problem.alias("problem"),
            "row_count",
            (F.col("row_count") / observations.agg(F.count("*")).scalar()).alias(
                "row_share"
            ),
            "first_batch_id",
            "last_batch_id",
        )
    )


def build_canonical_names(districts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Return canonical names as ``field`` and ``name``. The inputs must list each district and commodity once."""
    by_field = (
        df.select(F.lit(field), field)
        for field, df in zip(PAIR_KEY, (districts, commodities))
    )
    return reduce(DataFrame.union, by_field).toDF("field", "name")


def get_lookup_names(lookups: Lookups) -> DataFrame:
    return build_canonical_names(lookups.soil, lookups.crops)


def build_name_mapping(observations: DataFrame, canonical: DataFrame) -> DataFrame:
    """Map each observed district and commodity to a name from :func:`build_canonical_names`, if unambiguous."""
    return match_names(
        _count_observed_names(observations).dropna(subset="name"),
        canonical,
        within="field",
    ).select(
        "field",
        F.col("name").alias("raw_name"),
        "match_type",
        "standard_name",
        "candidate_count",
        "row_count",
    )


def with_standard_names(observations: DataFrame, canonical: DataFrame) -> DataFrame:
    """Standardize districts and commodities to ``canonical``. Null, unmatched and ambiguous names are unchanged."""
    corrections = materialize(
        build_name_mapping(observations, canonical).filter("standard_name <> raw_name")
    )
    df = observations
    for field in PAIR_KEY:
        mapping = corrections.filter(F.col("field") == field).select(
            F.col("raw_name").alias(field), "standard_name"
        )
        df = join_lookup(df, mapping, [field]).withColumn(
            field, F.coalesce("standard_name", field)
        )
        df = df.select(*observations.columns)
    return df


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the districts and commodities whose features are affected by missing lookup data.

    A name is ``missing`` if it has no lookup row, or ``incomplete`` if its row lacks a value that a feature
    requires. ``row_share`` helps prioritize which entries to add, and the batch ids show whether the name
    is still in use.
    """
    tables = Tables(spark, data_dir)
    return find_lookup_misses(tables.market_obs, Lookups.from_tables(tables))


def name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every observed district and commodity name to its canonical lookup name.

    A match is ``exact``, ``normalized`` if only case and whitespace differ, or ``one_edit`` if one
    character was also deleted, inserted or substituted. If several lookup names match equally well,
    none is chosen.
    """
    tables = Tables(spark, data_dir)
    return build_name_mapping(
        tables.market_obs, get_lookup_names(Lookups.from_tables(tables))
    )
