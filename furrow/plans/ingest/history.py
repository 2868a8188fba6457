"""Jobs that load the landed history, migrate its legacy batches and deduplicate its observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import printed_whole_number
from furrow.operators.layout import rebalance_if_scattered, short_scans
from furrow.operators.sieve import reduce_duplicate_keys
from furrow.plans.observations import ARRIVAL, PRICE, newest_batch_id
from furrow.schemas import MARKET_OBS, MEASURES, OBSERVATION_KEY, WEATHER
from furrow.sources.batch_table import BatchTable
from furrow.sources.raw_shapes import to_current_schema
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path


def migrate_legacy(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the current schema. ``parse_failed`` flags an unparsable price or arrival."""

    def is_unparsable(col_name: str) -> Column:
        return (
            F.col(col_name).isNotNull() & printed_whole_number(F.col(col_name)).isNull()
        )

    flagged = legacy_df.withColumn(
        "parse_failed", is_unparsable(PRICE) | is_unparsable(ARRIVAL)
    )
    return to_current_schema(flagged, keep=["parse_failed"])


def append_new_batches(table: BatchTable, incoming_df: DataFrame) -> None:
    """Append incoming batches that are not yet in the table. Existing batches are skipped entirely."""
    new_rows = table.absent_batches(incoming_df)
    if not new_rows.isEmpty():
        with short_scans(incoming_df.sparkSession):
            table.write_batches(rebalance_if_scattered(new_rows, "batch_id"))


def describe_batches(table: BatchTable) -> DataFrame:
    """Return the row count, distinct key count and date range of each batch in a raw table."""
    key_cols = ["batch_id", *OBSERVATION_KEY]
    key_counts = reduce_duplicate_keys(
        table.read().select(*key_cols),
        key_cols,
        lambda df: df.groupBy(*key_cols).count(),
        alone=lambda df: df.withColumn("count", F.lit(1)),
    )
    daily_counts = key_counts.groupBy("batch_id", "obs_date").agg(
        F.sum("count").alias("rows"), F.count("*").alias("keys")
    )
    return daily_counts.groupBy("batch_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("keys").alias("key_count"),
        F.min("obs_date").alias("first_obs_date"),
        F.max("obs_date").alias("last_obs_date"),
        (F.col("batch_id") == max(table.batch_ids(), default="")).alias("is_newest"),
    )


def deduplicate(observations: DataFrame) -> DataFrame:
    """Keep each key's row from the earliest batch, adding row and batch counts and a price conflict flag."""
    return reduce_duplicate_keys(
        observations,
        OBSERVATION_KEY,
        _summarize_duplicate_keys,
        alone=_summarize_unique_keys,
    )


def _summarize_unique_keys(observations: DataFrame) -> DataFrame:
    """Match :func:`_summarize_duplicate_keys` for single-row keys: a null batch ID nulls the measures and weather."""
    has_batch = F.isnotnull("batch_id")
    return observations.withColumns(
        {name: F.when(has_batch, F.col(name)) for name in (*MEASURES, *WEATHER)}
    ).select(
        *MARKET_OBS.names,
        F.lit(1).cast("long").alias("row_count"),
        has_batch.cast("long").alias("batch_count"),
        F.lit(False).alias("price_conflict"),
    )


def _summarize_duplicate_keys(observations: DataFrame) -> DataFrame:
    summary = observations.groupBy(*OBSERVATION_KEY).agg(
        F.min_by(F.struct("batch_id", *MEASURES, *WEATHER), "batch_id").alias("first"),
        F.count("*").alias("row_count"),
        # collect_set avoids a second shuffle and holds at most one entry per run, regardless of duplicates.
        F.size(F.collect_set("batch_id")).cast("long").alias("batch_count"),
        (~F.min(PRICE).eqNullSafe(F.max(PRICE))).alias("price_conflict"),
    )
    return summary.select("*", "first.*").select(
        *MARKET_OBS.names, "row_count", "batch_count", "price_conflict"
    )


def legacy_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy ingest's batches to the current raw schema.

    Weather columns are renamed, the missing minimum and maximum prices are null, and formatted strings
    such as ``1,02,500`` are parsed as integers. No rows are dropped: an unparsable value becomes null and
    sets ``parse_failed``.
    """
    return migrate_legacy(Tables(spark, data_dir).legacy_obs)


def raw_batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch in the raw table after two overlapping loads.

    The first load excludes the latest batch and the second replays all batches, so only the latest
    is appended. Counts are read from the written table; a ``key_count`` below ``row_count``
    indicates duplicates within a batch.
    """
    observations = Tables(spark, data_dir).market_obs
    table = BatchTable(spark, new_scratch_path(spark, "raw"), MARKET_OBS)
    append_new_batches(
        table, observations.filter(F.col("batch_id") != newest_batch_id(observations))
    )
    append_new_batches(table, observations)
    return describe_batches(table)


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed history to one row per date, yard and commodity.

    The row from the earliest batch is kept. ``row_count`` and ``batch_count`` count the rows and batches
    containing the key. ``price_conflict`` flags keys whose duplicates differ in modal price and need
    manual review.
    """
    return deduplicate(Tables(spark, data_dir).market_obs)
