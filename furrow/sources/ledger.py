"""The ledger of ingested keys: an append-only Parquet table partitioned by day.

Rows are always landed first, then their keys are logged, and only then is the batch marked as
logged. A failure at any point is therefore recoverable with :meth:`Ledger.catch_up` and never leaves
a logged key without data. Assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from furrow import schemas, storage
from furrow.functions.dates import parse_day
from furrow.operators.columns import no_rows
from furrow.operators.layout import (
    rebalance_for_write,
    rebalance_if_scattered,
    short_scans,
)
from furrow.operators.sieve import reduce_duplicate_keys
from furrow.sources.publications import Publications
from furrow.sources.raw_folder import LandedBatch, RawFolder, to_safe_file_name
from furrow.sources.tables import Tables

KEY = schemas.EXTRACTION_LOG.names
SCHEMA = StructType(
    [*schemas.EXTRACTION_LOG.fields, StructField("logged_by", schemas.TEXT)]
)
_MARKER_FOLDER = "_logged_batches"


def _day_partition(date_text: Column) -> Column:
    """Return the partition value. Invalid dates share one partition, so dirty data cannot inflate the partition count."""
    return F.when(parse_day(date_text).isNotNull(), date_text).otherwise("undated")


def _build_entries(keys: DataFrame, logged_by: str) -> DataFrame:
    """Build ledger rows, including the ``day`` partition column."""
    return keys.select(
        *KEY,
        F.lit(logged_by).alias("logged_by"),
        _day_partition(F.col("date_scraped")).alias("day"),
    )


def _select_ledger_keys(observations_df: DataFrame) -> DataFrame:
    return observations_df.select(*schemas.OBSERVATION_KEY).toDF(*KEY)


@dataclass(frozen=True)
class Ledger:
    spark: SparkSession
    path: str

    @property
    def _import(self) -> Publications:
        return Publications(self.spark, self.path, "import")

    def must_import(self, tables: Tables) -> bool:
        """Return whether the ledger is uninitialized and an ``extraction_log`` table exists to bootstrap it from."""
        return (
            not self._import.has(0)
            and not self._day_folders(self.path, None)
            and tables.has("extraction_log")
        )

    def start_from(self, tables: Tables, drop_repeats: bool = False) -> None:
        """Bootstrap the ledger from ``extraction_log`` if :meth:`must_import` is true.

        Duplicate rows do not affect ingestion, so deduplication, which requires a shuffle, is opt-in.
        """
        if not self.must_import(tables):
            return
        keys = tables.extraction_log
        entries_df = _build_entries(
            (
                reduce_duplicate_keys(keys, KEY, lambda df: df.distinct())
                if drop_repeats
                else keys
            ),
            "import",
        )
        rebalanced_df = (
            rebalance_for_write(entries_df, "day")
            if drop_repeats
            else rebalance_if_scattered(entries_df, "day")
        )
        with self._import.writing(0) as folder:
            rebalanced_df.write.partitionBy("day").parquet(folder)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the logged keys and ``logged_by``. If ``days`` is given, only those partitions are listed and scanned."""
        days = None if days is None else sorted(set(days))
        roots = (
            [self.path, self._import.folder(0)] if self._import.has(0) else [self.path]
        )
        folders = [folder for root in roots for folder in self._day_folders(root, days)]
        if not folders:
            return no_rows(self.spark, SCHEMA)
        return (
            self.spark.read.schema(SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def read_for(self, observations_df: DataFrame) -> DataFrame:
        """Read the logged keys for the days in ``observations_df``. Only the distinct days are collected to the driver."""
        days = (
            observations_df.select(_day_partition(F.col("obs_date")))
            .distinct()
            .collect()
        )
        return self.read(day for (day,) in days)

    def append(self, keys: DataFrame, logged_by: str) -> None:
        """Append ``keys``, which must be distinct and not yet in the ledger. No existing file is rewritten."""
        # Append mode would also commit task files left behind by a killed job. Dynamic partition overwrite
        # uses a per-job staging folder, and the unique entry ID ensures that nothing is overwritten.
        entries_df = rebalance_for_write(
            _build_entries(keys, logged_by), "day"
        ).withColumn("entry", F.lit(uuid.uuid4().hex))
        writer = entries_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "entry").parquet(self.path)

    def insert_missing(self, observations_df: DataFrame, logged_by: str) -> None:
        """Append the keys of ``observations_df`` that are not yet in the ledger. Idempotent."""
        keys = _select_ledger_keys(observations_df).distinct()
        with short_scans(self.spark):
            self.append(
                keys.join(self.read_for(observations_df), KEY, "left_anti"), logged_by
            )

    def log_new_batch(self, batch: LandedBatch) -> None:
        """Log a batch that was checked against the ledger just before it landed, without checking it again."""
        self.append(_select_ledger_keys(batch.rows), batch.batch_id)
        self._mark_logged(batch.batch_id)

    def catch_up(self, raw_folder: RawFolder) -> None:
        """Backfill missing keys from the batches in ``raw_folder`` that are not marked as logged.

        The batches are checked together, so backfilling years of an earlier job's files scans the ledger only once.
        """
        markers = set(storage.list_names(self.spark, f"{self.path}/{_MARKER_FOLDER}"))
        unlogged_ids = list(
            raw_folder.with_files(
                batch_id
                for batch_id in raw_folder.batch_ids()
                if to_safe_file_name(batch_id) not in markers
            )
        )
        if unlogged_ids:
            self.insert_missing(raw_folder.read_batches(unlogged_ids), "catch-up")
        for batch_id in unlogged_ids:
            self._mark_logged(batch_id)

    def catch_up_with(self, batch_df: DataFrame, batch_id: str) -> None:
        """Backfill missing keys from one landed batch, unless it is already marked as logged."""
        if not storage.exists(self.spark, self._mark(batch_id)):
            self.insert_missing(batch_df, "catch-up")
            self._mark_logged(batch_id)

    def _day_folders(self, root: str, days: list[str] | None) -> list[str]:
        if days is None:
            return [
                f"{root}/{name}"
                for name in storage.list_names(self.spark, root)
                if name.startswith("day=")
            ]
        return [
            folder
            for day in days
            if storage.exists(self.spark, folder := f"{root}/day={day}")
        ]

    def _mark(self, batch_id: str) -> str:
        return f"{self.path}/{_MARKER_FOLDER}/{to_safe_file_name(batch_id)}"

    def _mark_logged(self, batch_id: str) -> None:
        storage.write_text(self.spark, self._mark(batch_id), "")


def exclude_logged(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the rows whose date, district and commodity are not in ``ledger_df`` for any market yard."""
    logged_keys_df = ledger_df.select(
        F.col("date_scraped").alias("obs_date"), *schemas.PAIR_KEY
    ).distinct()
    return df.join(logged_keys_df, list(schemas.COLLECTION_KEY), "left_anti").select(
        *df.columns
    )
