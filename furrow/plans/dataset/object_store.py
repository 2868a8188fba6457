"""Publish batches to object storage, where file writes are atomic but directories cannot be renamed or replaced.

Each attempt writes the raw rows, datasets and exports of its batches to its own directory, then commits
by writing a manifest that lists those batches. Readers load each batch from the latest attempt whose
manifest lists it. An interrupted attempt has no manifest, so it is invisible to readers.

The store retains every batch indefinitely, so exports are written as gzip-compressed CSV files.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from furrow import storage
from furrow.operators.columns import no_rows
from furrow.operators.encoding import encoded
from furrow.operators.layout import rebalance_if_scattered, short_scans
from furrow.plans.dataset.builds import batch_datasets, count_batches
from furrow.plans.dataset.features import CATEGORICAL_COLUMNS, KeyCounts
from furrow.plans.observations import newest_batch_id
from furrow.schemas import BATCHED_DATASET, INT, MARKET_OBS
from furrow.sources.batch_table import (
    BatchTable,
    batch_id_of_folder,
    partition_batch_id,
)
from furrow.sources.flat_files import read_csv, write_csv
from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import materialize, new_scratch_path, scratch_scope

_ATTEMPT_PREFIX = "attempt="


@dataclass(frozen=True)
class PublishAttempt:
    """A single attempt to publish the batches in ``observations``."""

    folder: str
    observations: DataFrame
    counts: KeyCounts
    batch_ids: list[str]

    def write_raw(self) -> None:
        with short_scans(self.observations.sparkSession):
            rebalanced_df = rebalance_if_scattered(self.observations, "batch_id")
            rebalanced_df.write.partitionBy("batch_id").parquet(
                f"{self.folder}/output=raw"
            )

    def finish(self, lookups: Lookups) -> None:
        """Write the datasets and their exports, then commit by writing the manifest."""
        spark = self.observations.sparkSession
        dataset = BatchTable(spark, f"{self.folder}/output=dataset", BATCHED_DATASET)
        with short_scans(spark):
            batch_datasets(self.observations, lookups, self.counts).write.partitionBy(
                "batch_id"
            ).parquet(dataset.path)
            write_csv(
                dataset.read(),
                f"{self.folder}/output=export",
                partition_by=["batch_id"],
                compression="gzip",
            )
        storage.write_text(
            spark, f"{self.folder}/_manifest.json", json.dumps(self.batch_ids)
        )


@dataclass(frozen=True)
class BatchStore:
    """A manifest-based batch store. Reads tag each row with the ``attempt`` that wrote it. Assumes a single writer."""

    spark: SparkSession
    path: str

    @scratch_scope()
    def publish(
        self, observations: DataFrame, lookups: Lookups, redo: Sequence[str] = ()
    ) -> list[str]:
        """Publish all unpublished batches and those in ``redo``, and return their IDs."""
        attempt = self.begin(observations, redo)
        if attempt.batch_ids:
            attempt.write_raw()
            attempt.finish(lookups)
        return attempt.batch_ids

    def begin(
        self, observations: DataFrame, redo: Sequence[str] = ()
    ) -> PublishAttempt:
        """Reserve the next attempt number and determine the pending batches from the manifests."""
        attempt_dir = self._folder(max(self._attempts(), default=0) + 1)
        storage.write_text(self.spark, f"{attempt_dir}/_begun", "")
        pending_df = observations.filter(
            ~F.col("batch_id").isin(sorted(self.published().keys() - set(redo)))
        )
        with short_scans(self.spark):
            counts = count_batches(pending_df)
        batch_id_rows = counts.table.select("batch_id").distinct().collect()
        return PublishAttempt(
            attempt_dir,
            pending_df,
            counts,
            sorted(batch_id for (batch_id,) in batch_id_rows),
        )

    def published(self) -> dict[str, int]:
        """Map each published batch ID to the latest attempt that committed it."""
        manifest_paths = {
            attempt_no: f"{self._folder(attempt_no)}/_manifest.json"
            for attempt_no in self._attempts()
        }
        return {
            batch_id: attempt_no
            for attempt_no, manifest_path in manifest_paths.items()
            if storage.exists(self.spark, manifest_path)
            for batch_id in json.loads(storage.read_text(self.spark, manifest_path))
        }

    def read_raw(self) -> DataFrame:
        return self._read("raw", MARKET_OBS, _read_parquet)

    def read_dataset(self) -> DataFrame:
        return self._read("dataset", BATCHED_DATASET, _read_parquet)

    def read_export(self) -> DataFrame:
        return self._read("export", BATCHED_DATASET, read_csv)

    def _read(
        self, output: str, schema: StructType, read_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        batch_ids_by_dir = defaultdict(set)
        for batch_id, attempt_no in self.published().items():
            batch_ids_by_dir[f"{self._folder(attempt_no)}/output={output}"].add(
                batch_id
            )
        paths = [
            f"{output_dir}/{name}"
            for output_dir, batch_ids in batch_ids_by_dir.items()
            for name in storage.list_names(self.spark, output_dir)
            if batch_id_of_folder(name) in batch_ids
        ]
        read_schema = StructType([*schema.fields, StructField("attempt", INT)])
        df = (
            read_fn(self.spark, paths, read_schema, basePath=self.path)
            if paths
            else no_rows(self.spark, read_schema)
        )
        return df.withColumn("batch_id", partition_batch_id()).select(
            *read_schema.names
        )

    def _attempts(self) -> list[int]:
        names = storage.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_ATTEMPT_PREFIX))
            for name in names
            if name.startswith(_ATTEMPT_PREFIX)
        )

    def _folder(self, attempt_no: int) -> str:
        return f"{self.path}/{_ATTEMPT_PREFIX}{attempt_no}"


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    return spark.read.schema(schema).options(**options).parquet(*paths)


def describe_store(store: BatchStore) -> DataFrame:
    """Summarize each published batch: row count per output, sum of label codes, and attempt number (``written_in``)."""
    row_code_sum = sum(
        F.col(encoded(col_name)).cast("long") for col_name in CATEGORICAL_COLUMNS
    )
    raw_stats_df = (
        store.read_raw()
        .groupBy("batch_id", "attempt")
        .agg(F.count("*").alias("raw_rows"))
    )
    agg_exprs = F.count("*").alias("dataset_rows"), F.sum(row_code_sum).alias(
        "code_sum"
    )
    dataset_stats_df = store.read_dataset().groupBy("batch_id").agg(*agg_exprs)
    export_stats_df = (
        store.read_export().groupBy("batch_id").agg(F.count("*").alias("export_rows"))
    )
    joined_df = raw_stats_df.join(dataset_stats_df, "batch_id", "full").join(
        export_stats_df, "batch_id", "full"
    )
    written_in = F.col("attempt").alias("written_in")
    return joined_df.select(
        "batch_id", "raw_rows", "dataset_rows", "export_rows", "code_sum", written_in
    )


def object_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery in the batch store and return its visible state after each of four attempts.

    Attempt 1 publishes all but the latest batch, and attempt 3 publishes the rest. Attempts 2 and 4 (a rebuild of
    the latest batch) stop after writing its raw rows, so their snapshots must match those of the preceding attempts.
    """
    tables = Tables(spark, data_dir)
    store = BatchStore(spark, new_scratch_path(spark, "store"))
    observations = tables.market_obs
    lookups = Lookups.from_tables(tables)
    latest_batch_id = newest_batch_id(observations)

    def take_snapshot(attempt_no: int) -> DataFrame:
        return materialize(
            describe_store(store).select(F.lit(attempt_no).alias("attempt_no"), "*")
        )

    store.publish(observations.filter(F.col("batch_id") != latest_batch_id), lookups)
    first_snapshot_df = take_snapshot(1)
    store.begin(observations).write_raw()
    second_snapshot_df = take_snapshot(2)
    store.publish(observations, lookups)
    third_snapshot_df = take_snapshot(3)
    store.begin(observations, redo=[latest_batch_id]).write_raw()
    return (
        first_snapshot_df.union(second_snapshot_df)
        .union(third_snapshot_df)
        .union(take_snapshot(4))
    )
