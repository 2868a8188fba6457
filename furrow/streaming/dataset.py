"""Streaming transformation of raw batches into dataset rows, across all raw file schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.encoding import LabelCodes
from furrow.operators.sieve import split_by_key_membership
from furrow.plans.dataset.features import (
    EncodedLookups,
    build_dataset_rows,
    fit_label_codes,
)
from furrow.plans.dataset.labels import DEFAULT_FIT_BEFORE
from furrow.plans.observations import first_landings
from furrow.schemas import (
    BATCHED_DATASET,
    DATASET,
    OBSERVATION_KEY,
    TEXT,
    select_fields,
    struct,
)
from furrow.sources.append_table import AppendTable
from furrow.sources.ledger import KEY, Ledger
from furrow.sources.lookups import Lookups
from furrow.sources.raw_folder import RawFolder
from furrow.sources.tables import Tables
from furrow.streaming.jobs import IncrementalJob
from furrow.streaming.replay import replay_batches
from furrow.workspace import materialize, new_scratch_path


class DatasetStream(IncrementalJob):
    """Appends a dataset row for every row that lands in ``raw``. Start it on ``raw.watch()``.

    The label codes are pre-fitted, so arrival order does not matter. Codes and lookups are snapshotted when
    the job is created, which lets the weekly run replace the lookup files while the stream runs.
    """

    schema = BATCHED_DATASET

    def __init__(
        self, raw: RawFolder, output_dir: str, lookups: Lookups, label_codes: LabelCodes
    ):
        super().__init__(raw.spark, output_dir)
        self.raw = raw
        self._coded = EncodedLookups.of(
            lookups, LabelCodes(materialize(label_codes.table))
        ).stored()
        self._table = AppendTable(raw.spark, f"{output_dir}/dataset", self.schema)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._append(self.raw.read_arrived(batch_df), epoch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    def _append(self, observations_df: DataFrame, epoch_id: int) -> None:
        self._table.append(
            build_dataset_rows(observations_df, self._coded, self.schema), epoch_id
        )


class HistoryStream(DatasetStream):
    """Appends only the first occurrence of each observation, with the ``source_shape`` of its file.

    Within a micro-batch, deduplication prefers the earlier raw batch, then the current schema. Appended keys
    are logged in a ledger partitioned by day, so a micro-batch checks only its own dates, however old they are.
    """

    schema = struct(
        batch_id=TEXT, source_shape=TEXT, **select_fields(DATASET, *DATASET.names)
    )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        ledger = Ledger(self.spark, f"{self.output_dir}/keys")
        logged_by = f"increment {epoch_id}"
        if self._table.has(epoch_id):
            # Only a retried micro-batch can have already logged some of its own keys.
            ledger.insert_missing(self._appended_keys(epoch_id), logged_by)
            return
        incoming_df = self.raw.read_arrived(batch_df)
        logged_keys_df = (
            ledger.read_for(incoming_df).select(*KEY).toDF(*OBSERVATION_KEY)
        )
        maybe_logged_df, new_df = split_by_key_membership(
            first_landings(incoming_df, "source_shape"), logged_keys_df, OBSERVATION_KEY
        )
        self._append(
            maybe_logged_df.join(
                logged_keys_df, list(OBSERVATION_KEY), "left_anti"
            ).unionByName(new_df),
            epoch_id,
        )
        ledger.append(self._appended_keys(epoch_id).toDF(*KEY), logged_by)

    def _appended_keys(self, epoch_id: int) -> DataFrame:
        return (
            self._table.read([epoch_id])
            .withColumnRenamed("Date", "obs_date")
            .select(*OBSERVATION_KEY)
        )


def build_stream_with_prefit_codes(
    job_class: type[DatasetStream], tables: Tables, fit_before: str
) -> DatasetStream:
    """Build a job in scratch space with an empty raw folder and label codes fitted on batches before ``fit_before``."""
    lookups = Lookups.from_tables(tables)
    output_dir = new_scratch_path(tables.spark, "stream")
    label_codes = fit_label_codes(
        tables.market_obs.filter(F.col("batch_id") < fit_before), lookups
    ).save(output_dir)
    return job_class(
        RawFolder(tables.spark, f"{output_dir}/raw"), output_dir, lookups, label_codes
    )


def stream_ml_ready(
    spark: SparkSession, data_dir: str, fit_before: str = DEFAULT_FIT_BEFORE
) -> DataFrame:
    """Stream all raw batches into dataset rows, using label codes fitted on batches before ``fit_before``.

    Transforming only the latest batch misses one if two land in the same week. The stream processes
    every file exactly once.
    """
    tables = Tables(spark, data_dir)
    job = build_stream_with_prefit_codes(DatasetStream, tables, fit_before)
    return replay_batches(job, job.raw, tables.market_obs)
