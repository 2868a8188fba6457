"""Replay of stored tables through a streaming job to backfill its output tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import storage
from furrow.functions.dates import epoch_seconds
from furrow.operators.layout import rebalance_if_scattered
from furrow.session import run_concurrently
from furrow.sources.batch_table import batch_id_of_folder
from furrow.sources.raw_folder import RawFolder
from furrow.sources.tables import Tables
from furrow.streaming.jobs import StreamJob, read_file_stream
from furrow.workspace import new_scratch_path, scratch_scope


@dataclass(frozen=True)
class ReplaySource:
    """A stored table and a numeric expression, ``clock``, giving each row's arrival time."""

    rows: DataFrame
    clock: Column


def build_quote_replay_source(tables: Tables) -> ReplaySource:
    return ReplaySource(tables.market_quotes, epoch_seconds(F.col("received_at")))


def build_response_replay_source(tables: Tables) -> ReplaySource:
    return ReplaySource(tables.weather_responses, epoch_seconds(F.col("fetched_at")))


class _ReplayFeed:
    """Feeds a source to a file stream in chronological micro-batches with roughly equal numbers of distinct timestamps."""

    def __init__(self, source: ReplaySource, increments: int):
        df, arrival_time = source.rows, source.clock
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, "replay")

        probabilities = [i / increments for i in range(1, increments)]
        # Splitting by row count would leave a micro-batch empty when too many rows share one timestamp.
        boundaries = (
            df.select(arrival_time.alias("clock"))
            .distinct()
            .approxQuantile("clock", probabilities, 0.001)
        )
        batch_index = sum(
            (
                F.when(arrival_time > boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            F.lit(0),
        )
        batched_df = df.withColumn("increment", batch_index)
        batched_df.write.partitionBy("increment").parquet(f"{self._folder}/held")
        storage.make_folder(self._spark, f"{self._folder}/inbox")
        self.arrivals = read_file_stream(
            self._spark, f"{self._folder}/inbox", df.schema
        )

    def deliver(self, batch_index: int) -> None:
        """Move one micro-batch's staged files into the stream's input directory with a single rename."""
        staging_dir = f"{self._folder}/held/increment={batch_index}"
        if storage.exists(self._spark, staging_dir):
            storage.rename(
                self._spark, staging_dir, f"{self._folder}/inbox/{batch_index}"
            )


@scratch_scope()
def replay(job: StreamJob, *recordings: ReplaySource, increments: int = 3) -> DataFrame:
    """Replay the sources in time order, restarting the job from its checkpoint per micro-batch, and return its result."""
    feeds = run_concurrently(
        job.spark, *(partial(_ReplayFeed, source, increments) for source in recordings)
    )
    for batch_index in range(increments):
        for feed in feeds:
            feed.deliver(batch_index)
        job.start(*(feed.arrivals for feed in feeds)).awaitTermination()
    return job.result()


@scratch_scope()
def replay_batches(
    job: StreamJob, raw: RawFolder, observations: DataFrame
) -> DataFrame:
    """Replay the batches of a raw table through a job that watches ``raw``, and return its result."""
    staging_dir = new_scratch_path(job.spark, "replay")
    rebalance_if_scattered(observations, "batch_id").write.partitionBy(
        "batch_id"
    ).parquet(staging_dir)
    return deliver_batches(job, raw, staging_dir)


def deliver_batches(
    job: StreamJob, raw: RawFolder, staging_dir: str, increments: int = 3
) -> DataFrame:
    """Move staged batch folders to ``raw`` in batch id order, restarting the job for each of ``increments`` groups."""
    batch_dirs = [
        name
        for name in storage.list_names(job.spark, staging_dir)
        if batch_id_of_folder(name) is not None
    ]
    batch_dirs.sort(key=batch_id_of_folder)
    storage.make_folder(job.spark, raw.path)
    for start, stop in pairwise(
        len(batch_dirs) * i // increments for i in range(increments + 1)
    ):
        for name in batch_dirs[start:stop]:
            storage.rename(job.spark, f"{staging_dir}/{name}", f"{raw.path}/{name}")
        job.start(raw.watch()).awaitTermination()
    return job.result()
