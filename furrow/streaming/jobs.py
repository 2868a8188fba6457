"""Shared file source, trigger and micro-batch handling for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from furrow.workspace import scratch_scope


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` recursively as a stream.

    ``max_files_per_trigger`` splits a backlog into micro-batches, oldest files first, so a restart retries only one.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``output_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(self, *stream_dfs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with ``every`` as the trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*stream_dfs).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, *stream_dfs: DataFrame) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class IncrementalJob(StreamJob):
    """A streaming job that applies each micro-batch to its tables through ``foreachBatch``."""

    def writer(self, *stream_dfs: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, epoch_id)

        return self.select(*stream_dfs).writeStream.foreachBatch(process_batch)

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Doing this on the stream allows pushdown to the file scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark retries the last call after an interruption."""
