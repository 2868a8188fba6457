"""Deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from furrow import schemas, storage
from furrow.functions.dates import zoneless
from furrow.operators.columns import no_rows


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores every row a job has processed, partitioned by the date of its ``time`` column.

    Duplicates match the original in all columns. Each micro-batch is therefore checked only against
    the stored rows in its own time range, and the cost does not grow with the history.
    """

    spark: SparkSession
    path: str
    identity: str
    time: str

    def admit(
        self, batch_df: DataFrame, epoch_id: int, parsed_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate the micro-batch, then store and return the rows not seen before.

        ``parsed_df`` optionally holds the same rows in the form to be stored, when that is too expensive to compute twice.
        """
        df = batch_df if parsed_df is None else parsed_df
        event_time = F.col(self.time)
        day = event_time.cast("date").cast("string")
        time_range_df = batch_df.agg(
            F.collect_set(day),
            F.min(event_time).cast("string"),
            F.max(event_time).cast("string"),
        )
        days, min_time, max_time = time_range_df.first()

        is_candidate = (F.col("increment") < epoch_id) & event_time.between(
            zoneless(min_time), zoneless(max_time)
        )
        existing_df = self._read(days, df.schema).filter(is_candidate)
        new_df = df.distinct().join(existing_df, self.identity, "left_anti")
        # A retry overwrites only the partitions written by its first attempt.
        writer = new_df.withColumns(
            {"day": day, "increment": F.lit(epoch_id)}
        ).write.partitionBy("day", "increment")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        return (
            self._read(days, df.schema)
            .filter(F.col("increment") == epoch_id)
            .select(*df.columns)
        )

    def _read(self, days: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType(
            [*schema.fields, StructField("increment", schemas.LONG)]
        )
        partition_paths = [
            f"{self.path}/day={day}"
            for day in days
            if storage.exists(self.spark, f"{self.path}/day={day}")
        ]
        if not partition_paths:
            return no_rows(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
