"""A Parquet table partitioned by batch id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow import storage
from furrow.operators.columns import no_rows

FOLDER_PREFIX = "batch_id="
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def batch_id_of_folder(name: str) -> str | None:
    """Parse and unescape the batch id from a partition directory name. Return None for other names."""
    if not name.startswith(FOLDER_PREFIX):
        return None
    value = name.removeprefix(FOLDER_PREFIX)
    return "" if value == EMPTY_PARTITION else unquote(value)


def partition_batch_id() -> Column:
    """Return ``batch_id`` with empty strings restored, since Spark reads empty partition values as null."""
    return F.coalesce("batch_id", F.lit(""))


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per batch. Spark commits each with one rename, so listed batches are complete."""

    spark: SparkSession
    path: str
    schema: StructType

    def batch_ids(self) -> list[str]:
        parsed_ids = map(batch_id_of_folder, storage.list_names(self.spark, self.path))
        return sorted(batch_id for batch_id in parsed_ids if batch_id is not None)

    def read(self) -> DataFrame:
        """Read all rows. Filters on ``batch_id`` use partition pruning."""
        if not storage.exists(self.spark, self.path):
            return no_rows(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.path)
        )
        return df.withColumn("batch_id", partition_batch_id()).select(
            *self.schema.names
        )

    def absent_batches(self, df: DataFrame, include: Sequence[str] = ()) -> DataFrame:
        """Return the rows whose batch is not yet in the table or is listed in ``include``."""
        return df.filter(
            ~F.col("batch_id").isin(
                [batch_id for batch_id in self.batch_ids() if batch_id not in include]
            )
        )

    def write_batches(self, df: DataFrame) -> None:
        """Write the batches in ``df`` using dynamic partition overwrite, leaving other batches unchanged.

        Each task writes one file per batch it has rows for, so ``df`` should be partitioned by batch.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.path)
