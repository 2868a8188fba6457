"""An append-only Parquet table with numbered, atomic appends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.operators.columns import no_rows
from furrow.sources.publications import Publications


class AppendTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._appends = Publications(spark, path, "append")

    def numbers(self) -> list[int]:
        return self._appends.numbers()

    def has(self, append_id: int) -> bool:
        return self._appends.has(append_id)

    def append(self, df: DataFrame, append_id: int | None = None) -> None:
        """Append ``df``. This is a no-op if ``append_id`` already exists, so retries with that id are idempotent."""
        if append_id is None or not self.has(append_id):
            with self._appends.writing(append_id) as output_dir:
                df.select(*self.schema.names).write.parquet(output_dir)

    def read(self, append_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given appends, or all appends by default."""
        paths = list(
            map(
                self._appends.folder,
                self.numbers() if append_ids is None else append_ids,
            )
        )
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else no_rows(self.spark, self.schema)
        )
