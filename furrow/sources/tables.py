"""The input tables, each read with its declared schema from ``<folder>/<name>.parquet``.

That path may be a single file, a folder of files, or a partitioned folder. The manually maintained
lookup and target tables may instead be a ``<name>.csv`` file with a header. A CSV file is
rejected if its key column contains duplicates or nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow import schemas, storage
from furrow.sources.flat_files import validate_unique_names, read_csv


def _table(name: str, schema: StructType, may_be_csv: bool = False) -> property:
    def read(tables: Tables) -> DataFrame:
        csv_path = f"{tables.folder}/{name}.csv"
        if (
            may_be_csv
            and not tables.has(name)
            and storage.exists(tables.spark, csv_path)
        ):
            return validate_unique_names(read_csv(tables.spark, csv_path, schema))
        return (
            tables.spark.read.schema(schema)
            .parquet(tables.path(name))
            .select(*schema.names)
        )

    return property(read)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    market_obs = _table("market_obs", schemas.MARKET_OBS)
    legacy_obs = _table("legacy_obs", schemas.LEGACY_OBS)
    extraction_log = _table("extraction_log", schemas.EXTRACTION_LOG)
    market_quotes = _table("market_quotes", schemas.MARKET_QUOTES)
    weather_responses = _table("weather_responses", schemas.WEATHER_RESPONSES)
    portal_pages = _table("portal_pages", schemas.PORTAL_PAGES)
    soil_lookup = _table("soil_lookup", schemas.SOIL_LOOKUP, may_be_csv=True)
    crop_metadata = _table("crop_metadata", schemas.CROP_METADATA, may_be_csv=True)
    target_districts = _table(
        "target_districts", schemas.TARGET_DISTRICTS, may_be_csv=True
    )
    target_commodities = _table(
        "target_commodities", schemas.TARGET_COMMODITIES, may_be_csv=True
    )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))
