"""Load the soil and crop lookup tables and publish them as CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow import schemas
from furrow.session import run_concurrently
from furrow.sources.flat_files import validate_unique_names, read_csv, write_csv
from furrow.sources.publications import Publications
from furrow.sources.tables import Tables

SOIL_FILE = "soil_lookup.csv"
CROP_FILE = "crop_metadata.csv"

# Seed data for six districts and six crops, for teams with no lookups yet. These are placeholders, not measurements.
# Soil: district, soil type, N, P and K in kg per hectare, pH, nutrient balance.
_SEED_SOIL = [
    ("Pune", "Black Cotton", 250, 40, 300, 7.2, "Balanced"),
    ("Nashik", "Red Laterite", 180, 35, 280, 6.5, "Deficient"),
    ("Nagpur", "Deep Black", 280, 45, 350, 7.5, "Surplus"),
    ("Satara", "Medium Black", 220, 38, 310, 7.0, "Balanced"),
    ("Aurangabad", "Clay Loam", 200, 42, 320, 7.8, "Surplus"),
    ("Solapur", "Sandy Loam", 190, 30, 290, 7.1, "Deficient"),
]
# Crops: commodity, season, water need, cost in rupees and yield in tons per hectare, export potential.
_SEED_CROPS = [
    ("Onion", "Rabi", "Medium", 45000, 15.0, "High"),
    ("Wheat", "Rabi", "Medium", 30000, 3.5, "Medium"),
    ("Rice", "Kharif", "High", 40000, 4.0, "High"),
    ("Soybean", "Kharif", "Low", 25000, 2.5, "High"),
    ("Cotton", "Kharif", "Low", 35000, 2.0, "High"),
    ("Tomato", "Kharif", "High", 60000, 20.0, "Medium"),
]


@dataclass(frozen=True)
class Lookups:
    """``soil`` has one row per district and ``crops`` one row per commodity."""

    soil: DataFrame
    crops: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> Lookups:
        return cls(tables.soil_lookup, tables.crop_metadata)

    @classmethod
    def starter(cls, spark: SparkSession) -> Lookups:
        """Return the built-in seed lookups, intended to be published once and then edited."""
        return cls(
            spark.createDataFrame(_SEED_SOIL, schemas.SOIL_LOOKUP).coalesce(1),
            spark.createDataFrame(_SEED_CROPS, schemas.CROP_METADATA).coalesce(1),
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Lookups:
        """Read the latest published lookups in ``folder``, falling back to its two manually maintained CSV files."""
        folder = Publications(spark, folder, "edition").latest() or folder
        return cls(
            read_csv(spark, f"{folder}/{SOIL_FILE}", schemas.SOIL_LOOKUP),
            read_csv(spark, f"{folder}/{CROP_FILE}", schemas.CROP_METADATA),
        )

    def checked(self) -> Lookups:
        """Validate and return the lookups, raising ``ValueError`` on a null or duplicate key."""
        return Lookups(
            validate_unique_names(self.soil), validate_unique_names(self.crops)
        )

    def publish(self, folder: str) -> str:
        """Write both lookups as CSV to a new edition in ``folder`` and return its path.

        The edition is committed atomically once both writes are complete. Earlier editions are retained, so jobs
        that are still reading them, such as a running stream, are unaffected.
        """
        spark = self.soil.sparkSession
        with Publications(spark, folder, "edition").writing() as edition_path:
            run_concurrently(
                spark,
                lambda: write_csv(self.soil, f"{edition_path}/{SOIL_FILE}"),
                lambda: write_csv(self.crops, f"{edition_path}/{CROP_FILE}"),
            )
        return edition_path
