"""Publish the lookup tables. This is the first task of every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.lookups import Lookups
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path


def refresh_lookups(tables: Tables, output_dir: str) -> Lookups:
    """Publish new lookup CSV files to ``output_dir`` and return the lookups read back from them."""
    Lookups.from_tables(tables).publish(output_dir)
    return Lookups.from_csv(tables.spark, output_dir)


def lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both lookup tables after a CSV round trip.

    ``lookup`` indicates whether a row describes a district's ``soil`` or a ``crop``; the other
    lookup's columns are null. The transform reads these files, so the round trip must preserve every
    value.
    """
    published = refresh_lookups(
        Tables(spark, data_dir), new_scratch_path(spark, "lookups")
    )

    def label_lookup(lookup_df: DataFrame, name: str, key_col: str) -> DataFrame:
        return lookup_df.select(F.lit(name).alias("lookup"), "*").withColumnRenamed(
            key_col, "lookup_key"
        )

    soil = label_lookup(published.soil, "soil", "district")
    return soil.unionByName(
        label_lookup(published.crops, "crop", "commodity"), allowMissingColumns=True
    )
