"""Detect consecutive weeks in which combined heat and humidity stress crops and livestock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.agronomy import is_within_bounds, temp_humidity_index
from furrow.functions.dates import week_start
from furrow.plans.observations import filter_valid_dates
from furrow.sources.tables import Tables


def find_heat_spells(observations: DataFrame, thi_threshold: float = 80) -> DataFrame:
    """Find each district's runs of consecutive weeks with an in-range reading at or above ``thi_threshold``."""
    thi = temp_humidity_index(F.col("temperature"), F.col("humidity"))
    stress_readings = observations.filter(
        is_within_bounds("temperature")
        & is_within_bounds("humidity")
        & (thi >= thi_threshold)
    )
    weekly_peaks = (
        filter_valid_dates(stress_readings)
        .groupBy("district", week_start(F.col("day")).alias("week"))
        .agg(F.max(thi).alias("peak"))
    )
    # Gaps and islands: subtracting row_number weeks maps consecutive weeks to the same date.
    spell_key = F.date_sub(
        "week", 7 * F.row_number().over(Window.partitionBy("district").orderBy("week"))
    )
    return (
        weekly_peaks.withColumn("spell", spell_key)
        .groupBy("district", "spell")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("week_count"),
            F.max("peak").alias("peak_index"),
        )
        .drop("spell")
    )


def heat_stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spells of consecutive heat-stress weeks in each district.

    Weeks start on Sunday and qualify if any in-range reading has a temperature-humidity index (THI) of
    at least 80. A week without readings ends a spell.
    """
    return find_heat_spells(Tables(spark, data_dir).market_obs)
