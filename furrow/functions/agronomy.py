"""Formulas for the dataset's derived features, and valid ranges for weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUINTALS_PER_TON = 10

# Fallback values when no weather service returned a reading. Units: degrees Celsius, percent, millimetres.
DEFAULT_WEATHER = {"temperature": 25.0, "humidity": 50.0, "rainfall": 0.0}

# Readings outside these bounds are invalid, such as temperatures in kelvin.
WEATHER_BOUNDS = {
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
    "rainfall": (0.0, float("inf")),
}


def is_within_bounds(column_name: str) -> Column:
    """Check whether the given weather column is within its bounds. Returns false for NaN and null for null."""
    return F.col(column_name).between(*WEATHER_BOUNDS[column_name])


def npk_ratio(nitrogen: Column, phosphorus: Column, potassium: Column) -> Column:
    """Return the ratio of nitrogen to phosphorus plus potassium. Adding 0.01 avoids division by zero."""
    return nitrogen / (phosphorus.cast("double") + potassium + 0.01)


def temp_humidity_index(celsius: Column, humidity: Column) -> Column:
    """Compute the temperature-humidity index (THI), a measure of heat stress on the Fahrenheit scale."""
    fahrenheit = 1.8 * celsius + 32
    dryness_factor = 0.55 - 0.0055 * humidity
    return fahrenheit - dryness_factor * (1.8 * celsius - 26)


def revenue_per_ha(yield_tons: Column, price_per_quintal: Column) -> Column:
    return yield_tons * QUINTALS_PER_TON * price_per_quintal


def price_to_cost_ratio(revenue: Column, cost: Column) -> Column:
    """Return revenue divided by cost, or 0 if the cost is null or not positive."""
    return F.when(cost > 0, revenue / cost).otherwise(0.0)
