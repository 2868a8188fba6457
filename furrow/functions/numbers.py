"""Expressions for parsing formatted numbers and excluding NaN and infinity from comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*(-?[0-9]{1,15}(?:\.[0-9]+)?)\s*\z"


def _extract_numeric_string(text: Column) -> Column:
    without_commas = F.replace(text, F.lit(","))
    return F.when(
        without_commas.rlike(_NUMBER_PATTERN),
        F.regexp_extract(without_commas, _NUMBER_PATTERN, 1),
    )


def printed_number(text: Column) -> Column:
    """Parse a string such as ``1,02,500.50`` as a double. Returns null for ``NR``, ``Rs 80``, ranges, etc."""
    return _extract_numeric_string(text).cast("double")


def printed_whole_number(text: Column) -> Column:
    """Parse like :func:`printed_number`, but round the exact decimal value to a long, with ties away from zero."""
    return _extract_numeric_string(text).cast("decimal(16,0)").cast("long")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
