"""Expressions for district, yard and commodity names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended to a district name to form the name of its main yard.
MAIN_YARD_SUFFIX = "-Market-Yard"


def main_yard_name(district: Column) -> Column:
    return F.concat(district, F.lit(MAIN_YARD_SUFFIX))


def normal_form(name: Column) -> Column:
    """Normalize a name: lowercase it, then collapse and trim ASCII whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
