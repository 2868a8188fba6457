"""Schema versions of raw batches and their conversion to the current schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from furrow import schemas
from furrow.functions.numbers import printed_whole_number
from furrow.operators.columns import conform_to_schema

# The legacy scraper stored these two measures as unparsed strings from the page.
TEXT_MEASURES = ("modal_price_rs_qtl", "arrival_quantity_qtl")

# Maps current column names to their legacy equivalents.
LEGACY_WEATHER = {
    "temperature": "temperature_c",
    "humidity": "humidity_pct",
    "rainfall": "rainfall_mm",
}

# Allowed storage types for each raw column. Writers that infer the schema store whole-number
# readings as integers, and whole-number prices as doubles if any value is missing.
_NUMBER = (schemas.INT, schemas.LONG, schemas.DOUBLE)
_STORED_TYPES = {
    **dict.fromkeys(("obs_date", "date"), (schemas.TEXT, schemas.DATE)),
    **dict.fromkeys(schemas.SERIES_KEY, (schemas.TEXT,)),
    **dict.fromkeys(
        (*schemas.MEASURES, *schemas.WEATHER, *LEGACY_WEATHER.values()), _NUMBER
    ),
    **dict.fromkeys(TEXT_MEASURES, (*_NUMBER, schemas.TEXT)),
    "is_fallback": (schemas.BOOLEAN,),
}


def resolve_read_schema(file_schema: StructType) -> StructType:
    """Derive the read schema for a raw file from the schema in its footer.

    Unknown columns and ``NullType`` columns (untyped because every value was null) are skipped.
    Raises ``TypeError`` if a known raw column has an unsupported type.
    """
    fields = [
        field
        for field in file_schema
        if field.name.lower() in _STORED_TYPES and field.dataType != NullType()
    ]
    for field in fields:
        if field.dataType not in _STORED_TYPES[field.name.lower()]:
            raise TypeError(
                f"the raw column {field.name} cannot be of type {field.dataType.simpleString()}"
            )
    return StructType(fields)


def detect_schema_version(df: DataFrame) -> str:
    """Return ``legacy`` for batches written by the legacy scraper, otherwise ``current``."""
    column_names = {name.lower() for name in df.columns}
    return "legacy" if column_names & set(LEGACY_WEATHER.values()) else "current"


def to_current_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform raw rows of any schema version to the ``market_obs`` schema, followed by the columns in ``keep``."""
    string_measures = [
        name
        for name, dtype in df.dtypes
        if name.lower() in TEXT_MEASURES and dtype == "string"
    ]
    parsed_df = df.withColumns(
        {name: printed_whole_number(F.col(name)) for name in string_measures}
    )
    return conform_to_schema(
        parsed_df, schemas.MARKET_OBS, {"obs_date": "date", **LEGACY_WEATHER}, keep
    )
