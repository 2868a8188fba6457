"""Helpers for writing test rows to Parquet, and row factories with overridable defaults."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow import schemas

RUN_DATE = date(2024, 12, 29)

TABLES = {
    "market_obs": schemas.MARKET_OBS,
    "legacy_obs": schemas.LEGACY_OBS,
    "extraction_log": schemas.EXTRACTION_LOG,
    "market_quotes": schemas.MARKET_QUOTES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "portal_pages": schemas.PORTAL_PAGES,
    "soil_lookup": schemas.SOIL_LOOKUP,
    "crop_metadata": schemas.CROP_METADATA,
    "target_districts": schemas.TARGET_DISTRICTS,
    "target_commodities": schemas.TARGET_COMMODITIES,
}

PAGE_HEADERS = (
    "Market",
    "Variety",
    "Grade",
    "Modal Price",
    "Min Price",
    "Max Price",
    "Arrivals",
)


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples with a value for every column, or dicts whose missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(build_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder``. Tables omitted from ``rows`` are written empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, rows.get(name, []))
    return str(folder)


def observation(
    district="Alder", commodity="Onion", obs_date="2024-06-02", price=2000, **values
) -> dict:
    """Build a ``market_obs`` row for the district's main market yard, ingested on its observation date."""
    return {
        "batch_id": f"{obs_date.replace('-', '')}_000000",
        "obs_date": obs_date,
        "district": district,
        "apmc_name": f"{district}-Market-Yard",
        "commodity": commodity,
        "arrival_quantity_qtl": 100,
        "modal_price_rs_qtl": price,
        "temperature": 30.0,
        "humidity": 60.0,
        "rainfall": 2.0,
        **values,
    }


def make_quote(
    quote_id: int,
    received_at: str,
    price=2000,
    district="Alder",
    commodity="Onion",
    **values,
) -> dict:
    """Build a ``market_quotes`` row for the district's main market yard, dated the day it was received."""
    received_ts = datetime.fromisoformat(received_at)
    return {
        "quote_id": quote_id,
        "received_at": received_ts,
        "quote_date": received_ts.date(),
        "district": district,
        "apmc_name": f"{district}-Market-Yard",
        "commodity": commodity,
        "arrival_quantity_qtl": 100,
        "modal_price_rs_qtl": price,
        **values,
    }


def make_weather_response(
    response_id: int, fetched_at: str, temperature=30, district="Alder", **values
) -> dict:
    """Build a ``weather_responses`` row with a successful response from the primary feed."""
    return {
        "response_id": response_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "district": district,
        "feed": "primary",
        "status_code": 200,
        "payload": f'{{"main":{{"temp":{temperature},"humidity":60}}}}',
        **values,
    }


def build_price_table_html(
    *rows: Iterable[str], headers: Iterable[str] = PAGE_HEADERS
) -> str:
    """Render the given rows and headers as an HTML price table."""
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
