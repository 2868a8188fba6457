"""Filtering and deduplication of raw observations, shared across jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.agronomy import is_within_bounds
from furrow.functions.dates import parse_day
from furrow.functions.numbers import finite
from furrow.operators.picking import first_per_key, latest_per_key
from furrow.operators.sieve import reduce_duplicate_keys
from furrow.schemas import SERIES_KEY, WEATHER

PRICE = "modal_price_rs_qtl"
ARRIVAL = "arrival_quantity_qtl"

_SERIES_DATE_KEY = (*SERIES_KEY, "obs_date")


def newest_batch_id(observations: DataFrame) -> str | None:
    """Collect the latest batch ID to the driver, so that filtering on it prunes partitions and row groups."""
    latest_row = observations.select("batch_id").orderBy(F.desc("batch_id")).first()
    return latest_row.batch_id if latest_row else None


def get_latest_batch(observations: DataFrame) -> DataFrame:
    """Return the rows with the highest ``batch_id``, dropping that column."""
    return observations.filter(F.col("batch_id") == newest_batch_id(observations)).drop(
        "batch_id"
    )


def nullify_invalid_weather(df: DataFrame) -> DataFrame:
    """Set out-of-range weather readings to null so that they are imputed as missing values."""
    return df.withColumns(
        {
            measure: F.when(is_within_bounds(measure), finite(F.col(measure)))
            for measure in WEATHER
        }
    )


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Keep rows with a positive modal price."""
    return df.filter(F.col(PRICE) > 0)


def filter_valid_dates(observations: DataFrame) -> DataFrame:
    """Keep rows with a valid ``obs_date`` and add the parsed date as ``day``."""
    return observations.withColumn("day", parse_day(F.col("obs_date"))).filter(
        F.col("day").isNotNull()
    )


def first_landings(observations: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate observations by series and date, keeping the record from the earliest batch."""
    keep_first = partial(
        first_per_key, keys=_SERIES_DATE_KEY, order=["batch_id", *tie_breakers]
    )
    return reduce_duplicate_keys(observations, _SERIES_DATE_KEY, keep_first)


def last_prices(observations: DataFrame, *carried: str) -> DataFrame:
    """Return the latest ingested positive modal price per series and date, along with the ``carried`` columns."""
    prices = filter_valid_prices(observations).select(
        *_SERIES_DATE_KEY, "batch_id", PRICE, *carried
    )
    keep_latest = partial(latest_per_key, keys=_SERIES_DATE_KEY, by=["batch_id"])
    return reduce_duplicate_keys(prices, _SERIES_DATE_KEY, keep_latest).drop("batch_id")
