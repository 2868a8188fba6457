"""Parse logged responses from the two weather services into readings, and enrich rows with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions import payloads
from furrow.functions.agronomy import DEFAULT_WEATHER
from furrow.functions.dates import seconds_between
from furrow.operators.columns import computed_once
from furrow.operators.joins import as_of_join
from furrow.operators.layout import repartition_small_input
from furrow.operators.picking import latest_per_key
from furrow.schemas import WEATHER
from furrow.sources.tables import Tables

PRIMARY_FEED = "primary"
LEGACY_FEED = "legacy"
OUTCOMES = ("ok", "rate_limited", "http_error", "no_response", "malformed")
RESPONSE_ORDER = ("fetched_at", "response_id")
QUOTE_ORDER = ("received_at", "quote_id")

# JSON path of each measure, by service. All non-primary feeds use the legacy paths.
_PRIMARY_PATHS = {
    "temperature": "main.temp",
    "humidity": "main.humidity",
    "rainfall": "rain.1h",
}
_LEGACY_PATHS = {
    "temperature": "current.temp_c",
    "humidity": "current.humidity",
    "rainfall": "current.precip_mm",
}
_PRIMARY_REQUIRED_MEASURES = ("temperature", "humidity")


def parse_responses(responses: DataFrame, decimals: int | None = None) -> DataFrame:
    """Parse each response into an ``outcome`` and three measures, rounded if ``decimals`` is given.

    Fallback values replace optional measures missing from a valid body, and all measures of a failed
    request. Duplicates are kept so that callers can deduplicate after selecting fewer columns.
    """

    def parse_measure(measure: str) -> Column:
        text = F.when(F.col("outcome") == "ok", F.col(measure))
        number = (
            text.cast("double")
            if decimals is None
            else payloads.round_half_up(text, decimals)
        )
        return F.coalesce(number, F.lit(DEFAULT_WEATHER[measure])).alias(measure)

    is_fallback = (F.col("outcome") != "ok").alias("is_fallback")
    return (
        _parse_payloads(responses)
        .withColumn("outcome", _classify_outcome())
        .select(
            "response_id",
            "fetched_at",
            "district",
            "feed",
            "outcome",
            *map(parse_measure, WEATHER),
            is_fallback,
        )
    )


def _parse_payloads(responses: DataFrame) -> DataFrame:
    """Parse the JSON body, adding ``is_object`` plus a numeric string and a ``lacks_`` flag for each measure."""
    body = F.col("body")
    paths = [*_PRIMARY_PATHS.values(), *_LEGACY_PATHS.values()]

    def extract_field(measure: str) -> Column:
        primary_field, legacy_field = (
            payloads.get_json_field(body, feed_paths[measure])
            for feed_paths in (_PRIMARY_PATHS, _LEGACY_PATHS)
        )
        return F.when(F.col("feed") == PRIMARY_FEED, primary_field).otherwise(
            legacy_field
        )

    parsed = (
        repartition_small_input(responses)
        .withColumn(
            "body",
            F.when(
                F.col("status_code") == 200,
                payloads.parse_body(F.col("payload"), paths),
            ),
        )
        .withColumns({f"json_{measure}": extract_field(measure) for measure in WEATHER})
    )
    numeric_strings = {
        measure: payloads.to_numeric_string(F.col(f"json_{measure}"))
        for measure in WEATHER
    }
    missing_flags = {
        f"lacks_{measure}": payloads.is_missing_or_null(F.col(f"json_{measure}"))
        for measure in WEATHER
    }
    return computed_once(
        parsed,
        is_object=payloads.is_valid_json_object(body, F.col("payload")),
        **numeric_strings,
        **missing_flags,
    )


def _classify_outcome() -> Column:
    """Classify by HTTP status, then by body. In a valid body, each measure is numeric, or missing and optional."""

    def is_valid(measure: str) -> Column:
        is_optional = (
            F.col("feed") != PRIMARY_FEED
            if measure in _PRIMARY_REQUIRED_MEASURES
            else F.lit(True)
        )
        return F.isnotnull(measure) | (F.col(f"lacks_{measure}") & is_optional)

    status = F.col("status_code")
    return (
        F.when(status.isNull(), "no_response")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(
            F.col("is_object")
            & is_valid("temperature")
            & is_valid("humidity")
            & is_valid("rainfall"),
            "ok",
        )
        .otherwise("malformed")
    )


def get_valid_readings(responses: DataFrame, decimals: int | None = None) -> DataFrame:
    """Return the weather readings from successfully parsed responses."""
    valid_responses = parse_responses(responses, decimals).filter(~F.col("is_fallback"))
    return valid_responses.select("district", "response_id", "fetched_at", *WEATHER)


def with_fallback_weather(df: DataFrame, is_fallback: Column) -> DataFrame:
    """Fill weather columns left null by a join with fallback values, and set the ``is_fallback`` flag."""
    filled_cols = {
        measure: F.coalesce(measure, F.lit(default))
        for measure, default in DEFAULT_WEATHER.items()
    }
    return df.withColumns({**filled_cols, "is_fallback": is_fallback})


def get_latest_weather(districts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each district's latest valid reading from either service, rounded to one decimal place."""
    latest = latest_per_key(
        get_valid_readings(responses, decimals=1), ["district"], RESPONSE_ORDER
    )
    return with_fallback_weather(
        districts.select("district").join(latest, "district", "left"),
        F.isnull("response_id"),
    )


def with_weather_as_of(
    quotes: DataFrame, readings: DataFrame, max_age: Column | None = None
) -> DataFrame:
    """Join each quote to its district's latest reading as of the time the quote was received.

    If the interval ``max_age`` is given, older readings are treated as missing.
    """
    reading = F.col("event")
    if max_age is not None:
        reading = F.when(
            F.col("received_at") - reading["fetched_at"] <= max_age, reading
        )
    enriched = as_of_join(
        quotes, readings, ["district"], QUOTE_ORDER, RESPONSE_ORDER
    ).select(
        *quotes.columns,
        reading["response_id"].alias("response_id"),
        seconds_between(reading["fetched_at"], F.col("received_at")).alias(
            "age_seconds"
        ),
        *(reading[measure].alias(measure) for measure in WEATHER),
    )
    return with_fallback_weather(enriched, F.isnull("response_id"))


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated weather responses, each with its outcome and three measures.

    ``outcome`` is ``no_response`` for a timeout, ``rate_limited`` for status 429, ``http_error``
    for any other non-200 status, ``malformed`` for an invalid body, and otherwise ``ok``.
    Responses that are not ``ok`` get the fallback weather and set ``is_fallback``, so a service failure
    never aborts a run.
    """
    return parse_responses(Tables(spark, data_dir).weather_responses).distinct()


def weather_latest_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current weather for each target district, rounded to one decimal place.

    The latest valid response from either service is used, ignoring any later failures. A district
    with no valid response gets the fallback weather and a null ``response_id``.
    """
    tables = Tables(spark, data_dir)
    return get_latest_weather(tables.target_districts, tables.weather_responses)


def quotes_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated quotes enriched with point-in-time weather.

    Each quote gets its district's latest valid reading as of the time it was received, and
    ``age_seconds`` gives the reading's age. Later readings are never used, which prevents leakage into
    training data. A quote with no prior reading gets the fallback weather.
    """
    tables = Tables(spark, data_dir)
    quotes = tables.market_quotes.select(
        "quote_id", "received_at", "district", "commodity", "modal_price_rs_qtl"
    )
    return with_weather_as_of(
        quotes.distinct(), get_valid_readings(tables.weather_responses).distinct()
    )
