"""Enrichment of the live quote stream with readings from the live weather stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import hours_interval, zoneless
from furrow.operators.picking import latest_per_key
from furrow.plans.ingest.weather import (
    RESPONSE_ORDER,
    get_valid_readings,
    with_weather_as_of,
)
from furrow.plans.observations import PRICE
from furrow.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    MARKET_QUOTES,
    PAIR_KEY,
    TEXT,
    TIMESTAMP,
    WEATHER,
    WEATHER_RESPONSES,
    select_fields,
    struct,
)
from furrow.sources.append_table import AppendTable
from furrow.sources.tables import Tables
from furrow.sources.versioned_table import VersionedTable
from furrow.streaming.jobs import IncrementalJob
from furrow.streaming.replay import (
    build_quote_replay_source,
    build_response_replay_source,
    replay,
)
from furrow.workspace import materialize, new_scratch_path

_QUOTE_FIELDS = select_fields(
    MARKET_QUOTES, "quote_id", "received_at", *PAIR_KEY, PRICE
)
_WEATHER_FIELDS = dict.fromkeys(WEATHER, DOUBLE)
_READING_SCHEMA = struct(
    district=TEXT, response_id=LONG, fetched_at=TIMESTAMP, **_WEATHER_FIELDS
)
_ENRICHED_SCHEMA = struct(
    **_QUOTE_FIELDS, response_id=LONG, **_WEATHER_FIELDS, is_fallback=BOOLEAN
)


class QuoteWeatherJoin(IncrementalJob):
    """As-of joins each quote to its district's latest reading within the preceding ``fresh_hours``.

    Each stream must arrive in event-time order, but either may run ahead. A quote is written immediately
    with the best reading so far, and is updated until both streams have passed its timestamp. It is then
    finalized and never reprocessed. Spark's built-in stream-stream join would hold back the last quotes
    and match every quote to every reading in the time range.
    """

    def __init__(self, spark: SparkSession, output_dir: str, fresh_hours: int = 24):
        super().__init__(spark, output_dir)
        self.fresh_hours = fresh_hours
        self._settled = AppendTable(spark, f"{output_dir}/settled", _ENRICHED_SCHEMA)
        self._waiting = VersionedTable(spark, f"{output_dir}/waiting", _ENRICHED_SCHEMA)
        self._readings = VersionedTable(
            spark, f"{output_dir}/readings", _READING_SCHEMA
        )

    def select(self, quotes_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        return quotes_df.select(*_QUOTE_FIELDS).unionByName(
            responses_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        pending_df = self._waiting.read(version=epoch_id - 1).select(*_QUOTE_FIELDS)
        quotes_df = pending_df.unionByName(
            batch_df.filter(F.isnotnull("quote_id")).select(*_QUOTE_FIELDS)
        )
        time_range = quotes_df.agg(
            F.min("received_at").cast("string"), F.max("received_at").cast("string")
        ).first()
        min_received_at, max_received_at = map(zoneless, time_range)

        responses_df = batch_df.filter(F.isnotnull("response_id")).select(
            *WEATHER_RESPONSES.names
        )
        readings_df = self._readings.read(version=epoch_id - 1).unionByName(
            get_valid_readings(responses_df)
        )
        # A sentinel row with a null district tracks the feed's progress, so quotes are finalized even if all calls fail.
        progress_df = responses_df.agg(F.max("fetched_at").alias("fetched_at")).dropna()
        readings_df = readings_df.unionByName(progress_df, allowMissingColumns=True)
        # Of the readings before the earliest pending quote, only the latest per district can still match.
        effective_time = F.greatest("fetched_at", min_received_at).alias("moment")
        retained_df = latest_per_key(
            readings_df.select("*", effective_time),
            ["district", "moment"],
            RESPONSE_ORDER,
        )
        self._readings.replace(
            retained_df, emptied=self._readings.folders(epoch_id - 1), version=epoch_id
        )

        retained_df = self._readings.read(version=epoch_id)
        weather_watermark = retained_df.agg(F.max("fetched_at")).scalar()
        is_final = (F.col("received_at") < max_received_at) & (
            F.col("received_at") < weather_watermark
        )
        enriched_df = with_weather_as_of(
            quotes_df.distinct(), retained_df, max_age=hours_interval(self.fresh_hours)
        )
        enriched_df = materialize(
            enriched_df.withColumn("is_settled", is_final.eqNullSafe(True))
        )
        self._settled.append(enriched_df.filter("is_settled"), epoch_id)
        self._waiting.replace(
            enriched_df.filter("NOT is_settled"),
            self._waiting.folders(epoch_id - 1),
            epoch_id,
        )

    def result(self) -> DataFrame:
        """Return all enriched quotes. To avoid duplicates, a micro-batch is visible only once its pending quotes are stored."""
        version = self._waiting.latest_version()
        return (
            self._settled.read(range(version + 1))
            .union(self._waiting.read(version=version))
            .drop("received_at")
        )


def stream_quote_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every quote in the quote stream with a recent reading from the weather stream.

    Each quote gets its district's latest valid reading from the preceding 24 hours. Unmatched quotes
    get the fallback weather and are flagged with ``is_fallback``.
    """
    tables = Tables(spark, data_dir)
    job = QuoteWeatherJoin(spark, new_scratch_path(spark, "stream"))
    return replay(
        job, build_quote_replay_source(tables), build_response_replay_source(tables)
    )
