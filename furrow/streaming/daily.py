"""Incremental daily aggregates over streams with late, duplicate and out-of-order rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from furrow.functions.agronomy import temp_humidity_index
from furrow.operators.columns import conform_to_schema
from furrow.plans.ingest.weather import parse_responses
from furrow.plans.observations import ARRIVAL, PRICE, filter_valid_prices
from furrow.schemas import DATE, DOUBLE, LONG, TEXT, WEATHER, struct
from furrow.sources.tables import Tables
from furrow.sources.versioned_table import VersionedTable
from furrow.streaming.jobs import IncrementalJob
from furrow.streaming.replay import (
    build_quote_replay_source,
    build_response_replay_source,
    replay,
)
from furrow.streaming.seen_rows import DeduplicationStore
from furrow.workspace import new_scratch_path

# A stored aggregate's data type and the function that merges its partial values.
AggregateSpec = tuple[DataType, Callable[[str], Column]]


class _DailyAggregateTable:
    """Sums, minima and maxima per ``day`` and ``key``. Means are derived at read time.

    Each micro-batch rewrites only the daily partitions it has rows for. Use ``by_month`` to partition
    a table with few keys by month instead, so that late rows do not create many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        key: str,
        aggregates: Mapping[str, AggregateSpec],
        by_month: bool = False,
    ):
        schema = struct(
            **{day: DATE, key: TEXT},
            **{name: data_type for name, (data_type, _) in aggregates.items()},
        )
        self.table = VersionedTable(
            spark, path, schema, F.trunc(day, "month") if by_month else F.col(day)
        )
        self._keys = (day, key)
        self._merged = [
            merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items()
        ]

    def add(self, df: DataFrame, epoch_id: int) -> None:
        """Merge partial aggregates into the table. ``df`` must have a column named after each aggregate."""

        def merge_aggregates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df).groupBy(*self._keys).agg(*self._merged)
            )

        self.table.merge(
            conform_to_schema(df, self.table.schema), merge_aggregates, epoch_id
        )


class DailyPrices(IncrementalJob):
    """Aggregates arrivals and prices per commodity and trading day from deduplicated quotes."""

    _FIGURES = {
        "quote_count": (LONG, F.sum),
        "late_count": (LONG, F.sum),
        "total_arrival": (LONG, F.sum),
        "low_price": (LONG, F.min),
        "high_price": (LONG, F.max),
        "turnover": (DOUBLE, F.sum),
    }

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._seen = DeduplicationStore(
            spark, f"{output_dir}/counted", "quote_id", "received_at"
        )
        self._days = _DailyAggregateTable(
            spark,
            f"{output_dir}/days",
            "quote_date",
            "commodity",
            self._FIGURES,
            by_month=True,
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        trades_df = (
            filter_valid_prices(stream_df)
            .filter(F.col(ARRIVAL) > 0)
            .dropna(subset=["quote_date", "commodity"])
        )
        return trades_df.select(
            "quote_id", "received_at", "quote_date", "commodity", ARRIVAL, PRICE
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        partial_aggregates = {
            "quote_count": F.lit(1),
            "late_count": F.col("received_at").cast("date") > F.col("quote_date"),
            "total_arrival": F.col(ARRIVAL),
            "low_price": F.col(PRICE),
            "high_price": F.col(PRICE),
            "turnover": F.col(PRICE).cast("double") * F.col(ARRIVAL),
        }
        self._days.add(
            self._seen.admit(batch_df, epoch_id).withColumns(partial_aggregates),
            epoch_id,
        )

    def result(self) -> DataFrame:
        daily_df = self._days.table.read()
        return daily_df.withColumn(
            "weighted_price", F.col("turnover") / F.col("total_arrival")
        ).drop("turnover")


class DailyWeather(IncrementalJob):
    """Aggregates weather per district and day. Failed calls are counted, but their fallback values are excluded."""

    _FIGURES = {
        "calls": (LONG, F.sum),
        "readings": (LONG, F.sum),
        "min_temperature": (DOUBLE, F.min),
        "max_temperature": (DOUBLE, F.max),
        "temperature_sum": (DOUBLE, F.sum),
        "humidity_sum": (DOUBLE, F.sum),
        "max_rainfall": (DOUBLE, F.max),
        "peak_index": (DOUBLE, F.max),
    }

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._seen = DeduplicationStore(
            spark, f"{output_dir}/counted", "response_id", "fetched_at"
        )
        self._days = _DailyAggregateTable(
            spark, f"{output_dir}/days", "weather_date", "district", self._FIGURES
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        is_valid_reading = ~F.col("is_fallback")
        temperature, humidity, rainfall = (
            F.when(is_valid_reading, F.col(measure)) for measure in WEATHER
        )
        partial_aggregates = {
            "weather_date": F.col("fetched_at").cast("date"),
            "calls": F.lit(1),
            "readings": is_valid_reading,
            "min_temperature": temperature,
            "max_temperature": temperature,
            "temperature_sum": temperature,
            "humidity_sum": humidity,
            "max_rainfall": rainfall,
            "peak_index": temp_humidity_index(temperature, humidity),
        }
        responses_df = self._seen.admit(batch_df, epoch_id, parse_responses(batch_df))
        self._days.add(responses_df.withColumns(partial_aggregates), epoch_id)

    def result(self) -> DataFrame:
        return self._days.table.read().select(
            "district",
            "weather_date",
            "calls",
            "readings",
            "min_temperature",
            "max_temperature",
            F.try_divide("temperature_sum", "readings").alias("mean_temperature"),
            F.try_divide("humidity_sum", "readings").alias("mean_humidity"),
            "max_rainfall",
            "peak_index",
        )


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and arrival-weighted prices per commodity from the quote stream.

    Each quote counts once toward its trading day, even if it arrives late or is redelivered.
    ``late_count`` is the number of quotes received after that day.
    """
    return replay(
        DailyPrices(spark, new_scratch_path(spark, "stream")),
        build_quote_replay_source(Tables(spark, data_dir)),
    )


def stream_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weather per district from the raw response stream of both services.

    ``calls`` counts all responses and ``readings`` the valid ones. The other aggregates, including the
    daily peak temperature-humidity index, use valid readings only and are null if there are none.
    """
    return replay(
        DailyWeather(spark, new_scratch_path(spark, "stream")),
        build_response_replay_source(Tables(spark, data_dir)),
    )
