"""Latest prices and price change alerts for each yard, from the quote stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.running import max_before
from furrow.plans.ingest.weather import QUOTE_ORDER
from furrow.plans.observations import PRICE, filter_valid_prices
from furrow.schemas import (
    DOUBLE,
    LONG,
    MARKET_QUOTES,
    MEASURES,
    SERIES_KEY,
    select_fields,
    struct,
)
from furrow.session import run_concurrently
from furrow.sources.append_table import AppendTable
from furrow.sources.tables import Tables
from furrow.streaming.jobs import IncrementalJob
from furrow.streaming.latest_rows import LatestRowsTable
from furrow.streaming.replay import build_quote_replay_source, replay
from furrow.workspace import new_scratch_path

_LATEST_PRICE_SCHEMA = struct(
    **select_fields(MARKET_QUOTES, *SERIES_KEY, "quote_date", *QUOTE_ORDER, *MEASURES)
)
_QUOTE_FIELDS = select_fields(
    MARKET_QUOTES, "quote_id", "received_at", *SERIES_KEY, PRICE
)
_QUOTE_SCHEMA = struct(**_QUOTE_FIELDS)
_ALERT_SCHEMA = struct(
    **_QUOTE_FIELDS, previous_quote_id=LONG, previous_price=LONG, price_ratio=DOUBLE
)


def _filter_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    return filter_valid_prices(quotes_df).dropna(subset=list(SERIES_KEY))


class LatestPrices(IncrementalJob):
    """Maintains each series' latest quote for its latest trading day. Micro-batches may arrive in any order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._board = LatestRowsTable(
            spark,
            f"{output_dir}/board",
            _LATEST_PRICE_SCHEMA,
            SERIES_KEY,
            ("quote_date", *QUOTE_ORDER),
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        is_not_future = F.col("quote_date") <= F.col("received_at").cast("date")
        return (
            _filter_valid_quotes(stream_df)
            .filter(is_not_future)
            .select(*_LATEST_PRICE_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._board.update(batch_df, epoch_id)

    def result(self) -> DataFrame:
        return self._board.read()


class PriceChangeAlerts(IncrementalJob):
    """Appends an alert when the relative price change from a series' previous quote is at least ``least_change``.

    Micro-batches must arrive in increasing ``received_at`` order.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, least_change: float = 0.25
    ):
        super().__init__(spark, output_dir)
        self.least_change = least_change
        self._alerts = AppendTable(spark, f"{output_dir}/alerts", _ALERT_SCHEMA)
        self._last_quotes = LatestRowsTable(
            spark, f"{output_dir}/last_quotes", _QUOTE_SCHEMA, SERIES_KEY, QUOTE_ORDER
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return _filter_valid_quotes(stream_df).select(*_QUOTE_FIELDS)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Only the series in this micro-batch are sorted, regardless of how many the state table holds.
        state_df = self._last_quotes.read_before(batch_df, epoch_id)
        run_concurrently(
            self.spark,
            lambda: self._alerts.append(
                self._jumps(state_df.unionByName(batch_df).distinct()), epoch_id
            ),
            lambda: self._last_quotes.update(batch_df, epoch_id),
        )

    def _jumps(self, quotes_df: DataFrame) -> DataFrame:
        """Build the price change alerts. A quote loaded from state sorts first in its series, so it cannot alert again."""
        lagged_df = max_before(
            quotes_df,
            SERIES_KEY,
            QUOTE_ORDER,
            F.struct(*QUOTE_ORDER, PRICE),
            "previous",
        )
        previous_price = F.col("previous")[PRICE]
        return lagged_df.filter(
            F.abs(F.col(PRICE) - previous_price) >= self.least_change * previous_price
        ).select(
            *_QUOTE_FIELDS,
            F.col("previous.quote_id").alias("previous_quote_id"),
            previous_price.alias("previous_price"),
            (F.col(PRICE) / previous_price).alias("price_ratio"),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price of every commodity at every yard from the quote stream.

    A revision replaces the quote for the same trading day, but a late quote for an older day does not
    replace a newer one. Future-dated quotes are ignored, because they would otherwise remain the latest
    price indefinitely.
    """
    return replay(
        LatestPrices(spark, new_scratch_path(spark, "stream")),
        build_quote_replay_source(Tables(spark, data_dir)),
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes in the stream whose price rose or fell by at least 25%.

    Each quote is compared with the previous one received for the same yard and commodity, including across
    micro-batches and restarts. A price returning to normal after a data entry error also triggers an alert.
    """
    return replay(
        PriceChangeAlerts(spark, new_scratch_path(spark, "stream")),
        build_quote_replay_source(Tables(spark, data_dir)),
    )
