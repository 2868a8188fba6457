"""Weekly ingest: write one raw row for each target district and commodity missing from the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.dates import is_on_date
from furrow.functions.names import main_yard_name
from furrow.operators.joins import cross_join_values
from furrow.operators.picking import latest_per_key
from furrow.plans.ingest import pages, weather
from furrow.plans.ingest.ledger_upkeep import get_landed_keys
from furrow.plans.quality.names import build_canonical_names, with_standard_names
from furrow.schemas import (
    COLLECTION_KEY,
    MEASURES,
    OBSERVATION_KEY,
    PAIR_KEY,
    QUOTED_BATCH,
    SCRAPED_BATCH,
    WEATHER,
)
from furrow.session import run_concurrently
from furrow.sources.ledger import Ledger, exclude_logged
from furrow.sources.raw_folder import LandedBatch, RawFolder
from furrow.sources.raw_shapes import LEGACY_WEATHER
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Collection date used by the queries when none is specified.
DEFAULT_RUN_DATE = date(2024, 12, 29)


def build_target_pairs(tables: Tables) -> DataFrame:
    """Cross join the target districts with the target commodities."""
    return cross_join_values(
        tables.target_districts.select("district"), tables.target_commodities
    )


def build_main_yard_keys(pairs: DataFrame, run_date: date) -> DataFrame:
    """Build an observation key for each district-commodity pair from ``run_date`` and the district's main yard."""
    keys = pairs.withColumns(
        {
            "obs_date": F.lit(run_date.isoformat()),
            "apmc_name": main_yard_name(F.col("district")),
        }
    )
    return keys.select(*OBSERVATION_KEY)


def find_pending_keys(
    tables: Tables, ledger_df: DataFrame, run_date: date
) -> DataFrame:
    """Return keys for the target pairs with no entry in ``ledger_df`` for ``run_date`` under any yard."""
    run_date_entries = ledger_df.filter(F.col("date_scraped") == run_date.isoformat())
    return exclude_logged(
        build_main_yard_keys(build_target_pairs(tables), run_date), run_date_entries
    )


def _with_daily_weather(
    df: DataFrame, responses: DataFrame, feed: str, run_date: date
) -> DataFrame:
    """Join each district's latest response from ``feed`` on ``run_date``, even if that request failed."""
    daily_responses = responses.filter(
        (F.col("feed") == feed) & is_on_date(F.col("fetched_at"), run_date)
    )
    latest_responses = weather.parse_responses(
        latest_per_key(daily_responses, ["district"], weather.RESPONSE_ORDER)
    )
    joined = df.join(
        latest_responses.select("district", *WEATHER, "is_fallback"), "district", "left"
    )
    filled = weather.with_fallback_weather(
        joined, F.coalesce("is_fallback", F.lit(True))
    )
    return filled.select(*df.columns, *WEATHER, "is_fallback")


def _fill_from_quotes(
    pending: DataFrame, tables: Tables, run_date: date, respell: bool = False
) -> DataFrame:
    """Enrich pending keys with the main yard's latest quote for ``run_date`` and the primary weather feed.

    If ``respell`` is set, misspelled district and commodity names are standardized to the target names first.
    """
    quotes = tables.market_quotes.filter(F.col("quote_date") == run_date)
    if respell:
        quotes = with_standard_names(
            quotes,
            build_canonical_names(tables.target_districts, tables.target_commodities),
        )
    quotes = quotes.filter(F.col("apmc_name") == main_yard_name(F.col("district")))
    latest_quotes = latest_per_key(quotes, PAIR_KEY, weather.QUOTE_ORDER).select(
        *PAIR_KEY, *MEASURES
    )
    enriched = pending.join(latest_quotes, list(PAIR_KEY), "left").select(
        *OBSERVATION_KEY, *MEASURES
    )
    return _with_daily_weather(
        enriched, tables.weather_responses, weather.PRIMARY_FEED, run_date
    )


def _fill_from_pages(pending: DataFrame, tables: Tables, run_date: date) -> DataFrame:
    """Enrich pending keys with each pair's latest page on ``run_date`` and legacy weather, in the legacy schema."""
    quotes = pages.parse_latest_quotes(
        tables.portal_pages.filter(is_on_date(F.col("captured_at"), run_date))
    )
    enriched = pending.join(
        latest_per_key(quotes, PAIR_KEY, pages.CAPTURE_ORDER), list(PAIR_KEY), "left"
    ).select(
        *OBSERVATION_KEY,
        F.col("modal_price_text").alias("modal_price_rs_qtl"),
        F.col("arrival_text").alias("arrival_quantity_qtl"),
    )
    enriched = _with_daily_weather(
        enriched, tables.weather_responses, weather.LEGACY_FEED, run_date
    )
    return enriched.withColumnsRenamed(LEGACY_WEATHER)


@dataclass(frozen=True)
class Collector:
    """A ``fill`` function that enriches pending keys with measures and weather, and its output ``schema``."""

    fill: Callable[[DataFrame, Tables, date], DataFrame]
    schema: StructType


QUOTE_COLLECTOR = Collector(_fill_from_quotes, QUOTED_BATCH)
STANDARDIZED_QUOTE_COLLECTOR = Collector(
    partial(_fill_from_quotes, respell=True), QUOTED_BATCH
)
PAGE_COLLECTOR = Collector(_fill_from_pages, SCRAPED_BATCH)


@dataclass(frozen=True)
class Ingest:
    """Ingest job for one run date. It is stateless, so it can be rerun after any interruption."""

    tables: Tables
    raw: RawFolder
    ledger: Ledger
    run_date: date
    collector: Collector = QUOTE_COLLECTOR

    @classmethod
    def under(
        cls,
        base_dir: str,
        tables: Tables,
        run_date: date,
        collector: Collector = QUOTE_COLLECTOR,
    ) -> Ingest:
        """Create an ingest that uses the ``raw`` and ``ledger`` folders in ``base_dir``."""
        raw = RawFolder(tables.spark, f"{base_dir}/raw")
        ledger = Ledger(tables.spark, f"{base_dir}/ledger")
        return cls(tables, raw, ledger, run_date, collector)

    def run(self) -> LandedBatch | None:
        """Land the pending keys as one batch and record them in the ledger. Return None if there are none."""
        batch = self.land()
        if batch:
            self.ledger.log_new_batch(batch)
        return batch

    def land(self) -> LandedBatch | None:
        """Land the target pairs missing from the ledger for the run date, without logging the new batch."""
        if self.ledger.must_import(self.tables) and not self.raw.batch_ids():
            # The ledger will be a copy of extraction_log, so collection can run concurrently with the import.
            keys = find_pending_keys(
                self.tables, self.tables.extraction_log, self.run_date
            )
            tasks = partial(self._collect, keys), partial(
                self.ledger.start_from, self.tables
            )
            return run_concurrently(self.tables.spark, *tasks)[0]
        self._open_ledger()
        return self._collect(
            find_pending_keys(self.tables, self.logged(), self.run_date)
        )

    def recollect(self, external_keys: DataFrame) -> LandedBatch | None:
        """Backfill the run date's pairs that were logged but never landed, which :meth:`run` always skips.

        A pair counts as landed if it exists in the raw folder or ``external_keys`` under any yard.
        """
        self._open_ledger()
        landed_keys = (
            self.raw.read_all()
            .select(*COLLECTION_KEY)
            .unionByName(external_keys.select(*COLLECTION_KEY))
        )
        run_date_keys = landed_keys.filter(
            F.col("obs_date") == self.run_date.isoformat()
        ).distinct()
        missing_pairs = (
            self.logged()
            .select(*PAIR_KEY)
            .distinct()
            .join(run_date_keys, list(PAIR_KEY), "left_anti")
        )
        batch = self._collect(build_main_yard_keys(missing_pairs, self.run_date))
        self.ledger.catch_up(self.raw)
        return batch

    def logged(self) -> DataFrame:
        """Return the ledger entries for the run date."""
        return self.ledger.read([self.run_date.isoformat()])

    def landed(self) -> DataFrame:
        """Read all rows in the raw folder, assuming only this ingest's collector has written to it."""
        return self.raw.read_uniform(self.collector.schema)

    def _open_ledger(self) -> None:
        """Initialize the ledger from ``extraction_log`` if needed, and log batches that earlier runs left unlogged."""
        self.ledger.start_from(self.tables)
        self.ledger.catch_up(self.raw)

    def _collect(self, keys: DataFrame) -> LandedBatch | None:
        batch = self.raw.land(self.collector.fill(keys, self.tables, self.run_date))
        if batch:
            log.info("landed %d rows as batch %s", batch.row_count, batch.batch_id)
        else:
            log.info("no new keys for %s, so no batch was written", self.run_date)
        return batch


def pending_keys(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the keys whose prices and weather still need to be fetched.

    There is one row per target district and commodity, under the district's main yard, unless the ledger
    has the pair for the run date under any yard. Collectors use this list to avoid duplicate service
    calls.
    """
    tables = Tables(spark, data_dir)
    return find_pending_keys(tables, tables.extraction_log, run_date)


def ingest_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the weekly ingest on the run date's quotes and return the raw batch.

    Every pending key gets a row. Measures come from the main yard's latest quote for the day, or are
    null if there is none. Weather comes from the district's latest request to the primary service that
    day; ``is_fallback`` flags rows where that request failed or was never made.
    """
    ingest = Ingest.under(
        new_scratch_path(spark, "ingest"), Tables(spark, data_dir), run_date
    )
    ingest.run()
    return ingest.landed()


def ingest_scraped_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the page-scraping ingest on the run date's saved pages and return the raw batch.

    The batch uses the legacy schema: price and arrival are unparsed strings from the pair's latest page
    of the day, and weather comes from the legacy service. A pair without a parsable page is still
    landed and logged, with null measures.
    """
    ingest = Ingest.under(
        new_scratch_path(spark, "ingest"),
        Tables(spark, data_dir),
        run_date,
        PAGE_COLLECTOR,
    )
    ingest.run()
    return ingest.landed()


def ingest_lost_keys(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backfill the keys that an interrupted run logged but never landed, and return the batch.

    The regular ingest relies on the ledger and would always skip these pairs. They are collected as in
    :func:`ingest_batch`.
    """
    tables = Tables(spark, data_dir)
    ingest = Ingest.under(new_scratch_path(spark, "ingest"), tables, run_date)
    ingest.recollect(get_landed_keys(tables))
    return ingest.landed()


def ingest_resume(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate a failure between landing and logging, then rerun the ingest twice to check recovery.

    The second attempt finds the unlogged batch and logs it; the third is a no-op. Each landed
    pair is returned with ``times_landed`` and ``times_logged``, which are 1 unless recovery dropped or
    duplicated a key.
    """
    ingest = Ingest.under(
        new_scratch_path(spark, "ingest"), Tables(spark, data_dir), run_date
    )
    ingest.land()
    ingest.run()
    ingest.run()

    landed_df = ingest.landed()
    value_cols = [name for name in landed_df.columns if name not in PAIR_KEY]
    pairs = landed_df.groupBy(*PAIR_KEY).agg(
        F.min(F.struct(*value_cols)).alias("row"), F.count("*").alias("times_landed")
    )
    ledger_counts = ingest.logged().groupBy(*PAIR_KEY).count()
    return (
        pairs.select("*", "row.*")
        .join(ledger_counts, list(PAIR_KEY), "left")
        .select(
            *landed_df.columns,
            "times_landed",
            F.zeroifnull("count").alias("times_logged"),
        )
    )
