"""CLI subcommands.

Each function in :data:`COMMANDS` is one command. Its docstring is the help text, and its parameters
after the session are the options, required unless they have a default.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from furrow import schemas
from furrow.catalog import QUERIES
from furrow.plans.dataset import builds
from furrow.plans.dataset.cleansed import build_cleansed
from furrow.plans.dataset.labels import StableDictionary, load_codes
from furrow.plans.dataset.object_store import BatchStore
from furrow.plans.dataset.transform import BatchTransform
from furrow.plans.ingest.collect import (
    PAGE_COLLECTOR,
    QUOTE_COLLECTOR,
    STANDARDIZED_QUOTE_COLLECTOR,
    Ingest,
)
from furrow.plans.ingest.history import append_new_batches
from furrow.plans.ingest.ledger_upkeep import get_landed_keys, repair
from furrow.plans.ingest.upsert import ObservationTable
from furrow.plans.models.backtest import DEFAULT_CUTOFF
from furrow.plans.models.crops import train_recommender
from furrow.plans.models.forecast import train_forecaster
from furrow.plans.models.prices import (
    build_model_inputs,
    predict_break_even,
    predict_prices,
    train_break_even_classifier,
    train_price_model,
)
from furrow.plans.models.zones import cluster_districts
from furrow.plans.weekly import build_cleansing_transform, run_weekly_pipeline
from furrow.sources.batch_table import BatchTable
from furrow.sources.ledger import Ledger
from furrow.sources.lookups import Lookups
from furrow.sources.raw_folder import RawFolder
from furrow.sources.tables import Tables
from furrow.streaming.daily import DailyPrices, DailyWeather
from furrow.streaming.dataset import DatasetStream, HistoryStream
from furrow.streaming.enrichment import QuoteWeatherJoin
from furrow.streaming.ingest import BoundedDedup, LedgerIngest
from furrow.streaming.jobs import read_file_stream
from furrow.streaming.outages import FeedOutages
from furrow.streaming.yard_prices import PriceChangeAlerts, LatestPrices

log = logging.getLogger(__name__)

COLLECTORS = {"quotes": QUOTE_COLLECTOR, "pages": PAGE_COLLECTOR}

MODELS = ("price", "break-even", "forecast", "crops", "zones")

# Models that can score a row without its time series history.
PREDICTORS = {"price": predict_prices, "break-even": predict_break_even}

# Maps each streaming job name to its class and the schema of each input directory.
STREAMS = {
    "ledger-ingest": (LedgerIngest, [schemas.MARKET_QUOTES]),
    "dedup-ingest": (BoundedDedup, [schemas.MARKET_QUOTES]),
    "price-board": (LatestPrices, [schemas.MARKET_QUOTES]),
    "jump-alerts": (PriceChangeAlerts, [schemas.MARKET_QUOTES]),
    "daily-prices": (DailyPrices, [schemas.MARKET_QUOTES]),
    "daily-weather": (DailyWeather, [schemas.WEATHER_RESPONSES]),
    "feed-outages": (FeedOutages, [schemas.WEATHER_RESPONSES]),
    "quote-weather": (
        QuoteWeatherJoin,
        [schemas.MARKET_QUOTES, schemas.WEATHER_RESPONSES],
    ),
}


def _resolve_run_date(run_date: date | None) -> date:
    return run_date or datetime.now(timezone.utc).date()


def _build_ingest(
    spark: SparkSession,
    tables: str,
    raw: str,
    ledger: str,
    run_date: date | None,
    source: str,
) -> Ingest:
    sinks = RawFolder(spark, raw), Ledger(spark, ledger)
    return Ingest(
        Tables(spark, tables), *sinks, _resolve_run_date(run_date), COLLECTORS[source]
    )


def weekly(
    spark: SparkSession,
    tables: str,
    base: str,
    run_date: date | None = None,
    source: str = "quotes",
    retry_delay: float = 300,
    workbooks: bool = False,
    fail_if_idle: bool = False,
    dictionary: str | None = None,
    cleanse: bool = False,
) -> None:
    """Refresh the lookups, ingest and transform. Rerun to resume an interrupted run."""
    inputs = Tables(spark, tables)
    collector = COLLECTORS[source]
    if cleanse:
        collector = (
            STANDARDIZED_QUOTE_COLLECTOR if collector is QUOTE_COLLECTOR else collector
        )
        batch_transform = build_cleansing_transform(
            inputs, dictionary or f"{base}/dictionary", workbooks
        )
    else:
        batch_transform = BatchTransform(
            workbooks, StableDictionary(spark, dictionary) if dictionary else None
        )
    report = run_weekly_pipeline(
        inputs,
        base,
        _resolve_run_date(run_date),
        collector,
        retry_delay,
        batch_transform,
    )
    if fail_if_idle and not report.landed and not report.published:
        raise RuntimeError("the run found no new keys and no batch to transform")


def publish_lookups(
    spark: SparkSession, output: str, tables: str | None = None
) -> None:
    """Publish the soil and crop lookups as CSV files. Without --tables, use the built-in starter lookups."""
    lookups = (
        Lookups.from_tables(Tables(spark, tables)) if tables else Lookups.starter(spark)
    )
    version_path = lookups.publish(output)
    log.info("published the lookups in %s", version_path)


def ingest(
    spark: SparkSession,
    tables: str,
    raw: str,
    ledger: str,
    run_date: date | None = None,
    source: str = "quotes",
) -> None:
    """Ingest a raw batch for the target districts and commodities missing from the ledger, and record its keys."""
    _build_ingest(spark, tables, raw, ledger, run_date, source).run()


def transform(
    spark: SparkSession,
    raw: str,
    lookups: str,
    output: str,
    workbooks: bool = False,
    dictionary: str | None = None,
    cleanse_with: str | None = None,
) -> None:
    """Publish the latest raw batch as the 32-column dataset and as an export for analysts."""
    codes = StableDictionary(spark, dictionary) if dictionary else None
    batch_transform = BatchTransform(
        workbooks,
        codes,
        Tables(spark, cleanse_with).market_obs if cleanse_with else None,
    )
    batch_transform.newest(
        RawFolder(spark, raw), Lookups.from_csv(spark, lookups).checked(), output
    )


def recollect(
    spark: SparkSession,
    tables: str,
    raw: str,
    ledger: str,
    run_date: date,
    source: str = "quotes",
) -> None:
    """Re-ingest the keys for the given date that are in the ledger but have no data."""
    job = _build_ingest(spark, tables, raw, ledger, run_date, source)
    job.recollect(get_landed_keys(job.tables))


def repair_ledger(spark: SparkSession, tables: str, ledger: str) -> None:
    """Add any missing market_obs and legacy_obs keys to the ledger."""
    inputs = Tables(spark, tables)
    ledger_table = Ledger(spark, ledger)
    ledger_table.start_from(inputs, drop_repeats=True)
    repair(ledger_table, get_landed_keys(inputs))


def load(spark: SparkSession, raw: str, output: str) -> None:
    """Append new raw batches, in any supported format, to a table with the market_obs schema."""
    raw_df = RawFolder(spark, raw).read_all().select(*schemas.MARKET_OBS.names)
    append_new_batches(BatchTable(spark, output, schemas.MARKET_OBS), raw_df)


def upsert(spark: SparkSession, tables: str, output: str) -> None:
    """Upsert market_quotes into the current observations table, initializing it from market_obs if needed."""
    inputs = Tables(spark, tables)
    table = ObservationTable(spark, output)
    table.create_if_absent(inputs.market_obs)
    table.merge_quotes(inputs.market_quotes)


def backfill(
    spark: SparkSession,
    tables: str,
    output: str,
    redo: Sequence[str] = (),
    redo_stale: bool = False,
) -> None:
    """Build the dataset for every market_obs batch missing from the output."""
    inputs = Tables(spark, tables)
    builds.backfill(
        inputs.market_obs, Lookups.from_tables(inputs), output, redo, redo_stale
    )


def publish(
    spark: SparkSession, tables: str, store: str, redo: Sequence[str] = ()
) -> None:
    """Publish the raw rows, dataset and export of each batch missing from the store, without directory renames."""
    inputs = Tables(spark, tables)
    published = BatchStore(spark, store).publish(
        inputs.market_obs, Lookups.from_tables(inputs), redo
    )
    log.info("published %d batches to %s", len(published), store)


def history(spark: SparkSession, tables: str, output: str) -> None:
    """Build a single deduplicated dataset from market_obs and legacy_obs."""
    inputs = Tables(spark, tables)
    builds.build_history(
        inputs.market_obs, inputs.legacy_obs, Lookups.from_tables(inputs), output
    )


def cleanse(spark: SparkSession, tables: str, output: str) -> None:
    """Split market_obs into valid and quarantined rows, and build the dataset from the valid rows."""
    inputs = Tables(spark, tables)
    build_cleansed(inputs.market_obs, Lookups.from_tables(inputs), output)


def export(spark: SparkSession, tables: str, output: str) -> None:
    """Export the dataset rows for all of market_obs as CSV files that each fit in one spreadsheet."""
    inputs = Tables(spark, tables)
    builds.export_for_analysts(inputs.market_obs, Lookups.from_tables(inputs), output)


def extend_labels(spark: SparkSession, tables: str, output: str) -> None:
    """Add new labels from market_obs to the label dictionary without changing existing codes."""
    inputs = Tables(spark, tables)
    StableDictionary(spark, output).extend(
        inputs.market_obs, Lookups.from_tables(inputs)
    )


def train(
    spark: SparkSession,
    model: str,
    tables: str,
    output: str,
    cutoff: str = DEFAULT_CUTOFF,
) -> None:
    """Train a model and save it with its predictions and metrics. The output must not already contain a model."""
    inputs = Tables(spark, tables)
    observations = inputs.market_obs
    if model == "price":
        train_price_model(observations, Lookups.from_tables(inputs), output, cutoff)
    elif model == "break-even":
        train_break_even_classifier(
            observations, Lookups.from_tables(inputs), output, cutoff
        )
    elif model == "forecast":
        train_forecaster(observations, output, cutoff)
    elif model == "crops":
        train_recommender(observations, inputs.soil_lookup, output, cutoff)
    else:
        cluster_districts(observations, inputs.soil_lookup, output).write.parquet(
            f"{output}/predictions"
        )


def predict(
    spark: SparkSession, target: str, trained: str, raw: str, lookups: str, output: str
) -> None:
    """Score the latest raw batch, including unpriced rows, with a saved model and write to a new Parquet directory."""
    raw_folder = RawFolder(spark, raw)
    batch_id = raw_folder.newest_batch_id()
    if batch_id is None:
        raise FileNotFoundError(f"no raw batch in {raw}")
    inputs = build_model_inputs(
        raw_folder.read_batch(batch_id), Lookups.from_csv(spark, lookups).checked()
    )
    PREDICTORS[target](inputs, trained).write.parquet(output)


def stream(
    spark: SparkSession,
    job: str,
    inbox: Sequence[str],
    output: str,
    every: str | None = None,
    files_per_increment: int | None = None,
) -> None:
    """Run a streaming job on the quote or weather files that arrive in its input directories."""
    job_class, input_schemas = STREAMS[job]
    if len(inbox) != len(input_schemas):
        raise ValueError(
            f"{job} reads {len(input_schemas)} inbox folder(s), not {len(inbox)}"
        )
    streams = (
        read_file_stream(spark, path, schema, files_per_increment)
        for path, schema in zip(inbox, input_schemas)
    )
    job_class(spark, output).start(*streams, every=every).awaitTermination()


def stream_dataset(
    spark: SparkSession,
    raw: str,
    lookups: str,
    labels: str,
    output: str,
    every: str | None = None,
    files_per_increment: int | None = None,
    each_once: bool = False,
) -> None:
    """Append dataset rows for incoming raw files in any supported format, using saved label codes."""
    job_class = HistoryStream if each_once else DatasetStream
    raw_folder = RawFolder(spark, raw)
    job = job_class(
        raw_folder,
        output,
        Lookups.from_csv(spark, lookups).checked(),
        load_codes(spark, labels),
    )
    job.start(raw_folder.watch(files_per_increment), every=every).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a query and write the result to a new Parquet directory. Without --output, print the first rows."""
    result = QUERIES[name](spark, tables)
    if output:
        result.write.parquet(output)
        log.info("wrote %s to %s", name, output)
    else:
        result.show()


COMMANDS = (
    weekly,
    publish_lookups,
    ingest,
    transform,
    recollect,
    repair_ledger,
    load,
    upsert,
    backfill,
    publish,
    history,
    cleanse,
    export,
    extend_labels,
    train,
    predict,
    stream,
    stream_dataset,
    query,
)
