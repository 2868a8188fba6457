"""Streaming quote ingestion, deduplicated either exactly against a ledger or within a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furrow import storage
from furrow.functions.dates import SECONDS_PER_DAY, days_after
from furrow.functions.names import main_yard_name
from furrow.operators.columns import no_rows
from furrow.operators.picking import first_per_key
from furrow.plans.ingest.weather import QUOTE_ORDER
from furrow.schemas import (
    COLLECTION_KEY,
    MARKET_QUOTES,
    MEASURES,
    PAIR_KEY,
    SERIES_KEY,
    TEXT,
    select_fields,
    struct,
)
from furrow.sources.ledger import Ledger, exclude_logged
from furrow.sources.raw_folder import RawFolder
from furrow.sources.tables import Tables
from furrow.streaming.jobs import IncrementalJob, StreamJob
from furrow.streaming.replay import build_quote_replay_source, replay
from furrow.workspace import new_scratch_path

_LANDED_SCHEMA = struct(
    obs_date=TEXT, **select_fields(MARKET_QUOTES, *SERIES_KEY, "quote_id", *MEASURES)
)
_DEDUPLICATED_SCHEMA = struct(
    **select_fields(
        MARKET_QUOTES,
        "quote_date",
        *PAIR_KEY,
        "quote_id",
        "apmc_name",
        "modal_price_rs_qtl",
    )
)
# Maximum number of tasks per key. The input partition id is the salt because it also spreads out identical rows.
_SALT_BUCKETS = 256


class LedgerIngest(IncrementalJob):
    """Ingests the first quote for each day, district and commodity not yet in the ledger.

    It writes and logs batches like the weekly ingest, so it creates no duplicates even if its checkpoint is lost. Each
    micro-batch records its raw batch id before writing. Only the first has to list the raw batches, however long the stream runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.raw = RawFolder(spark, f"{output_dir}/raw")
        self.ledger = Ledger(spark, f"{output_dir}/ledger")

    def select(self, stream_df: DataFrame) -> DataFrame:
        key_columns = {
            "obs_date": F.col("quote_date").cast("string"),
            "apmc_name": F.coalesce("apmc_name", main_yard_name(F.col("district"))),
        }
        return (
            stream_df.dropna(subset=["quote_date", *PAIR_KEY])
            .withColumns(key_columns)
            .drop("quote_date")
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        raw_batch_id = self._begin(epoch_id)
        first_quotes_df = first_per_key(batch_df, COLLECTION_KEY, QUOTE_ORDER).select(
            *_LANDED_SCHEMA.names
        )
        raw_batch = self.raw.land(
            exclude_logged(first_quotes_df, self.ledger.read_for(batch_df)),
            raw_batch_id,
        )
        if raw_batch:
            self.ledger.log_new_batch(raw_batch)

    def result(self) -> DataFrame:
        return self.raw.read_uniform(_LANDED_SCHEMA)

    def _begin(self, epoch_id: int) -> str:
        """Backfill ledger entries for interrupted attempts, then record and return this attempt's raw batch id."""
        attempted_batch_ids = self._attempts(epoch_id)
        if epoch_id == 0:
            self.ledger.catch_up(self.raw)
        for attempted_batch_id in attempted_batch_ids:
            if (
                landed_df := self.raw.read_landed(attempted_batch_id, _LANDED_SCHEMA)
            ) is not None:
                self.ledger.catch_up_with(landed_df, attempted_batch_id)
        latest_batch_id = (
            max(self._attempts(epoch_id - 1) + attempted_batch_ids, default=None)
            if epoch_id
            else None
        )
        raw_batch_id = self.raw.next_batch_id(latest_batch_id)
        storage.write_text(
            self.spark, f"{self.output_dir}/increments/{epoch_id}/{raw_batch_id}", ""
        )
        return raw_batch_id

    def _attempts(self, epoch_id: int) -> list[str]:
        names = storage.list_names(
            self.spark, f"{self.output_dir}/increments/{epoch_id}"
        )
        return [name for name in names if not name.startswith(".")]


class BoundedDedup(StreamJob):
    """Deduplicates quotes by day, district and commodity, evicting a day's state once the watermark passes it.

    Spark's streaming deduplication sends all rows of a key to one task, so a salted first pass spreads
    each key across many tasks to reduce skew.
    """

    def __init__(self, spark: SparkSession, output_dir: str, days_late: int = 3):
        super().__init__(spark, output_dir)
        self.days_late = days_late
        self._table = f"{output_dir}/quotes"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lateness_days = days_after(F.col("quote_date"), F.col("received_at"))
        # Drop future dates before watermarking; a single one would advance the watermark past all valid quotes.
        valid_df = stream_df.dropna(subset=list(PAIR_KEY)).filter(
            lateness_days.between(0, self.days_late)
        )
        trading_day = F.timestamp_seconds(
            F.unix_date("quote_date").cast("long") * SECONDS_PER_DAY
        )
        # Spark drops rows that are exactly on the watermark, hence the extra day.
        quotes_df = valid_df.select(
            *_DEDUPLICATED_SCHEMA.names, trading_day.alias("trading_day")
        ).withWatermark("trading_day", f"{self.days_late + 1} days")
        dedup_keys = ["trading_day", *PAIR_KEY]
        salted_df = quotes_df.withColumn(
            "salt", F.spark_partition_id() % _SALT_BUCKETS
        ).dropDuplicates([*dedup_keys, "salt"])
        deduplicated_df = salted_df.dropDuplicates(dedup_keys).select(
            *_DEDUPLICATED_SCHEMA.names
        )
        return deduplicated_df.writeStream.format("parquet").option("path", self._table)

    def result(self) -> DataFrame:
        if not storage.exists(self.spark, self._table):
            return no_rows(self.spark, _DEDUPLICATED_SCHEMA)
        return self.spark.read.schema(_DEDUPLICATED_SCHEMA).parquet(self._table)


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote stream against the existing ledger and return the new rows.

    Each date, district and commodity not yet in the ledger is ingested once, from the first quote
    received for it, regardless of lateness. A quote without a yard defaults to the district's main
    yard.
    """
    tables = Tables(spark, data_dir)
    job = LedgerIngest(spark, new_scratch_path(spark, "stream"))
    job.ledger.start_from(tables)
    return replay(job, build_quote_replay_source(tables))


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the quote stream by key, accepting quotes up to three days late.

    No ledger is needed, and the state holds only the last few days. The trade-off is that later quotes are
    dropped, as are future-dated ones. Which quote is kept for a key is nondeterministic.
    """
    return replay(
        BoundedDedup(spark, new_scratch_path(spark, "stream")),
        build_quote_replay_source(Tables(spark, data_dir)),
    )
