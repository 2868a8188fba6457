"""Upsert late-arriving and revised quotes into a table with one current row per observation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.functions.dates import year_month, parse_day
from furrow.operators.columns import conform_to_schema
from furrow.operators.picking import latest_per_key
from furrow.operators.sieve import reduce_duplicate_keys, split_by_key_membership
from furrow.plans.ingest.weather import QUOTE_ORDER
from furrow.plans.observations import filter_valid_prices
from furrow.schemas import MEASURES, OBSERVATION_KEY, WEATHER
from furrow.sources.tables import Tables
from furrow.sources.versioned_table import VersionedTable
from furrow.workspace import new_scratch_path

_SCHEMA = schemas.struct(
    **dict.fromkeys(OBSERVATION_KEY, schemas.TEXT),
    **dict.fromkeys(MEASURES, schemas.LONG),
    **dict.fromkeys(WEATHER, schemas.DOUBLE),
    quote_id=schemas.LONG,
    origin=schemas.TEXT,
    received_at=schemas.TIMESTAMP,
)


class ObservationTable:
    """Current observations, partitioned by month so that a merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        obs_date = F.col("obs_date")
        month = F.when(parse_day(obs_date).isNotNull(), year_month(obs_date)).otherwise(
            "undated"
        )
        self.table = VersionedTable(spark, path, _SCHEMA, month)

    def create_if_absent(self, observations: DataFrame) -> None:
        """Create the table from each observation's latest landed row, unless it already exists."""
        if self.table.latest_version() >= 0:
            return
        keep_latest = partial(latest_per_key, keys=OBSERVATION_KEY, by=["batch_id"])
        deduplicated = reduce_duplicate_keys(observations, OBSERVATION_KEY, keep_latest)
        self.table.replace(
            conform_to_schema(
                deduplicated.withColumn("origin", F.lit("kept")), _SCHEMA
            ),
            version=0,
        )

    def merge_quotes(self, quotes: DataFrame) -> None:
        """Upsert measures from each key's latest validly priced quote. Merges are idempotent and order-independent."""
        valid_quotes = filter_valid_prices(quotes).withColumn(
            "obs_date", F.col("quote_date").cast("string")
        )
        self.table.merge(
            valid_quotes.dropna(subset=list(OBSERVATION_KEY)), _upsert_quotes
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at")


def _upsert_quotes(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    latest_quotes = latest_per_key(quotes, OBSERVATION_KEY, QUOTE_ORDER).select(
        *OBSERVATION_KEY,
        F.struct(*QUOTE_ORDER).alias("order"),
        F.struct(*QUOTE_ORDER, *MEASURES).alias("quote"),
    )
    # Nulls sort first inside a struct, so any quote compares as newer than a row with no previous quote.
    is_newer = F.col("order") > F.struct(*QUOTE_ORDER)
    origin = F.when(F.col("origin") == "kept", "updated").otherwise(
        F.coalesce("origin", F.lit("inserted"))
    )
    updates = {
        "origin": origin,
        **{name: F.col("quote")[name] for name in (*QUOTE_ORDER, *MEASURES)},
    }
    matched, unmatched = split_by_key_membership(stored, quotes, OBSERVATION_KEY)
    merged = matched.join(latest_quotes, list(OBSERVATION_KEY), "full").withColumns(
        {
            name: F.when(is_newer, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return merged.select(*stored.columns).unionByName(unmatched)


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current observations after upserting all quotes.

    The table is initialized with each observation's latest landed row. The latest quote with a valid price
    then overwrites a key's measures, leaving the weather unchanged. ``origin`` indicates whether a row was
    ``kept``, ``updated`` or ``inserted``, and ``quote_id`` identifies the source quote.
    """
    tables = Tables(spark, data_dir)
    table = ObservationTable(spark, new_scratch_path(spark, "observations"))
    table.create_if_absent(tables.market_obs)
    table.merge_quotes(tables.market_quotes)
    return table.read()
