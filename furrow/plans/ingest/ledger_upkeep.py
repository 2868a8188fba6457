"""Reconcile the ledger with the landed data and repair missing entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schemas import COLLECTION_KEY, OBSERVATION_KEY, PAIR_KEY
from furrow.sources.ledger import KEY, Ledger
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path

REPAIR = "repair"


def get_landed_keys(tables: Tables) -> DataFrame:
    """Return the key of every row landed by the current or legacy ingest, including duplicates."""
    return tables.market_obs.select(*OBSERVATION_KEY).unionByName(
        tables.legacy_obs.select(*OBSERVATION_KEY)
    )


def repair(ledger: Ledger, landed_keys: DataFrame) -> DataFrame:
    """Insert landed keys missing from the ledger, and return the ledger with repaired entries flagged."""
    ledger.insert_missing(landed_keys, logged_by=REPAIR)
    return ledger.read().select(*KEY, (F.col("logged_by") == REPAIR).alias("was_added"))


def reconcile_ledger(ledger_df: DataFrame, landed_keys: DataFrame) -> DataFrame:
    """Return keys present on only one side, using a union and a single aggregation instead of an outer join."""
    ledger_keys = ledger_df.select(
        F.col("date_scraped").alias("obs_date"), *PAIR_KEY, F.lit(True).alias("logged")
    )
    all_keys = ledger_keys.unionByName(
        landed_keys.select(*COLLECTION_KEY, F.lit(False).alias("logged"))
    )
    never_landed = F.col("landed_rows") == 0
    never_logged = F.col("ledger_rows") == 0
    mismatch_type = F.when(never_landed, "logged_not_landed").when(
        never_logged, "landed_not_logged"
    )
    return (
        all_keys.groupBy(*COLLECTION_KEY)
        .agg(
            F.count_if("logged").alias("ledger_rows"),
            F.count_if(~F.col("logged")).alias("landed_rows"),
        )
        .select(
            *COLLECTION_KEY,
            mismatch_type.alias("problem"),
            "ledger_rows",
            "landed_rows",
        )
        .filter(F.col("problem").isNotNull())
    )


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the ledger with all missing landed keys inserted.

    Without this repair, the ingest would collect those keys again. The merge key includes the yard.
    ``was_added`` flags the inserted rows. Each key appears exactly once, and no key is deleted.
    """
    tables = Tables(spark, data_dir)
    ledger = Ledger(spark, f"{new_scratch_path(spark, 'repair')}/ledger")
    ledger.start_from(tables, drop_repeats=True)
    return repair(ledger, get_landed_keys(tables))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that were logged but never landed, or landed but never logged.

    The ingest always skips the former and collects the latter twice. As in the ingest, keys are compared
    by date, district and commodity, so a different yard does not count as a mismatch.
    """
    tables = Tables(spark, data_dir)
    return reconcile_ledger(tables.extraction_log, get_landed_keys(tables))
