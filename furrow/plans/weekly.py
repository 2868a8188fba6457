"""The weekly pipeline: refresh the lookups, ingest, and transform the landed batches.

Stages communicate only through the ``lookups``, ``raw``, ``ledger`` and ``processed`` directories under
one base directory, and each is safe to rerun. An interrupted run is completed by the next run.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.columns import no_rows
from furrow.plans.dataset.builds import DatasetFolder
from furrow.plans.dataset.labels import StableDictionary
from furrow.plans.dataset.transform import BatchTransform
from furrow.plans.ingest.collect import (
    DEFAULT_RUN_DATE,
    QUOTE_COLLECTOR,
    STANDARDIZED_QUOTE_COLLECTOR,
    Collector,
    Ingest,
)
from furrow.plans.ingest.lookups import refresh_lookups
from furrow.schemas import DATASET
from furrow.sources.lookups import Lookups
from furrow.sources.raw_folder import LandedBatch
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class WeeklyReport:
    """The result of a weekly run. ``landed`` is None if the run found no new keys."""

    landed: LandedBatch | None
    published: list[DatasetFolder]


def run_weekly_pipeline(
    tables: Tables,
    base_dir: str,
    run_date: date,
    collector: Collector = QUOTE_COLLECTOR,
    retry_delay: float = 0,
    transform: BatchTransform = BatchTransform(),
) -> WeeklyReport:
    """Run the three stages, retrying a failed stage once after ``retry_delay`` seconds. A second failure is raised."""

    def run_stage(name: str, action: Callable[[], Result]) -> Result:
        try:
            return action()
        except Exception:
            log.exception(
                "the %s stage failed; trying once more in %g seconds", name, retry_delay
            )
        time.sleep(retry_delay)
        return action()

    ingest = Ingest.under(base_dir, tables, run_date, collector)
    output_dir = f"{base_dir}/processed"
    lookups = run_stage(
        "lookup", lambda: refresh_lookups(tables, f"{base_dir}/lookups")
    )
    landed = run_stage("ingest", ingest.run)
    published = run_stage(
        "transform", lambda: transform.outstanding(ingest.raw, lookups, output_dir)
    )
    return WeeklyReport(landed, published)


def build_cleansing_transform(
    tables: Tables, dictionary_dir: str, workbooks: bool = False
) -> BatchTransform:
    """Build a cleansing transform with stable category codes. A new dictionary is seeded from ``market_obs``."""
    dictionary = StableDictionary(tables.spark, dictionary_dir)
    if not dictionary.exists():
        dictionary.extend(tables.market_obs, Lookups.from_tables(tables))
    return BatchTransform(workbooks, dictionary, cleanse_with=tables.market_obs)


def weekly_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the weekly pipeline end to end and return the published dataset.

    The dataset has one row for each target district and commodity missing from the ledger on the run date,
    with category codes fitted on those rows only. It is empty if the run finds no new keys.
    """
    report = run_weekly_pipeline(
        Tables(spark, data_dir), new_scratch_path(spark, "weekly"), run_date
    )
    return (
        report.published[-1].read_dataset()
        if report.published
        else no_rows(spark, DATASET)
    )


def weekly_cleansed_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the weekly pipeline with cleansing and stable category codes, and return the published dataset.

    Quotes with misspelled names are matched to their targets. Unambiguous errors are repaired, and other invalid
    rows, such as those without a price, are quarantined. Fallback weather is replaced with the district's latest
    actual readings. Codes come from a persisted dictionary of all earlier batches, extended with the week's new labels.
    """
    tables = Tables(spark, data_dir)
    base_dir = new_scratch_path(spark, "weekly")
    transform = build_cleansing_transform(tables, f"{base_dir}/dictionary")
    report = run_weekly_pipeline(
        tables, base_dir, run_date, STANDARDIZED_QUOTE_COLLECTOR, transform=transform
    )
    return (
        report.published[-1].read_dataset()
        if report.published
        else no_rows(spark, DATASET)
    )
