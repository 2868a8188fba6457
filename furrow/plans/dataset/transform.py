"""The weekly transform, which publishes one raw batch as a dataset and as exports for analysts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.columns import no_rows
from furrow.plans.dataset.builds import DatasetFolder, write_dataset
from furrow.plans.dataset.cleansed import cleanse_batch
from furrow.plans.dataset.features import EncodedLookups, build_dataset_rows
from furrow.plans.dataset.labels import StableDictionary
from furrow.plans.ingest.lookups import refresh_lookups
from furrow.plans.observations import get_latest_batch
from furrow.schemas import DATASET
from furrow.session import run_concurrently
from furrow.sources.lookups import Lookups
from furrow.sources.raw_folder import RawFolder, to_safe_file_name
from furrow.sources.tables import Tables
from furrow.workspace import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchTransform:
    """A configurable transform from raw batches to published datasets.

    Without a ``dictionary``, label codes are fitted per batch. With one, each batch adds its new labels to it and
    is encoded with its codes. If ``cleanse_with`` provides historical observations, each batch is cleansed first.
    """

    workbooks: bool = False
    dictionary: StableDictionary | None = None
    cleanse_with: DataFrame | None = None

    @scratch_scope()
    def batch(
        self, raw_folder: RawFolder, batch_id: str, lookups: Lookups, output_dir: str
    ) -> DatasetFolder:
        """Publish one raw batch. A rerun supersedes only that batch's output, and only once it completes."""
        batch_df = raw_folder.read_batch(batch_id)
        with DatasetFolder.building(
            raw_folder.spark, _get_batch_output_path(output_dir, batch_id)
        ) as output:
            if self.cleanse_with is not None:
                batch_df = cleanse_batch(batch_df, lookups, output, self.cleanse_with)
            if self.dictionary is None:
                write_dataset(batch_df, lookups, output)
            else:
                self.dictionary.extend(batch_df, lookups)
                codes = self.dictionary.codes().save(output.path)
                output.write_dataset(
                    build_dataset_rows(batch_df, EncodedLookups.of(lookups, codes))
                )
            if self.workbooks:
                output.write_workbooks(output.read_dataset())
            output.write_export(output.read_dataset())
        log.info("transformed batch %s into %s", batch_id, output.path)
        return output

    def newest(
        self, raw_folder: RawFolder, lookups: Lookups, output_dir: str
    ) -> DatasetFolder | None:
        """Publish the latest raw batch. Return None without writing anything if there are no batches."""
        batch_id = raw_folder.newest_batch_id()
        if batch_id is None:
            log.warning("no raw batch in %s, so nothing was written", raw_folder.path)
            return None
        return self.batch(raw_folder, batch_id, lookups, output_dir)

    def outstanding(
        self, raw_folder: RawFolder, lookups: Lookups, output_dir: str
    ) -> list[DatasetFolder]:
        """Publish all pending batches: the one that just landed and any left by an interrupted run."""
        output_paths = {
            batch_id: _get_batch_output_path(output_dir, batch_id)
            for batch_id in raw_folder.batch_ids()
        }
        pending_ids = (
            batch_id
            for batch_id, path in output_paths.items()
            if not DatasetFolder.published(raw_folder.spark, path)
        )
        return [
            self.batch(raw_folder, batch_id, lookups, output_dir)
            for batch_id in raw_folder.with_files(pending_ids)
        ]


def _get_batch_output_path(output_dir: str, batch_id: str) -> str:
    return f"{output_dir}/{to_safe_file_name(batch_id)}"


def _land_and_transform_latest_batch(
    tables: Tables, transform: BatchTransform
) -> DatasetFolder | None:
    """Run the weekly transform in scratch space on the latest batch of ``market_obs``."""
    base_dir = new_scratch_path(tables.spark, "dataset")
    raw_folder = RawFolder(tables.spark, f"{base_dir}/raw")
    lookups, _ = run_concurrently(
        tables.spark,
        lambda: refresh_lookups(tables, f"{base_dir}/lookups"),
        lambda: raw_folder.land(get_latest_batch(tables.market_obs)),
    )
    return transform.newest(raw_folder, lookups, f"{base_dir}/processed")


def ml_ready_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32-column dataset for the latest raw batch, built the same way as in the weekly run.

    Each raw row produces one dataset row, enriched with district soil data, crop attributes, four
    derived features and six label codes fitted on this batch. Missing rainfall, cost and yield are filled
    with 0; no other cleansing is applied. The batch and lookups are staged through a raw folder and CSV
    files, and the result is read from the published Parquet dataset.
    """
    output = _land_and_transform_latest_batch(Tables(spark, data_dir), BatchTransform())
    return output.read_dataset() if output else no_rows(spark, DATASET)


def analyst_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest batch's dataset to Excel workbooks and read it back.

    Workbooks preserve strings as text, whereas a spreadsheet application opening a CSV file infers types
    and can alter values.
    """
    output = _land_and_transform_latest_batch(
        Tables(spark, data_dir), BatchTransform(workbooks=True)
    )
    return output.read_workbooks() if output else no_rows(spark, DATASET)
