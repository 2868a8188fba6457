"""The landing zone for raw batches.

A batch is a folder ``batch_id=<yyyyMMdd_HHmmss>`` of Parquet files, together with any files whose names
end in ``<yyyyMMdd_HHmmss>.parquet``. Batches are ordered by the ID in the name, because
modification times change when data is copied. Everything else in the folder is ignored.

An in-progress marker is written before a batch's first file and a commit marker after its last. Readers
ignore the batch until it is committed, so a failed write never becomes visible. No folder is ever renamed.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow import storage
from furrow.operators.columns import no_rows
from furrow.sources.batch_table import FOLDER_PREFIX, batch_id_of_folder
from furrow.sources.raw_files import (
    BATCH_ID,
    TIMESTAMPED_FILE_PATTERN,
    build_parquet_reader,
    read_raw_files,
)

BATCH_ID_FORMAT = "%Y%m%d_%H%M%S"
_LANDED_MARKER_SUFFIX = ".landed"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def to_safe_file_name(batch_id: str) -> str:
    """Encode a batch ID as a file name that is safe on any file system."""
    return f"batch-{quote(batch_id, safe='')}"


@dataclass(frozen=True)
class LandedBatch:
    """A newly committed batch. ``rows`` is a DataFrame backed by its files."""

    batch_id: str
    row_count: int
    rows: DataFrame


@dataclass(frozen=True)
class RawFolder:
    spark: SparkSession
    path: str

    def batch_ids(self) -> list[str]:
        return sorted(self._batch_paths())

    def with_files(self, batch_ids: Iterable[str]) -> Iterator[str]:
        """Yield the IDs of the given batches that contain at least one Parquet file."""
        paths = self._batch_paths()
        for batch_id in batch_ids:
            names = (
                name
                for path in paths[batch_id]
                for name in storage.list_names(self.spark, path)
            )
            if any(name.endswith(".parquet") for name in names):
                yield batch_id

    def newest_batch_id(self) -> str | None:
        return next(self.with_files(reversed(self.batch_ids())), None)

    def next_batch_id(self, latest_id: str | None = None) -> str:
        """Generate a batch ID from the current UTC time, or the first unused second after the latest batch.

        Pass ``latest_id`` to avoid listing the existing batches.
        """
        if latest_id is None:
            latest_id = max(
                (
                    batch_id
                    for batch_id in self.batch_ids()
                    if re.fullmatch(BATCH_ID, batch_id)
                ),
                default="",
            )
        batch_id = max(datetime.now(timezone.utc).strftime(BATCH_ID_FORMAT), latest_id)
        while batch_id == latest_id or self._was_announced(batch_id):
            batch_id = (
                datetime.strptime(batch_id, BATCH_ID_FORMAT) + timedelta(seconds=1)
            ).strftime(BATCH_ID_FORMAT)
        return batch_id

    def land(self, df: DataFrame, batch_id: str | None = None) -> LandedBatch | None:
        """Atomically publish ``df`` as the latest batch. If ``df`` is empty, create no batch and return None."""
        batch_id = batch_id or self.next_batch_id()
        reservation = storage.FolderReservation(
            self.spark, self._folder(batch_id), self._announcement(batch_id)
        )
        df.write.parquet(self._folder(batch_id))
        written_df = self.spark.read.schema(df.schema).parquet(self._folder(batch_id))
        row_count = written_df.count()
        if row_count == 0:
            reservation.withdraw()
            return None
        # The commit marker needs content because the streaming file source skips empty files.
        storage.write_text(
            self.spark, self._confirmation(batch_id), f"{row_count} rows\n"
        )
        return LandedBatch(batch_id, row_count, written_df)

    def read_landed(self, batch_id: str, schema: StructType) -> DataFrame | None:
        """Read a batch written by :meth:`land`, or return None if it was not committed. No other batch is accessed."""
        if not storage.exists(self.spark, self._confirmation(batch_id)):
            return None
        return self.spark.read.schema(schema).parquet(self._folder(batch_id))

    def read_uniform(self, schema: StructType) -> DataFrame:
        """Read every batch, assuming that all were written with ``schema``."""
        paths = [path for group in self._batch_paths().values() for path in group]
        return (
            build_parquet_reader(self.spark).schema(schema).parquet(*paths)
            if paths
            else no_rows(self.spark, schema)
        )

    def read_batch(self, batch_id: str) -> DataFrame:
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[str]) -> DataFrame:
        """Read the given batches with :func:`read_raw_files`, without opening the files of other batches."""
        paths = self._batch_paths()
        return read_raw_files(
            self.spark, [path for batch_id in batch_ids for path in paths[batch_id]]
        )

    def read_all(self) -> DataFrame:
        return self.read_batches(self.batch_ids())

    def watch(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the ``path`` of each new file, for use with :meth:`read_arrived`. No file is opened."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True,
            pathGlobFilter=f"*{{.parquet,{_LANDED_MARKER_SUFFIX}}}",
        )
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(self.path).select("path")

    def read_arrived(self, files_df: DataFrame) -> DataFrame:
        """Read the rows for one micro-batch of :meth:`watch`, with the same schema as :meth:`read_all`.

        A batch with an in-progress marker is read in full when its commit marker arrives. Files from other
        writers are read individually.
        """
        paths = []
        has_in_progress_marker = cache(self._was_announced)
        for (path,) in files_df.collect():
            folder, name = posixpath.split(path)
            batch_id = batch_id_of_folder(posixpath.basename(folder))
            if name.endswith(_LANDED_MARKER_SUFFIX):
                paths += map(
                    self._folder,
                    filter(
                        has_in_progress_marker,
                        [name.removesuffix(_LANDED_MARKER_SUFFIX)],
                    ),
                )
            elif (
                re.search(TIMESTAMPED_FILE_PATTERN, name)
                if batch_id is None
                else not has_in_progress_marker(batch_id)
            ):
                paths.append(path)
        return read_raw_files(self.spark, paths)

    def _batch_paths(self) -> dict[str, list[str]]:
        names = storage.list_names(self.spark, self.path)
        paths = defaultdict(list)
        existing_paths = {f"{self.path}/{name}" for name in names}
        for name in names:
            timestamp_match = re.search(TIMESTAMPED_FILE_PATTERN, name)
            batch_id = (
                timestamp_match[1] if timestamp_match else batch_id_of_folder(name)
            )
            if batch_id is None or name.startswith((".", "_")):
                continue
            if (
                timestamp_match
                or self._announcement(batch_id) not in existing_paths
                or self._confirmation(batch_id) in existing_paths
            ):
                paths[batch_id].append(f"{self.path}/{name}")
        return dict(paths)

    def _was_announced(self, batch_id: str) -> bool:
        return storage.exists(self.spark, self._announcement(batch_id))

    def _folder(self, batch_id: str) -> str:
        return f"{self.path}/{FOLDER_PREFIX}{batch_id}"

    def _announcement(self, batch_id: str) -> str:
        return f"{self.path}/_{to_safe_file_name(batch_id)}.landing"

    def _confirmation(self, batch_id: str) -> str:
        return f"{self.path}/{batch_id}{_LANDED_MARKER_SUFFIX}"
