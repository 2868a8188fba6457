"""A versioned Parquet table with atomic partition replacement.

Overwriting a partition in place loses data if the job fails between the delete and the rename.
Instead, each commit writes new folders for the affected partitions, followed by a small manifest
that lists the current folder of every partition. Readers see the previous version until the
manifest exists. Assumes a single writer.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow import storage
from furrow.operators.columns import no_rows
from furrow.operators.layout import rebalance_for_write

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned by the ``partition`` expression, whose values must be safe as folder names.

    If ``partition`` is None, each commit writes its rows to one new partition without a shuffle.

    Versions start at 0. ``version`` defaults to the latest version for reads and the next one for writes. The last
    ``kept_versions`` are retained; it must be at least 2, because a retry reads the previous version.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column | None = None
    kept_versions: int = 10
    _written: dict[int, storage.UniqueFolder] = field(default_factory=dict, init=False)

    def latest_version(self) -> int:
        """Return the latest version, or -1 if there is none. Versions are contiguous, which allows an exponential search."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=self._lacks)
            - 1
        )

    def folders(self, version: int | None = None) -> dict[str, str]:
        """Return a mapping from each partition to its folder, relative to the table root."""
        version = self.latest_version() if version is None else version
        return (
            json.loads(storage.read_text(self.spark, self._version_file(version)))
            if version >= 0
            else {}
        )

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        manifest = self.folders(version)
        selected_partitions = (
            manifest if partitions is None else manifest.keys() & set(partitions)
        )
        if not selected_partitions:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{manifest[name]}" for name in sorted(selected_partitions))
        )

    def replace(
        self, df: DataFrame, emptied: Iterable[str] = (), version: int | None = None
    ) -> None:
        """Commit a new version that overwrites the partitions present in ``df``.

        Partitions in ``emptied`` are dropped unless ``df`` has rows for them. This is a no-op if ``version``
        already exists, which makes micro-batch retries idempotent.
        """
        version = self.latest_version() + 1 if version is None else version
        if not self._lacks(version):
            return
        manifest = self.folders(version - 1)
        for name in emptied:
            manifest.pop(name, None)
        manifest |= self._write_partitions(df, version)
        storage.write_text(
            self.spark,
            self._version_file(version),
            json.dumps(manifest, indent=1, sort_keys=True),
        )
        self._discard_before(version - self.kept_versions + 1)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(their existing rows, updates_df)``."""
        version = self.latest_version() + 1 if version is None else version
        affected_partitions = [
            name
            for (name,) in updates_df.select(self.partition.cast("string"))
            .distinct()
            .collect()
        ]
        self.replace(
            merge_fn(self.read(affected_partitions, version - 1), updates_df),
            affected_partitions,
            version,
        )

    def _write_partitions(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write ``df`` to a new folder and return the relative path of each partition written."""
        version_folder = self._written[version] = storage.UniqueFolder(
            self.spark, f"{self.path}/data", str(version)
        )
        if self.partition is None:
            df.select(*self.schema.names).write.parquet(
                f"{version_folder.path}/{_PARTITION_COLUMN}=v{version}"
            )
        else:
            output_df = df.select(
                *self.schema.names,
                self.partition.cast("string").alias(_PARTITION_COLUMN),
            )
            rebalance_for_write(output_df, _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(version_folder.path)
        return {
            name.removeprefix(
                f"{_PARTITION_COLUMN}="
            ): f"data/{posixpath.basename(version_folder.path)}/{name}"
            for name in storage.list_names(self.spark, version_folder.path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _discard_before(self, min_retained_version: int) -> None:
        """Delete expired, unreferenced folders to limit a running stream's disk usage. Data from earlier runs is kept."""
        referenced_paths = {
            f"{self.path}/{posixpath.dirname(folder)}"
            for folder in self.folders(min_retained_version).values()
        }
        for version, version_folder in list(self._written.items()):
            if (
                version < min_retained_version
                and version_folder.path not in referenced_paths
            ):
                self._written.pop(version).discard()

    def _lacks(self, version: int) -> bool:
        return not storage.exists(self.spark, self._version_file(version))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"
