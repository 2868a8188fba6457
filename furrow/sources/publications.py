"""Atomic publishing with commit markers. No folder is renamed or replaced, so it also works on object stores.

Files are written to their final location in a uniquely named folder, then committed with a small marker
file. A failure before the commit leaves at most an orphaned folder that readers ignore. Assumes a single writer.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from furrow import storage


@dataclass(frozen=True)
class Publications:
    """Versioned folders ``<path>/<kind>=<version>-<random>``, each referenced by a marker ``<path>/_published/<version>``."""

    spark: SparkSession
    path: str
    kind: str

    def numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in storage.list_names(self.spark, f"{self.path}/_published")
            if name.isdigit()
        )

    def has(self, version: int) -> bool:
        return storage.exists(self.spark, self._marker(version))

    def folder(self, version: int) -> str:
        return f"{self.path}/{storage.read_text(self.spark, self._marker(version))}"

    def latest(self) -> str | None:
        versions = self.numbers()
        return self.folder(versions[-1]) if versions else None

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder path and, if the block succeeds, publish it as ``version`` (by default the next one)."""
        version = max(self.numbers(), default=-1) + 1 if version is None else version
        folder = storage.UniqueFolder(self.spark, self.path, f"{self.kind}={version}")
        try:
            yield folder.path
        except Exception:
            folder.discard()
            raise
        storage.write_text(
            self.spark, self._marker(version), posixpath.basename(folder.path)
        )

    def _marker(self, version: int) -> str:
        return f"{self.path}/_published/{version}"
