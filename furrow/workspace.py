"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from furrow.storage import UniqueFolder

_scratch_scope: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only a local session falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    folder = UniqueFolder(spark, get_shared_root(spark), f"furrow-{purpose}")
    scratch_folders = _scratch_scope.get()
    if scratch_folders is not None:
        scratch_folders.append(folder)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch space and read it back.

    The result has no lineage, survives executor loss, supports column pruning and has
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch folders created inside the block on exit.

    Also usable as a decorator for jobs that persist their whole result, since nothing reads their scratch tables later.
    """
    scratch_folders: list[UniqueFolder] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder.discard()
