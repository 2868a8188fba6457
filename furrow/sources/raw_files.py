"""Shared raw file reader for batch and streaming jobs, supporting every raw schema version."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from furrow import schemas
from furrow.operators.columns import no_rows
from furrow.session import run_concurrently
from furrow.sources.batch_table import EMPTY_PARTITION, FOLDER_PREFIX
from furrow.sources.footers import describe_files
from furrow.sources.raw_shapes import (
    resolve_read_schema,
    detect_schema_version,
    to_current_schema,
)

log = logging.getLogger(__name__)

BATCH_ID = r"[0-9]{8}_[0-9]{6}"
TIMESTAMPED_FILE_PATTERN = rf"({BATCH_ID})\.parquet$"
BATCH_FOLDER_PATTERN = rf"^.*/{FOLDER_PREFIX}([^/]*)(?=/[^/]*$)"


def read_raw_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw files and batch folders into the ``market_obs`` schema, with each file's schema version in ``source_shape``.

    Spark cannot read files with conflicting column types in one scan. Footers are read on the executors and
    files are grouped so that there is one scan per schema. ``batch_id`` is derived from each file's path, and
    ``is_fallback`` is null for files without the weather fallback flag.
    """
    scans = [
        _scan_parquet(spark, group) for group in _group_paths_by_schema(spark, paths)
    ] or [no_rows(spark, schemas.MARKET_OBS)]
    return reduce(DataFrame.unionByName, map(_conform_schema, scans))


def build_parquet_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", "*.parquet")


def _group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[list[str]]:
    """Group paths by schema. A single-schema folder stays one path, so the driver collects about ``len(paths)`` rows."""
    if not paths:
        return []
    folder = F.regexp_substr("path", F.lit(BATCH_FOLDER_PATTERN))
    batch_schemas_df = (
        describe_files(spark, paths)
        .groupBy(F.coalesce(folder, "path").alias("batch"))
        .agg(
            F.collect_list(F.struct("path", "columns")).alias("files"),
            (
                F.bool_and(F.isnotnull("columns"))
                & (F.min("columns") == F.max("columns"))
            ).alias("all_agree"),
        )
    )
    requested_folders = [
        path.rsplit("/", 1)[-1] for path in paths if not path.endswith(".parquet")
    ]
    can_scan_folder = F.col("all_agree") & F.substring_index("batch", "/", -1).isin(
        requested_folders
    )
    scan_targets = F.when(
        can_scan_folder, F.array(F.col("files")[0].withField("path", F.col("batch")))
    ).otherwise(F.col("files"))
    paths_by_schema = defaultdict(list)
    for path, schema_string in batch_schemas_df.select(
        F.inline(scan_targets)
    ).collect():
        paths_by_schema[schema_string].append(path)
    if unresolved_paths := paths_by_schema.pop(None, []):
        log.warning(
            "pyarrow cannot open %d raw files, so each footer takes a Spark job",
            len(unresolved_paths),
        )
        schema_strings = run_concurrently(
            spark,
            *(partial(_read_schema_string, spark, path) for path in unresolved_paths),
        )
        for path, schema_string in zip(unresolved_paths, schema_strings):
            paths_by_schema[schema_string].append(path)
    return list(paths_by_schema.values())


def _read_schema_string(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(path).schema.simpleString()


def _conform_schema(scan: DataFrame) -> DataFrame:
    is_fallback = (
        F.col("is_fallback")
        if "is_fallback" in map(str.lower, scan.columns)
        else F.lit(None).cast("boolean")
    )
    extra_columns = {
        "is_fallback": is_fallback,
        "source_shape": F.lit(detect_schema_version(scan)),
    }
    return to_current_schema(scan.withColumns(extra_columns), keep=list(extra_columns))


def _scan_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = resolve_read_schema(build_parquet_reader(spark).parquet(paths[0]).schema)
    return (
        build_parquet_reader(spark)
        .schema(schema)
        .parquet(*paths)
        .withColumn("batch_id", _extract_batch_id())
    )


def _extract_batch_id() -> Column:
    """Extract the batch ID from the file path.

    IDs in folder names are URL-encoded twice: once by Spark when naming the folder, and again in the file URI.
    """

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    encoded_id = F.substr(folder, F.lit(len(FOLDER_PREFIX) + 1))
    decoded_id = F.when(
        encoded_id.contains("%"), url_decode(url_decode(encoded_id))
    ).otherwise(encoded_id)
    file_timestamp = F.regexp_extract(
        "_metadata.file_name", TIMESTAMPED_FILE_PATTERN, 1
    )
    return (
        F.when(~folder.startswith(FOLDER_PREFIX), file_timestamp)
        .when(encoded_id == EMPTY_PARTITION, "")
        .otherwise(decoded_id)
    )
