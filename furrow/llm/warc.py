"""Write pages to byte-for-byte reproducible WARC archives and read them back.

Records are sorted by page and range-partitioned into shards. A task streams each shard into files that
roll over at a compressed size limit. Each file is written under a temporary name and renamed on completion,
and writing the manifest commits the archive. Tasks access the folder through ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow import storage
from furrow.llm.rows import null_to_empty, store
from furrow.llm.warc_records import build_warcinfo_record, build_page_record, read_pages
from furrow.workspace import scratch_scope

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 8
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 30,
    shard_bytes: int = 16 << 20,
    max_shards: int = 50_000,
    revisit_from: int = 0,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), followed by a manifest.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the smallest ``page_id`` (nulls
    last, ties broken by url) gets a response record and the rest get revisit records. Headers, record ids and
    digests depend only on the rows and ``date``. A file exceeds ``file_bytes`` only if it contains a single
    page. Shards target ``shard_bytes`` before compression, and grow as needed to stay near ``max_shards``.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and characters that are
    invalid in a header are percent-encoded. Duplicate rows each get a record. Other columns are ignored. Empty
    input produces an empty manifest. An interrupted run can be retried, but writing over a committed archive
    raises ``FileExistsError``.
    """
    spark = pages.sparkSession
    if _list_committed_manifests(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    storage.make_folder(spark, folder)
    uri = storage.qualify_path(spark, folder)
    payload = F.encode(null_to_empty("html"), "UTF-8")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(null_to_empty("html")).cast("long").alias("size"),
    ).alias("page")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            manifest_entries = _write_shard(
                uri, shard, _encode_records(shard_rows, date), file_bytes, date
            )
            yield pa.RecordBatch.from_pylist(list(manifest_entries), _MANIFEST_SCHEMA)

    with scratch_scope():
        records_df = store(_plan_records(pages.select(page), revisit_from))
        # Shuffle payloads only once, by sorting each directly before the record that may need it.
        payloads_df = pages.select(
            page, F.lit(0).alias("copy"), payload.alias("payload")
        )
        combined_df = records_df.unionByName(
            payloads_df, allowMissingColumns=True
        ).withColumn("place", _record_sort_key())
        sharded_df = _partition_by_shard(
            combined_df, _compute_shard_boundaries(records_df, shard_bytes, max_shards)
        )
        sorted_df = sharded_df.sortWithinPartitions(
            "shard", "place", "page", F.col("payload").isNull()
        )
        manifest_df = sorted_df.drop("place").mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest_df.repartition(1).sortWithinPartitions("file").write.json(
            f"{folder}/manifest-{uuid.uuid4().hex}"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file`` name, ``records``, ``bytes`` and ``sha256`` of each file in a committed archive."""
    manifest_paths = _list_committed_manifests(spark, folder)
    if not manifest_paths:
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        manifest_paths[0]
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit record from the files in the manifest, verifying digests.

    A revisit has a null ``payload``, the length and digest of the original payload, and the original response's
    page id in ``refers_to``. A corrupt or truncated file fails the read.
    """
    uri = storage.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(uri, entry)

    manifest_df = read_manifest(spark, folder)
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _list_committed_manifests(spark: SparkSession, folder: str) -> list[str]:
    manifest_paths = (
        f"{folder}/{name}"
        for name in storage.list_names(spark, folder)
        if name.startswith("manifest-")
    )
    return [
        path for path in manifest_paths if storage.exists(spark, f"{path}/_SUCCESS")
    ]


def _plan_records(pages: DataFrame, revisit_from: int) -> DataFrame:
    """Return each record's ``page``, its ``copy`` index among duplicate rows and, for a revisit, its ``original``."""
    page_counts_df = store(pages.groupBy("page").count()).withColumn(
        "digest", F.col("page.digest")
    )
    first_page = F.min(F.struct(F.col("page.page_id").isNull(), "page"))["page"]
    joined_df = page_counts_df.join(
        store(page_counts_df.groupBy("digest").agg(first_page.alias("original"))),
        "digest",
    )
    exploded_df = joined_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    is_duplicate = (F.col("page") != F.col("original")) | (F.col("copy") > 0)
    original = F.when(
        is_duplicate & (F.col("page.size") >= revisit_from), F.col("original")
    )
    return exploded_df.select("page", "copy", original.alias("original"))


def _record_sort_key() -> Column:
    return F.struct("page.page_id", F.xxhash64("page").alias("page_hash"), "copy")


def _compute_shard_boundaries(
    records_df: DataFrame, shard_bytes: int, max_shards: int
) -> DataFrame:
    """Return a single row with the ordered sort keys at which new shards start.

    Spark's range partitioning resamples on every run. Sampling by record hash instead, with probability
    proportional to record size, makes the boundaries depend only on the records.
    """
    record_bytes = _HEADER_BYTES + F.when(
        F.col("original").isNull(), F.col("page.size")
    ).otherwise(0)
    total_bytes = records_df.agg(F.sum(record_bytes)).first()[0] or 0
    shard_bytes = max(shard_bytes, total_bytes // max_shards, _SAMPLES_PER_SHARD)
    sample_df = records_df.where(
        F.pmod(F.xxhash64(_record_sort_key()), F.lit(shard_bytes // _SAMPLES_PER_SHARD))
        < record_bytes
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list(_record_sort_key())),
        lambda _, index: (index + 1) % _SAMPLES_PER_SHARD == 0,
    )
    return store(sample_df.agg(boundaries.alias("cuts")))


def _partition_by_shard(df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Assign each row's ``shard`` by binary search over the boundaries, and put each shard in its own partition."""
    num_boundaries = boundaries_df.select(F.size("cuts")).first()[0]
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(num_boundaries.bit_length() + 1)))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get("cuts", index + step - 1) <= F.col("place"), index + step
        ).otherwise(index)

    sharded_df = df.withColumn("cuts", boundaries_df.scalar()).withColumn(
        "shard", F.aggregate(steps, F.lit(0), advance_search)
    )
    return sharded_df.drop("cuts").repartitionById(num_boundaries + 1, F.col("shard"))


def _encode_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    payload = b""
    for row in rows:
        if row["payload"] is None:
            yield build_page_record(
                row["page"], row["copy"], row["original"], payload, date
            )
        else:
            payload = row["payload"]


def _write_shard(
    uri: str, shard: int, records: Iterator[bytes], file_bytes: int, date: str
) -> Iterator[dict]:
    """Write a shard's files. Task attempts produce identical bytes, so concurrent renames are safe."""
    file_system, folder = storage.resolve_arrow_path(uri)
    record, file_index = next(records, None), 0
    while record is not None:
        file_name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(file_name, date)
        record_count = 0
        size_bytes = len(warcinfo)
        digest = hashlib.sha256(warcinfo)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                record_count == 0 or size_bytes + len(record) <= file_bytes
            ):
                stream.write(record)
                digest.update(record)
                record_count, size_bytes, record = (
                    record_count + 1,
                    size_bytes + len(record),
                    next(records, None),
                )
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield {
            "file": file_name,
            "records": record_count,
            "bytes": size_bytes,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


def _read_file(uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    file_system, folder = storage.resolve_arrow_path(uri)
    rows, buffered_bytes, record_count = [], 0, 0
    with file_system.open_input_stream(
        f"{folder}/{entry['file']}", compression=None, buffer_size=1 << 20
    ) as stream:
        for record_count, row in enumerate(read_pages(stream), 1):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} holds {record_count} records, but the manifest says {entry['records']}"
        )
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
