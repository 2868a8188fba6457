"""Store documents in compressed batches (packs) and compute corpus-wide frequencies for each pack's keys.

A corpus has about as many shingles as words. Counting them row by row and joining the counts back would
shuffle many times the corpus size. Instead, each pack sends one request per key range, with 32 bits and
a count for each distinct key, and receives one byte per key in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.rows import document_key, null_to_empty, release_memory, store

PACK_BYTES = 4 << 20

_BYTES_PER_ROW = 32


class DocumentPacks:
    """Stores the ``key`` and ``text`` of every row of ``docs`` in packs of about ``pack_bytes`` before compression."""

    def __init__(self, docs: DataFrame, pack_bytes: int = PACK_BYTES):
        def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(batches, pack_bytes):
                yield pa.record_batch(
                    {"content": pa.array([_compress(table)], pa.binary())}
                )
            release_memory()

        texts = docs.select(
            document_key().alias("key"), null_to_empty("text").alias("text")
        )
        packs = texts.mapInArrow(build_packs, "content binary")
        self._stored = store(packs.withColumn("pack", F.monotonically_increasing_id()))
        self.count = self._stored.count()

    def census(
        self, extract_keys: Callable[[pa.Table], np.ndarray], packs_per_range: float
    ) -> DataFrame:
        """Count 64-bit keys across all packs and return the responses consumed by :func:`frequency_levels`.

        Each key range is counted by one task and receives about as many keys as ``packs_per_range`` packs contain.
        """
        n_ranges = max(1, math.ceil(self.count / packs_per_range))

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content, pack_id in zip(batch["content"], batch["pack"]):
                    yield _build_frequency_requests(
                        pack_id, extract_keys(_decompress(content)), n_ranges
                    )
                    release_memory()

        def build_responses(requests: pa.Table) -> pa.Table:
            responses = _build_frequency_responses(requests)
            release_memory()
            return responses

        requests = self._stored.mapInArrow(
            build_requests, "pack long, range long, keys binary, counts binary"
        )
        return requests.groupBy("range").applyInArrow(
            build_responses, "pack long, range long, levels binary"
        )

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup packs with ``messages`` on ``pack`` and call ``func`` with each pack's ID, rows and messages."""

        def process_pack(
            group_key: tuple, pack_table: pa.Table, pack_messages: pa.Table
        ) -> pa.Table:
            result = func(
                group_key[0].as_py(),
                _decompress(pack_table["content"][0]),
                pack_messages,
            )
            release_memory()
            return result

        packs = self._stored.select(
            F.col("pack").alias("number"), F.col("content").alias("content")
        )
        cogrouped = packs.groupBy("number").cogroup(messages.groupBy("pack"))
        return cogrouped.applyInArrow(process_pack, from_arrow_schema(schema))


def frequency_levels(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return ``ceil(log2(n))`` for each key in a pack, where n is its corpus frequency. Level 0 guarantees uniqueness.

    Two keys in a range occasionally collide on the bits sent. Both are then overcounted, consistently across packs.
    """
    levels = _from_binary_array(responses.sort_by("range")["levels"], np.uint8)
    return levels[np.unique(keys, return_inverse=True)[1]]


def _rebatch(batches: Iterator[pa.RecordBatch], pack_bytes: int) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], pack_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        while len(batch):
            n_rows = np.searchsorted(row_sizes.cumsum(), remaining_bytes) + 1
            buffer.append(batch[:n_rows])
            remaining_bytes -= row_sizes[:n_rows].sum()
            batch = batch[n_rows:]
            row_sizes = row_sizes[n_rows:]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], pack_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _decompress(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _from_binary_array(binary_array: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)


def _build_frequency_requests(
    pack_id: pa.Scalar, keys: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    distinct_keys, counts = np.unique(keys, return_counts=True)
    range_ids, starts = np.unique(
        (distinct_keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32),
        return_index=True,
    )
    bounds = np.append(starts, len(distinct_keys))
    return pa.record_batch(
        {
            "pack": pa.repeat(pack_id, len(range_ids)),
            "range": range_ids.astype(np.int64),
            "keys": _to_binary_array(distinct_keys.astype(np.uint32), bounds),
            "counts": _to_binary_array(
                np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16), bounds
            ),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    key_indices = np.unique(
        _from_binary_array(requests["keys"], np.uint32), return_inverse=True
    )[1]
    totals = np.bincount(
        key_indices, weights=_from_binary_array(requests["counts"], np.uint16)
    )
    levels = np.ceil(np.log2(totals)).astype(np.uint8)[key_indices]
    bounds = np.append(0, pc.binary_length(requests["keys"]).to_numpy().cumsum() // 4)
    return pa.table(
        {
            "pack": requests["pack"],
            "range": requests["range"],
            "levels": _to_binary_array(levels, bounds),
        }
    )
