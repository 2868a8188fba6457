"""Exact substring deduplication of a corpus using sharded suffix arrays.

Only suffixes that share their first ``length`` bytes (their window) need to be sorted together. Suffixes
are therefore sharded by their window's anchor, or minimizer: the n-gram in the window with the smallest hash.
Adjacent suffixes usually share an anchor and are shuffled together as one text segment. A counting pass first
finds anchors that occur only once; their windows cannot be duplicates and are not shuffled. Each shard sorts
its suffixes with the difference cover algorithm and compares adjacent prefixes byte for byte. Hashes
only determine partitioning, never whether a window is a duplicate.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.hashing import combine_hashes, ngram_hashes
from furrow.llm.packs import PACK_BYTES, DocumentPacks, frequency_levels
from furrow.llm.rows import store
from furrow.llm.suffix_array import find_duplicate_starts

_WINDOW_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17
_PERIODIC_SEGMENT = 512
_NO_WINDOW = np.iinfo(np.uint64).max
_SEGMENT_SCHEMA = pa.schema(
    {
        "pack": pa.int64(),
        "anchor": pa.int64(),
        "text": pa.binary(),
        "starts": pa.list_(pa.int64()),
    }
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    *,
    crowded_from: int = 1 << 13,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Text is compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never span
    documents. All occurrences are removed. Each input row yields its ``doc_id``, ``n_bytes``, the maximal ``removed``
    ranges (``start``, exclusive ``end``) and the ``kept`` bytes, which may contain partial multi-byte characters.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows match each other.
    IDs may be null or non-unique, other columns are ignored, and empty input returns no rows. An anchor with more
    than ``crowded_from`` segments is a hot key: its windows are sharded individually, without affecting the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    packs = DocumentPacks(docs, pack_bytes)

    def extract_anchors(rows: pa.Table) -> np.ndarray:
        return _build_segments(*_flatten_text_bytes(rows["text"]), length).census_keys()

    def emit_segments(pack_id: int, rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _find_shared_segments(
            pack_id, rows, frequencies, length, (crowded_from - 1).bit_length()
        )

    def find_duplicates(segments: pa.Table) -> pa.Table:
        return _find_duplicates_in_shard(segments, length)

    segments = packs.revisit(
        packs.census(extract_anchors, packs_per_range=16),
        emit_segments,
        _SEGMENT_SCHEMA,
    )
    shards = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(max(1, packs.count)))
    ).groupBy("shard")
    duplicate_ranges = store(
        shards.applyInArrow(find_duplicates, "pack long, start long, end long")
    )
    return packs.revisit(duplicate_ranges, _remove_ranges, _CLEANED_SCHEMA)


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, with window start offsets in ``[first, stop)``."""

    anchor: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    has_anchor_twice: np.ndarray

    def census_keys(self) -> np.ndarray:
        return np.concatenate([self.anchor, self.anchor[self.has_anchor_twice]])


def _flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    return data, np.append(0, pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64))


def _ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Convert sorted, non-overlapping ranges to a boolean mask."""
    edges = np.column_stack([starts, stops]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def _mask_to_ranges(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a mask to ranges split at text boundaries, as text indices and text-relative starts and stops."""
    edges = np.union1d(np.flatnonzero(mask[1:] != mask[:-1]) + 1, offsets)
    is_set = mask[edges[:-1]]
    starts = edges[:-1][is_set]
    stops = edges[1:][is_set]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return text_indices, starts - offsets[text_indices], stops - offsets[text_indices]


def _window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    return _ranges_to_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    )


def _build_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    anchor_length = 1 << (max(length // 2, 1).bit_length() - 1)
    ngrams_per_window = length - anchor_length + 1
    num_windows = len(data) - length + 1
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + length).bit_length()) - 1)
    is_window = _window_start_mask(offsets, length)
    batches = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        hashes = ngram_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1],
            anchor_length,
        )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizers[~is_window[batch_start : batch_start + len(minimizers)]] = _NO_WINDOW
        edges = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        is_valid = minimizers[edges[:-1]] != _NO_WINDOW
        starts = edges[:-1][is_valid]
        stops = edges[1:][is_valid]
        batches.append(
            (
                hashes[minimizers[starts] & position_mask],
                starts + batch_start,
                stops + batch_start,
            )
        )
    anchors, starts, stops = map(np.concatenate, zip(*batches))

    # In periodic text the same anchor recurs every few bytes. Merge those runs, up to a bounded size.
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (
        (anchors[1:] != anchors[:-1])
        | (starts[1:] != stops[:-1])
        | (np.diff(starts // _PERIODIC_SEGMENT) > 0)
    )
    bounds = np.flatnonzero(is_boundary)
    anchors = anchors[bounds[:-1]]
    return _Segments(
        combine_hashes(anchors, anchors),
        starts[bounds[:-1]],
        stops[bounds[1:] - 1],
        np.diff(bounds) > 1,
    )


def _find_shared_segments(
    pack_id: int, rows: pa.Table, frequencies: pa.Table, length: int, skew_level: int
) -> pa.Table:
    """Return the pack's distinct segments whose anchor occurs more than once, each with all of its start offsets."""
    data, offsets = _flatten_text_bytes(rows["text"])
    segments = _build_segments(data, offsets, length)
    levels = frequency_levels(segments.census_keys(), frequencies)[
        : len(segments.anchor)
    ]
    text = data.tobytes()
    segment_starts = defaultdict(list)
    skewed_starts = defaultdict(list)
    segment_columns = (
        segments.anchor.view(np.int64),
        segments.first,
        segments.stop,
        levels,
    )
    shared_columns = (column[levels > 0].tolist() for column in segment_columns)
    for anchor, start, stop, level in zip(*shared_columns):
        (skewed_starts if level > skew_level else segment_starts)[
            anchor, text[start : stop + length - 1]
        ].append(start)
    for (_, segment), starts in skewed_starts.items():
        window_hashes = ngram_hashes(np.frombuffer(segment, np.uint8), length).view(
            np.int64
        )
        for shift, window_hash in enumerate(window_hashes.tolist()):
            segment_starts[window_hash, segment[shift : shift + length]].append(
                starts[0] + shift
            )
        # Only one copy is split into windows to match against the corpus. The copies match each other unsplit.
        if len(starts) > 1:
            segment_starts[int(window_hashes[0]), segment] += starts
    anchors = [anchor for anchor, _ in segment_starts]
    texts = [segment for _, segment in segment_starts]
    columns = [
        [pack_id] * len(segment_starts),
        anchors,
        texts,
        list(segment_starts.values()),
    ]
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _find_duplicates_in_shard(segments: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges in each pack that are covered by this shard's duplicate windows."""
    segments = segments.sort_by("anchor").combine_chunks()
    encoded = segments["text"].chunk(0).dictionary_encode()
    starts = segments["starts"].chunk(0)
    row_indices = starts.value_parent_indices().to_numpy()
    text_indices = encoded.indices.to_numpy()[row_indices]
    data, offsets = _flatten_text_bytes(encoded.dictionary)
    is_window = _window_start_mask(offsets, length)

    # Identical segments are sorted only once. All their windows are duplicates, regardless of other matches.
    is_duplicate = is_window & np.repeat(
        np.bincount(text_indices) > 1, np.diff(offsets)
    )
    anchors = segments["anchor"].to_numpy()[
        np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    ]
    anchor_starts = offsets[np.unique(anchors, return_index=True)[1]]
    batch_starts = anchor_starts[
        np.unique(anchor_starts // _SORT_BATCH_SIZE, return_index=True)[1]
    ]
    for start, stop in pairwise([*batch_starts, len(data)]):
        is_duplicate[start:stop] |= find_duplicate_starts(
            data[start:stop], is_window[start:stop], length
        )

    run_text_indices, run_starts, stop = _mask_to_ranges(is_duplicate, offsets)
    runs = pa.table(
        {"text": run_text_indices, "first": run_starts, "stop": stop + length - 1}
    )
    pack_ids = segments["pack"].take(row_indices)
    occurrences = pa.table(
        {
            "text": text_indices.astype(np.int64),
            "pack": pack_ids,
            "at": starts.flatten(),
        }
    )
    matches = occurrences.join(runs, "text", join_type="inner", use_threads=False)
    start, end = (
        pc.add(matches["at"], matches[column]) for column in ("first", "stop")
    )
    return pa.table({"pack": matches["pack"], "start": start, "end": end})


def _remove_ranges(_: int, rows: pa.Table, repeats: pa.Table) -> pa.Table:
    data, offsets = _flatten_text_bytes(rows["text"])
    repeats = repeats.sort_by("start")
    stops = np.maximum.accumulate(repeats["end"].to_numpy())
    starts = np.maximum(repeats["start"].to_numpy(), np.append(0, stops)[:-1])
    is_removed = _ranges_to_mask(len(data), starts, stops)
    removed = [[] for _ in range(len(rows))]
    for text_index, start, stop in zip(
        *(column.tolist() for column in _mask_to_ranges(is_removed, offsets))
    ):
        removed[text_index].append((start, stop))
    kept = [
        data[start:stop][~is_removed[start:stop]].tobytes()
        for start, stop in pairwise(offsets)
    ]
    return pa.table(
        [pc.struct_field(rows["key"], "doc_id"), np.diff(offsets), removed, kept],
        schema=_CLEANED_SCHEMA,
    )
