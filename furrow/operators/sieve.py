"""Bloom filter pre-filtering that lets rows with unique or unmatched keys skip a shuffle.

Only 64-bit key hashes are shuffled to build the filter. The relevant hashes are added to a Bloom filter of bounded
size, which is broadcast. A row that the filter rejects is guaranteed to have no match. False positives are simply
shuffled too, so hash collisions never affect results, and a saturated filter only loses the optimization.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.layout import short_scans, short_shuffle_reads, short_tasks
from furrow.operators.sizing import fits_single_task, estimate_task_count
from furrow.workspace import materialize

_FILTER_WORDS = 1 << 19

# Larger inputs have more duplicate keys, which would saturate a fixed-size filter.
_FILTER_WORDS_PER_TASK = 1 << 12
_MAX_FILTER_WORDS = 1 << 21


def reduce_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    alone: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Compute ``reduce_fn(rows)``, which returns one row per key, shuffling only potentially duplicated keys.

    ``alone`` is the row-wise equivalent of ``reduce_fn`` for keys with a single row. ``rows`` is read three times,
    so it should be deterministic and cheap to compute.
    """
    if fits_single_task(rows):
        return reduce_fn(rows)
    duplicate_hashes_df = (
        _hash_keys(rows, keys).groupBy("hash").count().filter(F.col("count") > 1)
    )
    size = min(
        max(_FILTER_WORDS, estimate_task_count(rows) * _FILTER_WORDS_PER_TASK),
        _MAX_FILTER_WORDS,
    )
    with short_tasks(rows):
        candidates_df, unique_df = _split_by_bloom_filter(
            rows, keys, duplicate_hashes_df, size
        )
    return reduce_fn(candidates_df).unionByName(alone(unique_df))


def split_by_key_membership(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``others`` and definite non-matches. Key types must match."""
    return _split_by_bloom_filter(rows, keys, _hash_keys(others, keys), _FILTER_WORDS)


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("hash"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes_df: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    word_index, mask = _bloom_word_and_mask(F.col("hash"), size)
    with short_scans(rows.sparkSession), short_shuffle_reads(rows.sparkSession):
        bloom_df = materialize(
            hashes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*keys), size)
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _bloom_word_and_mask(key_hash: Column, size: int) -> tuple[Column, Column]:
    """Return a hash's word index in a filter of ``size`` words, and the mask of the three bits it sets."""
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(key_hash, F.lit(size)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
