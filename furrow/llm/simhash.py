"""SimHash fingerprints of sliding word windows, and multi-index search among them, in built-in functions.

A fingerprint's bit is set if most of the window's word hashes have it. The 60 counts are not kept one by
one: four longs hold them in lanes of 4 bits, so adding four numbers adds them all. Words are summed once
into runs of 1, 2, 4 and 8, and a window adds up a few consecutive runs.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS, BLOCK_BITS = 4, 15

_STRIDES = (1, 2, 4, 8)
_MAX_RUNS = 6
_LANES = ("a", "b", "c", "d")
_NIBBLE_LSB_MASK = 0x0111_1111_1111_1111
_LOW_NIBBLE_MASK = 0x0F0F_0F0F_0F0F_0F0F
_BYTE_LSB_MASK = 0x0101_0101_0101_0101


def largest_window_shape(words: Column) -> Column:
    """The largest window, as a ``stride`` and a number of ``runs``, that any ``words`` words in a row contain."""
    stride = F.coalesce(
        *(F.when(words >= 4 * each - 1, each) for each in reversed(_STRIDES)), F.lit(1)
    )
    runs = F.least(F.floor((words + 1) / stride).cast("int") - 1, F.lit(_MAX_RUNS))
    return F.struct(stride.alias("stride"), runs.alias("runs"))


def window_fingerprints(
    rows: DataFrame, owner: Column, words: Column, shapes: Collection[tuple[int, int]]
) -> DataFrame:
    """For each row and (stride, runs), the windows of ``stride * runs`` words that start every ``stride`` words.

    The result has ``owner``, ``stride``, ``runs``, the window's ``first_word`` counted from 0, and its ``fingerprint``.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    summed = rows.select(
        owner.alias("owner"), F.transform(hashes, _bit_counters).alias("runs_1")
    )
    for stride in _STRIDES[1:]:
        halves = f"runs_{stride // 2}"
        summed = summed.withColumn(f"runs_{stride}", _pairwise_sums(F.col(halves)))
    each_shape = (
        F.struct(
            F.lit(stride).alias("stride"),
            F.lit(runs).alias("runs"),
            F.col(f"runs_{stride}").alias("sums"),
        )
        for stride, runs in shapes
    )
    windows = (
        summed.select("owner", F.inline(F.array(*each_shape)))
        .filter(F.size("sums") >= F.col("runs"))
        .withColumn(
            "first_run", F.explode(F.sequence(F.lit(0), F.size("sums") - F.col("runs")))
        )
    )
    nothing = F.struct(*(F.lit(0).cast("long").alias(lane) for lane in _LANES))
    parts = {
        f"part_{index}": F.coalesce(
            F.when(F.col("runs") > index, F.get("sums", F.col("first_run") + index)),
            nothing,
        )
        for index in range(max(runs for _, runs in shapes))
    }
    fingerprint = _majority_bits(
        [F.col(part) for part in parts], F.col("stride") * F.col("runs")
    )
    first_word = F.col("first_run") * F.col("stride")
    found = first_word.alias("first_word"), fingerprint.alias("fingerprint")
    return windows.withColumns(parts).select("owner", "stride", "runs", *found)


def explode_probes(windows: DataFrame) -> DataFrame:
    """One row per block of each fingerprint, whose ``probe`` names the window's shape, the block and its bits."""
    shape = F.shiftleft(
        F.col("stride") * (_MAX_RUNS + 1) + F.col("runs"), BLOCK_BITS + 2
    )
    shifted = (
        F.shiftrightunsigned("fingerprint", block * BLOCK_BITS)
        for block in range(BLOCKS)
    )
    values = (bits.bitwiseAND((1 << BLOCK_BITS) - 1) for bits in shifted)
    blocks = (
        value.bitwiseOR(block << BLOCK_BITS) for block, value in enumerate(values)
    )
    return windows.withColumn("probe", F.explode(F.array(*blocks))).withColumn(
        "probe", F.col("probe").bitwiseOR(shape)
    )


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """List each window under every ``probe`` that a fingerprint within ``radius`` bits must have one of.

    Two such fingerprints differ in at most ``radius // BLOCKS`` bits of some block (Norouzi et al., "Fast Search
    in Hamming Space with Multi-Index Hashing", 2012), so each block is listed with up to that many bits flipped.
    """
    flips = [
        sum(1 << bit for bit in bits)
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    ]
    varied = explode_probes(windows).withColumn("flip", F.explode(F.lit(flips)))
    return varied.withColumn("probe", F.col("probe").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def _bit_counters(word_hash: Column) -> Column:
    shifted = (
        F.shiftrightunsigned(word_hash, shift) if shift else word_hash
        for shift in range(len(_LANES))
    )
    return F.struct(
        *(
            bits.bitwiseAND(_NIBBLE_LSB_MASK).alias(lane)
            for bits, lane in zip(shifted, _LANES)
        )
    )


def _pairwise_sums(runs: Column) -> Column:
    pairs = F.slice(
        F.sequence(F.lit(0), F.size(runs), F.lit(2)), 1, F.shiftright(F.size(runs), 1)
    )
    return F.zip_with(
        F.transform(pairs, lambda index: F.get(runs, index)),
        F.transform(pairs, lambda index: F.get(runs, index + 1)),
        lambda left, right: F.struct(
            *((left[lane] + right[lane]).alias(lane) for lane in _LANES)
        ),
    )


def _majority_bits(parts: list[Column], words: Column) -> Column:
    """Widen the lanes to bytes and add them to a bias with which a count above half carries into bit 6."""
    bias = (63 - F.shiftright(words, 1)) * F.lit(_BYTE_LSB_MASK)
    bits = []
    for shift, lane in enumerate(_LANES):
        for half in (0, 4):
            shifted = (
                F.shiftrightunsigned(F.coalesce(part[lane], F.lit(0)), half)
                for part in parts
            )
            counts = (lanes.bitwiseAND(_LOW_NIBBLE_MASK) for lanes in shifted)
            carried = F.shiftrightunsigned(
                reduce(operator.add, counts, bias), 6
            ).bitwiseAND(_BYTE_LSB_MASK)
            bits.append(F.shiftleft(carried, shift + half))
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
