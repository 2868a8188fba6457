"""Vectorized suffix array construction by difference cover modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of positive integers, in lexicographic suffix order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(max(text.max(), n)) + 2
    pairs = text[:-1] * base + text[1:]
    if int(pairs.max()) * base >= 2**62:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sampled triples. The mod-1 half ends in padding, which separates the two halves in the recursion.
    mod1_starts = np.arange(1, n + 1, 3)
    sample = np.concatenate([mod1_starts, np.arange(2, n, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)

    # Recurse on the triples' lexicographic ranks, unless they are already unique.
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) > 0)
    if triple_ranks.max() < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    is_mod1 = order < len(mod1_starts)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the mod-0 suffixes. After skipping one or two symbols, both compared suffixes are in the sample.
    def symbol_rank_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[starts + 1]

    def pair_rank_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    mod0_starts = 3 * np.argsort(symbol_rank_key(np.arange(0, n, 3)))
    in_bounds = sample < n
    positions = np.arange(len(mod0_starts))
    positions += np.searchsorted(
        symbol_rank_key(sample[is_mod1 & in_bounds]), symbol_rank_key(mod0_starts)
    )
    positions += np.searchsorted(
        pair_rank_key(sample[~is_mod1]), pair_rank_key(mod0_starts)
    )
    merged = np.full(n, -1)
    merged[positions] = mod0_starts
    merged[merged < 0] = sample[in_bounds]
    return merged


def find_duplicate_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` offsets whose ``length``-byte substring also occurs at another such offset.

    Suffixes with a common prefix are adjacent in the suffix array, so each is compared only with the next.
    """
    starts = build_suffix_array(data.astype(np.int64) + 1)
    starts = starts[is_start[starts]]
    left, right = starts[:-1], starts[1:]
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(
        max(len(data) - word_size + 1, 0), f"u{word_size}", data, strides=1
    )
    for offset in (length - word_size, *range(0, length - word_size, word_size)):
        is_equal = words[left + offset] == words[right + offset]
        left, right = left[is_equal], right[is_equal]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[left] = is_duplicate[right] = True
    return is_duplicate
