"""Word shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

Tokens are ordered by ascending frequency. A rare token is a signature by itself. Frequent tokens would generate
too many candidates, so they are only used in pairs, and very frequent ones in triples (Wang et al., "Local
Similarity Search for Unstructured Text", 2016). Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from furrow.llm.hashing import combine_hashes

SKETCH_WORDS = 8


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct n-grams of ``width`` words. A shorter text yields all its words as a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hashed_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's :func:`shingles` to sorted 64-bit tokens. Return the concatenated tokens and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = word_lists.flatten().dictionary_encode()
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    text_indices = word_lists.value_parent_indices().to_numpy()[is_word]

    # Zero padding after each text stops shingles from crossing texts and completes the shingle of a short text.
    positions = np.arange(len(word_hashes)) + text_indices * width
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes
    shingle_hashes = padded
    for shift in range(1, width):
        shingle_hashes = combine_hashes(shingle_hashes[:-1], padded[shift:])
    is_shingle_start = (padded[positions + width - 1] != 0) | (
        padded[positions - 1] == 0
    )
    tokens = shingle_hashes[positions[is_shingle_start]]
    text_indices = text_indices[is_shingle_start]

    boundary_indices = np.arange(len(texts) + 1)
    for start, stop in pairwise(
        np.searchsorted(text_indices, boundary_indices).tolist()
    ):
        tokens[start:stop].sort()
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = (tokens[1:] != tokens[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return tokens[is_first_occurrence], np.searchsorted(
        text_indices[is_first_occurrence], boundary_indices
    )


def compute_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_levels: tuple[int, ...],
) -> dict[int, int]:
    """Map each of a set's signatures to an upper bound on overlap.

    ``levels`` holds the tokens' frequency levels. Each entry of ``class_levels`` that a token exceeds adds one token
    to its combinations. Classes are hash-partitioned into groups to limit the number of combinations. Each token that
    completes a combination implies one more token missing from any set that shares no signature so far, so the prefix
    is extended until a similar set could not be missing that many. A signature's bound is the set size minus the
    tokens counted so far, and applies to any set for which it is the first shared signature.

    Both sets in a pair must partition the classes identically. The partitioning depends on the smaller set's size,
    rounded down to a power of two, so signatures are generated for every such size that a similar set can have.
    """
    size = len(tokens)
    min_overlap = math.ceil(threshold * len(tokens))
    shared_indices = np.lexsort((tokens, levels))[size - np.count_nonzero(levels) :]
    sorted_tokens = list(
        zip(
            tokens[shared_indices].tolist(),
            np.searchsorted(class_levels, levels[shared_indices]).tolist(),
        )
    )
    size_buckets = (
        1 << bits for bits in range(min_overlap.bit_length() - 1, size.bit_length())
    )
    signatures: dict[int, int] = {}
    for num_groups in {
        _count_groups(size_bucket, threshold, len(class_levels))
        for size_bucket in size_buckets
    }:
        max_overlap = len(sorted_tokens)
        tokens_by_group = defaultdict(list)
        for token, token_class in sorted_tokens:
            if max_overlap < min_overlap:
                break
            num_extra_tokens = token_class if num_groups else 0
            group_tokens = (
                tokens_by_group[num_extra_tokens, (token >> 16) % num_groups]
                if num_extra_tokens
                else []
            )
            for extra_tokens in combinations(group_tokens, num_extra_tokens):
                signature = (token + sum(extra_tokens)) % (1 << 63)
                signatures[signature] = max(max_overlap, signatures.get(signature, 0))
            max_overlap -= len(group_tokens) >= num_extra_tokens
            group_tokens.append(token)
    return signatures


def _count_groups(size: int, threshold: Fraction, num_classes: int) -> int:
    """Return a group count per frequent class that guarantees similar sets share a combination, or 0 if none does."""
    max_unmatched_per_group = max(1, num_classes * (num_classes + 1) // 2)
    return min(
        math.ceil(size * (1 - threshold) / 2),
        (math.ceil(threshold * size) - 1) // max_unmatched_per_group,
    )


def parity_sketch(tokens: np.ndarray) -> list[int]:
    """Flip one bit per token. The Hamming distance of two sketches is a lower bound on the symmetric difference size."""
    num_bits = 64 * SKETCH_WORDS
    flip_counts = np.bincount(
        (tokens >> np.uint64(40)).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64).tolist()
