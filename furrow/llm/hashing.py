"""Vectorized n-gram hashing."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The operation is not commutative."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes by repeatedly doubling the length each hash covers."""
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length = current_length + step
    return hashes
