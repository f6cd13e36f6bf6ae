"""Vectorized MinHash signatures for batches of sets."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from caregrade.llm.batches import offsets, segment_positions

_ELEMENTS_IN_CACHE = 2**16
_SEGMENT_LENGTH = 64


def compute_signatures(sets: Sequence[np.ndarray], num_perm: int) -> np.ndarray:
    """Return one row of ``num_perm`` MinHash values for each set of 64-bit hashes.

    The row for an empty set is filled with the maximum uint32 value.
    """
    minhashes, segment_counts = _segment_signatures(sets, num_perm, _SEGMENT_LENGTH)
    signatures = np.full((len(sets), num_perm), np.iinfo(np.uint32).max, np.uint32)
    non_empty = segment_counts > 0
    signatures[non_empty] = np.minimum.reduceat(
        minhashes, offsets(segment_counts)[:-1][non_empty], axis=1
    ).T
    return signatures


def _segment_signatures(
    sets: Sequence[np.ndarray], num_perm: int, segment_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each set into segments of up to ``segment_length`` elements and MinHash each segment.

    Returns a matrix with one row per hash function and one column per segment, and the number of
    segments in each set.
    """
    sizes = np.array([len(members) for members in sets], np.int64)
    segment_counts = -(-sizes // segment_length)
    bounds = offsets(sizes)
    starts = (
        np.repeat(bounds[:-1], segment_counts)
        + segment_positions(segment_counts) * segment_length
    )
    last_indices = np.repeat(bounds[1:] - 1, segment_counts)
    elements = (
        np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(32)
    ).astype(np.uint32)

    minhashes = np.empty((num_perm, len(starts)), np.uint32)
    chunk_size = max(_ELEMENTS_IN_CACHE // segment_length, 1)
    permutations = _permutations(num_perm)
    for chunk_start in range(0, len(starts), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        # Pad short segments by repeating the last element, which does not affect the minimum.
        padded = elements[
            np.minimum(
                starts[chunk] + np.arange(segment_length)[:, None], last_indices[chunk]
            )
        ]
        permuted = np.empty_like(padded)
        for row, (mask, multiplier) in enumerate(permutations):
            np.bitwise_xor(padded, mask, out=permuted)
            permuted *= multiplier
            permuted.min(axis=0, out=minhashes[row, chunk])
    return minhashes, segment_counts


def _permutations(num_perm: int) -> list[tuple[np.uint32, np.uint32]]:
    """Return (XOR mask, odd multiplier) pairs. A shorter list is a prefix of any longer one."""
    random_values = np.frombuffer(
        hashlib.shake_128(b"minhash").digest(8 * num_perm), "<u4"
    )
    return list(
        zip(random_values[0::2], random_values[1::2] | np.uint32(1), strict=True)
    )
