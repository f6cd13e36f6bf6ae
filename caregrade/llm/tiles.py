"""Candidate pair generation and union-find for comparing bounded-size tiles within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from caregrade.llm.batches import offsets, segment_ids, concat_ranges, iter_slice_bounds

_PAIR_BATCH_SIZE = 2**15


def iter_tile_pairs(sides: np.ndarray, tile_sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the index pairs to compare within each tile, in bounded-size batches.

    Each tile's members must be sorted by side. Side -1 is cross-joined with side 1, and side 0 is
    self-joined.
    """
    indices = np.arange(len(sides))
    tile_ids = segment_ids(tile_sizes)
    tile_offsets = offsets(tile_sizes)
    right_starts = tile_offsets[:-1] + np.bincount(
        tile_ids[sides < 0], minlength=len(tile_sizes)
    )
    candidate_starts = np.where(sides < 0, right_starts[tile_ids], indices + 1)
    candidate_counts = np.where(
        sides > 0, 0, tile_offsets[1:][tile_ids] - candidate_starts
    )
    for start, stop in iter_slice_bounds(
        candidate_counts, _PAIR_BATCH_SIZE, len(sides)
    ):
        batch = slice(start, stop)
        left_idx = indices[batch].repeat(candidate_counts[batch])
        yield np.stack(
            (left_idx, concat_ranges(candidate_starts[batch], candidate_counts[batch]))
        )


def union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair in place; ``roots`` maps every element to the minimum of its component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
