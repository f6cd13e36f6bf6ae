"""Pack rows of small integers into varint-encoded binary values to reduce shuffle size.

An n-gram and its count need about five bytes, while a Spark row adds over twenty bytes of overhead.
Each task therefore packs all its rows for a shard into one binary value, and Spark shuffles,
groups and stores those values. The leading columns of a row are its key.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caregrade.llm.batches import offsets
from caregrade.llm.words import extend_hashes


class ShardRouting(NamedTuple):
    """The ``order`` that sorts rows by shard, the non-empty ``shards``, and their row ``bounds``."""

    order: np.ndarray
    shards: np.ndarray
    bounds: np.ndarray

    def bundles(self, rows: np.ndarray) -> dict:
        """Pack ``rows`` by shard and return the ``shard`` and ``packed`` columns."""
        return {
            "shard": self.shards,
            "packed": pack(rows.take(self.order, axis=0), self.bounds),
        }


def route_to_shards(keys: np.ndarray, num_shards: int) -> ShardRouting:
    """Hash-partition keys into shards by their last two columns.

    This spreads a frequent word across all shards to avoid skew, while keys with the same
    two-column suffix stay co-located.
    """
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T[-2:]:
        hashes = extend_hashes(hashes + column.astype(np.uint64), np.uint64(1))
    shard_ids = ((hashes >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    shard_ids = shard_ids.astype(np.min_scalar_type(num_shards))
    shard_sizes = np.bincount(shard_ids)
    non_empty = np.flatnonzero(shard_sizes)
    return ShardRouting(
        np.argsort(shard_ids, kind="stable"), non_empty, offsets(shard_sizes[non_empty])
    )


def pack(rows: np.ndarray, bounds: np.ndarray | None = None) -> pa.BinaryArray:
    """Varint-encode non-negative integers into one binary value per row range in ``bounds``."""
    bounds = np.array([0, len(rows)]) if bounds is None else bounds
    max_value = int(rows.max(initial=0))
    remaining = rows.ravel().astype(np.min_scalar_type(max_value))
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, max_value.bit_length(), 7):
        byte_lengths += remaining >= 1 << bits
    starts = offsets(byte_lengths)
    value_offsets = starts[bounds * (len(remaining) // max(len(rows), 1))].astype(
        np.int32
    )

    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        continued = np.flatnonzero(has_more)
        positions = positions[continued] + 1
        remaining = remaining[continued] >> 7
    buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Decode the packed values and concatenate their rows."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    # Decode each varint backwards from its last byte, the only one without the continuation bit.
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
    return values.reshape(-1, num_columns)


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the index of each input row among them."""
    if rows.shape[1] == 1 and rows.max(initial=0) <= len(rows):
        present = np.bincount(rows[:, 0]) > 0
        return np.flatnonzero(present)[:, None], (np.cumsum(present) - 1)[rows[:, 0]]
    order, is_first = _argsort_rows(rows)
    inverse = np.empty(len(rows), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return rows.take(order.compress(is_first), axis=0), inverse


def sum_by_key(rows: np.ndarray, num_key_columns: int) -> np.ndarray:
    """Group rows by key and sum the value columns. The result is sorted by key."""
    order, is_first = _argsort_rows(rows[:, :num_key_columns])
    group_starts = np.flatnonzero(is_first)
    rows = rows.take(order, axis=0)
    sums = rows.take(group_starts, axis=0)
    for column in range(num_key_columns, rows.shape[1]):
        sums[:, column] = np.add.reduceat(rows[:, column], group_starts)
    return sums


def sum_bundles(
    batches: Iterable[pa.RecordBatch], num_columns: int, num_key_columns: int
) -> np.ndarray:
    """Apply :func:`sum_by_key` to packed batches incrementally, holding one row per key."""
    sums = np.empty((0, num_columns), np.int64)
    for batch in batches:
        sums = sum_by_key(
            np.concatenate((sums, unpack(batch["packed"], num_columns))),
            num_key_columns,
        )
    return sums


def lookup_keys(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's value columns, or zeros if it is missing. ``table`` must be sorted by key."""
    key_width = keys.shape[1]
    if not len(table):
        return np.zeros((len(keys), table.shape[1] - key_width), np.int64)
    table_keys, query_keys = np.split(
        _sort_keys(np.concatenate((table[:, :key_width], keys))), [len(table)]
    )
    indices = np.minimum(np.searchsorted(table_keys, query_keys), len(table) - 1)
    return (
        table[:, key_width:].take(indices, axis=0)
        * (table_keys[indices] == query_keys)[:, None]
    )


def _argsort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and a mask of the sorted rows that differ from the previous row."""
    keys = _sort_keys(rows)
    index_bits = len(rows).bit_length()
    if int(keys.max(initial=0)) << index_bits < 2**63:
        # Sorting keys with the row index in their low bits is several times faster than argsort.
        keys = keys << index_bits | np.arange(len(keys))
        keys.sort()
        order = keys & ((1 << index_bits) - 1)
        keys = keys >> index_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return order, is_first


def _sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode each row as a single integer that preserves lexicographic order."""
    keys = rows[:, 0].astype(np.int64)
    for column in rows.T[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys
