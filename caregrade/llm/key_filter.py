"""A bounded-size Bloom filter for pruning most non-matching rows before a join."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SLOT_BITS = 22
_SLOTS_PER_KEY = 4
# A key's low bits select its slot; the next four 6-bit groups each select a bit within that slot.
_SHIFTS = range(_SLOT_BITS, _SLOT_BITS + 24, 6)


class KeyFilter(NamedTuple):
    """A blocked Bloom filter of at most 32 MB.

    It has no false negatives, and a false positive rate of about 1% at 20 million keys.
    """

    slots: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned 64-bit keys that may be in the filter."""
        slots = self.slots[keys.view(np.int64) & len(self.slots) - 1]
        indices = np.flatnonzero(slots)
        bits = (slots[indices] >> (keys[indices] >> shift & 63) for shift in _SHIFTS)
        return indices[reduce(np.bitwise_and, bits) & 1 == 1]


def build_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a Bloom filter from a materialized table with well-mixed hashes in its ``key`` column."""
    n_slots = 2 ** min((_SLOTS_PER_KEY * keys.count()).bit_length(), _SLOT_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )
    slot = expr(f"int(key & {n_slots - 1}) AS slot")
    occupied_slots = (
        keys.groupBy(slot).agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    return KeyFilter(slots.view(np.uint64))
