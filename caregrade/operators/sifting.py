"""Prefilter a join input with a Bloom filter to drop most non-matching rows before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

_SLOT_BITS = 20
# The low hash bits select a 64-bit word; the next three 6-bit groups each select a bit within it.
_HASH_SHIFTS = range(_SLOT_BITS, _SLOT_BITS + 18, 6)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys_df`` on its columns (null-safe), plus some false positives.

    The broadcast Bloom filter is capped at about a million words, regardless of the number of
    keys. Beyond roughly ten million keys, the false positive rate rises steadily.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = f"(_hash & {2**_SLOT_BITS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    bloom_filter_df = (
        keys_df.withColumn("_hash", key_hash)
        .groupBy(expr(f"{word_index} AS _slot"))
        .agg(expr(f"bit_or({bitmask}) AS _word"))
    )
    might_contain = expr(f"{word_index} = _slot AND (({bitmask}) & ~_word) = 0")
    hashed_df = df.withColumn("_hash", key_hash)
    return hashed_df.join(broadcast(bloom_filter_df), might_contain, "semi").drop(
        "_hash"
    )
