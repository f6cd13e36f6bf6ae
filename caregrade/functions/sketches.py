"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

# 2**14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_REGISTER_BITS = 14


def hll_sketch(column: str) -> str:
    """Build an aggregate for a HyperLogLog sketch of the column's distinct values."""
    return f"hll_sketch_agg({column}, {_REGISTER_BITS})"
