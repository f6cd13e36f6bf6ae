"""Order numbers lexicographically without aggregating over strings.

As a string, ``9`` sorts after ``85`` and ``100``. Spark computes the maximum of strings by sorting
every input partition first. The key built here is a long with the same ordering, so the same
maximum runs as a hash aggregate.

Starting from the most significant bits, a key holds the integer part right-padded with zeros to
ten digits, that part's digit count, and the fractional part. A minus sign sorts before every
digit, so the keys of negative numbers are shifted below zero.
"""

from __future__ import annotations

from decimal import Decimal

from caregrade.functions.sql import array, literal

_PADDING = array(f"{10**zeros}L" for zeros in reversed(range(10)))
_FRACTION_BITS = 20
_LENGTH_BITS = 4
_NEGATIVE_SHIFT = 2**60


def to_lexicographic_key(value: str, scale: int = 0) -> str:
    """Encode a number with up to ten integer digits and ``scale`` (0 to 6) decimals as a key."""
    integer_part = f"abs(bigint({value}))"
    length = f"length(string({integer_part}))"
    padded = f"{integer_part} * element_at({_PADDING}, {length})"
    key = f"shiftleft(shiftleft({padded}, {_LENGTH_BITS}) | {length}, {_FRACTION_BITS})"
    if scale:
        key += f" + bigint(abs({value}) % 1 * {10**scale})"
    return f"({key} - if({value} < 0, {_NEGATIVE_SHIFT}, 0))"


def from_lexicographic_key(key: str, scale: int = 0) -> str:
    """Decode a key produced by :func:`to_lexicographic_key`."""
    padded = (
        f"shiftright({key} & {_NEGATIVE_SHIFT - 1}, {_FRACTION_BITS + _LENGTH_BITS})"
    )
    length = f"int(shiftright({key}, {_FRACTION_BITS}) & {2**_LENGTH_BITS - 1})"
    magnitude = f"{padded} div element_at({_PADDING}, {length})"
    if scale:
        magnitude += (
            f" + ({key} & {2**_FRACTION_BITS - 1}) * {literal(Decimal(10) ** -scale)}"
        )
    return f"(({magnitude}) * if({key} < 0, -1, 1))"
