"""SQL expressions to prepare, compare, fill and store a pillar's scores.

Scores keep their numeric type for as long as possible, even when the pillar compares them as
strings. The predicates here give the same result as the string comparison would.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DataType, DecimalType, StringType

from caregrade.functions.sql import case_when, literal
from caregrade.functions.text_order import from_lexicographic_key, to_lexicographic_key
from caregrade.spec import Pillar

STORED_DECIMAL = "decimal(18,6)"


def prepare_score(pillar: Pillar) -> str:
    """Apply the pillar's remapping and rounding to a source row's ``score``."""
    remaps = [
        (f"score = {literal(old)}", typed_literal(pillar, new))
        for old, new in pillar.remap.items()
    ]
    value = case_when(remaps, otherwise="score")
    if pillar.decimals is not None:
        value = _cast_to_value_type(pillar, f"round({value}, {pillar.decimals})")
    return prepare_matched_value(pillar, value)


def typed_literal(pillar: Pillar, value: Decimal | None) -> str:
    """Return a literal cast to the pillar's value type."""
    return _cast_to_value_type(pillar, "NULL" if value is None else literal(value))


def fill_default(pillar: Pillar, value: str) -> str:
    """Replace a null value with the pillar's default."""
    return f"coalesce({value}, {typed_literal(pillar, pillar.default)})"


def prepare_matched_value(pillar: Pillar, value: str) -> str:
    """Fill a null lookup value with the default if the default counts toward the maximum."""
    return fill_default(pillar, value) if pillar.default_competes else value


def to_sort_key(pillar: Pillar, value: str) -> str:
    """Encode a value as a fixed-size key that preserves the pillar's sort order."""
    return (
        to_lexicographic_key(value, _decimal_scale(pillar.value_type))
        if pillar.is_text
        else value
    )


def from_sort_key(pillar: Pillar, key: str) -> str:
    """Decode a key produced by :func:`to_sort_key`."""
    if not pillar.is_text:
        return key
    return _cast_to_value_type(
        pillar, from_lexicographic_key(key, _decimal_scale(pillar.value_type))
    )


def max_value(pillar: Pillar, value: str) -> str:
    """Build an aggregate for the maximum value in the pillar's sort order, ignoring nulls."""
    return from_sort_key(pillar, f"max({to_sort_key(pillar, value)})")


def greatest_value(pillar: Pillar, left: str, right: str) -> str:
    """Return the greater of two values in the pillar's sort order, ignoring nulls."""
    if not pillar.is_text:
        return f"greatest({left}, {right})"
    return _cast_to_value_type(pillar, f"greatest(string({left}), string({right}))")


def is_present(pillar: Pillar, data_type: DataType) -> str:
    """Test whether the pillar's column, of ``data_type``, is above zero in its sort order."""
    if pillar.is_text and data_type == StringType():
        return f"`{pillar.name}` > '0'"
    return f"{as_number(pillar)} {'>=' if _is_text_ordered_decimal(pillar, data_type) else '>'} 0"


def is_zero(pillar: Pillar, data_type: DataType) -> str:
    """Test whether the pillar's column, of ``data_type``, equals zero in its sort order."""
    if pillar.is_text and data_type == StringType():
        return f"`{pillar.name}` = '0'"
    return (
        "false"
        if _is_text_ordered_decimal(pillar, data_type)
        else f"{as_number(pillar)} = 0"
    )


def as_number(pillar: Pillar) -> str:
    """Cast the pillar's column, whether numeric or string, to double."""
    return f"double(`{pillar.name}`)"


def stored_type(pillar: Pillar) -> str:
    """Return the pillar's storage type: string for a text pillar, otherwise decimal."""
    return "string" if pillar.is_text else STORED_DECIMAL


def as_stored(pillar: Pillar) -> str:
    """Cast the pillar's column to its storage type."""
    return f"CAST(`{pillar.name}` AS {stored_type(pillar)})"


def from_stored(pillar: Pillar) -> str:
    """Cast the stored column back to its value type; unparseable placeholders become null."""
    return f"try_cast(`{pillar.name}` AS {pillar.value_type.simpleString()})"


def _cast_to_value_type(pillar: Pillar, expression: str) -> str:
    return f"CAST({expression} AS {pillar.value_type.simpleString()})"


def _is_text_ordered_decimal(pillar: Pillar, data_type: DataType) -> bool:
    """Return whether the column has decimal places and is compared as a string.

    As a string, ``0.00`` sorts after ``0``, so it counts as present and never as zero.
    """
    return pillar.is_text and _decimal_scale(data_type) > 0


def _decimal_scale(data_type: DataType) -> int:
    return data_type.scale if isinstance(data_type, DecimalType) else 0
