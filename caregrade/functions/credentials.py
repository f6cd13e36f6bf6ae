"""Preserve a provider's conflicting credentials when aggregating by provider."""

from __future__ import annotations

from caregrade.functions.sql import array


def collect_credentials(condition: str = "true") -> str:
    """Build an aggregate that flags the ``is_md_do`` values of rows matching ``condition``.

    The result has one entry each for true, false and null, and ``inline`` expands it into rows of
    ``is_md_do`` and ``_held``. Unlike ``collect_set``, it has a fixed size, which keeps the
    aggregation hash-based.
    """
    return array(
        f"struct(boolean({value}) AS is_md_do, bool_or({condition} AND is_md_do <=> {value}) AS _held)"
        for value in ("true", "false", "NULL")
    )
