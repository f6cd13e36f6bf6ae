"""Predicates and key expressions for the score tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from caregrade.functions.pillar_values import as_stored
from caregrade.functions.sql import case_when, literal
from caregrade.layout import PILLAR_ROW_COLUMNS, SCORE
from caregrade.spec import ScoringSpec

IS_SCORED = f"score_flag = {literal(SCORE)}"

# Inclusive upper bounds of the published score bands.
BAND_EDGES = (50, 60, 70, 80, 90)

_SCORE_SCALE_FACTOR = 10**9


def is_office_visit(spec: ScoringSpec) -> str:
    """Test whether a row is an office visit, by exact category name rather than by key."""
    return f"(category_name = {literal(spec.office_visit.category_name)})"


def score_row_columns(spec: ScoringSpec) -> list[str]:
    """Return the columns that identify a category score, in their storage types.

    A row copied from a blank payer differs from the payer's own row only in the payer-level
    pillars, so those are part of the key.
    """
    return [
        *PILLAR_ROW_COLUMNS,
        *(f"{as_stored(p)} AS `{p.name}`" for p in spec.payer_pillars),
    ]


def to_fixed_point(score: str) -> str:
    """Convert a score to a fixed-point integer with nine decimal places.

    Mathematically equal scores can differ by floating-point error. Comparing fixed-point values
    keeps that error from affecting ties, ranks or bands.
    """
    return f"floor(double({score}) * {_SCORE_SCALE_FACTOR} + 0.5D)"


def band_names(edges: Sequence[int] = BAND_EDGES) -> list[str]:
    """Return the score band names in ascending order."""
    return [
        f"<={edges[0]}",
        *(f"{low}-{high}" for low, high in pairwise(edges)),
        f">{edges[-1]}",
    ]


def assign_band(score: str, edges: Sequence[int] = BAND_EDGES) -> str:
    """Map a score to its band name, or to null if the score is null."""
    bound_checks = [
        f"{to_fixed_point(score)} <= {to_fixed_point(literal(edge))}" for edge in edges
    ]
    conditions = [*bound_checks, f"{score} IS NOT NULL"]
    return case_when(zip(conditions, map(literal, band_names(edges)), strict=True))
