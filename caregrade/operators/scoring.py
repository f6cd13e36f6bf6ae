"""Compute each row's weighted score from its pillar values.

Every step is a projection. :func:`assess_pillars` computes each pillar's contribution to a row,
and the later steps only combine those terms. Payer-independent pillars can therefore be
evaluated once per category, before rows are exploded by payer.

Pillar columns may have their native numeric types or the types of a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from caregrade.functions import pillar_values as values
from caregrade.functions.scores import IS_SCORED, is_office_visit
from caregrade.functions.sql import all_of, case_when, is_in, literal
from caregrade.layout import NO_SCORE, PILLAR_ROW_COLUMNS, SCORE
from caregrade.spec import Pillar, ScoringSpec

TOTAL_POINTS = 100

# Pillar values are weighted as fixed-point integers with four decimal places. Integer arithmetic
# on those is as exact as decimal arithmetic, at a fraction of the cost.
FIXED_POINT_SCALE = 10_000


def impute_pillars(df: DataFrame, pillars: Sequence[Pillar]) -> DataFrame:
    """Fill nulls in the given pillars with each pillar's default."""
    dtypes = dict(df.dtypes)
    defaults = {
        p.name: f"CAST({values.typed_literal(p, p.default)} AS {dtypes[p.name]})"
        for p in pillars
    }
    return df.withColumns(
        {
            name: F.expr(f"coalesce(`{name}`, {default})")
            for name, default in defaults.items()
        }
    )


def assess_pillars(
    df: DataFrame, spec: ScoringSpec, pillars: Sequence[Pillar]
) -> DataFrame:
    """Add intermediate scoring columns for the given imputed pillars, skipping existing ones.

    For each pillar, ``_<name>_passes`` is whether it meets the care level's eligibility rule,
    ``_<name>_charge`` is the weight deducted when its value is zero, ``_<name>_units`` is its
    weighted value and ``_<name>_stored`` is its storage representation. ``_admitted`` is whether
    the credential and care level are eligible for a score at all.
    """
    unrestricted_levels = [
        level for level, rule in spec.gates.items() if not rule.md_do_only
    ]
    column_exprs = {
        "_office_visit": is_office_visit(spec),
        "_admitted": case_when(
            [
                (is_office_visit(spec), "is_md_do"),
                ("is_md_do", is_in("care_level", spec.gates)),
            ],
            otherwise=is_in("care_level", unrestricted_levels),
        ),
    }
    for pillar in pillars:
        data_type = df.schema[pillar.name].dataType
        column_exprs |= {
            f"_{pillar.name}_passes": f"NOT {is_required_pillar_missing(pillar, data_type, spec)}",
            f"_{pillar.name}_charge": (
                f"if({values.is_zero(pillar, data_type)}, coalesce({pillar_points(pillar, spec)}, 0), 0)"
            ),
            f"_{pillar.name}_units": _weighted_units(pillar, spec),
            f"_{pillar.name}_stored": values.as_stored(pillar),
        }
    new_columns = [
        f"{expr} AS {name}"
        for name, expr in column_exprs.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *new_columns) if new_columns else df


def flag_eligibility(assessed_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add ``score_flag``, which indicates whether a row can be scored.

    An office visit requires only an MD or DO. Any other row must meet its care level's
    eligibility rule.
    """
    all_pillars_pass = all_of(f"_{name}_passes" for name in spec.pillar_names)
    is_eligible = f"_admitted AND (_office_visit OR {all_pillars_pass})"
    return assessed_df.selectExpr(
        "*", f"if({is_eligible}, {literal(SCORE)}, {literal(NO_SCORE)}) AS score_flag"
    )


def renormalize_weights(flagged_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Deduct each zero-valued pillar's weight from the denominator ``den`` of scored rows."""
    missing_points = f"if({IS_SCORED}, {' + '.join(f'_{name}_charge' for name in spec.pillar_names)}, 0)"
    return flagged_df.selectExpr(
        "*",
        *(
            f"if({IS_SCORED}, _{name}_charge, 0) AS {name}_missing"
            for name in spec.pillar_names
        ),
        f"{missing_points} AS missing_points",
        f"{TOTAL_POINTS} - {missing_points} AS den",
    )


def composite_score(renormalized_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add ``num``, the weighted sum of the pillars, and ``score``, which is ``num / den``.

    Both are null for unscored rows and for care levels without weights. ``score`` is also null
    when ``den`` is 0.
    """
    weighted_sum = f"if({IS_SCORED}, {' + '.join(f'_{name}_units' for name in spec.pillar_names)}, NULL)"
    scale = FIXED_POINT_SCALE * TOTAL_POINTS
    numerator = f"CAST({weighted_sum} AS decimal(18,0)) * {1 / scale:f}"
    return renormalized_df.selectExpr(
        "*",
        f"CAST({numerator} AS {values.STORED_DECIMAL}) AS num",
        f"try_divide({weighted_sum}, den * {scale}D) AS score",
    )


def compute_weighted_scores(assessed_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Flag eligibility and compute scores for the output of :func:`assess_pillars`."""
    return composite_score(
        renormalize_weights(flag_eligibility(assessed_df, spec), spec), spec
    )


def cast_to_storage_types(df: DataFrame, pillars: Sequence[Pillar]) -> DataFrame:
    """Cast the given pillars to their storage types: string for text pillars, otherwise decimal."""
    return df.withColumns({p.name: F.expr(values.as_stored(p)) for p in pillars})


def to_score_table(df: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Select the score table columns computed so far, in schema order and with storage types."""

    def storage_expr(pillar: Pillar) -> str:
        stored_col = f"_{pillar.name}_stored"
        return stored_col if stored_col in df.columns else values.as_stored(pillar)

    result_cols = (
        "score_flag",
        *(f"{name}_missing" for name in spec.pillar_names),
        "missing_points",
        "den",
        "num",
        "score",
    )
    return df.selectExpr(
        *PILLAR_ROW_COLUMNS,
        *(
            f"{storage_expr(pillar)} AS `{pillar.name}`"
            for pillar in spec.stored_pillars
        ),
        *(column for column in result_cols if column in df.columns),
    )


def is_required_pillar_missing(
    pillar: Pillar, data_type: DataType, spec: ScoringSpec
) -> str:
    """Return a SQL predicate for rows where the pillar is missing but the care level requires it."""
    required_levels = [
        level for level, rule in spec.gates.items() if pillar.name in rule.required
    ]
    return f"(NOT {values.is_present(pillar, data_type)} AND {is_in('care_level', required_levels)})"


def pillar_points(pillar: Pillar, spec: ScoringSpec) -> str:
    """Return a SQL expression for the pillar's weight, out of 100, at the row's care level.

    It evaluates to null for care levels without weights.
    """
    map_entries = ", ".join(
        f"{level}, {int(weights[pillar.name] * TOTAL_POINTS)}"
        for level, weights in spec.weights.items()
    )
    return f"map({map_entries})[care_level]"


def _weighted_units(pillar: Pillar, spec: ScoringSpec) -> str:
    """Return a SQL expression for the pillar's value times its weight, as an exact integer.

    The value is scaled by :data:`FIXED_POINT_SCALE`.
    """
    return f"(floor({values.as_number(pillar)} * {FIXED_POINT_SCALE} + 0.5D) * {pillar_points(pillar, spec)})"
