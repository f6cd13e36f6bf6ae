"""Verify a stored release against its own scoring spec without reading any sources.

The raw table holds the inputs and intermediate values of every score, so scores can be recomputed.
This detects rows that were modified, dropped or duplicated after publication, and validates
externally produced tables against their declared spec. There are three checks:

``arithmetic``
    Each category row's flag, missing points and score match those recomputed from its pillars.
``publication``
    Each provider, category and payer has the same scores in the raw and published tables.
``office_visits``
    Each scored provider and credential has one office visit per standard payer, all with the same
    score. That score cannot be recomputed because the original office visits are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.frames import union_with_label
from caregrade.functions.pillar_values import from_stored
from caregrade.functions.scores import IS_SCORED, is_office_visit
from caregrade.functions.sql import array, case_when, is_in, literal
from caregrade.layout import CATEGORY_COLUMNS, NO_SCORE, PILLAR_ROW_COLUMNS, SCORE
from caregrade.operators import scoring
from caregrade.operators.partitioning import assign_payer_buckets
from caregrade.operators.release import publish_scores
from caregrade.sources.releases import Release
from caregrade.spec import ScoringSpec

TOLERANCE = 1e-9

_KEY_COLUMNS = ("provider_id", *CATEGORY_COLUMNS, "payer_group")


def find_release_violations(
    release: Release, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per value that is off by more than ``tolerance``; empty for a valid release.

    Each row has ``check_name``, the provider, category and payer, the failing ``field``, and its
    ``stored`` and ``expected`` values. The score flag is encoded as 1 for a scored row. A pillar
    that is null or invalid for its source's type is a violation with a null ``expected`` value.
    """
    # Use inline_outer: with inline, Spark infers a filter and pushes it below the projections,
    # which evaluates all the check expressions twice.
    results_df = _run_checks(release, tolerance).selectExpr("*", "inline_outer(faults)")
    violations_df = results_df.filter("field IS NOT NULL")
    return violations_df.select(
        "check_name", *_KEY_COLUMNS, "field", "stored", "expected"
    )


def summarize_verification(release: Release, tolerance: float = TOLERANCE) -> DataFrame:
    """Count the ``checked`` and ``failed`` cases per check, omitting checks with no cases."""
    agg_exprs = "count(*) AS checked", "count(faults) AS failed"
    return (
        _run_checks(release, tolerance).groupBy("check_name").agg(*map(expr, agg_exprs))
    )


def _run_checks(release: Release, tolerance: float) -> DataFrame:
    """Return one row per check and case, with a ``faults`` array that is null if it passed."""
    if not tolerance >= 0:
        raise ValueError(f"the tolerance must be at least 0, not {tolerance}")
    tolerance_sql = literal(float(tolerance))
    checks = {
        "arithmetic": _check_score_arithmetic(release.raw, release.spec, tolerance_sql),
        "publication": _check_published_scores(
            release.raw, release.published, release.spec, tolerance_sql
        ),
        "office_visits": _check_office_visits(release.raw, release.spec, tolerance_sql),
    }
    return union_with_label(checks, "check_name")


def _check_score_arithmetic(
    raw_df: DataFrame, spec: ScoringSpec, tolerance_sql: str
) -> DataFrame:
    def encode_flag(column: str) -> str:
        return f"CASE {column} WHEN {literal(SCORE)} THEN 1 WHEN {literal(NO_SCORE)} THEN 0 END"

    missing_points_columns = (f"{name}_missing" for name in spec.pillar_names)
    derived_columns = (*missing_points_columns, "missing_points", "den", "num", "score")
    inputs_df = raw_df.filter(f"{is_office_visit(spec)} IS NOT TRUE").selectExpr(
        *PILLAR_ROW_COLUMNS,
        *(
            f"nvl2({from_stored(p)}, `{p.name}`, NULL) AS `{p.name}`"
            for p in spec.pillars
        ),
        *(
            f"`{name}` AS `_found_{name}`"
            for name in (*spec.pillar_names, "score_flag", *derived_columns)
        ),
    )
    comparisons = [
        ("score_flag", encode_flag("_found_score_flag"), encode_flag("score_flag")),
        *((name, f"_found_{name}", name) for name in derived_columns),
    ]
    rules = [
        *(
            (
                f"`{name}` IS NULL",
                _violation_struct(name, f"try_cast(`_found_{name}` AS double)", "NULL"),
            )
            for name in spec.pillar_names
        ),
        *(
            (_mismatch_expr(*values, tolerance_sql), _violation_struct(name, *values))
            for name, *values in comparisons
        ),
    ]
    rescored_df = scoring.compute_weighted_scores(
        scoring.assess_pillars(inputs_df, spec, spec.pillars), spec
    )
    return rescored_df.selectExpr(
        "provider_id", *CATEGORY_COLUMNS, _violations_expr(rules)
    )


def _check_published_scores(
    raw_df: DataFrame, published_df: DataFrame, spec: ScoringSpec, tolerance_sql: str
) -> DataFrame:
    """Reconcile the published and raw scores by count, max, min and sum, as keys are not unique."""
    tables = {"stored": published_df, "expected": publish_scores(raw_df)}
    scores_by_side = {
        side: df.selectExpr(*_KEY_COLUMNS, "double(composite_score) AS score")
        for side, df in tables.items()
    }
    agg_exprs = [f"count_if(side = '{side}') AS {side}_rows" for side in tables]
    rules = [
        (
            "stored_rows != expected_rows",
            _violation_struct("rows", "stored_rows", "expected_rows"),
        )
    ]
    for agg_name in ("max", "min", "sum"):
        agg_exprs += [
            f"{agg_name}(if(side = '{side}', score, NULL)) AS {side}_{agg_name}"
            for side in tables
        ]
        columns = f"stored_{agg_name}", f"expected_{agg_name}"
        rules.append(
            (
                _mismatch_expr(*columns, tolerance_sql),
                _violation_struct("composite_score", *columns),
            )
        )
    return (
        assign_payer_buckets(union_with_label(scores_by_side, "side"), spec)
        .groupBy(*_KEY_COLUMNS, "_lane")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "provider_id",
            *CATEGORY_COLUMNS,
            _violations_expr([(_any_violation_expr(rules), case_when(rules))]),
        )
    )


def _check_office_visits(
    raw_df: DataFrame, spec: ScoringSpec, tolerance_sql: str
) -> DataFrame:
    is_visit = is_office_visit(spec)
    payer_literals = list(map(literal, spec.payers))
    payer_counts_expr = array(
        f"count_if({is_visit} AND payer_group = {payer})" for payer in payer_literals
    )
    agg_exprs = (
        f"{payer_counts_expr} AS by_payer",
        f"count_if({is_visit} AND ({is_in('payer_group', spec.payers)}) IS NOT TRUE) AS others",
        f"min(if({is_visit}, score, NULL)) AS lowest",
        f"max(if({is_visit}, score, NULL)) AS highest",
        f"bool_or({is_visit} AND score IS NULL) AS has_null",
    )
    score_bounds = "if(has_null, NULL, lowest)", "highest"
    rules = [
        *(
            (
                f"by_payer[{index}] != 1",
                _violation_struct("rows", f"by_payer[{index}]", "1", payer),
            )
            for index, payer in enumerate(payer_literals)
        ),
        ("others > 0", _violation_struct("rows", "others", "0", payer="NULL")),
        (
            _mismatch_expr(*score_bounds, tolerance_sql),
            _violation_struct("score", *score_bounds, payer="NULL"),
        ),
    ]
    return (
        raw_df.filter(IS_SCORED)
        .groupBy("provider_id", "is_md_do")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "provider_id",
            f"bigint({spec.office_visit.category_key}) AS category_key",
            f"{literal(spec.office_visit.category_name)} AS category_name",
            _violations_expr(rules),
        )
    )


def _mismatch_expr(stored: str, expected: str, tolerance_sql: str) -> str:
    abs_diff = f"abs(double({stored}) - double({expected}))"
    return f"nvl({abs_diff} > {tolerance_sql}, isnull({stored}) != isnull({expected}))"


def _violation_struct(
    field: str, stored: str, expected: str, payer: str = "payer_group"
) -> str:
    return (
        f"struct(string({payer}) AS payer_group, {literal(field)} AS field,"
        f" double({stored}) AS stored, double({expected}) AS expected)"
    )


def _any_violation_expr(rules: Sequence[tuple[str, str]]) -> str:
    return " OR ".join(f"({condition})" for condition, _ in rules)


def _violations_expr(rules: Sequence[tuple[str, str]]) -> str:
    """Build the ``faults`` array column from ``(condition, violation struct)`` rules.

    Spark evaluates ``array_compact`` and its arguments without codegen, so the expression is
    guarded to run only for rows with a violation.
    """
    violations_array = f"array_compact({array(case_when([rule]) for rule in rules)})"
    return f"if({_any_violation_expr(rules)}, {violations_array}, NULL) AS faults"
