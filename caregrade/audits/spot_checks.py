"""Filter, flag and sample rows for manual review."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from caregrade.functions import pillar_values as values
from caregrade.functions.scores import IS_SCORED, score_row_columns, to_fixed_point
from caregrade.functions.sql import all_of, array, is_in, literal
from caregrade.layout import CATEGORY_COLUMNS, PEER_GROUP, SCORE_KEY
from caregrade.operators.release import best_scores
from caregrade.operators.roster import rostered_providers
from caregrade.operators.top_k import top_k
from caregrade.plans.stages import ScoringPlan
from caregrade.plans.steps import get_step
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import CATEGORY_SOURCES, SCORING_SOURCES
from caregrade.sources.writers import materialize
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

# Columns of large sources that are safe for filter pushdown: they pass through to a score row
# unchanged and affect no other row.
_PUSHDOWN_COLUMNS = {"providers": ("is_md_do",), "experience_scores": CATEGORY_COLUMNS}


def drill_down(rows: DataFrame, **equals: object) -> DataFrame:
    """Return the rows that match all the given column values. ``None`` matches nulls."""
    unknown_columns = sorted(set(equals) - set(rows.columns))
    if unknown_columns:
        raise ValueError(
            f"the stage has no columns {unknown_columns}; it has {rows.columns}"
        )
    for column, value in equals.items():
        rows = rows.filter(
            col(column).isNull() if value is None else col(column) == value
        )
    return rows


def drill_down_stage(
    sources: Sources,
    stage: str,
    equals: Mapping[str, object],
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Apply :func:`drill_down` to a stage, given its query name, scoring only the rows needed.

    Filters are pushed down to the sources wherever that cannot change the result. Office visits
    depend on all of a provider's categories and credentials, so only the provider filter is
    pushed down for stages that include them.
    """
    step = get_step(stage)
    has_office_visits = step.sources == SCORING_SOURCES

    def filter_source(name: str, *columns: str) -> DataFrame:
        filter_columns = set(columns) & set(sources[name].columns)
        return drill_down(
            sources[name],
            **{c: value for c, value in equals.items() if c in filter_columns},
        )

    filtered_sources = {
        name: filter_source(
            name,
            "provider_id",
            *(() if has_office_visits else _PUSHDOWN_COLUMNS.get(name, ())),
        )
        for name in step.sources
    }
    provider_filter_df = None
    if step.sources == CATEGORY_SOURCES and not equals.keys().isdisjoint(
        ("is_md_do", *CATEGORY_COLUMNS)
    ):
        categories_df = filter_source("specialty_categories", *CATEGORY_COLUMNS)
        matching_providers_df = rostered_providers(
            {**filtered_sources, "specialty_categories": categories_df}
        )
        provider_filter_df = materialize(matching_providers_df, "providers")
    return drill_down(
        step.rows(ScoringPlan(filtered_sources, spec, provider_filter_df)), **equals
    )


def threshold_review(
    category_scores_df: DataFrame,
    spec: ScoringSpec = STANDARD,
    high_score: Decimal = Decimal("0.90"),
    low_den: int = 90,
) -> DataFrame:
    """Return each category row once for every ``finding`` that it triggers.

    The findings are a score above ``high_score``, a ``den`` below ``low_den``, and a scored row
    with zero cost. The last is skipped for care levels whose cost weight is zero.
    """
    zero_cost_weight_levels = [
        level for level, weights in spec.weights.items() if weights["cost"] == 0
    ]
    conditions = {
        "high_score": f"{to_fixed_point('score')} > {to_fixed_point(literal(high_score))}",
        "low_den": f"den < {low_den}",
        "zero_cost": all_of(
            [
                IS_SCORED,
                f"care_level IS NOT NULL AND NOT {is_in('care_level', zero_cost_weight_levels)}",
                values.is_zero(
                    spec.pillar("cost"), category_scores_df.schema["cost"].dataType
                ),
            ]
        ),
    }
    findings_expr = array(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return category_scores_df.selectExpr(
        f"explode({findings_expr}) AS finding", *score_row_columns(spec), "den", "score"
    ).filter("finding IS NOT NULL")


def sample_providers_by_stratum(
    published_df: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``per_stratum`` providers from each category and payer.

    Providers are ranked by a hash of the seed, stratum and provider id. The sample is therefore
    independent across strata and deterministic regardless of row order or task retries.
    """
    scores_df = materialize(best_scores(published_df), "strata")
    stratum_sizes_df = scores_df.groupBy(*PEER_GROUP).agg(
        count("*").alias("stratum_size")
    )
    hashed_df = scores_df.withColumn("lot", xxhash64(lit(seed), *SCORE_KEY))
    return (
        top_k(hashed_df, PEER_GROUP, ["lot", "provider_id"], per_stratum)
        .join(stratum_sizes_df, list(PEER_GROUP))
        .select(*PEER_GROUP, "provider_id", "composite_score", "stratum_size")
    )
