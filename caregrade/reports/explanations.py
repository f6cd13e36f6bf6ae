"""Explain scores through pillar contributions, sensitivity and office-visit drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc, expr

from caregrade.frames import union_all
from caregrade.functions.scores import (
    is_office_visit,
    score_row_columns,
    to_fixed_point,
)
from caregrade.functions.sql import array, literal
from caregrade.layout import SCORE_KEY
from caregrade.operators.office_visits import (
    select_primary_cohorts,
    provider_visit_scores,
)
from caregrade.operators.ranking import with_scalable_row_number
from caregrade.operators.release import COMPOSITE_SCORE
from caregrade.operators.scoring import FIXED_POINT_SCALE, assess_pillars, pillar_points
from caregrade.operators.top_k import top_k, with_row_number
from caregrade.sources.writers import materialize
from caregrade.spec import Pillar, ScoringSpec
from caregrade.standard import STANDARD

_WITHIN_TOP_K_CONDITION = "(top_k IS NULL OR place <= top_k)"


def pillar_contributions(
    category_scores_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Break down each category score into pillar contributions and identify the largest."""
    units_array = array(f"_{name}_units" for name in spec.pillar_names)
    names_array = array(map(literal, spec.pillar_names))
    return _assess_scored_rows(category_scores_df, spec).selectExpr(
        *score_row_columns(spec),
        *(
            f"_{name}_units / (den * {FIXED_POINT_SCALE}) AS {name}_part"
            for name in spec.pillar_names
        ),
        f"{COMPOSITE_SCORE} AS composite_score",
        f"element_at({names_array}, int(array_position({units_array}, array_max({units_array})))) AS top_pillar",
    )


def pillar_sensitivity(
    category_scores_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Compute the absolute score change from excluding each pillar, aggregated by care level.

    The remaining weights are renormalized as for a missing pillar; eligibility is unchanged.
    """
    total_units = " + ".join(f"_{name}_units" for name in spec.pillar_names)

    def build_shift_expr(pillar: Pillar) -> str:
        reduced_denominator = (
            f"(den + {pillar.name}_missing - {pillar_points(pillar, spec)})"
        )
        score_without_pillar = (
            f"try_divide({total_units} - _{pillar.name}_units, {reduced_denominator})"
        )
        return f"abs({score_without_pillar} - ({total_units}) / den) / {FIXED_POINT_SCALE} AS {pillar.name}_shift"

    pillar_stats_array = array(
        f"struct({literal(name)} AS pillar, count(*) AS row_count, "
        f"avg({name}_shift) AS mean_shift, max({name}_shift) AS max_shift)"
        for name in spec.pillar_names
    )
    return (
        _assess_scored_rows(
            category_scores_df.filter(f"NOT {is_office_visit(spec)}"), spec
        )
        .selectExpr("care_level", *map(build_shift_expr, spec.pillars))
        .groupBy("care_level")
        .agg(expr(f"{pillar_stats_array} AS by_pillar"))
        .selectExpr("care_level", "inline(by_pillar)")
    )


def office_visit_drivers(
    category_scores_df: DataFrame,
    cohort_flags_df: DataFrame,
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Rank the category scores averaged into each provider's office-visit score, highest first.

    For top-k cohorts, rows are pruned before the shuffle. For cohorts that use all scores, rows
    are numbered with a distributed sort, since the row count per provider is unbounded.
    """
    order_by = [
        expr(to_fixed_point("score")).desc(),
        asc_nulls_last("category_key"),
        "payer_group",
    ]
    scores_df = category_scores_df.filter("score IS NOT NULL").select(
        *SCORE_KEY, "score"
    )
    cohorts_df = materialize(select_primary_cohorts(cohort_flags_df, spec), "cohorts")
    max_top_k = max(cohort.top_k or 1 for cohort in spec.cohorts)
    top_k_df = top_k(scores_df, ["provider_id"], order_by, max_top_k).join(
        cohorts_df, "provider_id"
    )
    unbounded_df = scores_df.join(cohorts_df.filter("top_k IS NULL"), "provider_id")
    drivers_df = union_all(
        [
            top_k_df.filter("place <= top_k"),
            with_scalable_row_number(unbounded_df, "provider_id", order_by),
        ]
    )
    return drivers_df.select(
        "provider_id", "place", "cohort", "category_key", "payer_group", "score"
    )


def compute_office_visit_by_category(
    category_scores_df: DataFrame,
    visit_scores_df: DataFrame,
    cohort_flags_df: DataFrame,
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Compare each office-visit score with an alternative that counts each category once.

    The current score counts a category once per payer, so one category can fill the entire top k.
    """
    category_means_df = (
        category_scores_df.filter("score IS NOT NULL")
        .groupBy("provider_id", "category_key")
        .agg(expr(f"avg({COMPOSITE_SCORE}) AS mean"))
    )
    return (
        with_row_number(category_means_df, ["provider_id"], [desc("mean")])
        .join(
            select_primary_cohorts(cohort_flags_df, spec).hint("merge"), "provider_id"
        )
        .groupBy("provider_id", "cohort")
        .agg(
            count("*").alias("category_count"),
            expr(f"avg(if({_WITHIN_TOP_K_CONDITION}, mean, NULL)) AS category_score"),
        )
        .join(provider_visit_scores(visit_scores_df).hint("merge"), "provider_id")
        .selectExpr(
            "provider_id",
            "cohort",
            "category_count",
            "composite_score AS current_score",
            "category_score",
        )
    )


def _assess_scored_rows(category_scores_df: DataFrame, spec: ScoringSpec) -> DataFrame:
    return assess_pillars(
        category_scores_df.filter("score IS NOT NULL"), spec, spec.pillars
    )
