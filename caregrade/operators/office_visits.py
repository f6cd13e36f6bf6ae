"""Score office visits as the mean of a provider's top category scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from caregrade.functions.credentials import collect_credentials
from caregrade.functions.pillar_values import STORED_DECIMAL
from caregrade.functions.scores import IS_SCORED
from caregrade.functions.sql import array, case_when, literal
from caregrade.layout import SCORE
from caregrade.operators.lanes import BUCKET_KEY, payer_bucket
from caregrade.operators.payers import expand_payers
from caregrade.operators.release import COMPOSITE_SCORE
from caregrade.operators.top_k import mean_of_top_k, top_k_means, with_row_number
from caregrade.spec import Cohort, ScoringSpec


def visit_candidates(category_scores: DataFrame, cohort_flags: DataFrame) -> DataFrame:
    """Left join the scored rows of all categories to their provider's cohort flags.

    Pass the flags as a materialized table so that Spark can broadcast it or split a skewed key.
    """
    return category_scores.filter(IS_SCORED).join(cohort_flags, "provider_id", "left")


def cohort_means(candidates: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Return one row per provider and cohort it belongs to, with that cohort's top-k ``mean``."""
    top_k_by_column = {f"{cohort.name}_mean": cohort.top_k for cohort in spec.cohorts}
    means_df = top_k_means(
        candidates, ["provider_id", *spec.cohort_names], "score", top_k_by_column
    )
    cohort_structs = array(
        f"struct({literal(name)} AS cohort, `{name}` = 1 AS _flagged, {name}_mean AS mean)"
        for name in spec.cohort_names
    )
    return (
        means_df.selectExpr("provider_id", f"inline({cohort_structs})")
        .filter("_flagged")
        .drop("_flagged")
    )


def office_visit_scores(
    category_scores: DataFrame, cohort_flags: DataFrame, spec: ScoringSpec
) -> DataFrame:
    """Compute each cohort's mean and ``score`` per provider and credential with a scored row.

    A cohort determines only how many of the provider's scores count, not their order. Scores are
    therefore ranked once for all cohorts, and the flags are joined to the per-provider result.
    Each bucket is pre-aggregated to its top scores and the total of the remainder, so no single
    task ranks all the scores of a provider with many payers.
    """
    order_by = [desc("score"), "_tier", "_lane", "is_md_do"]
    means_df = (
        with_row_number(
            _top_scores_per_bucket(category_scores, spec), ["provider_id"], order_by
        )
        .groupBy("provider_id")
        .agg(
            F.expr(f"{collect_credentials()} AS _credentials"),
            *map(_mean, spec.cohorts),
        )
    )
    mean_exprs = {
        f"{c.name}_mean": f"if(`{c.name}` = 1, {c.name}_mean, NULL)"
        for c in spec.cohorts
    }
    return (
        means_df.join(cohort_flags.hint("merge"), "provider_id", "left")
        .selectExpr(
            "provider_id",
            "inline(_credentials)",
            *(f"{expr} AS {name}" for name, expr in mean_exprs.items()),
            f"coalesce({', '.join(mean_exprs.values())}) AS score",
        )
        .filter("_held")
        .drop("_held")
    )


def office_visit_rows(visit_scores: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Convert office-visit scores to the raw table schema, with one row per standard payer.

    These rows have no care level, pillars or weights, so the level is null and the other columns
    are filled with zeros.
    """
    zero = f"CAST(0 AS {STORED_DECIMAL})"
    return expand_payers(visit_scores, spec.payers).selectExpr(
        "provider_id",
        "is_md_do",
        f"bigint({spec.office_visit.category_key}) AS category_key",
        f"{literal(spec.office_visit.category_name)} AS category_name",
        "int(NULL) AS care_level",
        "payer_group",
        *(
            f"{literal('0.0') if p.is_text else zero} AS `{p.name}`"
            for p in spec.stored_pillars
        ),
        f"{literal(SCORE)} AS score_flag",
        *(f"0 AS {name}_missing" for name in spec.pillar_names),
        "0 AS missing_points",
        "0 AS den",
        f"{zero} AS num",
        "score",
    )


def select_primary_cohorts(cohort_flags: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Return each flagged provider's highest-precedence ``cohort`` and its ``top_k``."""
    cohort_expr = case_when((f"`{c.name}` = 1", literal(c.name)) for c in spec.cohorts)
    top_k_expr = case_when(
        (f"`{c.name}` = 1", f"int({c.top_k or 'NULL'})") for c in spec.cohorts
    )
    primary_df = cohort_flags.selectExpr(
        "provider_id", f"{cohort_expr} AS cohort", f"{top_k_expr} AS top_k"
    )
    return primary_df.filter("cohort IS NOT NULL")


def provider_visit_scores(visit_scores: DataFrame) -> DataFrame:
    """Return one office-visit ``composite_score`` per provider, on the published scale."""
    max_score = F.expr(f"max({COMPOSITE_SCORE}) AS composite_score")
    return visit_scores.groupBy("provider_id").agg(max_score)


def _top_scores_per_bucket(category_scores: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Return a row for each top-k score of a bucket, plus a last tier aggregating the remainder.

    Rows that still have their ``_lane`` from scoring are ranked without a shuffle. A bucket's
    tiers are then shuffled by provider as a single row and exploded afterwards.
    """
    bucket_expr = (
        "_lane"
        if "_lane" in category_scores.columns
        else payer_bucket("payer_group", spec)
    )
    scored_df = category_scores.filter(IS_SCORED).selectExpr(
        "provider_id", bucket_expr, "is_md_do", "score"
    )
    last_tier = max(cohort.top_k or 0 for cohort in spec.cohorts) + 1
    top_ranks = range(1, last_tier)
    remainder_expr = f"if(place >= {last_tier}, score, NULL)"
    agg_exprs = [
        *(f"max(if(place = {rank}, score, NULL)) AS _at_{rank}" for rank in top_ranks),
        *(
            f"{agg_fn}({remainder_expr}) AS _rest_{agg_fn}"
            for agg_fn in ("max", "sum", "count")
        ),
    ]
    tiers = [
        *(
            (rank, f"_at_{rank}", f"_at_{rank}", f"bigint(_at_{rank} IS NOT NULL)")
            for rank in top_ranks
        ),
        (last_tier, "_rest_max", "_rest_sum", "_rest_count"),
    ]
    tier_structs = array(
        f"struct({tier} AS _tier, {max_expr} AS score, {sum_expr} AS _sum, {count_expr} AS _count)"
        for tier, max_expr, sum_expr, count_expr in tiers
    )
    return (
        with_row_number(scored_df, BUCKET_KEY, [desc("score")])
        .groupBy(*BUCKET_KEY, "is_md_do")
        .agg(*map(F.expr, agg_exprs))
        .repartition("provider_id")
        .selectExpr(*BUCKET_KEY, "is_md_do", f"inline({tier_structs})")
        .filter(f"_count > 0 OR _tier = {last_tier}")
    )


def _mean(cohort: Cohort) -> Column:
    overall_mean = "try_divide(sum(_sum), sum(_count))"
    mean = (
        overall_mean if cohort.top_k is None else mean_of_top_k("score", cohort.top_k)
    )
    return F.expr(f"{mean} AS {cohort.name}_mean")
