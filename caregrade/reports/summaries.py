"""Summaries of scores, quality measures, cohorts and pillars."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from caregrade.functions.scores import to_fixed_point
from caregrade.functions.sql import array, literal
from caregrade.operators.lanes import BUCKET_KEY
from caregrade.operators.office_visits import provider_visit_scores
from caregrade.operators.partitioning import assign_payer_buckets
from caregrade.operators.release import COMPOSITE_SCORE, IS_PUBLISHED
from caregrade.operators.roster import distinct_specialties
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

_DIMENSIONS = ("care_level", "is_md_do", "payer_group")


def summarize_scores(raw: DataFrame, spec: ScoringSpec = STANDARD) -> DataFrame:
    """Aggregate published scores by every combination of care level, credential and payer group.

    ``grouped_by`` distinguishes subtotal nulls from nulls in the data. Rows are pre-aggregated per
    provider, then exploded into one row per grouping set, identified by a bitmask of its
    dimensions. Unlike ``cube``, this counts providers within their existing partitions. Only
    subtotals across all payers need to shuffle IDs, since a provider can span payer buckets.
    """
    is_grouped = {
        name: f"getbit(subset, {bit}) = 1" for bit, name in enumerate(_DIMENSIONS)
    }
    grouped_names = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in is_grouped.items()
    )
    per_payer_count = f"count(if({is_grouped['payer_group']}, provider_id, NULL))"
    cross_payer_count = (
        f"count(DISTINCT if({is_grouped['payer_group']}, NULL, provider_id))"
    )
    scores = raw.filter(IS_PUBLISHED).selectExpr(
        "provider_id", *_DIMENSIONS, f"{COMPOSITE_SCORE} AS score"
    )
    return (
        assign_payer_buckets(scores, spec)
        .groupBy(*BUCKET_KEY, *_DIMENSIONS)
        .agg(
            count("*").alias("rows"),
            F.sum("score").alias("total"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
        .selectExpr("*", f"explode(sequence(0, {2 ** len(_DIMENSIONS) - 1})) AS subset")
        .withColumns(
            {
                name: expr(f"if({cond}, {name}, NULL)")
                for name, cond in is_grouped.items()
            }
        )
        .groupBy(*BUCKET_KEY, "subset", *_DIMENSIONS)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("total").alias("total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .groupBy("subset", *_DIMENSIONS)
        .agg(
            F.sum("rows").alias("row_count"),
            expr(f"{per_payer_count} + {cross_payer_count} AS provider_count"),
            expr("sum(total) / sum(rows) AS mean_score"),
            F.min("lowest").alias("min_score"),
            F.max("highest").alias("max_score"),
        )
        .selectExpr(
            f"if(subset = 0, 'total', concat_ws(',', {grouped_names})) AS grouped_by",
            "* EXCEPT (subset)",
        )
    )


def summarize_quality_domains(
    quality_detail: DataFrame, provider_specialties: DataFrame
) -> DataFrame:
    """Average quality scores by specialty and domain name, weighted by measure count."""
    return (
        quality_detail.filter(
            "provider_id IS NOT NULL AND score IS NOT NULL AND measures > 0"
        )
        .distinct()
        .groupBy("provider_id", "domain_name")
        .agg(
            F.sum("measures").alias("measures"),
            expr("sum(score * measures) AS weighted"),
        )
        .join(distinct_specialties(provider_specialties), "provider_id")
        .groupBy("specialty_id", "domain_name")
        .agg(
            count("*").alias("provider_count"),
            F.sum("measures").alias("measure_count"),
            expr("double(sum(weighted)) / sum(measures) AS weighted_score"),
        )
    )


def compute_cohort_overlap(
    cohort_flags: DataFrame, visit_scores: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Compute provider counts and mean office-visit score per combination of cohort flags."""
    return (
        cohort_flags.filter("provider_id IS NOT NULL")
        .join(provider_visit_scores(visit_scores), "provider_id", "left")
        .groupBy(*spec.cohort_names)
        .agg(
            count("*").alias("provider_count"),
            count("composite_score").alias("scored_providers"),
            avg("composite_score").alias("mean_score"),
        )
    )


def compute_pillar_correlations(
    profile: DataFrame, pillar_names: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each pair of pillars across providers in one pass.

    The correlation is null if either pillar is constant to nine decimal places, since it would
    only reflect floating-point noise.
    """

    def has_variance_expr(column: str) -> str:
        return (
            f"{to_fixed_point(f'min({column})')} < {to_fixed_point(f'max({column})')}"
        )

    def correlation_expr(a: str, b: str) -> str:
        ratio = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        return f"if({has_variance_expr(a)} AND {has_variance_expr(b)}, {ratio}, NULL)"

    pairs = array(
        f"struct({literal(a)} AS pillar_a, {literal(b)} AS pillar_b, count(*) AS provider_count, "
        f"{correlation_expr(f'{a}_mean', f'{b}_mean')} AS correlation)"
        for a, b in combinations(sorted(pillar_names), 2)
    )
    return profile.selectExpr(f"{pairs} AS pairs").selectExpr("inline(pairs)")
