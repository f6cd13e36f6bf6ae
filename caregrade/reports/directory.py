"""Reshape the published scores for a provider directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.functions.scores import is_office_visit, to_fixed_point
from caregrade.functions.sql import is_in, literal
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD


def build_provider_scorecard(
    published_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Return each provider's office-visit score, with counts, mean and max for its other scores.

    Each row is aggregated once by category and once by payer. Two distinct counts would give
    the same result, but Spark would reshuffle rows that are already partitioned by provider.
    """
    subtotals_df = (
        published_df.selectExpr(
            "provider_id",
            "composite_score AS score",
            f"{is_office_visit(spec)} AS is_visit",
            "stack(2, category_key, NULL, NULL, payer_group) AS (category, payer)",
        )
        .groupBy("provider_id", "is_visit", "category", "payer")
        .agg(
            *map(
                expr, ["count(*) AS rows", "sum(score) AS total", "max(score) AS best"]
            )
        )
    )
    category_filter = "FILTER (WHERE NOT is_visit AND category IS NOT NULL)"
    return subtotals_df.groupBy("provider_id").agg(
        expr("max(best) FILTER (WHERE is_visit) AS office_visit_score"),
        expr(f"count(*) {category_filter} AS category_count"),
        expr("count(payer) FILTER (WHERE NOT is_visit) AS payer_count"),
        expr(
            f"sum(total) {category_filter} / sum(rows) {category_filter} AS mean_score"
        ),
        expr(f"max(best) {category_filter} AS best_score"),
        expr(
            f"min_by(category, struct(-{to_fixed_point('best')}, category)) {category_filter}"
        ).alias("best_category_key"),
    )


def build_payer_score_matrix(
    published_df: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Pivot to one row per provider and category, with a score column for each standard payer."""
    score_columns = (
        expr(
            f"max(if(payer_group = {literal(payer_code)}, composite_score, NULL))"
        ).alias(f"score_{payer_code.lower()}")
        for payer_code in spec.payers
    )
    other_payer_expr = f"if({is_in('payer_group', spec.payers)}, NULL, payer_group)"
    return published_df.groupBy("provider_id", "category_key").agg(
        *score_columns, expr(f"count(DISTINCT {other_payer_expr}) AS other_payers")
    )
