"""Build the two tables of a release: raw scores and published scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrade.functions.scores import IS_SCORED, is_office_visit
from caregrade.layout import CATEGORY_COLUMNS, SCORE_KEY
from caregrade.spec import ScoringSpec

IS_PUBLISHED = f"{IS_SCORED} AND score IS NOT NULL"
COMPOSITE_SCORE = "score * 100"
PUBLISHED_COLUMNS = (
    "provider_id",
    *CATEGORY_COLUMNS,
    "payer_group",
    f"{COMPOSITE_SCORE} AS composite_score",
)


def raw_scores(
    category_scores: DataFrame, visit_rows: DataFrame, spec: ScoringSpec
) -> DataFrame:
    """Return all category rows, scored or not, with office visits replaced by ``visit_rows``.

    Both sides of the union are distinct and differ in category name, so the result needs no
    deduplication.
    """
    return category_scores.filter(f"NOT {is_office_visit(spec)}").unionByName(
        visit_rows
    )


def publish_scores(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have a score, scaled by 100 without rounding or clamping."""
    return raw_df.filter(IS_PUBLISHED).selectExpr(*PUBLISHED_COLUMNS)


def best_scores(published_df: DataFrame) -> DataFrame:
    """Return each provider's highest published score per category key and payer."""
    return published_df.groupBy(*SCORE_KEY).agg(
        F.max("composite_score").alias("composite_score")
    )
