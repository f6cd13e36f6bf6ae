"""Uniqueness and completeness checks on the (provider, category, payer) grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from caregrade.frames import union_with_label
from caregrade.layout import SCORE_KEY

_CONFLICT_COLUMNS = {
    "credential_count": "is_md_do",
    "name_count": "category_name",
    "level_count": "care_level",
    "cost_count": "cost",
}


def incomplete_payers(pillar_scores: DataFrame, expected: int) -> DataFrame:
    """Return the (provider, category) pairs with fewer than ``expected`` rows."""
    return (
        pillar_scores.groupBy("provider_id", "category_key")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") < expected)
    )


def grain_check(
    stages: Mapping[str, DataFrame], keys: Sequence[str] = SCORE_KEY
) -> DataFrame:
    """Compare each stage's row count with its distinct key count, including null keys."""
    counts_by_stage = {
        name: df.groupBy(*keys)
        .agg(count("*").alias("rows"))
        .selectExpr("coalesce(sum(rows), 0) AS row_count", "count(*) AS key_count")
        for name, df in stages.items()
    }
    return union_with_label(counts_by_stage, "stage").selectExpr(
        "*", "row_count = key_count AS is_unique"
    )


def grain_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find duplicate (provider, category, payer) keys and summarize their conflicting values.

    Duplicates are rare, so filter to them before counting distinct values. Each column is
    wrapped in a struct so that null counts as a distinct value.
    """
    rows_per_key = count("*").over(Window.partitionBy(*SCORE_KEY))
    return (
        raw_df.withColumn("row_count", rows_per_key)
        .filter("row_count > 1")
        .groupBy(*SCORE_KEY, "row_count")
        .agg(
            *(
                expr(f"count(DISTINCT struct({c})) AS {name}")
                for name, c in _CONFLICT_COLUMNS.items()
            ),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
        )
    )
