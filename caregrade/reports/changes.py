"""Compare two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from caregrade.frames import union_all
from caregrade.functions.scores import assign_band
from caregrade.functions.sql import case_when
from caregrade.layout import SCORE_KEY
from caregrade.operators.partitioning import assign_payer_buckets
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

# Smaller differences are floating-point noise.
_TOLERANCE = 1e-9


def join_release_scores(
    old: DataFrame, new: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Return each release's maximum score per provider, category and payer, or null if absent.

    A provider's standard-payer rows are co-located in one partition to improve shuffle compression.
    """
    combined_df = union_all(
        [
            old.selectExpr(*SCORE_KEY, "composite_score AS old_score"),
            new.selectExpr(*SCORE_KEY, "composite_score AS new_score"),
        ]
    )
    return (
        assign_payer_buckets(combined_df, spec)
        .groupBy(*SCORE_KEY, "_lane")
        .agg(
            F.max("old_score").alias("old_score"), F.max("new_score").alias("new_score")
        )
        .drop("_lane")
    )


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the scores that were added, removed, increased or decreased between releases."""
    change_type_expr = case_when(
        [
            ("old_score IS NULL", "'added'"),
            ("new_score IS NULL", "'removed'"),
            (f"new_score - old_score >= {_TOLERANCE}", "'up'"),
            (f"old_score - new_score >= {_TOLERANCE}", "'down'"),
        ]
    )
    return (
        join_release_scores(old, new)
        .selectExpr(
            *SCORE_KEY, f"{change_type_expr} AS change_type", "old_score", "new_score"
        )
        .filter("change_type IS NOT NULL")
    )


def find_band_changes(
    old: DataFrame, new: DataFrame, spec: ScoringSpec = STANDARD
) -> DataFrame:
    """Return the scores present in both releases whose score band changed."""
    return _add_score_bands(join_release_scores(old, new, spec)).filter(
        "old_band != new_band"
    )


def band_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count scores by old and new band; a null band means the score is absent from that release."""
    return (
        _add_score_bands(join_release_scores(old, new))
        .groupBy("old_band", "new_band")
        .agg(count("*").alias("score_count"))
    )


def _add_score_bands(score_pairs_df: DataFrame) -> DataFrame:
    return score_pairs_df.selectExpr(
        "*",
        f"{assign_band('old_score')} AS old_band",
        f"{assign_band('new_score')} AS new_band",
    )
