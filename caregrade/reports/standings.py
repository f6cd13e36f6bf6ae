"""Provider rankings and benchmarks within peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, percentile_approx

from caregrade.functions.scores import to_fixed_point
from caregrade.layout import PEER_GROUP, SCORE_KEY
from caregrade.operators.ranking import quantiles_of_ranked, rank_in_groups
from caregrade.operators.release import best_scores
from caregrade.operators.roster import distinct_specialties
from caregrade.operators.top_k import top_k

_QUARTILES = {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75}
_TIER_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def category_leaders(published: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top providers per category and payer, breaking ties by lowest provider ID."""
    order_by = [expr(to_fixed_point("composite_score")).desc(), "provider_id"]
    leaders = top_k(best_scores(published), PEER_GROUP, order_by, top_n)
    return leaders.select(*PEER_GROUP, "place", "provider_id", "composite_score")


def peer_percentiles(published: DataFrame) -> DataFrame:
    """Compute each provider's exact rank and percentile within its category and payer."""
    return rank_in_groups(
        best_scores(published), PEER_GROUP, "composite_score"
    ).selectExpr(
        *SCORE_KEY,
        "composite_score",
        "group_size AS peer_count",
        "rank AS peer_rank",
        "100 * (group_size - rank + 1) / group_size AS percentile",
    )


def compute_specialty_benchmarks(
    published: DataFrame, provider_specialties: DataFrame
) -> DataFrame:
    """Compute the mean and exact quartiles of provider mean scores for each specialty."""
    provider_means = (
        published.groupBy("provider_id")
        .agg(avg("composite_score").alias("score"))
        .join(distinct_specialties(provider_specialties).hint("merge"), "provider_id")
    )
    return (
        rank_in_groups(provider_means, ["specialty_id"], "score")
        .groupBy("specialty_id", "group_size")
        .agg(
            avg("score").alias("mean_score"),
            *map(expr, quantiles_of_ranked("score", _QUARTILES)),
        )
        .withColumnRenamed("group_size", "provider_count")
    )


def estimate_score_quantiles(published: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate tier cutoffs per category, with a relative rank error of at most 1/``accuracy``."""
    quantiles = percentile_approx(
        "composite_score", list(_TIER_QUANTILES.values()), accuracy
    )
    return (
        published.groupBy("category_key")
        .agg(count("*").alias("row_count"), quantiles.alias("cuts"))
        .selectExpr(
            "category_key",
            "row_count",
            *(f"cuts[{index}] AS {name}" for index, name in enumerate(_TIER_QUANTILES)),
        )
    )
