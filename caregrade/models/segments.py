"""Cluster providers into segments with similar pillar profiles.

Uses Lloyd's k-means, initialized from equal-sized tiers ordered by total standardized score. This
makes the result deterministic without a seed, and never worse than simply tiering the providers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from caregrade.functions.scores import to_fixed_point
from caregrade.functions.sql import array, case_when, literal
from caregrade.models.errors import ConvergenceError
from caregrade.operators.ranking import rank_in_groups
from caregrade.sources.writers import materialize

logger = logging.getLogger(__name__)

Point = Sequence[float]

# Squared distances up to this value are treated as floating-point error between identical points.
_SAME_POINT_TOLERANCE = 1e-18


@dataclass(frozen=True)
class Segment:
    """A segment's number, provider count, and centroid as a z-score per column."""

    number: int
    size: int
    centre: dict[str, float]


@dataclass(frozen=True)
class Segmentation:
    """Each provider's ``segment`` assignment and a summary of each segment."""

    rows: DataFrame
    segments: list[Segment]


def provider_segments(
    profile: DataFrame,
    num_segments: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> Segmentation:
    """Cluster providers into ``num_segments`` segments, numbered in order of lowest provider ID.

    Converges once the fraction of providers closer to another segment's centroid is at most
    ``tolerance``, and raises ``ConvergenceError`` if that takes more than ``max_passes``
    iterations. Each iteration runs one aggregation and collects only the cluster summaries.
    """
    feature_cols = [name for name in profile.columns if name != "provider_id"]
    points = _standardize(materialize(profile, "profile"), feature_cols)
    ranked = rank_in_groups(
        points.selectExpr("*", f"{' + '.join(feature_cols)} AS total"), [], "total"
    )
    tier = f"(rank - 1) * {num_segments} div group_size"
    centroids = _compute_centroids(
        _summarize_clusters(ranked, feature_cols, tier),
        points,
        feature_cols,
        num_segments,
    )
    if not centroids:
        return Segmentation(points.selectExpr("provider_id", "1 AS segment"), [])

    assignment = _nearest_centroid(feature_cols, centroids)
    clusters = _summarize_clusters(points, feature_cols, assignment)
    for _ in range(max_passes):
        centroids = _compute_centroids(clusters, points, feature_cols, num_segments)
        updated = _summarize_clusters(
            points,
            feature_cols,
            _nearest_centroid(feature_cols, centroids),
            previous=assignment,
        )
        reassigned_fraction = sum(row.moved for row in updated) / sum(
            row.size for row in updated
        )
        if reassigned_fraction <= tolerance and len(clusters) == len(centroids):
            break
        assignment, clusters = _nearest_centroid(feature_cols, centroids), updated
    else:
        raise ConvergenceError(
            f"the segments have not settled after {max_passes} passes"
        )

    segment_expr = case_when(
        (f"cluster = {row.cluster}", str(n)) for n, row in enumerate(clusters, start=1)
    )
    segments = [
        Segment(number, row.size, dict(zip(feature_cols, row.centre, strict=True)))
        for number, row in enumerate(clusters, start=1)
    ]
    for segment in segments:
        logger.info("%s", segment)
    assigned = points.selectExpr("provider_id", f"{assignment} AS cluster")
    return Segmentation(
        assigned.selectExpr("provider_id", f"{segment_expr} AS segment"), segments
    )


def _standardize(profile: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    stats = profile.selectExpr(
        *(
            f"struct(avg({c}), stddev_pop({c}), {to_fixed_point(f'min({c})')} < {to_fixed_point(f'max({c})')})"
            for c in feature_cols
        )
    ).first()
    return profile.selectExpr(
        "provider_id",
        *(
            (
                f"({c} - {literal(mean)}) / {literal(stddev)} AS {c}"
                if has_variance
                else f"0D AS {c}"
            )
            for c, (mean, stddev, has_variance) in zip(feature_cols, stats, strict=True)
        ),
    )


def _summarize_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    assignment: str,
    previous: str = "NULL",
) -> list[Row]:
    """Collect each cluster's size, centroid and reassignment count, sorted by lowest provider ID."""
    clusters = (
        points.selectExpr("*", f"{assignment} AS cluster", f"{previous} AS previous")
        .groupBy("cluster")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(cluster != previous) AS moved"),
            expr("min(provider_id) AS lowest_provider"),
            expr(f"{array(f'avg({c})' for c in feature_cols)} AS centre"),
        )
    )
    return sorted(clusters.collect(), key=lambda row: row.lowest_provider)


def _compute_centroids(
    clusters: list[Row],
    points: DataFrame,
    feature_cols: Sequence[str],
    num_segments: int,
) -> list[Point]:
    """Return up to ``num_segments`` centroids, reseeding empty clusters with the farthest points."""
    centroids = [row.centre for row in clusters]
    while 0 < len(centroids) < num_segments:
        with_distance = points.selectExpr(
            "*", f"array_min({_squared_distances(feature_cols, centroids)}) AS distance"
        )
        farthest = with_distance.orderBy(desc("distance"), "provider_id").first()
        if farthest.distance <= _SAME_POINT_TOLERANCE:
            break
        centroids.append([farthest[c] for c in feature_cols])
    return centroids


def _nearest_centroid(feature_cols: Sequence[str], centroids: Sequence[Point]) -> str:
    distances = _squared_distances(feature_cols, centroids)
    return f"array_position({distances}, array_min({distances}))"


def _squared_distances(feature_cols: Sequence[str], centroids: Sequence[Point]) -> str:
    def squared_distance(centroid: Point) -> str:
        diffs = (
            f"({c} - {literal(value)})"
            for c, value in zip(feature_cols, centroid, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array(map(squared_distance, centroids))
