"""Score and audit in one job, publishing a candidate only if it passes a row count check.

An empty or truncated source scores without errors but produces far fewer rows. The quality gate
detects this by comparing the stored candidate's audit counts with those of the current release.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from caregrade.audits.release import compute_release_counts
from caregrade.frames import union_with_label
from caregrade.functions.sql import literal
from caregrade.plans.publishing import publish
from caregrade.sources import releases
from caregrade.sources.readers import read_location
from caregrade.sources.releases import Release, ReleaseWithheld
from caregrade.sources.writers import write_table

logger = logging.getLogger(__name__)

MAX_ALLOWED_DROP = Decimal("0.10")

_COMPARISON_TABLE = "comparison"


@dataclass(frozen=True)
class ReleaseReview:
    """A stored candidate and its :func:`compare_counts` result against the previous release."""

    candidate: Release
    comparison: DataFrame


class CandidateRejected(ReleaseWithheld):
    """Raised when a candidate's counts drop too far. It stays stored, accessible via ``review``."""

    def __init__(self, message: str, review: ReleaseReview) -> None:
        super().__init__(message)
        self.review = review


def publish_gated(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    max_drop: Decimal | float = MAX_ALLOWED_DROP,
    **publish_options: object,
) -> ReleaseReview:
    """Score a candidate and promote it unless an audit count drops by more than ``max_drop``.

    Both releases are audited from their stored tables. The comparison and the decision are
    written alongside the candidate before promotion. The first release always passes.

    Args:
        spark: The Spark session.
        locations: The location of each of the eleven scoring sources.
        output: The directory or ``table:<database>`` whose release the candidate may replace.
        max_drop: The maximum allowed drop as a fraction of the current count, from 0 to 1.
        publish_options: Keyword arguments for :func:`~caregrade.plans.publishing.publish`,
            such as ``spec``.

    Raises:
        CandidateRejected: The check failed and the current release is unchanged. If the drop is
            legitimate, publish the candidate with :func:`~caregrade.sources.releases.promote`.
    """
    max_drop = _to_decimal(max_drop)
    # Each review is stored with its own run, so never resume an earlier candidate.
    publish_options |= {"make_current": True, "hold": True, "resume": False}
    candidate = publish(spark, locations, output, "overwrite", **publish_options)
    comparison_df = compare_counts(
        releases.find_release(spark, output), candidate, max_drop
    )
    location = releases.get_table_location(output, candidate.run, _COMPARISON_TABLE)
    review = ReleaseReview(candidate, write_table(comparison_df, location))

    failure_count = review.comparison.filter("NOT passed").count()
    if failure_count:
        reason = f"{failure_count} of its counts fell by more than {max_drop:%}; see {location}"
        raise CandidateRejected(f"{candidate.run} was not published: {reason}", review)
    releases.promote(spark, output, candidate.run)
    logger.info(
        "%s passed its audit and is the current release of %s", candidate.run, output
    )
    return review


def read_review(spark: SparkSession, target: str, run: str) -> ReleaseReview:
    """Read the review of a gated run, whether it passed or failed."""
    candidate = releases.read_release(spark, target, run)
    location = releases.get_table_location(target, run, _COMPARISON_TABLE)
    return ReleaseReview(candidate, read_location(spark, location))


def compare_counts(
    current: Release | None,
    candidate: Release,
    max_drop: Decimal | float = MAX_ALLOWED_DROP,
) -> DataFrame:
    """Compare audit counts for each ``metric`` and ``care_level`` present in either release.

    ``current_total`` and ``candidate_total`` default to 0 when missing. ``passed`` is true unless
    the count drops by more than ``max_drop``, using exact decimal arithmetic. ``promoted`` is the
    same on every row and is true only if all rows passed.
    """
    sides = {"current": current, "candidate": candidate}
    counts = {
        side: compute_release_counts(release.raw, release.published)
        for side, release in sides.items()
        if release
    }
    tolerance = f"{literal(_to_decimal(max_drop))} * current_total"
    return (
        union_with_label(counts, "side")
        .groupBy("metric", "care_level")
        .pivot("side", list(sides))
        .sum("total")
        .selectExpr(
            "metric",
            "care_level",
            *(f"nvl({side}, 0) AS {side}_total" for side in sides),
        )
        .selectExpr("*", f"current_total - candidate_total <= {tolerance} AS passed")
        .selectExpr("*", "bool_and(passed) OVER () AS promoted")
    )


def _to_decimal(value: Decimal | float) -> Decimal:
    if not 0 <= value <= 1:
        raise ValueError(f"the allowed fall must be a share from 0 to 1, not {value}")
    return Decimal(str(value))
