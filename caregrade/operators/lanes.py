"""Bucket rows by payer to mitigate skew from providers with many payer codes.

A provider has a score for every category and payer, and its cost rows can contain any number of
non-standard payers. Its rows are therefore bucketed by payer, in the ``_lane`` column. Bucket 0
holds the standard and blank payers, which is all that most providers have, and every other payer
is hashed to an extra bucket. Work is partitioned by provider and bucket, and payer-independent
data is replicated to each bucket that the provider uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from caregrade.functions.sql import is_in
from caregrade.spec import ScoringSpec

BUCKET_KEY = ("provider_id", "_lane")

_NONSTANDARD_PAYER_BUCKETS = 4096


def payer_bucket(payer_col: str, spec: ScoringSpec) -> str:
    """Return a SQL expression for the bucket of a payer column, aliased as ``_lane``."""
    return f"if({_is_nonstandard_payer(payer_col, spec)}, 1 + pmod(hash({payer_col}), {_NONSTANDARD_PAYER_BUCKETS}), 0) AS _lane"


def find_extra_buckets(cost_scores: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Collect the non-zero buckets into ``_lanes`` for the few providers that have any."""
    return (
        cost_scores.filter(_is_nonstandard_payer("payer_group", spec))
        .selectExpr("provider_id", payer_bucket("payer_group", spec))
        .groupBy("provider_id")
        .agg(collect_set("_lane").alias("_lanes"))
    )


def replicate_to_buckets(df: DataFrame, extra_buckets: DataFrame) -> DataFrame:
    """Replicate each row to bucket 0 and its provider's buckets from :func:`find_extra_buckets`."""
    return df.join(extra_buckets.hint("merge"), "provider_id", "left").selectExpr(
        "* EXCEPT (_lanes)",
        "_lanes IS NULL AS _sole_lane",
        "explode(concat(array(0), coalesce(_lanes, array()))) AS _lane",
    )


def join_on_buckets(
    replicated_df: DataFrame, payer_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Join replicated rows to payer rows by bucket, emulating a left join on provider."""
    flagged_payer_df = payer_df.withColumn("_found", lit(True))
    return (
        replicated_df.join(
            flagged_payer_df.hint("merge"), [*BUCKET_KEY, *join_keys], "left"
        )
        .filter("_found OR _sole_lane")
        .drop("_found", "_sole_lane")
    )


def _is_nonstandard_payer(payer_col: str, spec: ScoringSpec) -> str:
    return f"NOT {is_in(payer_col, ('', *spec.payers))}"
