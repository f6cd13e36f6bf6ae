"""Partitioning for rows that will be expanded or read many times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caregrade.operators.lanes import BUCKET_KEY, payer_bucket
from caregrade.spec import ScoringSpec

# A few bytes in the provider table expand to about sixty score rows of a hundred bytes each.
SCORE_TABLE_GROWTH_FACTOR = 1000

# A score row takes a few bytes on disk, and over a hundred when grouped or sorted.
_GROUPING_GROWTH_FACTOR = 16
_PARTITION_BYTES = 128 * 2**20
# The size Spark reports for a table without statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def repartition_by_provider(
    df: DataFrame, source_df: DataFrame, growth_factor: int = SCORE_TABLE_GROWTH_FACTOR
) -> DataFrame:
    """Hash-partition by provider; use only when the row count per provider is already bounded."""
    return df.repartition(
        estimate_partition_count(source_df, growth_factor), "provider_id"
    )


def repartition_by_bucket(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Hash-partition by provider and bucket, sized for the expanded scores of ``providers``."""
    return df.repartition(
        estimate_partition_count(providers, SCORE_TABLE_GROWTH_FACTOR), *BUCKET_KEY
    )


def assign_payer_buckets(scores: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Add the ``_lane`` bucket column and hash-partition evenly by provider and bucket.

    The partition count scales with the size of the source tables. Grouping by provider, bucket
    and any other columns then needs no further shuffle, and holds only one partition's groups in
    memory.
    """
    bucketed_df = scores.selectExpr("*", payer_bucket("payer_group", spec))
    return bucketed_df.repartition(
        estimate_partition_count(scores, _GROUPING_GROWTH_FACTOR), *BUCKET_KEY
    )


def fills_tasks(providers: DataFrame) -> bool:
    """Return whether the estimated score size is known and gives every core a sizeable task."""
    size_bytes = estimate_source_bytes(providers)
    bytes_per_core = (
        size_bytes
        * SCORE_TABLE_GROWTH_FACTOR
        // providers.sparkSession.sparkContext.defaultParallelism
    )
    return size_bytes < _UNKNOWN_SIZE_BYTES and bytes_per_core >= _PARTITION_BYTES // 4


def estimate_partition_count(source_df: DataFrame, growth_factor: int) -> int:
    """Estimate the partitions needed for ``growth_factor`` times the input size of ``source_df``.

    Adaptive query execution (AQE) would size partitions by the data before expansion, which
    greatly underestimates the work; an explicit count keeps it from coalescing them. Falls back
    to ``spark.sql.shuffle.partitions`` when the size is unknown.
    """
    spark = source_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = estimate_source_bytes(source_df)
    required_partitions = (
        shuffle_partitions
        if size_bytes >= _UNKNOWN_SIZE_BYTES
        else size_bytes * growth_factor // _PARTITION_BYTES
    )
    num_partitions = max(required_partitions, 2 * spark.sparkContext.defaultParallelism)
    # Spark drops a repartition that matches the preceding shuffle, which AQE may then coalesce.
    return num_partitions + (num_partitions == shuffle_partitions)


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the sizes of the tables that ``df`` reads; Spark's own join estimate is their product."""
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
