"""Entity resolution: find provider IDs that belong to the same clinician."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from caregrade.layout import PEER_GROUP
from caregrade.operators.components import find_connected_components
from caregrade.operators.salting import with_salted_aggregate


def group_providers_by_identity(quality_detail: DataFrame) -> DataFrame:
    """Group providers into connected components linked by shared NPIs.

    Each provider is linked only to the minimum provider ID with the same NPI, so an NPI shared
    by n providers produces n - 1 edges. The group ID is the component's minimum provider ID.
    """
    with_npi_df = quality_detail.filter("npi != '' AND provider_id IS NOT NULL")
    npi_nodes_df = with_npi_df.selectExpr("npi", "provider_id AS node").distinct()
    edges_df = with_salted_aggregate(npi_nodes_df, "npi", "parent", F.min, col("node"))
    components_df = find_connected_components(edges_df.filter("node > parent"))
    providers_df = quality_detail.selectExpr("provider_id AS node").dropna().distinct()
    members_df = providers_df.join(components_df, "node", "left").selectExpr(
        "node AS provider_id", "coalesce(parent, node) AS group_id"
    )
    with_size_df = with_salted_aggregate(
        members_df, "group_id", "group_size", F.sum, lit(1)
    )
    return with_size_df.select("provider_id", "group_id", "group_size")


def find_identity_score_gaps(
    published_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return the score range for each (clinician, category, payer) published under multiple IDs."""
    return (
        published_df.join(groups_df.filter("group_size > 1"), "provider_id")
        .groupBy("group_id", *PEER_GROUP)
        .agg(
            count_distinct("provider_id").alias("provider_count"),
            F.min("composite_score").alias("lowest_score"),
            F.max("composite_score").alias("highest_score"),
        )
        .filter("provider_count > 1")
    )
