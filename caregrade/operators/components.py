"""Find connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never exceeds that of the input, and a chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from caregrade.operators.salting import with_salted_aggregate
from caregrade.sources.files import temporary_folder
from caregrade.sources.writers import materialize, write_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the root of its component, which is the node with the lowest ID.

    Both the input and the result have the columns ``node`` and ``parent``, with
    ``node > parent``; root nodes have no row. Each step is checkpointed to a temporary table to
    truncate lineage and tolerate executor loss. A checkpoint is deleted as soon as the next one
    is complete.
    """
    with ExitStack() as previous_cleanup:

        def checkpoint(df: DataFrame) -> DataFrame:
            with ExitStack() as current_cleanup:
                folder = current_cleanup.enter_context(
                    temporary_folder(df.sparkSession, "links")
                )
                checkpointed = write_table(df.distinct(), f"{folder}/links")
                previous_cleanup.close()
                previous_cleanup.enter_context(current_cleanup.pop_all())
            return checkpointed

        edges = checkpoint(edges.select("node", "parent"))
        while not _is_star_forest(edges):
            edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
        return materialize(edges, "roots")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    return (
        with_salted_aggregate(
            bidirectional_edges, "centre", "lowest", F.min, least("centre", "neighbour")
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "lowest AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to that node's minimum parent."""
    return with_salted_aggregate(
        edges, "node", "lowest", F.min, col("parent")
    ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
