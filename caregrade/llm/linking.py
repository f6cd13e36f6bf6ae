"""Cluster similar sets into connected components, using shared buckets to find candidate pairs.

Oversized buckets are first pruned with an exact filter. The first pass compares every member of a
bucket with the bucket's pivot, which resolves a cluster of near-duplicates in linear time. After
that, only pairs in different components can change the result, and the second pass checks all of
them. Bucket sizes are therefore never capped and no edge is lost.

Both passes run in tiles of bounded size. Each task generates its pairs and prefilters them on
compact sketches. Full sets are fetched only for the remaining candidates, once per tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caregrade.llm.batches import map_batches
from caregrade.llm.crowds import find_shared_buckets, prune_oversized_buckets
from caregrade.llm.tables import Store, broadcast_if_small
from caregrade.llm.tiles import iter_tile_pairs, union_pairs
from caregrade.llm.words import sorted_distinct
from caregrade.operators.components import find_connected_components
from caregrade.operators.salting import with_salted_aggregate

_PAIR_COLUMNS = ("lefts", "rights")
_LINKS_SCHEMA = pa.schema([("node", pa.int64()), ("parent", pa.int64())])

# Takes a set's index and its candidates' indices, and returns a mask of the similar candidates.
Verifier = Callable[[int, np.ndarray], np.ndarray]


class ComparisonStrategy(NamedTuple):
    """Set comparison functions and per-task size limits.

    ``screen(sketches, lefts, rights, buckets)`` takes a byte matrix with one row per set and pairs
    of row indices, and selects the pairs that may be similar. ``buckets`` holds the bucket that
    generated each pair, or is None if each pair is checked only once. ``verifier`` takes a tile's
    sets as sorted arrays and returns an exact test for Jaccard similarity >= ``threshold``.

    A tile has about ``tile_sets`` sets, or ``tile_elements`` elements, on each side.
    Buckets larger than ``crowd_size`` are pruned.
    """

    screen: Callable[
        [np.ndarray, np.ndarray, np.ndarray, np.ndarray | None], np.ndarray
    ]
    verifier: Callable[[list[np.ndarray]], Verifier]
    threshold: float
    crowd_size: int = 64
    tile_sets: int = 256
    tile_elements: int = 2**20


def cluster_similar_sets(
    sketches: DataFrame,
    members: DataFrame,
    fetch_sets: Callable[[DataFrame], DataFrame],
    comparison: ComparisonStrategy,
    store: Store,
) -> DataFrame:
    """Map each linked ``node`` to ``parent``, the lowest node in its connected component.

    ``sketches`` has ``node``, ``size`` and a fixed-length binary ``sketch``, and ``members`` has
    ``bucket`` and ``node``. ``fetch_sets`` adds ``elements`` to the given nodes: sorted 64-bit
    integers serialized as bytes. Both sides of each skewed join are materialized or plain rows, so
    that adaptive query execution can split the skewed partitions.
    """
    members = find_shared_buckets(members, store)
    node_attrs = store(_assign_cells(sketches, members, comparison, store))
    sets = store(fetch_sets(node_attrs.select("node")))
    pruned = prune_oversized_buckets(
        members, sets, comparison.threshold, comparison.crowd_size, store
    )

    def find_edges(tile_members: DataFrame, by_bucket: bool) -> DataFrame:
        candidate_pairs = store(_screen_pairs(tile_members, comparison, by_bucket))
        return _verify(candidate_pairs, sets, comparison, store)

    non_pivots = (pruned.members() if pruned else members).filter("node != pivot")
    roots = find_connected_components(
        find_edges(_assign_pivot_tiles(non_pivots, node_attrs), by_bucket=False)
    )

    unresolved = pruned.unsettled_members(roots, store) if pruned else members
    non_pivots = unresolved.filter("node != pivot AND n > 2")
    tile_members = assign_cross_component_tiles(
        non_pivots, roots, comparison.tile_sets, store, node_attrs
    )
    return find_connected_components(
        roots.unionByName(find_edges(tile_members, by_bucket=True))
    )


def assign_component_ids(
    df: DataFrame, nodes: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Add ``component_id``, the lowest ``doc_id`` in each row's component, and the ``kept`` flag.

    ``nodes`` maps each linkable ``digest`` to its ``node``. Unmatched rows are singletons.
    """
    groups = nodes.join(roots, "node", "left").select(
        "digest", coalesce("parent", "node").alias("group")
    )
    grouped = store(df.join(store(groups), "digest", "left"))
    min_doc_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("lowest"))
    component_id = coalesce("lowest", "doc_id")
    return grouped.join(store(min_doc_ids), "group", "left").select(
        *df.drop("digest").columns,
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "group",
    )


def _assign_cells(
    sketches: DataFrame,
    members: DataFrame,
    comparison: ComparisonStrategy,
    store: Store,
) -> DataFrame:
    """Assign each candidate a ``cell``: its lowest pivot, salted to bound the partition size.

    Pairs within a large cluster of similar sets span only a few cells, so verifying by cell pair
    shuffles each set a few times rather than once per candidate pair.
    """
    min_pivots = broadcast_if_small(
        store(members.groupBy("node").agg(F.min("pivot").alias("home")))
    )
    weight = greatest("size", lit(comparison.tile_elements // comparison.tile_sets))
    with_load = with_salted_aggregate(
        store(sketches.join(min_pivots, "node")), "home", "load", F.sum, weight
    )
    salt = _node_salt(ceil(col("load") / comparison.tile_elements))
    return with_load.select("node", "sketch", xxhash64("home", salt).alias("cell"))


def _assign_pivot_tiles(non_pivots: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Pair each pivot with the members of its buckets, using one tile per pivot and cell."""
    pairs = non_pivots.select("pivot", "node").distinct().join(node_attrs, "node")
    return (
        pairs.select(
            xxhash64("pivot", "cell").alias("tile"),
            expr("stack(2, pivot, -1, node, 1) AS (node, side)"),
        )
        .distinct()
        .withColumns({"bucket": lit(0).cast("long"), "component": col("node")})
        .join(node_attrs, "node")
    )


def assign_cross_component_tiles(
    non_pivots: DataFrame,
    roots: DataFrame,
    tile_sets: int,
    store: Store,
    node_attrs: DataFrame | None = None,
) -> DataFrame:
    """Assign tiles that cover all pairs in each bucket, except those within its largest component.

    Returns ``bucket``, ``tile``, ``node``, its ``component`` according to ``roots``, and ``side``:
    -1 or 1 for the two sides of a tile, or 0 where a salted partition is compared with itself.
    ``node_attrs`` is joined before nodes are replicated to tiles, so that join is linear in the
    bucket size.
    """
    labelled = store(
        non_pivots.join(roots, "node", "left").select(
            "bucket", "node", coalesce("parent", "node").alias("component")
        )
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            ceil(F.max("count") / tile_sets).alias("inner"),
            ceil((F.sum("count") - F.max("count")) / tile_sets).alias("outer"),
        )
        .filter("outer > 0")
    )
    num_inner = col("inner")
    num_outer = col("outer")
    in_largest = expr("component = largest")
    salt = when(in_largest, num_outer + _node_salt(num_inner)).otherwise(
        _node_salt(num_outer)
    )
    num_replicas = when(in_largest, num_outer).otherwise(num_outer + num_inner)
    members = labelled.join(store(unresolved_buckets), "bucket")
    attr_cols = []
    if node_attrs is not None:
        members = members.join(node_attrs, "node")
        attr_cols = node_attrs.drop("node").columns
    return members.withColumn(
        "other", explode(sequence(lit(0), num_replicas - 1))
    ).select(
        "bucket",
        xxhash64(least(salt, "other"), greatest(salt, "other")).alias("tile"),
        "node",
        "component",
        signum(salt - col("other")).cast("int").alias("side"),
        *attr_cols,
    )


def _node_salt(num_salts: Column) -> Column:
    return pmod(xxhash64("node"), num_salts)


def _screen_pairs(
    tile_members: DataFrame, comparison: ComparisonStrategy, by_bucket: bool
) -> DataFrame:
    """Return the pairs that pass the sketch prefilter, as ``lefts`` and ``rights`` per cell pair."""

    def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            members = batch["seats"].flatten()
            side, node, component, cell = (
                members.field(name).to_numpy()
                for name in ("side", "node", "component", "cell")
            )
            sketches = np.frombuffer(
                b"".join(members.field("sketch").to_pylist()), np.uint8
            )
            sketches = sketches.reshape(len(members), -1)
            tile_sizes = batch["seats"].value_lengths().to_numpy()
            bucket = batch["bucket"].to_numpy().repeat(tile_sizes)
            for pairs in iter_tile_pairs(side, tile_sizes):
                pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
                pair_buckets = bucket[pairs[0]] if by_bucket else None
                pairs = pairs[:, comparison.screen(sketches, *pairs, pair_buckets)]
                if pairs.size:
                    yield _group_pairs_by_cell(node[pairs], cell[pairs])

    member = struct("side", "node", "component", "cell", "sketch")
    tiles = tile_members.groupBy("bucket", "tile").agg(
        sort_array(collect_list(member)).alias("seats")
    )
    schema = "low_cell long, high_cell long, lefts array<long>, rights array<long>"
    return map_batches(tiles, schema, screen_tiles)


def _group_pairs_by_cell(nodes: np.ndarray, cells: np.ndarray) -> dict:
    pairs = pa.table(
        [cells.min(0), cells.max(0), *nodes], ["low", "high", "left", "right"]
    )
    aggs = [("left", "list"), ("right", "list")]
    grouped = (
        pairs.group_by(["low", "high"], use_threads=False)
        .aggregate(aggs)
        .combine_chunks()
    )
    columns = (
        grouped.select(["low", "high", "left_list", "right_list"])
        .to_batches()[0]
        .columns
    )
    return dict(zip(("low_cell", "high_cell", *_PAIR_COLUMNS), columns, strict=True))


def _verify(
    candidate_pairs: DataFrame,
    sets: DataFrame,
    comparison: ComparisonStrategy,
    store: Store,
) -> DataFrame:
    """Verify candidate pairs on their full sets and return a spanning forest for each tile."""

    def verify_tile(pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        order = tile_sets["node"].to_numpy().argsort()
        nodes = tile_sets["node"].to_numpy()[order]
        packed = tile_sets["elements"].to_numpy()[order]
        is_similar = comparison.verifier(
            [np.frombuffer(elements, np.uint64) for elements in packed]
        )
        lefts, rights = (
            nodes.searchsorted(pc.list_flatten(pairs[side])) for side in _PAIR_COLUMNS
        )
        lefts, rights = np.divmod(
            sorted_distinct(lefts * len(nodes) + rights), len(nodes)
        )

        roots, (unique_lefts, starts) = np.arange(len(nodes)), np.unique(
            lefts, return_index=True
        )
        for left, candidates in zip(
            unique_lefts, np.split(rights, starts[1:]), strict=True
        ):
            if len(unconnected := candidates[roots[candidates] != roots[left]]):
                matches = unconnected[is_similar(left, unconnected)]
                union_pairs(roots, np.stack((np.full_like(matches, left), matches)))
        has_parent = nodes != nodes[roots]
        return pa.table(
            [nodes[has_parent], nodes[roots][has_parent]], schema=_LINKS_SCHEMA
        )

    tile_keys = ["low_cell", "high_cell"]
    distinct_nodes = array_distinct(flatten(collect_list(array_union(*_PAIR_COLUMNS))))
    tile_nodes = candidate_pairs.groupBy(*tile_keys).agg(
        explode(distinct_nodes).alias("node")
    )
    sets_by_tile = broadcast_if_small(store(tile_nodes)).join(sets, "node")
    cogrouped = candidate_pairs.groupBy(*tile_keys).cogroup(
        sets_by_tile.groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(verify_tile, "node long, parent long")
