"""Prune oversized buckets with an exact prefix filter on each set's rarest elements.

Pages built from one template share most of their elements, so they land in the same buckets
without meeting the similarity threshold. With elements sorted by ascending frequency, the overlap
of two sets is bounded by their suffixes from the first element they share. Each element of a set
therefore has a ``reach``: the size of the largest similar set for which it can be that first shared
element. Only elements with a feasible reach form the set's prefix. Most do not qualify, and none
do if the set has more unique elements than the threshold allows.

The few sets that share a rare prefix element get a bucket of their own. A set stays in its
oversized buckets only if its prefix also has a frequent element. Neither step loses a similar pair.
See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    monotonically_increasing_id,
    struct,
)

from caregrade.frames import union_all
from caregrade.llm.batches import (
    map_batches,
    map_groups,
    offsets,
    segment_ids,
    segment_positions,
)
from caregrade.llm.packed_rows import route_to_shards
from caregrade.llm.tables import Store, broadcast_if_small

# Relax bounds by this much so that rounding error cannot prune a pair exactly on a bound.
_ROUNDING_TOLERANCE = 1e-6
_SHARD_ELEMENTS = 2**18
_BLOCKS_SCHEMA = "nodes array<long>, sizes array<long>, total long, packed binary"
_COUNTS_SCHEMA = "block long, elements array<long>, holders array<long>"
_POSTINGS_SCHEMA = "node long, size long, element long, holders long, reach long"


class PrunedBuckets(NamedTuple):
    """Bucket membership after pruning.

    ``sparse`` contains the members of small buckets, ``crowded`` the members left in oversized
    buckets, and ``holds`` the postings of the frequent prefix elements that keep them there.
    """

    sparse: DataFrame
    crowded: DataFrame
    holds: DataFrame

    def members(self) -> DataFrame:
        """Return all members, with the schema of :func:`find_shared_buckets`."""
        return self.sparse.unionByName(self.crowded)

    def unsettled_members(self, roots: DataFrame, store: Store) -> DataFrame:
        """Like :meth:`members`, but skip oversized-bucket members that cannot link components.

        Such a member is kept only if one of its elements in ``holds`` spans several components.
        """
        component = coalesce("parent", "node")
        bridging_elements = store(
            self.holds.join(roots, "node", "left")
            .groupBy("element")
            .agg((F.min(component) != F.max(component)).alias("is_contested"))
            .filter("is_contested")
        )
        active_nodes = (
            self.holds.join(broadcast_if_small(bridging_elements), "element")
            .select("node")
            .distinct()
        )
        return self.sparse.unionByName(
            self.crowded.join(active_nodes, "node", "left_semi")
        )


def find_shared_buckets(
    members: DataFrame, store: Store, pivot: Column | None = None
) -> DataFrame:
    """Return ``bucket``, ``node``, ``pivot`` and bucket size ``n`` for buckets of two or more.

    The pivot is the bucket's minimum node, unless another aggregate expression is given.
    """
    pivot = F.min("node") if pivot is None else pivot
    bucket_stats = members.groupBy("bucket").agg(
        pivot.alias("pivot"), count("*").alias("n")
    )
    shared_buckets = broadcast_if_small(store(bucket_stats.filter("n > 1")))
    return store(members.select("bucket", "node").join(shared_buckets, "bucket"))


def prune_oversized_buckets(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    max_bucket_size: int,
    store: Store,
) -> PrunedBuckets | None:
    """Prune buckets with more than ``max_bucket_size`` members; return None if there are none.

    Every pair that shared a bucket and has a Jaccard similarity of at least ``threshold`` either
    still shares all the same buckets or shares a rare element's bucket, which has a negative id.
    """
    oversized = members.filter(col("n") > max_bucket_size)
    oversized_nodes = store(oversized.select("node").distinct())
    if oversized_nodes.isEmpty():
        return None
    candidate_sets = sets.join(broadcast_if_small(oversized_nodes), "node")
    postings = store(build_prefix_index(candidate_sets, threshold, store))

    is_rare = col("holders") <= max_bucket_size
    rare_postings = postings.filter(is_rare).withColumn(
        "bucket", col("element").bitwiseOR(-(2**63))
    )
    size_bounds = (
        postings.filter(~is_rare)
        .groupBy("element")
        .agg(F.min("size").alias("smallest"), F.max("reach").alias("furthest"))
    )
    with_bounds = postings.join(broadcast_if_small(store(size_bounds)), "element")
    frequent_postings = store(
        with_bounds.filter("reach >= smallest AND size <= furthest")
    )

    # The set with the most slack (reach - size) is similar to the most sets, so it is the best pivot.
    retained_nodes = frequent_postings.groupBy("node").agg(
        F.max(col("reach") - col("size")).alias("spare")
    )
    pivot = max_by("node", struct("spare", "node"))
    pruned = store(
        oversized.select("bucket", "node").join(store(retained_nodes), "node")
    )
    return PrunedBuckets(
        sparse=union_all(
            [
                members.filter(col("n") <= max_bucket_size),
                find_shared_buckets(rare_postings, store),
            ]
        ),
        crowded=find_shared_buckets(pruned, store, pivot),
        holds=frequent_postings,
    )


def build_prefix_index(sets: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Build an inverted index of each set's prefix elements that also occur in other sets.

    Each posting has the set's ``node`` and ``size``, and the ``element`` with its ``reach`` and
    frequency (``holders``). Sets are packed into blocks without a shuffle. A block counts and looks
    up each distinct element once, so a template costs one entry per block rather than per page.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sizes = pc.binary_length(batch["elements"]).to_numpy().astype(np.int64) // 8
            nodes = batch["node"].to_numpy()
            packed = b"".join(batch["elements"].to_pylist())
            yield {
                "nodes": [nodes],
                "sizes": [sizes],
                "total": [sizes.sum()],
                "packed": [packed],
            }

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield _build_prefix_postings(block, threshold)

    packed_sets = map_batches(sets, _BLOCKS_SCHEMA, pack_blocks)
    blocks = store(packed_sets.withColumn("block", monotonically_increasing_id()))
    counts_by_block = store(_count_element_frequencies(blocks)).groupBy("block")
    shared_elements = counts_by_block.agg(
        collect_list(struct("elements", "holders")).alias("shared")
    )
    return map_batches(
        blocks.join(shared_elements, "block"), _POSTINGS_SCHEMA, emit_postings
    )


def _count_element_frequencies(blocks: DataFrame) -> DataFrame:
    """Return each block's ``elements`` that occur in several sets, with their global frequencies.

    Counting is sharded by element, and the number of shards scales with the input size.
    """
    num_shards = (blocks.agg(F.sum("total")).first()[0] or 0) // _SHARD_ELEMENTS + 1

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            value_counts = np.unique(
                np.frombuffer(block["packed"], np.int64), return_counts=True
            )
            order, shard_ids, bounds = route_to_shards(
                value_counts[0][:, None], num_shards
            )
            elements, counts = (
                pa.ListArray.from_arrays(bounds, arr[order]) for arr in value_counts
            )
            block_ids = np.full(len(shard_ids), block["block"])
            yield {
                "shard": shard_ids,
                "block": block_ids,
                "elements": elements,
                "holders": counts,
            }

    def merge_counts(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = pa.concat_batches(list(batches))
        elements = shard["elements"].flatten()
        codes = elements.dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes, shard["holders"].flatten()).astype(np.int64)[codes]
        bounds = offsets(counts > 1)[
            offsets(shard["elements"].value_lengths().to_numpy())
        ]
        yield {
            "block": shard["block"],
            "elements": pa.ListArray.from_arrays(bounds, elements.filter(counts > 1)),
            "holders": pa.ListArray.from_arrays(bounds, counts[counts > 1]),
        }

    partial_counts = map_batches(
        blocks.select("block", "packed"),
        f"shard long, {_COUNTS_SCHEMA}",
        count_per_block,
    )
    return map_groups(
        partial_counts, ["shard"], _COUNTS_SCHEMA, merge_counts, num_shards
    )


def _build_prefix_postings(block: pa.StructScalar, threshold: float) -> dict:
    nodes, sizes = (block[name].values.to_numpy() for name in ("nodes", "sizes"))
    elements, counts = (
        lists.flatten().to_numpy() for lists in block["shared"].values.flatten()
    )
    frequency_order = np.lexsort((elements, counts))
    elements = elements[frequency_order]
    counts = counts[frequency_order]

    block_elements = np.frombuffer(block["packed"].as_buffer(), np.int64)
    ranks = pc.index_in(block_elements, pa.array(elements)).fill_null(-1).to_numpy()
    set_index, rank = np.divmod(
        np.sort((segment_ids(sizes) * len(block_elements) + ranks)[ranks >= 0]),
        len(block_elements),
    )

    num_shared = np.bincount(set_index)
    suffix_length = num_shared[set_index] - segment_positions(num_shared)
    size = sizes[set_index]
    reach = np.floor(
        suffix_length * (1 + 1 / threshold) - size + _ROUNDING_TOLERANCE
    ).astype(np.int64)
    postings = {
        "node": nodes[set_index],
        "size": size,
        "element": elements[rank],
        "holders": counts[rank],
        "reach": reach,
    }
    in_prefix = reach >= threshold * size - _ROUNDING_TOLERANCE
    return {name: column[in_prefix] for name, column in postings.items()}
