"""Group near-duplicate documents using SimHash fingerprints and a grid-based range join.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments'
popcounts. Flipping one bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within distance r differ on at most r axes. The axes are assigned to groups round-robin, and
each combination of r groups defines a grid whose cells span those axes and have unit width on all
others. Points in range therefore share a cell in at least one grid, which turns the range join into
an equi-join without probing neighbours. Candidate pairs are then verified on the fingerprints.

An oversized cell is hash-partitioned into tiles that are first self-joined, which resolves a
cluster of near-duplicates in linear work. If few points remain outside the cell's largest connected
component, they are then compared with the rest. Otherwise the cell is subdivided into finer grids,
with one-bit segments on the bits that vary within it, and the same steps are repeated. This avoids
an all-pairs comparison in skewed cells.
See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), for SimHash.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from caregrade.frames import union_all
from caregrade.llm.batches import (
    add_columns,
    map_batches,
    offsets,
    segment_ids,
    concat_ranges,
    row_id_column,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.linking import assign_cross_component_tiles
from caregrade.llm.row_lists import filter_retained_rows
from caregrade.llm.tables import Store, broadcast_if_small, keep, working_tables
from caregrade.llm.tiles import iter_tile_pairs, union_pairs
from caregrade.llm.words import split_on_whitespace
from caregrade.operators.components import find_connected_components

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_GRIDS = 256
_TARGET_CELL_SIZE = 64
_MAX_OUTLIER_TILES = 4
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class GridSettings:
    """Range join settings. Fingerprints match if they differ in at most ``max_distance`` bits.

    ``segment_bits`` (bits per segment) and ``tile_points`` (points per tile) only affect how the
    work is partitioned, not the result.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16) or self.tile_points < 1:
            raise ValueError(
                "segment_bits must be 2, 4, 8 or 16, and tile_points positive"
            )
        if not 0 <= self.max_distance < _FINGERPRINT_BITS // self.segment_bits:
            raise ValueError(
                "max_distance must be at least 0, and below the number of segments"
            )

    def axis_groups(self, num_points: int) -> int:
        """Return the number of axis groups that keeps cells small for ``num_points`` random points.

        More groups mean fewer collisions but more grids. The defaults give 20 grids for up to
        400 million points, and 84 for 50 billion.
        """
        num_axes = _FINGERPRINT_BITS // self.segment_bits
        num_groups = self.max_distance + 1
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        while (
            num_groups < num_axes
            and math.comb(num_groups + 1, self.max_distance) <= _MAX_GRIDS
        ):
            unit_axes = num_axes * (1 - self.max_distance / num_groups)
            if (
                unit_axes >= num_axes / 2
                and num_points * collision_prob**unit_axes <= _TARGET_CELL_SIZE
            ):
                break
            num_groups += 1
        return num_groups


def simhash_texts(documents: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each full ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's word shingles,
    counting duplicates. Words are split on ASCII whitespace, and A-Z are lowercased. A text with
    fewer than ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint
    0. Rows are processed independently, so duplicate rows get the same fingerprint and empty input
    returns an empty result. An existing ``fingerprint`` column is overwritten.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> Iterator[dict]:
        for block in iter_text_blocks(texts):
            fingerprints = _majority_bits(*_shingle_hashes(block, shingle_words))
            yield from ({"fingerprint": value} for value in fingerprints.tolist())

    return add_columns(
        documents, "fingerprint long", lambda: compute_fingerprints, whole_text("text")
    )


def group_simhashes(
    fingerprints: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Assign each row to a connected component of matching fingerprints.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the lowest id in the component) and
    ``kept`` (whether that id is the row's own). Matching is exact, with no false negatives. Null
    ids sort last, and a null fingerprint matches nothing. Duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    with working_tables(fingerprints.sparkSession, "simhash") as store:
        rows = store(fingerprints.select("doc_id", "fingerprint"))
        # Deduplicate fingerprints first, so that exact duplicates enter the join as one point.
        nodes = store(
            rows.filter("fingerprint IS NOT NULL")
            .groupBy(col("fingerprint").alias("node"))
            .agg(F.min("doc_id").alias("lowest"))
        )
        roots = _range_join(nodes, settings, store)
        components = store(
            nodes.join(roots, "node", "left").withColumn(
                "parent", coalesce("parent", "node")
            )
        )
        min_ids = store(
            components.groupBy("parent").agg(F.min("lowest").alias("lowest"))
        )
        component_lookup = store(
            components.selectExpr("node AS fingerprint", "parent").join(
                min_ids, "parent"
            )
        )
        component_id = coalesce("lowest", "doc_id")
        groups = rows.join(component_lookup, "fingerprint", "left").select(
            *rows.columns,
            component_id.alias("component_id"),
            col("doc_id").eqNullSafe(component_id).alias("kept"),
        )
        return keep(groups, "groups")


def drop_simhash_duplicates(
    documents: DataFrame,
    settings: GridSettings = GridSettings(),
    *,
    shingle_words: int = 3,
) -> DataFrame:
    """Deduplicate documents by the SimHash of their full text, keeping one row per component.

    The row with the lowest id is kept; null ids sort last, and ties are broken by a hash of the
    text. Rows with the same id and text are reduced to one. Null and blank texts all have
    fingerprint 0, so they count as duplicates of each other. All input columns pass through, and
    empty input returns an empty result.
    """
    sort_key = struct(isnull("doc_id").alias("lacks_id"), row_id_column())
    keyed_texts = documents.select(sort_key.alias("doc_id"), "text")
    groups = group_simhashes(
        simhash_texts(keyed_texts, shingle_words=shingle_words), settings
    )
    return filter_retained_rows(
        documents, groups.selectExpr("doc_id.identity", "kept AS stays")
    )


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    The Hamming distance between two encoded points equals their Manhattan distance.
    """

    def encode_segment(shift: int) -> Column:
        segment = shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        unary = call_function("shiftleft", lit(1).cast("long"), bit_count(segment)) - 1
        return shiftleft(unary, shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        map(encode_segment, range(0, _FINGERPRINT_BITS, segment_bits)),
    )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    words, lengths = split_on_whitespace(pc.ascii_lower(texts))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    bounds = offsets(lengths)
    starts = concat_ranges(bounds[:-1], counts)
    stops = bounds[1:].repeat(counts)
    parts = (
        words.take(pa.array(starts + i, mask=starts + i >= stops)) for i in range(width)
    )
    shingles = pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, itertools.repeat(_SEED))
    return np.fromiter(hashes, "<u8", len(encoded)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _grid_masks(settings: GridSettings, num_points: int) -> Iterator[int]:
    """Yield one bit mask per grid, selecting the bits of a point that determine its cell."""
    num_groups = settings.axis_groups(num_points)
    group_of_bit = np.arange(_FINGERPRINT_BITS) // settings.segment_bits % num_groups
    for spanned in itertools.combinations(range(num_groups), settings.max_distance):
        yield np.packbits(~np.isin(group_of_bit, spanned), bitorder="little").view(
            "<i8"
        ).item()


def _range_join(nodes: DataFrame, settings: GridSettings, store: Store) -> DataFrame:
    """Map each matched fingerprint (``node``) to the lowest one in its component (``parent``)."""
    point = embed_fingerprint(col("node"), settings.segment_bits)
    masks = _grid_masks(settings, nodes.count())
    cells = array(
        *(xxhash64(lit(mask), col("point").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = nodes.select("node", point.alias("point")).withColumn(
        "bucket", explode(cells)
    )

    edges: list[DataFrame] = []
    while True:
        candidate_cells = store(bucketed.groupBy("bucket").count().filter("count > 1"))
        tile_id = pmod(
            xxhash64("node", "bucket"), ceil(col("count") / settings.tile_points)
        )
        members = bucketed.join(broadcast_if_small(candidate_cells), "bucket")
        tiled = members.withColumns({"tile": tile_id, "side": lit(0)})
        roots = find_connected_components(
            union_all([*edges, _links(tiled, settings.max_distance)])
        )

        oversized_cells = candidate_cells.filter(
            col("count") > settings.tile_points
        ).select("bucket")
        if oversized_cells.isEmpty():
            return roots
        members = bucketed.join(broadcast_if_small(oversized_cells), "bucket")
        skewed_cells = broadcast_if_small(
            store(_find_skewed_cells(members, roots, settings))
        )
        unskewed_members = members.join(skewed_cells, "bucket", "left_anti")
        tiled = assign_cross_component_tiles(
            unskewed_members, roots, settings.tile_points, store
        )
        edges = [roots, _links(tiled.withColumn("point", point), settings.max_distance)]
        if skewed_cells.isEmpty():
            return find_connected_components(union_all(edges))
        bucketed = _subdivide_cells(
            store(members.join(skewed_cells, "bucket")), settings, store
        )


def _find_skewed_cells(
    members: DataFrame, roots: DataFrame, settings: GridSettings
) -> DataFrame:
    """Return the cells with too many points outside their largest component to compare directly.

    Such a cell has more than ``2 ** max_distance`` points, so more than ``max_distance`` bits vary
    within it and each of its finer grids fixes at least one. Subdivision therefore terminates.
    """
    max_outliers = max(
        _MAX_OUTLIER_TILES * settings.tile_points, 2**settings.max_distance
    )
    return (
        members.join(roots, "node", "left")
        .groupBy("bucket", coalesce("parent", "node"))
        .count()
        .groupBy("bucket")
        .agg((F.sum("count") - F.max("count")).alias("strays"))
        .filter(col("strays") > max_outliers)
        .select("bucket")
    )


def _subdivide_cells(
    members: DataFrame, settings: GridSettings, store: Store
) -> DataFrame:
    """Re-bucket each cell's members into ``max_distance + 1`` finer grids.

    Bits are assigned to the grids round-robin, starting with those that split the cell most evenly.
    Each grid is keyed only on its own bits, so by the pigeonhole principle a matching pair shares a
    cell in at least one of them.
    """
    num_grids = settings.max_distance + 1
    bit_counts = array(
        *(F.sum(getbit("node", lit(bit))) for bit in range(_FINGERPRINT_BITS))
    )
    bits_by_balance = "array_sort(transform(ones, (n, bit) -> struct(abs(2 * n - points), bit AS bit)))"
    mask_exprs = (
        f"aggregate(sequence({grid}, {_FINGERPRINT_BITS - 1}, {num_grids}), 0L,"
        " (mask, turn) -> mask | shiftleft(1L, bits[turn].bit))"
        for grid in range(num_grids)
    )
    cell_masks = (
        members.groupBy("bucket")
        .agg(count("*").alias("points"), bit_counts.alias("ones"))
        .withColumn("bits", expr(bits_by_balance))
        .select("bucket", explode(array(*map(expr, mask_exprs))).alias("mask"))
    )
    return members.join(broadcast_if_small(store(cell_masks)), "bucket").selectExpr(
        "node", "point", "xxhash64(bucket, mask, node & mask) AS bucket"
    )


def _links(seats: DataFrame, max_distance: int) -> DataFrame:
    """Return the edges of a spanning forest over the verified fingerprint pairs in each tile."""

    def filter_by_distance(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        differing_bits = (values[pairs[0]] ^ values[pairs[1]]).view(np.uint64)
        return pairs[:, np.bitwise_count(differing_bits) <= max_distance]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            side, node, point = (
                field.to_numpy() for field in batch["seats"].flatten().flatten()
            )
            # Edges do not depend on other tiles in the batch, so task retries are deterministic.
            roots = np.arange(len(node))
            for pairs in iter_tile_pairs(
                side, batch["seats"].value_lengths().to_numpy()
            ):
                candidates = filter_by_distance(point, pairs)
                union_pairs(roots, filter_by_distance(node, candidates))
            endpoints = np.stack((node, node[roots]))[:, node != node[roots]]
            yield {"node": endpoints.max(axis=0), "parent": endpoints.min(axis=0)}

    member = struct("side", "node", "point")
    tiles = seats.groupBy("bucket", "tile").agg(
        sort_array(collect_list(member)).alias("seats")
    )
    return map_batches(tiles.select("seats"), "node long, parent long", build_edges)
