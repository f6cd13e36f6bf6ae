"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents whose signatures match in any band are candidates. Additional, independent signature
values are then compared batch by batch, and a pair is pruned as soon as the posterior probability
that it reaches the threshold falls below the configured miss probability. The remaining pairs are
verified on their full shingle sets. See Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from caregrade.llm.batches import (
    add_columns,
    offsets,
    concat_ranges,
    row_id_column,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.linking import (
    ComparisonStrategy,
    Verifier,
    cluster_similar_sets,
    assign_component_ids,
)
from caregrade.llm.minhash import compute_signatures
from caregrade.llm.row_lists import listed_rows, filter_retained_rows
from caregrade.llm.tables import keep, working_tables
from caregrade.llm.words import extend_hashes, shingle_sets, tokenize_on_whitespace

# Only one byte of each MinHash value is stored, so different values collide with this probability.
_CHANCE_AGREEMENT = 1 / 256
_POSTERIOR_GRID_SIZE = 4000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``.

    ``miss_probability`` determines the number of bands, so that a pair at the threshold matches in
    no band with at most that probability. It is also the posterior below which a candidate is
    pruned. Buckets larger than ``crowd_documents`` are pruned using their members' rarest
    shingles, and ``tile_documents`` bounds the work per task. Neither limit affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_size: int = 32
    batches: int = 8
    crowd_documents: int = 64
    tile_documents: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must be in (0, 1] and miss_probability in (0, 1)"
            )
        sizes = self.shingle_words, self.band_rows, self.batch_size, self.batches
        if min(*sizes, self.crowd_documents, self.tile_documents) < 1:
            raise ValueError("all sizes must be positive")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to satisfy ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def group_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` is true when
    it equals the row's own id. Text is tokenized on ASCII whitespace, with ASCII letters
    lowercased. Text shorter than the shingle width has one shingle. Text that is null or has no
    words has no shingles and is never linked.

    Only ``doc_id`` and the full ``text`` are read. Rows are clustered by text even if their id is
    null or duplicated, and null ids sort last. Empty input gives empty output.
    """
    return _find_duplicate_groups(documents, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` cluster, preserving the input columns.

    The row with the lowest id is kept, with ties broken by a hash of the text. Rows with the same
    id and text are deduplicated to one. Selection uses only ids and hashes, so the full rows pass
    through just one join, against the list of rows to drop.
    """
    groups = _find_duplicate_groups(documents, settings)
    canonical = (
        groups.filter("kept").groupBy("group").agg(F.min("identity").alias("first"))
    )
    with_canonical = groups.join(
        keep(canonical.filter("group IS NOT NULL"), "winners"), "group", "left"
    )
    retain_expr = "group IS NULL OR identity = first AS stays"
    return filter_retained_rows(
        documents, with_canonical.selectExpr("identity", retain_expr)
    )


def compute_min_agreements(settings: NearDuplicateSettings) -> list[int]:
    """Return the minimum number of matching signature values a pair needs after each batch.

    Assumes a uniform prior on the similarity.
    """
    similarity = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
    match_prob = similarity + (1 - similarity) * _CHANCE_AGREEMENT
    meets_threshold = similarity >= min(settings.threshold, similarity[-1])
    min_matches = []
    for batch in range(1, settings.batches + 1):
        num_compared = batch * settings.batch_size
        num_matches = np.arange(num_compared + 1)[:, None]
        log_likelihood = num_matches * np.log(match_prob) + (
            num_compared - num_matches
        ) * np.log1p(-match_prob)
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = density[:, meets_threshold].sum(axis=1) / density.sum(axis=1)
        min_matches.append(
            min(
                int(np.count_nonzero(posterior < settings.miss_probability)),
                num_compared,
            )
        )
    return min_matches


def _find_duplicate_groups(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    texts = documents.select(row_id_column(), whole_text("text").alias("text"))
    with working_tables(documents.sparkSession, "sketches") as store:
        sketches = store(_add_sketches(texts, settings).drop("text"))
        # Deduplicate identical shingle sets first, so that exact duplicates share a single node.
        nodes = store(
            sketches.filter("n_shingles > 0")
            .dropDuplicates(["digest"])
            .withColumn("node", monotonically_increasing_id())
        )

        def fetch_sets(requested_nodes: DataFrame) -> DataFrame:
            row_ids = store(
                nodes.join(requested_nodes, "node", "left_semi").select(
                    "node", "identity"
                )
            )
            node_texts = listed_rows(texts, row_ids).select("node", "text")
            return _to_shingles(
                node_texts.dropDuplicates(["node"]), settings.shingle_words
            )

        roots = cluster_similar_sets(
            nodes.select("node", col("n_shingles").alias("size"), "sketch"),
            _assign_lsh_buckets(nodes, settings.bands),
            fetch_sets,
            _build_comparison(settings),
            store,
        )
        sketches = sketches.select(
            "identity", "identity.doc_id", "n_shingles", "digest"
        )
        return keep(assign_component_ids(sketches, nodes, roots, store), "groups")


def _add_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Add ``n_shingles``, ``digest`` and ``sketch`` for each text's shingle set.

    The sketch holds the band keys, followed by one byte per MinHash value used for Bayesian pruning.
    """
    num_band_hashes = settings.bands * settings.band_rows

    def compute_sketches(batch: pa.Array) -> Iterator[dict]:
        for block in iter_text_blocks(batch):
            sets = shingle_sets(tokenize_on_whitespace(block), settings.shingle_words)
            signatures = compute_signatures(
                sets, num_band_hashes + settings.batches * settings.batch_size
            )
            band_keys = np.arange(1, settings.bands + 1, dtype=np.uint64)
            for row in range(settings.band_rows):
                band_keys = extend_hashes(
                    band_keys, signatures[:, row : num_band_hashes : settings.band_rows]
                )
            bytes_to_compare = (signatures[:, num_band_hashes:] >> 4).astype(np.uint8)
            for shingles, keys, values in zip(
                sets, band_keys, bytes_to_compare, strict=True
            ):
                yield {
                    "n_shingles": len(shingles),
                    "digest": xxhash.xxh3_128_digest(shingles),
                    "sketch": keys.tobytes() + values.tobytes(),
                }

    schema = "n_shingles long, digest binary, sketch binary"
    return add_columns(texts, schema, lambda: compute_sketches, "text")


def _assign_lsh_buckets(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return one ``bucket`` per node and band, where ``bucket % num_bands`` is the band index."""
    band_hash = xxhash64(expr("substring(sketch, 8 * band + 1, 8)"))
    exploded = nodes.withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
    bucket = pmod(band_hash, lit(2**62 // num_bands)) * num_bands + col("band")
    return exploded.select("node", bucket.alias("bucket"))


def _to_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> Iterator[dict]:
        for block in iter_text_blocks(batch):
            for shingles in shingle_sets(tokenize_on_whitespace(block), shingle_words):
                yield {"elements": shingles.tobytes()}

    return add_columns(texts, "elements binary", lambda: compute_shingles, "text").drop(
        "text"
    )


def _build_comparison(settings: NearDuplicateSettings) -> ComparisonStrategy:
    min_matches = compute_min_agreements(settings)
    band_bytes = 8 * settings.bands

    def screen_pairs(
        sketches: np.ndarray,
        lefts: np.ndarray,
        rights: np.ndarray,
        buckets: np.ndarray | None,
    ) -> np.ndarray:
        candidates = np.arange(len(lefts))
        num_matches = np.zeros(len(lefts), np.int64)
        batches = np.split(sketches[:, band_bytes:], settings.batches, axis=1)
        for values, required in zip(batches, min_matches, strict=True):
            num_matches += (
                values[lefts[candidates]] == values[rights[candidates]]
            ).sum(axis=1)
            candidates = candidates[num_matches >= required]
            num_matches = num_matches[num_matches >= required]
        if buckets is None:
            return candidates
        # Deduplicate pairs that match in several bands by emitting them only from the first.
        left, right = sketches[
            np.stack((lefts, rights))[:, candidates], :band_bytes
        ].view(np.int64)
        is_first_band = (left == right).argmax(axis=1) == buckets[
            candidates
        ] % settings.bands
        is_rare_shingle = buckets[candidates] < 0
        return candidates[is_first_band | is_rare_shingle]

    def build_verifier(sets: list[np.ndarray]) -> Verifier:
        sizes = np.array(list(map(len, sets)))
        starts = offsets(sizes)
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        last_seen_in = np.full(len(encoded.dictionary), -1)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_in[codes[starts[query] : starts[query + 1]]] = query
            is_shared = (
                last_seen_in[
                    codes[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                == query
            )
            intersection = np.add.reduceat(
                is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return (
                intersection / (sizes[query] + sizes[candidates] - intersection)
                >= settings.threshold
            )

        return is_similar

    size_limits = settings.crowd_documents, settings.tile_documents
    return ComparisonStrategy(
        screen_pairs, build_verifier, settings.threshold, *size_limits
    )
