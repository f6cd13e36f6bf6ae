"""Fingerprint documents with spot signatures for near-duplicate detection.

Stopwords are frequent in prose and rare in menus and advertisements. A spot signature is a stopword
(the anchor) plus a short chain of the content words after it, and a fingerprint is the multiset of
a text's signatures. Fingerprints are partitioned by length, since only those in the same or
adjacent partitions can match, and compared by Jaccard similarity with an early exit once the
threshold is unreachable. See Theobald, Siddharth and Paepcke, "SpotSigs" (2008).

Anchors are learned from document frequencies. A word with no nearby anchor also starts a chain, so
tables, lists and unknown languages are covered, and an edit changes only the signatures near it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    md5,
    monotonically_increasing_id,
    xxhash64,
)

from caregrade.frames import union_all
from caregrade.llm.batches import (
    add_columns,
    map_batches,
    offsets,
    segment_ids,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.crowds import build_prefix_index
from caregrade.llm.linking import (
    ComparisonStrategy,
    Verifier,
    cluster_similar_sets,
    assign_component_ids,
)
from caregrade.llm.tables import Store, broadcast_if_small, keep, working_tables
from caregrade.llm.words import bare_words, extend_hashes, sorted_distinct
from caregrade.operators.top_k import top_k

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from has have in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los para por se una y
    """.split())

# Relax bounds by this much so that rounding errors cannot prune a pair exactly on the boundary.
_ROUNDING_TOLERANCE = 1e-9
_STRIDE = 512
_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SpotSettings:
    """Settings for spot signature extraction.

    A chain has up to ``chain_words`` content words, spaced ``distance`` apart. A chain starts at
    each of the ``anchors``, and at each word with no anchor within ``reach`` words.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_words: int = 2
    distance: int = 1
    reach: int = 8

    def __post_init__(self) -> None:
        if min(self.chain_words, self.distance, self.reach) < 1:
            raise ValueError("chain_words, distance and reach must be positive")


def learn_anchors(
    documents: DataFrame, *, per_language: int = 20, max_anchors: int = 4096
) -> tuple[str, ...]:
    """Return the words with the highest document frequency (at least 2) for each ``lang``.

    Texts are read in full, and those without a language form one group. Ties are broken by word
    order, and duplicate rows are counted separately. The result is capped at the ``max_anchors``
    most frequent words. Empty input returns no anchors.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode(null_encoding="encode")
            row_offset = 0
            for words in map(bare_words, iter_text_blocks(batch["text"], _BLOCK_BYTES)):
                radix = len(words.distinct) + 1
                doc_word_keys = sorted_distinct(
                    segment_ids(words.lengths) * radix + words.codes
                )
                doc_idx, word_codes = np.divmod(doc_word_keys, radix)
                keys = (
                    languages.indices.to_numpy().astype(np.int64)[row_offset + doc_idx]
                    * radix
                    + word_codes
                )
                keys, doc_counts = np.unique(keys, return_counts=True)
                lang = languages.dictionary.take(keys // radix)
                yield {
                    "lang": lang,
                    "word": words.distinct.take(keys % radix),
                    "texts": doc_counts,
                }
                row_offset += len(words.lengths)

    lang = col("lang") if "lang" in documents.columns else lit(None)
    texts_df = documents.select(
        lang.cast("string").alias("lang"), whole_text("text").alias("text")
    )
    counts_df = map_batches(
        texts_df, "lang string, word string, texts long", count_doc_frequencies
    )
    frequencies_df = counts_df.groupBy("lang", "word").agg(
        F.sum("texts").alias("texts")
    )
    order = [desc("texts"), "word"]
    top_words_df = top_k(
        frequencies_df.filter("texts > 1"), ["lang"], order, per_language
    )
    anchors_df = keep(
        top_words_df.orderBy(*order).limit(max_anchors).select("word"), "anchors"
    )
    return tuple(sorted({word for (word,) in anchors_df.collect()}))


def fingerprint_texts(
    rows: DataFrame,
    compare_with: Sequence[str] = (),
    *,
    threshold: float = 0.1,
    settings: SpotSettings = SpotSettings(),
) -> DataFrame:
    """Add a ``fingerprint`` column: the sorted 32-bit signatures of the full ``text``, hex-encoded.

    For each text column ``x`` in ``compare_with``, also add ``x_fingerprint`` and ``near_x``: the
    multiset Jaccard similarity of the two fingerprints, or 0 if it is below ``threshold``.

    Texts are tokenized with :func:`~caregrade.llm.words.bare_words`. A null text or one without
    words gets the empty fingerprint, which matches only itself. Equal texts have equal fingerprints
    across rows and tables. Empty input returns no rows. Existing columns with the same names as
    the output columns are overwritten.
    """
    _check_threshold(threshold)

    def fingerprint_batch(*columns: pa.Array) -> Iterator[dict]:
        # Compared texts share most of their words and often repeat in the next row, so interleave
        # the columns and dictionary-encode them to process each distinct text only once.
        row_major_idx = np.arange(sum(map(len, columns))).reshape(len(columns), -1).T
        texts = (
            pa.concat_arrays(columns).take(row_major_idx.ravel()).dictionary_encode()
        )
        signature_sets = list(_extract_signature_sets(texts.dictionary, settings))
        for text_codes in texts.indices.to_numpy().reshape(row_major_idx.shape):
            base_set, *other_sets = (signature_sets[code] for code in text_codes)
            row = {"fingerprint": _to_hex(base_set)}
            for name, other_set in zip(compare_with, other_sets, strict=True):
                row[f"{name}_fingerprint"] = _to_hex(other_set)
                row[f"near_{name}"] = pruned_jaccard(base_set, other_set, threshold)
            yield row

    extra_fields = (
        f", `{name}_fingerprint` string, `near_{name}` double" for name in compare_with
    )
    text_cols = map(whole_text, ("text", *compare_with))
    return add_columns(
        rows,
        "fingerprint string" + "".join(extra_fields),
        lambda: fingerprint_batch,
        *text_cols,
    )


def group_fingerprints(
    fingerprints: DataFrame, threshold: float = 0.75, *, passes: int = 4
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``fingerprint`` into connected components.

    Returns ``doc_id``, ``component_id`` and ``kept`` for each input row, including duplicate rows.
    Fingerprints are linked if their similarity is at least ``threshold``, with no false negatives.
    The component id is the lowest id in the component, with nulls ordered last. Null and empty
    fingerprints are never linked. Empty input returns no rows.

    The length partitions are indexed in ``passes`` passes; more passes use less scratch space.
    """
    _check_threshold(threshold)

    def filter_by_size(
        sketches: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, _
    ) -> np.ndarray:
        sizes = sketches.view(">i8")[np.stack((left_idx, right_idx)), 0]
        return sizes.min(axis=0) >= (threshold - _ROUNDING_TOLERANCE) * sizes.max(
            axis=0
        )

    def make_verifier(sets: list[np.ndarray]) -> Verifier:
        return lambda query, candidates: np.array(
            [
                pruned_jaccard(sets[query], sets[candidate], threshold) > 0
                for candidate in candidates
            ]
        )

    spark = fingerprints.sparkSession
    with working_tables(spark, "spots") as store:
        with working_tables(spark, "fingerprints") as temp_store:
            decoded_df = temp_store(
                fingerprints.selectExpr("doc_id", "unhex(fingerprint) AS spots")
            )
            decoded_df = decoded_df.withColumn("digest", md5("spots"))
            digests_df = store(decoded_df.drop("spots"))
            nodes_df = store(
                _build_fingerprint_nodes(
                    decoded_df.filter("length(spots) > 0"), threshold
                )
            )
        roots_df = cluster_similar_sets(
            nodes_df.selectExpr(
                "node", "size", "unhex(lpad(hex(size), 16, '0')) AS sketch"
            ),
            _index_by_length(nodes_df, threshold, passes, store),
            lambda node_ids_df: _with_elements(
                nodes_df.join(broadcast_if_small(node_ids_df), "node")
            ),
            ComparisonStrategy(filter_by_size, make_verifier, threshold),
            store,
        )
        return keep(
            assign_component_ids(digests_df, nodes_df, roots_df, store).drop("group"),
            "groups",
        )


def length_partition(length: int, threshold: float) -> int:
    """Return a length's partition; sets two or more partitions apart cannot reach the threshold."""
    return int(math.log(length) / (_ROUNDING_TOLERANCE - math.log(threshold)))


def pruned_jaccard(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 if it is below ``threshold``."""
    smaller, larger = sorted((left, right), key=len)
    if not len(smaller):
        return float(not len(larger))
    if (
        length_partition(len(larger), threshold)
        - length_partition(len(smaller), threshold)
        > 1
    ):
        return 0.0
    min_overlap = (len(smaller) + len(larger)) * (
        threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    )
    overlap = 0
    for start in range(0, len(smaller), _STRIDE):
        if overlap + len(smaller) - start < min_overlap:
            return 0.0
        chunk = smaller[start : start + _STRIDE]
        overlap += np.count_nonzero(
            larger.take(larger.searchsorted(chunk), mode="clip") == chunk
        )
    similarity = overlap / (len(smaller) + len(larger) - overlap)
    return similarity if similarity >= threshold else 0.0


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")


def _extract_signature_sets(
    texts: pa.Array, settings: SpotSettings
) -> Iterator[np.ndarray]:
    anchors = pa.array(settings.anchors, pa.string())
    for block in iter_text_blocks(texts, _BLOCK_BYTES):
        words = bare_words(block)
        hashes = words.hashes()
        doc_idx = segment_ids(words.lengths)
        is_anchor = pc.is_in(words.distinct, anchors).to_numpy(zero_copy_only=False)[
            words.codes
        ]

        positions = np.arange(len(doc_idx))
        doc_offsets = offsets(words.lengths)
        anchors_before = offsets(is_anchor)
        window_start = np.maximum(positions - settings.reach, doc_offsets[doc_idx])
        window_stop = np.minimum(
            positions + settings.reach + 1, doc_offsets[doc_idx + 1]
        )
        chain_starts = np.flatnonzero(
            is_anchor | (anchors_before[window_start] == anchors_before[window_stop])
        )

        # For each chain, the content words that follow in the same text are content[next_idx:end_idx].
        content = np.append(hashes[~is_anchor], np.uint64(0))
        content_before = offsets(~is_anchor)
        next_idx = content_before[chain_starts + 1]
        end_idx = content_before[doc_offsets[doc_idx[chain_starts] + 1]]
        chain_hashes = hashes[chain_starts]
        for step in range(1, settings.chain_words + 1):
            word_idx = next_idx + step * settings.distance - 1
            chain_hashes = extend_hashes(
                chain_hashes, content[np.where(word_idx < end_idx, word_idx, -1)]
            )
        bounds = chain_starts.searchsorted(doc_offsets).tolist()
        signatures = chain_hashes >> np.uint64(32)
        yield from (
            _encode_multiset(np.sort(signatures[start:stop]))
            for start, stop in pairwise(bounds)
        )


def _encode_multiset(signatures: np.ndarray) -> np.ndarray:
    """Make sorted signatures unique by storing each one's occurrence index in the low 32 bits."""
    occurrence_idx = np.arange(len(signatures)) - signatures.searchsorted(signatures)
    return signatures << np.uint64(32) | occurrence_idx.view(np.uint64)


def _to_hex(signature_set: np.ndarray) -> str:
    return (signature_set >> np.uint64(32)).astype(">u4").tobytes().hex()


def _build_fingerprint_nodes(rows: DataFrame, threshold: float) -> DataFrame:
    """Return one row per distinct fingerprint, with its ``size`` and length partition."""

    def assign_partitions(sizes: pa.Array) -> Iterator[dict]:
        return (
            {"part": length_partition(size, threshold)} for size in sizes.to_pylist()
        )

    distinct_df = rows.select("digest", "spots").distinct()
    sized_df = distinct_df.selectExpr("*", "length(spots) div 4 AS size")
    nodes_df = add_columns(sized_df, "part long", lambda: assign_partitions, "size")
    return nodes_df.withColumn("node", monotonically_increasing_id())


def _with_elements(nodes_df: DataFrame) -> DataFrame:
    def parse_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            arrays = (
                np.frombuffer(packed, ">u4") for packed in batch["spots"].to_pylist()
            )
            sets = [
                _encode_multiset(signatures.astype(np.uint64)).tobytes()
                for signatures in arrays
            ]
            yield {"node": batch["node"], "elements": sets}

    return map_batches(
        nodes_df.select("node", "spots"), "node long, elements binary", parse_signatures
    )


def _index_by_length(
    nodes_df: DataFrame, threshold: float, passes: int, store: Store
) -> DataFrame:
    """Index each fingerprint by its rarest signatures, in its length partition and the one below.

    Any pair that reaches the threshold shares at least one of those signatures, and therefore a
    ``bucket``. Each pass covers consecutive partitions with a roughly equal share of all
    signatures, and computes frequencies only over the fingerprints indexed in those partitions.
    """
    partition_stats = nodes_df.groupBy("part").sum("size").orderBy(
        "part"
    ).collect() or [(0, 1)]
    partition_ids, signature_counts = np.array(partition_stats).T
    pass_ids = offsets(signature_counts)[:-1] * passes // signature_counts.sum()
    posting_dfs = []
    for pass_id in np.unique(pass_ids):
        first, last = partition_ids[pass_ids == pass_id][[0, -1]].tolist()
        pass_nodes_df = nodes_df.filter(col("part").between(first, last + 1))
        node_partitions_df = pass_nodes_df.selectExpr(
            "node", "explode(array(part - 1, part)) AS part"
        )
        with working_tables(nodes_df.sparkSession, "partitions") as temp_store:
            postings_df = (
                build_prefix_index(_with_elements(pass_nodes_df), threshold, temp_store)
                .join(node_partitions_df, "node")
                .filter(col("part").between(first, last))
                .select("node", xxhash64("element", "part").alias("bucket"))
            )
            posting_dfs.append(store(postings_df))
    return union_all(posting_dfs)
