"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, even if one contains the other.
However, an item's lowest shingle hashes (its MinHash signature) are a random sample of its
shingles, so the fraction found in a document estimates containment regardless of document length.
Items are partitioned by size, which determines the shingle width, the signature length and the
number of signature values that must match. Candidate pairs are verified by exact containment.
See Koslicki and Zabeti, "Improving MinHash via the Containment Index" (2019).

The index is a set of tables, and documents are read and hashed once regardless of benchmark size.
Only documents with a hash that passes the index's Bloom filter are materialized and joined with it.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    monotonically_increasing_id,
    row_number,
    struct,
)

from caregrade.llm.batches import (
    add_columns,
    offsets,
    row_id_column,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.key_filter import KeyFilter, build_key_filter
from caregrade.llm.passages import redact_spans, iter_shingle_positions
from caregrade.llm.row_lists import apply_text_edits, unlisted_rows
from caregrade.llm.tables import Store, broadcast_if_small, keep, working_tables
from caregrade.llm.words import (
    bare_words,
    intersection_size,
    ngram_hashes,
    shingle_sets,
    sorted_distinct,
)

_ITEMS_PER_ROW = 1024


@dataclass(frozen=True)
class ContainmentSettings:
    """Parameters for the containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's word
    shingles. ``miss_probability`` bounds the false negative rate, and takes precedence over
    ``signature_values`` when the bound requires a longer signature.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6
    signature_values: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must be in (0, 1] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.signature_values) < 1:
            raise ValueError("all sizes must be positive")

    def least_shared(self, size: int) -> int:
        """Return the minimum number of shared shingles for a document to contain an item."""
        return math.ceil(Fraction(str(self.threshold)) * size)

    def signature_length(self, size: int) -> int:
        """Return the signature length, based on the lower bound of the power-of-two size bucket."""
        bucket_length = min(1 << size.bit_length() - 1, self.signature_values)
        max_missing_ratio = 1 - self.threshold
        min_length = (
            math.ceil(math.log(self.miss_probability, max_missing_ratio))
            if max_missing_ratio
            else 1
        )
        return min(max(bucket_length, min_length), size)

    def least_agreeing(self, size: int) -> int:
        """Return how many signature values must match, subject to ``miss_probability``."""
        n_shared = self.least_shared(size)
        n_sampled = self.signature_length(size)
        combinations = (
            math.comb(n_shared, n) * math.comb(size - n_shared, n_sampled - n)
            for n in range(n_sampled)
        )
        max_misses = Fraction(self.miss_probability) * math.comb(size, n_sampled)
        return sum(total <= max_misses for total in itertools.accumulate(combinations))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    *,
    locate: bool = False,
) -> DataFrame:
    """Return one row per document and benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``item_shingles``, ``shared_shingles`` and
    ``containment`` (``shared_shingles / item_shingles``). An item shorter than one shingle matches
    if all its words appear consecutively. Text is tokenized with
    :func:`~caregrade.llm.words.bare_words`, so matching ignores case, punctuation in any script
    and missing spaces around Chinese or Japanese text.

    ``locate`` adds the sorted ``spans`` covered by the shared shingles, as ``start`` and exclusive
    ``end`` code point offsets. A gap shorter than a shingle does not split a span.

    Only the ids and the full ``text`` of both tables are read. Null texts and texts without words
    never match, and null ids are passed through. Duplicate documents are each reported, while
    duplicate items are deduplicated. The result is empty if either input is empty.
    """
    with working_tables(documents.sparkSession, "leaks") as store:
        matches = _search_index(
            documents,
            _build_benchmark_index(benchmark, settings, 1, store),
            store,
            locate,
        )
        containment_expr = "shared_shingles / item_shingles AS containment"
        return keep(
            matches.selectExpr(
                "identity.doc_id", "* EXCEPT (identity)", containment_expr
            ),
            "leaks",
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    *,
    min_item_words: int = 4,
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, preserving the input schema.

    Items with fewer than ``min_item_words`` words are ignored, because short answers such as "yes"
    or "New York" appear in many documents unrelated to the benchmark. Pass 1 to use all items.
    """
    with working_tables(documents.sparkSession, "leaks") as store:
        matches = _search_index(
            documents,
            _build_benchmark_index(benchmark, settings, min_item_words, store),
            store,
        )
        contaminated_ids = keep(matches.select("identity").distinct(), "leaking")
    rows = documents.select(row_id_column(), struct("*").alias("row"))
    return unlisted_rows(rows, contaminated_ids).select("row.*")


def redact_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    *,
    min_item_words: int = 4,
    tag: str = "<REMOVED>",
) -> DataFrame:
    """Replace contaminated spans with ``tag`` and add the redaction count as ``n_cuts``.

    Unlike :func:`drop_contaminated`, this keeps the rest of a long document that quotes one item.
    Spans come from :func:`find_contamination` and are merged where they overlap. If ``tag``
    contains no words, the words on either side become adjacent and may form a new match.

    All rows and columns are preserved, except that an existing ``n_cuts`` is overwritten. Clean,
    null and empty texts are unchanged, duplicate rows get identical results, and empty input
    returns an empty result.
    """

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> Iterator[dict]:
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
            redacted, n_redactions = redact_spans(
                text, ((span["start"], span["end"]) for span in spans), tag
            )
            yield {"text": redacted, "changes": n_redactions}

    def redact_rows(rows: DataFrame) -> DataFrame:
        return add_columns(
            rows, "text string, changes long", lambda: redact_batch, "text", "spans"
        )

    with working_tables(documents.sparkSession, "leaks") as store:
        index = _build_benchmark_index(benchmark, settings, min_item_words, store)
        matches = _search_index(documents, index, store, locate=True).withColumn(
            "span", explode("spans")
        )
        redactions = keep(
            matches.groupBy("identity").agg(collect_set("span").alias("spans")), "cuts"
        )
    return apply_text_edits(documents, redactions, redact_rows, "n_cuts")


class _BenchmarkIndex(NamedTuple):
    """Materialized ``items``, their signature ``values``, and ``probes`` for candidate generation.

    ``widths`` lists the shingle widths in use, and ``key_filter`` is a Bloom filter over all
    signature values.
    """

    items: DataFrame
    values: DataFrame
    probes: DataFrame
    widths: list[int]
    key_filter: KeyFilter


def _build_benchmark_index(
    benchmark: DataFrame, settings: ContainmentSettings, min_words: int, store: Store
) -> _BenchmarkIndex:
    texts = benchmark.select(
        col("item_id").cast("long"), whole_text("text").alias("text")
    )
    with_signatures = _add_item_signatures(texts.distinct(), settings).filter(
        col("item_words") >= min_words
    )
    items = store(
        with_signatures.drop("text").withColumn("item", monotonically_increasing_id())
    )
    values = store(
        items.selectExpr(
            "item",
            "least_agreeing",
            "size(signature) AS length",
            "explode(signature) AS key",
        )
    )
    # Prefix filtering: a match must have one of any (length - least_agreeing + 1) signature values.
    # Probe the rarest, so a phrase common to the whole benchmark doesn't make every item a candidate.
    frequencies = store(values.groupBy("key").count())
    rarity_rank = row_number().over(Window.partitionBy("item").orderBy("count", "key"))
    ranked = values.join(frequencies, "key").withColumn("rarity", rarity_rank)
    probes = store(
        ranked.filter("rarity <= length - least_agreeing + 1").select("item", "key")
    )
    widths = sorted(items.agg(collect_set("width")).first()[0])
    return _BenchmarkIndex(items, values, probes, widths, build_key_filter(frequencies))


def _add_item_signatures(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Add each item's size parameters, signature and shingles; all null if it has no words."""

    def compute_signatures(texts: pa.Array) -> Iterator[dict]:
        least_agreeing = functools.cache(settings.least_agreeing)
        for words in map(bare_words, iter_text_blocks(texts)):
            item_shingles = shingle_sets(words, settings.shingle_words)
            for n_words, shingles in zip(
                words.lengths.tolist(), item_shingles, strict=True
            ):
                if not (size := len(shingles)):
                    yield {}
                    continue
                yield {
                    "item_words": n_words,
                    "item_shingles": size,
                    "width": min(n_words, settings.shingle_words),
                    "least_shared": settings.least_shared(size),
                    "least_agreeing": least_agreeing(size),
                    "signature": shingles[: settings.signature_length(size)].view(
                        np.int64
                    ),
                    "shingles": shingles.tobytes(),
                }

    schema = (
        "item_words long, item_shingles long, width int, least_shared long, least_agreeing int,"
        " signature array<long>, shingles binary"
    )
    return add_columns(items, schema, lambda: compute_signatures, "text")


def _search_index(
    documents: DataFrame, index: _BenchmarkIndex, store: Store, locate: bool = False
) -> DataFrame:
    """Return the row ``identity``, item and shared shingle count for each verified match."""
    rows = documents.select(row_id_column(), whole_text("text").alias("text"))
    with_keys = _add_document_keys(rows, index.widths, index.key_filter).filter(
        "size(keys) > 0"
    )
    candidate_docs = store(
        with_keys.withColumn("suspect", monotonically_increasing_id())
    )
    doc_keys = candidate_docs.select("suspect", explode("keys").alias("key"))

    candidate_pairs = doc_keys.join(broadcast_if_small(index.probes), "key").select(
        "suspect", "item"
    )
    signature_matches = (
        candidate_pairs.distinct()
        .join(broadcast_if_small(index.values), "item")
        .join(doc_keys, ["suspect", "key"])
        .groupBy("suspect", "item", "least_agreeing")
        .count()
        .filter("count >= least_agreeing")
    )
    pairs = store(signature_matches.select("suspect", "item")).join(index.items, "item")
    return _verify(pairs, candidate_docs, locate)


def _add_document_keys(
    rows: DataFrame, widths: list[int], key_filter: KeyFilter
) -> DataFrame:
    """Add ``keys``: the text's shingle hashes, across all widths, that pass the Bloom filter."""

    def extract_keys(texts: pa.Array) -> Iterator[dict]:
        for words in map(bare_words, iter_text_blocks(texts)):
            hashes, text_ends = (
                ngram_hashes(words, max(widths, default=1)),
                offsets(words.lengths)[1:],
            )
            keys_by_text = [[] for _ in text_ends]
            for width in widths:
                starts = key_filter.passing(hashes[width - 1])
                starts = starts[
                    starts + width <= text_ends[text_ends.searchsorted(starts, "right")]
                ]
                hashes_by_text = np.split(
                    hashes[width - 1][starts], starts.searchsorted(text_ends[:-1])
                )
                for text_keys, keys in zip(keys_by_text, hashes_by_text, strict=True):
                    text_keys += (
                        sorted_distinct(keys).view(np.int64).tolist()
                        if len(keys)
                        else []
                    )
            yield from ({"keys": keys} for keys in keys_by_text)

    return add_columns(rows, "keys array<long>", lambda: extract_keys, "text")


def _verify(pairs: DataFrame, candidate_docs: DataFrame, locate: bool) -> DataFrame:
    """Verify pairs by exact shingle overlap, shingling each text once per bounded batch of items."""

    def count_shared_shingles(texts: pa.Array, items: pa.Array) -> Iterator[dict]:
        item_lists = iter(items)
        for words in map(bare_words, iter_text_blocks(texts)):
            get_shingles = functools.cache(functools.partial(shingle_sets, words))
            for row_idx, row_items in enumerate(
                itertools.islice(item_lists, len(words.lengths))
            ):
                shared_counts = [
                    intersection_size(
                        get_shingles(item["width"])[row_idx],
                        np.frombuffer(item["shingles"], "u8"),
                    )
                    for item in row_items.as_py()
                ]
                yield {"shared_shingles": shared_counts}

    item_rank = row_number().over(Window.partitionBy("suspect").orderBy("item"))
    item_struct = struct(
        "item_id", "item_words", "item_shingles", "least_shared", "width", "shingles"
    )
    item_batches = (
        pairs.withColumn("bundle", floor(item_rank / _ITEMS_PER_ROW))
        .groupBy("suspect", "bundle")
        .agg(collect_list(item_struct).alias("items"))
        .join(candidate_docs.select("suspect", "identity", "text"), "suspect")
    )
    verified = add_columns(
        item_batches,
        "shared_shingles array<long>",
        lambda: count_shared_shingles,
        "text",
        "items",
    )
    if locate:
        schema = "spans array<array<struct<start: long, end: long>>>"
        verified = add_columns(verified, schema, lambda: _locate_spans, "text", "items")
    result_columns = verified.drop(*item_batches.columns).columns
    return (
        verified.select("identity", inline(arrays_zip("items", *result_columns)))
        .select("identity", "items.*", *result_columns)
        .filter("shared_shingles >= least_shared")
        .drop("least_shared", "width", "shingles")
    )


def _locate_spans(texts: pa.Array, items: pa.Array) -> Iterator[dict]:
    max_width = items.flatten().field("width").to_numpy().max()
    positions_by_text = (
        pos
        for block in iter_text_blocks(texts)
        for pos in iter_shingle_positions(block, max_width)
    )
    for positions, row_items in zip(positions_by_text, items, strict=True):
        queries = (
            (np.frombuffer(item["shingles"], "u8"), item["width"])
            for item in row_items.as_py()
        )
        yield {"spans": list(itertools.starmap(positions.passages, queries))}
