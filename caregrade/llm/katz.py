"""A distributed Katz backoff language model.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count.
An unseen n-gram backs off to the next shorter context, scaled by a backoff weight that normalizes
the context's distribution.
See Katz, "Estimation of Probabilities from Sparse Data" (1987).

All n-grams are counted, with no pruning. The tables are partitioned into shards of bounded size,
so the shard count grows with the corpus. Each block of documents queries each shard once for its
distinct n-grams, which keeps frequent words and phrases from causing data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caregrade.frames import union_all
from caregrade.llm.batches import to_arrow_schema, map_batches, map_groups, offsets
from caregrade.llm.packed_rows import (
    distinct_rows,
    lookup_keys,
    pack,
    route_to_shards,
    sum_bundles,
    sum_by_key,
    unpack,
)
from caregrade.llm.tables import keep, save
from caregrade.llm.vocabulary import Corpus, TokenCounts, token_counts

# Discounted counts are fixed-point integers in units of 1/4096, so their sums are exact.
_COUNT_SCALE = 4096
# Reserve 1/100 of a count per context, so unseen words have nonzero probability even when all of
# the context's n-grams are too frequent to be discounted.
_RESERVED_MASS = _COUNT_SCALE // 100
_BUNDLES_SCHEMA = "shard long, packed binary"
_LOOKUPS_SCHEMA = f"block long, {_BUNDLES_SCHEMA}"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


class KatzModel(NamedTuple):
    """A persisted Katz backoff model.

    ``discounted[k - 1][r]`` is the discounted count of a k-gram seen r times. ``ngrams[k]``
    contains packed rows of k token ids and their count. ``contexts[k]`` contains the k - 1 context
    token ids, their count and their backoff weight (a float64 reinterpreted as int64).
    """

    vocabulary: DataFrame
    shards: int
    discounted: np.ndarray
    ngrams: dict[int, DataFrame]
    contexts: dict[int, DataFrame]


def fit_katz(
    corpus: Corpus,
    model_dir: str,
    *,
    order: int = 2,
    max_discounted_count: int = 5,
    shard_tokens: int = 600_000,
) -> KatzModel:
    """Fit a model on the documents that are not held out and save it to a new directory.

    The start of each text is padded with end tokens. If there is no training text, the model
    contains only the unknown token, with probability one.
    """
    if order < 2 or max_discounted_count < 1 or shard_tokens < 1:
        raise ValueError("order must be at least 2, and the other settings at least 1")
    spark = corpus.blocks.sparkSession
    unigrams = token_counts(save(corpus.vocabulary, f"{model_dir}/vocabulary"))
    n_shards = unigrams.total // shard_tokens + 1
    low_counts = range(max_discounted_count + 2)

    discounted = [
        compute_good_turing_counts(
            [unigrams.tokens[unigrams.counts == r].sum() for r in low_counts]
        )
    ]
    for width in range(2, order + 1):
        counts = _count_ngrams(corpus.blocks, width, n_shards, len(low_counts))
        ngrams = save(counts, f"{model_dir}/ngrams/order={width}")
        spectrum = ngrams.agg(*(F.sum(col("spectrum")[r]) for r in low_counts)).first()
        discounted.append(compute_good_turing_counts([n or 0 for n in spectrum]))
        weights = _compute_backoff_weights(
            ngrams, width, n_shards, np.array(discounted), unigrams
        )
        save(weights, f"{model_dir}/contexts/order={width}")

    # Write the settings last as a commit marker, so a partially written model cannot be loaded.
    settings = spark.range(0, 1, 1, 1).select(
        lit(n_shards).alias("shards"),
        lit(np.array(discounted).tolist()).alias("discounted"),
    )
    save(settings, f"{model_dir}/settings")
    return read_katz(spark, model_dir)


def read_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load a model saved by :func:`fit_katz`."""
    n_shards, discounted = spark.read.parquet(f"{model_dir}/settings").first()

    def read_tables(name: str) -> dict[int, DataFrame]:
        return {
            width: spark.read.schema(_BUNDLES_SCHEMA).parquet(
                f"{model_dir}/{name}/order={width}"
            )
            for width in range(2, len(discounted) + 1)
        }

    vocabulary = spark.read.parquet(f"{model_dir}/vocabulary")
    return KatzModel(
        vocabulary,
        n_shards,
        np.array(discounted),
        read_tables("ngrams"),
        read_tables("contexts"),
    )


def score_corpus(
    corpus: Corpus, model: KatzModel, *, per_token: bool = False
) -> DataFrame:
    """Score each document in a corpus encoded with the model's vocabulary.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, the model's ``train_tokens``,
    ``score`` (the text's log10 probability) and ``base_score`` (the same under an add-one smoothed
    unigram baseline). ``per_token`` adds ``token_scores``, which sum to ``score``.

    Each input row produces one output row, even if its id is null or duplicated. A null or empty
    text consists of the end token only. The probability mass for unknown words is split evenly
    over V + 1 words, where V is the number of known words.
    """
    unigrams = token_counts(model.vocabulary)
    n_shards = model.shards
    discounted = model.discounted
    schema_ddl = (
        f"{_SCORES_SCHEMA}, token_scores array<double>" if per_token else _SCORES_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema_ddl)

    def score_block(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block, lookup_results = _read_block(rows), lookup_results.sort_by("shard")
        counts = unigrams.of(block.ids)

        def get_lookup_values(lookup: _Lookup) -> np.ndarray:
            keys, key_indices = block.distinct(lookup.keys(block))
            packed = lookup_results.filter(
                pc.equal(lookup_results["lookup"], str(lookup))
            )["packed"]
            request_indices = np.empty(len(keys), np.int32)
            request_indices[route_to_shards(keys, n_shards).order] = np.arange(
                len(keys)
            )
            return (
                unpack(packed, lookup.value_columns)
                .take(request_indices[key_indices], axis=0)
                .T
            )

        def compute_probabilities(width: int) -> np.ndarray:
            if width == 1:
                return _unigram_probability(counts, discounted[0], unigrams)[
                    block.tokens
                ]
            (ngram_count,) = get_lookup_values(_Lookup(width, of_contexts=False))
            context_count, weight_bits = get_lookup_values(
                _Lookup(width, of_contexts=True)
            )
            discounted_prob = _discount(
                ngram_count, discounted[width - 1]
            ) / _context_mass(context_count)
            backoff_weight = np.where(
                context_count > 0, weight_bits.view(np.float64), 1.0
            )
            return np.where(
                ngram_count > 0,
                discounted_prob,
                backoff_weight * compute_probabilities(width - 1),
            )

        doc_offsets = offsets(block.lengths)
        scores = np.log10(compute_probabilities(len(discounted)))
        add_one_scores = np.log10(
            (counts + 1) / (unigrams.total + unigrams.distinct + 1)
        )
        result = {
            "doc_id": rows["doc_ids"][0].values,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[block.tokens], doc_offsets[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(block.lengths), unigrams.total),
            "base_score": np.add.reduceat(
                add_one_scores[block.tokens], doc_offsets[:-1]
            ),
            "score": np.add.reduceat(scores, doc_offsets[:-1]),
            "token_scores": pa.ListArray.from_arrays(doc_offsets, scores),
        }
        return pa.table(result, arrow_schema)

    lookup_results = union_all(
        keep(
            _resolve_lookups(
                corpus.blocks, table, _Lookup(width, of_contexts), n_shards
            ),
            "answers",
        )
        for of_contexts, tables in ((False, model.ngrams), (True, model.contexts))
        for width, table in tables.items()
    )
    by_block = corpus.blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return by_block.applyInArrow(score_block, schema_ddl)


def compute_good_turing_counts(spectrum: list[int]) -> list[int]:
    """Return the Good-Turing discounted counts for raw counts 0 to k, in units of 1/4096.

    ``spectrum[r]`` is the number of n-grams seen r times, for r from 0 to k + 1. Counts above k
    are not discounted. Where the spectrum is too sparse to give a discount ratio between zero and
    one, an absolute discount of 0.5 is used instead.
    """
    spectrum = np.array(spectrum, np.float64)
    counts = np.arange(1, len(spectrum) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turing_counts = (counts + 1) * spectrum[2:] / spectrum[1:-1]
        cutoff_correction = (len(spectrum) - 1) * spectrum[-1] / spectrum[1]
        ratio = (turing_counts / counts - cutoff_correction) / (1 - cutoff_correction)
    discounted = np.where((ratio > 0) & (ratio < 1), ratio * counts, counts - 0.5)
    return [0, *np.ceil(discounted * _COUNT_SCALE).astype(np.int64).tolist()]


def _discount(counts: np.ndarray, discounted: np.ndarray) -> np.ndarray:
    return np.where(
        counts < len(discounted),
        discounted.take(counts, mode="clip"),
        counts * _COUNT_SCALE,
    )


def _context_mass(context_counts: np.ndarray | int) -> np.ndarray | int:
    return context_counts * _COUNT_SCALE + _RESERVED_MASS


def _unigram_probability(
    counts: np.ndarray, discounted: np.ndarray, unigrams: TokenCounts
) -> np.ndarray:
    total_mass = _context_mass(unigrams.total)
    leftover_mass = total_mass - int(
        _discount(unigrams.counts, discounted) @ unigrams.tokens
    )
    unknown_word_mass = leftover_mass / (unigrams.distinct + 1)
    return (
        np.where(counts > 0, _discount(counts, discounted), unknown_word_mass)
        / total_mass
    )


class _TokenBlock(NamedTuple):
    """A block of concatenated texts, with ``tokens`` stored as indices into the sorted ``ids``."""

    ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    held_out: np.ndarray

    def ngrams(self, width: int) -> np.ndarray:
        """Return one row per token, containing the n-gram of length ``width`` that ends at it."""
        columns = [self.tokens]
        starts = offsets(self.lengths)[:-1]
        end_token = self.tokens[-1]
        while len(columns) < width:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][starts] = end_token
        return np.column_stack(columns)

    def distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate token rows, returning the unique rows as token ids and the inverse indices."""
        keys, inverse = distinct_rows(rows)
        return self.ids.take(keys), inverse


class _Lookup(NamedTuple):
    """Identifies one of the model's n-gram or context tables."""

    width: int
    of_contexts: bool

    @property
    def key_columns(self) -> int:
        return self.width - self.of_contexts

    @property
    def value_columns(self) -> int:
        return 1 + self.of_contexts

    def keys(self, block: _TokenBlock) -> np.ndarray:
        return block.ngrams(self.width)[:, : self.key_columns]

    def __str__(self) -> str:
        return f"{'contexts' if self.of_contexts else 'ngrams'}-{self.width}"


def _read_block(row: pa.Table | pa.RecordBatch) -> _TokenBlock:
    return _TokenBlock(
        unpack(row["ids"], 1).ravel(),
        unpack(row["tokens"], 1).ravel().astype(np.int32),
        row["lengths"][0].values.to_numpy(),
        row["held_out"][0].values.to_numpy(zero_copy_only=False),
    )


def _map_rows(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], dict]
) -> DataFrame:
    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for index in range(len(batch)):
                yield func(batch.slice(index, 1))

    return map_batches(df, schema, apply_per_row)


def _count_ngrams(
    blocks: DataFrame, width: int, n_shards: int, spectrum_size: int
) -> DataFrame:
    """Return each shard's n-gram counts and ``spectrum`` (count-of-counts for the low counts)."""

    def count_block(row: pa.RecordBatch) -> dict:
        block = _read_block(row)
        train_ngrams = block.ngrams(width).compress(
            ~block.held_out.repeat(block.lengths), axis=0
        )
        ngrams, inverse = block.distinct(train_ngrams)
        return route_to_shards(ngrams, n_shards).bundles(
            np.column_stack((ngrams, np.bincount(inverse)))
        )

    def count_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = sum_bundles(batches, width + 1, width)
        counts = rows[:, -1]
        spectrum = np.bincount(counts[counts < spectrum_size], minlength=spectrum_size)
        yield {"shard": [shard], "packed": pack(rows), "spectrum": [spectrum]}

    partial_counts = _map_rows(blocks, _BUNDLES_SCHEMA, count_block)
    return map_groups(
        partial_counts,
        ["shard"],
        f"{_BUNDLES_SCHEMA}, spectrum array<long>",
        count_shard,
        n_shards,
    )


def _compute_backoff_weights(
    ngrams: DataFrame,
    width: int,
    n_shards: int,
    discounted: np.ndarray,
    unigrams: TokenCounts,
) -> DataFrame:
    """Compute each context's count and backoff weight.

    The weight is the probability mass that the context leaves for unseen words, divided by the
    mass that the lower-order context assigns to those same words.
    """

    def sum_by_context(row: pa.RecordBatch) -> dict:
        rows = unpack(row["packed"], width + 1)
        keys, counts = rows[:, :-1], rows[:, -1]
        seen_mass = _discount(counts, discounted[-1])
        lower_seen_mass = _discount(
            _suffix_counts(keys, counts, unigrams), discounted[-2]
        )
        sums = sum_by_key(
            np.column_stack((keys[:, :-1], counts, seen_mass, lower_seen_mass)),
            width - 1,
        )
        return route_to_shards(sums[:, : width - 1], n_shards).bundles(sums)

    def compute_shard_weights(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        sums = sum_bundles(batches, width + 2, width - 1)
        contexts, (counts, seen_mass, lower_seen_mass) = sums[:, :-3], sums[:, -3:].T
        mass = _context_mass(counts)
        lower_mass = _context_mass(_suffix_counts(contexts, counts, unigrams))
        weights = ((mass - seen_mass) / mass) / (
            (lower_mass - lower_seen_mass) / lower_mass
        )
        rows = np.column_stack((contexts, counts, weights.view(np.int64)))
        yield {"shard": [shard], "packed": pack(rows)}

    partial_sums = _map_rows(ngrams.select("packed"), _BUNDLES_SCHEMA, sum_by_context)
    return map_groups(
        partial_sums, ["shard"], _BUNDLES_SCHEMA, compute_shard_weights, n_shards
    )


def _suffix_counts(
    keys: np.ndarray, counts: np.ndarray, unigrams: TokenCounts
) -> np.ndarray:
    """Return the count of each key with its first token dropped. Requires a complete shard."""
    if keys.shape[1] == 1:
        return np.full(len(keys), unigrams.total)
    if keys.shape[1] == 2:
        return unigrams.of(keys[:, 1])
    suffixes = keys[:, 1:]
    totals = sum_by_key(np.column_stack((suffixes, counts)), suffixes.shape[1])
    return lookup_keys(totals, suffixes)[:, 0]


def _resolve_lookups(
    blocks: DataFrame, table: DataFrame, lookup: _Lookup, n_shards: int
) -> DataFrame:
    """Look up each block's distinct keys, returning values per block and shard in request order."""

    def build_requests(row: pa.RecordBatch) -> dict:
        block = _read_block(row)
        keys, _ = block.distinct(lookup.keys(block))
        routing = route_to_shards(keys, n_shards)
        block_ids = pa.repeat(row["block"][0], len(routing.shards))
        return {
            "block": block_ids,
            **routing.bundles(keys),
            "asked": np.diff(routing.bounds),
        }

    def resolve_requests(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard_table = None
        for batch in batches:
            # The shard's model row, if present, has a null block id and therefore sorts first.
            model_rows = batch[: batch["block"].null_count]
            requests = batch[batch["block"].null_count :]
            if shard_table is None:
                shard_table = unpack(
                    model_rows["packed"], lookup.key_columns + lookup.value_columns
                )
            values = lookup_keys(
                shard_table, unpack(requests["packed"], lookup.key_columns)
            )
            packed = pack(values, offsets(requests["asked"].to_numpy()))
            yield {
                "block": requests["block"],
                "shard": requests["shard"],
                "packed": packed,
            }

    rows = union_all(
        [table, _map_rows(blocks, f"{_LOOKUPS_SCHEMA}, asked long", build_requests)]
    )
    results = map_groups(
        rows, ["shard", "block"], _LOOKUPS_SCHEMA, resolve_requests, n_shards
    )
    return results.withColumn("lookup", lit(str(lookup)))
