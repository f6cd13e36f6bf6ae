"""Build a vocabulary from a corpus and encode its texts as token ids.

Each text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Ids are
assigned by descending count, so frequent tokens pack into few bytes and a token's count can be
looked up by id in a table with one entry per distinct count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    posexplode,
)

from caregrade.llm.batches import (
    to_arrow_schema,
    map_batches,
    offsets,
    iter_slice_bounds,
    whole_text,
)
from caregrade.llm.packed_rows import pack, unpack
from caregrade.llm.tables import Store, keep, working_tables
from caregrade.llm.words import tokenize_on_whitespace
from caregrade.operators.ranking import with_global_row_number

END_TOKEN = ""

_BLOCK_BYTES = 6 * 2**20
_BLOCK_ROWS = 100_000
_BLOCK_SCHEMA = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary"
_BLOCKS_PER_TASK = 2**32
_TOKENS_PER_TASK = 500_000


class TokenCounts(NamedTuple):
    """Frequency histogram: the number of ``tokens`` with each of the descending ``counts``.

    N tokens have at most sqrt(2N) distinct counts, which bounds the data sent to tasks.
    """

    counts: np.ndarray
    tokens: np.ndarray

    @property
    def total(self) -> int:
        """The total number of token occurrences."""
        return int(self.counts @ self.tokens)

    @property
    def distinct(self) -> int:
        """The vocabulary size, which is also the id of every out-of-vocabulary token."""
        return int(self.tokens.sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each token id."""
        return np.append(self.counts, 0)[
            np.searchsorted(np.cumsum(self.tokens), ids, "right")
        ]


class Corpus(NamedTuple):
    """Encoded documents in ``blocks``, and the ``vocabulary`` (token, id, n) used to encode them.

    Each block stores its sorted distinct token ``ids``, and its ``tokens`` index into that list.
    """

    blocks: DataFrame
    vocabulary: DataFrame


def fit_encode_corpus(documents: DataFrame, held_out: Column | None = None) -> Corpus:
    """Fit a vocabulary on documents where ``held_out`` is not true, then encode all documents.

    Only ``doc_id`` and ``text`` are read. Null text is treated as empty, and duplicate rows are
    counted separately.
    """
    with working_tables(documents.sparkSession, "words") as store:
        blocks_df = store(
            _tokenize_documents(documents, lit(False) if held_out is None else held_out)
        )
        counts_df = (
            blocks_df.select(inline(arrays_zip("words", "counts")))
            .filter("counts > 0")
            .groupBy(col("words").alias("token"))
            .agg(F.sum("counts").alias("n"))
        )
        ranked_df = with_global_row_number(
            store(counts_df), [desc("n"), "token"], store
        )
        vocabulary = keep(
            ranked_df.selectExpr("token", "position AS id", "n"), "vocabulary"
        )
        return _encode_blocks(blocks_df, vocabulary, store)


def encode_corpus(documents: DataFrame, vocabulary: DataFrame) -> Corpus:
    """Encode documents with an existing vocabulary, marking all of them as held out."""
    with working_tables(documents.sparkSession, "words") as store:
        return _encode_blocks(
            store(_tokenize_documents(documents, lit(True))), vocabulary, store
        )


def token_counts(vocabulary: DataFrame) -> TokenCounts:
    """Build the lookup table from token id to count."""
    table = vocabulary.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    return TokenCounts(table["n"].to_numpy(), table["count"].to_numpy())


def _tokenize_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Tokenize documents into blocks, each dictionary-encoded against its own ``words``."""
    texts_df = documents.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        whole_text("text").alias("text"),
    )
    schema = f"{_BLOCK_SCHEMA}, words array<string>, counts array<long>"
    return map_batches(texts_df, schema, _tokenize_partition)


def _tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, batch in enumerate(_coalesce_batches(batches), first_block_id):
        words = tokenize_on_whitespace(batch["text"])
        end_code = len(words.distinct)
        tokens = np.insert(words.codes, offsets(words.lengths)[1:], end_code)
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), words.lengths + 1
        )
        yield {
            "block": [block_id],
            "doc_ids": _to_single_list_array(batch["doc_id"]),
            "held_out": _to_single_list_array(batch["held_out"]),
            "lengths": [words.lengths + 1],
            "tokens": pack(tokens),
            "words": _to_single_list_array(
                pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
            ),
            "counts": [np.bincount(tokens[train_mask], minlength=end_code + 1)],
        }


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks; larger blocks deduplicate more words before the shuffle."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        bounds = iter_slice_bounds(
            pc.binary_length(combined["text"]).to_numpy(), _BLOCK_BYTES, _BLOCK_ROWS
        )
        *full_blocks, remainder = (combined[start:stop] for start, stop in bounds)
        yield from full_blocks
        pending = [remainder]
    yield from pending


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_blocks(blocks_df: DataFrame, vocabulary: DataFrame, store: Store) -> Corpus:
    """Replace each block's words with token ids, looking up each distinct word once per block."""
    schema_ddl = f"{_BLOCK_SCHEMA}, ids binary"
    vocab_size = vocabulary.count()
    arrow_schema = to_arrow_schema(schema_ddl)

    def encode_block(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        codes = unpack(block["tokens"], 1)
        ids = np.full(codes.max() + 1, vocab_size)
        ids[id_lookup["code"].to_numpy()] = id_lookup["id"].to_numpy()
        ids, inverse_idx = np.unique(ids, return_inverse=True)
        packed = [pack(inverse_idx[codes]), pack(ids)]
        return pa.table(
            [*block.drop_columns("tokens").columns, *packed], schema=arrow_schema
        )

    # Use enough partitions for each one to fit in a hash table, so the join needs no sort.
    shuffle_partitions = int(
        blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    vocab_df = vocabulary.repartition(
        max(shuffle_partitions, vocab_size // _TOKENS_PER_TASK), "token"
    )
    words_df = blocks_df.select("block", posexplode("words").alias("code", "token"))
    id_lookup_df = store(
        words_df.join(vocab_df.hint("shuffle_hash"), "token").select(
            "block", "code", "id"
        )
    )
    cogrouped = (
        blocks_df.drop("words", "counts")
        .groupBy("block")
        .cogroup(id_lookup_df.groupBy("block"))
    )
    return Corpus(
        keep(cogrouped.applyInArrow(encode_block, schema_ddl), "tokens"), vocabulary
    )
