"""Select, drop or edit wide rows by a materialized key list, with minimal shuffling.

The join key is ``identity``. A small list is broadcast, which avoids a shuffle. A larger list is
aggregated into a Bloom filter, stored as a bounded-size table and broadcast, and only the rows that
pass the filter are shuffled for the join. The false positive rate is under 1% for up to 20 million
entries. Beyond that it rises, which affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from caregrade.llm.batches import row_id_column, temp_column_name, whole_text
from caregrade.llm.tables import fits_broadcast, keep

_MAX_BLOCKS = 500_000
_BLOCK_WORDS = 8
_ENTRIES_PER_BLOCK = 32


def filter_retained_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the retained documents with their original columns, deduplicated by identity.

    ``decisions`` has one row per row of ``documents``, with its ``identity`` and a boolean
    ``stays``. Only dropped or duplicated identities are materialized in the key list.
    """
    counts = decisions.groupBy("identity", "stays").count()
    exceptions = keep(counts.filter("count > 1 OR NOT stays"), "exceptions")
    rows = documents.select(row_id_column(), struct("*").alias("row"))
    retained = unlisted_rows(rows, exceptions)
    if not (duplicate_keys := exceptions.filter("stays")).isEmpty():
        duplicates = listed_rows(rows, duplicate_keys.select("identity"))
        retained = retained.unionByName(duplicates.dropDuplicates(["identity"]))
    return retained.select("row.*")


def apply_text_edits(
    documents: DataFrame,
    edits: DataFrame,
    edit_fn: Callable[[DataFrame], DataFrame],
    count_col: str,
) -> DataFrame:
    """Return all documents, editing the ``text`` of those in ``edits``.

    ``edits`` has one row per ``identity``. ``edit_fn`` receives the matched rows with their
    ``edits`` columns and full ``text``. It must replace ``text`` and add a ``changes`` count, which
    is returned in ``count_col``.
    """
    rows = documents.select(row_id_column(), struct("*").alias("row"))
    listed = edits[["identity"]]
    matched = listed_rows(rows, listed).join(edits, "identity")
    edited = edit_fn(matched.withColumn("text", whole_text("row.text"))).select(
        col("row").withField("text", col("text")).alias("row"), "changes"
    )
    unchanged = unlisted_rows(rows, listed).selectExpr("row", "0L AS changes")
    row_with_count = col("row").withField(count_col, col("changes"))
    return (
        edited.unionByName(unchanged)
        .select(row_with_count.alias("row"))
        .select("row.*")
    )


def listed_rows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Inner join ``rows`` with ``listed`` on ``identity``, keeping the columns of both."""
    if fits_broadcast(num_entries := listed.count()):
        return rows.join(broadcast(listed), "identity")
    candidates, _ = split_by_bloom_filter(rows, listed, num_entries)
    return candidates.join(listed, "identity")


def unlisted_rows(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Anti join ``rows`` with ``listed`` on ``identity``, preserving duplicate rows."""
    if fits_broadcast(num_entries := listed.count()):
        return rows.join(broadcast(listed), "identity", "left_anti")
    candidates, non_matches = split_by_bloom_filter(rows, listed, num_entries)
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    flag_col = temp_column_name()
    flagged = candidates.join(
        listed.select("identity", lit(True).alias(flag_col)), "identity", "left"
    )
    return flagged.filter(isnull(flag_col)).drop(flag_col).unionByName(non_matches)


def split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame, num_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them."""
    num_blocks = min(1 + num_entries // _ENTRIES_PER_BLOCK, _MAX_BLOCKS)
    block_col = temp_column_name()
    words_col = temp_column_name()
    block_id = pmod(xxhash64("identity", lit(num_blocks)), lit(num_blocks))
    masks = list(map(_bloom_bit_mask, range(_BLOCK_WORDS)))

    bloom_filter = listed.groupBy(block_id.alias(block_col)).agg(
        array(*map(bit_or, masks)).alias(words_col)
    )
    probed = rows.withColumn(block_col, block_id).join(
        broadcast(keep(bloom_filter, "sieve")), block_col, "left"
    )
    might_contain = col(words_col).isNotNull()
    for word, mask in enumerate(masks):
        might_contain &= col(words_col)[word].bitwiseAND(mask) != 0
    return probed.filter(might_contain).drop(block_col, words_col), probed.filter(
        ~might_contain
    ).drop(block_col, words_col)


def _bloom_bit_mask(word: int) -> Column:
    """Return the single-bit mask that an identity sets in the given 64-bit word of its block."""
    return expr(f"shiftleft(1L, int(shiftright(xxhash64(identity), {6 * word}) & 63))")
