"""Group spelling variants under their most frequent form using finite-state composition.

Word pairs at edit distance 1 are those accepted by composing the vocabulary's minimal acceptor
with a single-edit transducer and then with the acceptor again. The full acceptor is never built on
one machine. The transducer copies its input outside the edit, so words with the same prefix and
suffix around a window form an independent partition: an initial state from which only the windows
are read. An oversized partition is split by halving its window. Each task minimises, composes and
enumerates a batch of partitions, and Spark aggregates the pairs into forms and roots.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from caregrade.frames import union_all
from caregrade.llm.automata import find_single_edit_pairs, build_minimal_acceptor
from caregrade.llm.batches import (
    map_batches,
    segment_ids,
    iter_slice_bounds,
    whole_text,
)
from caregrade.llm.tables import Store, broadcast_if_small, keep, working_tables
from caregrade.llm.words import sorted_distinct

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# The acceptor is built one letter at a time, so windows wider than this are also split.
_MAX_WINDOW = 32
_WORD_PAIR_BATCH_SIZE = 2**22
_PARTITION_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpellingSettings:
    """Settings for grouping spelling variants.

    The vocabulary contains words of at least ``min_length`` code points that occur at least
    ``min_count`` times. A word's form must be at least ``form_ratio`` times as frequent as the
    word. ``partition_words`` limits the words per partition and does not affect the result.
    """

    min_length: int = 6
    min_count: int = 5
    form_ratio: int = 5
    partition_words: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.partition_words) < 1
            or self.form_ratio <= 1
        ):
            raise ValueError("all sizes must be positive, and form_ratio above 1")


def extract_words(
    documents: DataFrame,
    *,
    letters: str = LATIN_LETTERS,
    min_length: int = 1,
    once: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters`` in each full ``text``.

    ``letters`` is the body of a regex character class. A-Z are lowercased. Null texts and texts
    without letters produce no rows, duplicate rows are each tokenized, and other columns are
    ignored. With ``once``, tokens are deduplicated within each text before lowercasing.
    """
    tokens = regexp_extract_all(
        whole_text("text"), lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    tokens = array_distinct(tokens) if once else tokens
    lowercased = when(octet_length("word") == length("word"), lower("word")).otherwise(
        translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )
    return documents.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Map each vocabulary word to its canonical spelling, given one row per ``word`` occurrence.

    Returns one row per word with ``word``, ``form``, ``root``, the word's count ``n``, its number
    of neighbours ``n_near``, and the form's count ``form_n``. Words of any length are neighbours if
    they differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbour, with ties broken by code-point order, or null if it does not meet ``form_ratio``.
    ``root`` is the last word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and empty input returns an empty result.
    """
    counts = (
        occurrences.filter(length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= settings.min_count)
    )
    with working_tables(occurrences.sparkSession, "spellings") as store:
        # Ids are assigned in rank order, so a word's best neighbour is the one with the lowest id.
        ranked = store(counts).orderBy(desc("n"), "word")
        vocabulary = store(ranked.withColumn("id", monotonically_increasing_id()))
        neighbours = (
            find_one_edit_pairs(vocabulary, settings.partition_words, store)
            .selectExpr("stack(2, left, right, right, left) AS (id, near)")
            .groupBy("id")
            .agg(count("*").alias("n_near"), F.min("near").alias("best"))
        )
        forms = vocabulary.selectExpr("id AS form_id", "word AS form", "n AS form_n")
        is_form = expr(f"best = form_id AND form_n >= {settings.form_ratio} * n")
        words = store(
            vocabulary.join(neighbours, "id", "left").join(forms, is_form, "left")
        )
        variants = words.join(
            _resolve_roots(words, settings, store), "word", "left"
        ).select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            "form_n",
        )
        return keep(variants, "spellings")


def find_one_edit_pairs(
    vocabulary: DataFrame, partition_words: int, store: Store
) -> DataFrame:
    """Return the ``left`` and ``right`` ids of all word pairs at edit distance 1, once per pair."""

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sizes = batch["entries"].value_lengths().to_numpy().astype(np.int64)
            for start, stop in iter_slice_bounds(
                sizes**2, _WORD_PAIR_BATCH_SIZE, _PARTITION_BATCH_SIZE
            ):
                yield _find_pairs_in_partitions(batch["entries"][start:stop])

    entry = struct(
        (length("window") < col("width")).alias("is_short"),
        "window",
        concat("window", "next_letter").alias("onward"),
        "id",
    )
    partitions = (
        _partition_vocabulary(vocabulary, partition_words, store)
        .groupBy("partition")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter("size(entries) > 1 AND NOT entries[0].is_short")
    )
    return map_batches(
        partitions.select("entries"), "left long, right long", enumerate_pairs
    )


def _partition_vocabulary(
    vocabulary: DataFrame, max_words: int, store: Store
) -> DataFrame:
    """Assign words to partitions, returning one row with a ``window`` per word and partition.

    Initially there is one partition per word length, containing the words of that length and those
    one letter shorter. ``width`` is the window width of the longer words. A one-letter window
    cannot be split, but its partition size is bounded by the alphabet size.
    """
    rows = vocabulary.selectExpr(
        "id",
        "word AS window",
        "explode(array(length(word), length(word) + 1)) AS width",
    ).selectExpr("*", "'' AS next_letter", "binary(string(width)) AS partition")
    is_oversized = f"width > 1 AND count > if(width > {_MAX_WINDOW}, 1, {max_words})"
    finalized = []
    while True:
        sizes = rows.groupBy("partition", "width").count()
        oversized = store(sizes.filter(is_oversized).select("partition"))
        if oversized.isEmpty():
            return union_all([*finalized, rows])
        oversized = broadcast_if_small(oversized)
        finalized.append(rows.join(oversized, "partition", "left_anti"))
        rows = store(_split_windows(rows.join(oversized, "partition", "left_semi")))


def _split_windows(rows: DataFrame) -> DataFrame:
    """Split each row into two, one per half of its window.

    If the edit is in one half, the other half is unchanged and can extend the partition key.
    """

    def build_half(
        side: str, fixed_half: str, window: str, width: str, next_letter: str
    ) -> Column:
        partition_key = concat(
            "partition", concat(lit(side), expr(fixed_half)).cast("binary")
        )
        return struct(
            unhex(md5(partition_key)).alias("partition"),
            expr(window).alias("window"),
            expr(width).alias("width"),
            expr(next_letter).alias("next_letter"),
        )

    prefix = "left(window, front)"
    suffix = "right(window, back)"
    first = build_half(
        "<",
        suffix,
        "left(window, length(window) - back)",
        "front",
        f"left({suffix}, 1)",
    )
    second = build_half(
        ">", prefix, "substring(window, front + 1)", "back", "next_letter"
    )
    with_widths = rows.selectExpr(
        "*", "int(width div 2) AS front", "width - front AS back"
    )
    return with_widths.select("id", inline(array(first, second)))


def _find_pairs_in_partitions(partitions: pa.ListArray) -> dict:
    """Find single-edit pairs in each partition, using one initial state per window length."""
    is_short, windows, extended_windows, ids = partitions.flatten().flatten()
    is_short = is_short.to_numpy(zero_copy_only=False)
    word_list_ids = 2 * segment_ids(partitions.value_lengths().to_numpy()) + is_short
    starts = np.flatnonzero(np.diff(word_list_ids, prepend=-1))
    output_lists = np.arange(len(starts))
    list_pairs = np.stack((output_lists - is_short[starts], output_lists))

    pair_indices, positions = find_single_edit_pairs(
        build_minimal_acceptor(windows.to_pylist(), starts), list_pairs
    )
    lefts, rights = starts[list_pairs[:, pair_indices]] + positions
    lefts, rights = np.divmod(sorted_distinct(lefts * len(ids) + rights), len(ids))
    # To avoid duplicates, skip deletions that could equally be made after the window; the
    # partition covering that position emits them.
    should_emit = pc.not_equal(windows.take(lefts), extended_windows.take(rights))
    return {
        "left": ids.take(lefts).filter(should_emit),
        "right": ids.take(rights).filter(should_emit),
    }


def _resolve_roots(
    words: DataFrame, settings: SpellingSettings, store: Store
) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow by a factor of at least ``form_ratio`` per hop, which bounds the chain length.
    """
    max_count = words.agg(F.max("form_n")).first()[0] or settings.min_count
    max_chain_length = math.ceil(
        math.log(max_count / settings.min_count, settings.form_ratio)
    )
    links = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    hops = 1
    while hops < max_chain_length:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = links.join(next_links, "root", "left")
        links = store(joined.selectExpr("word", "nvl(further, root) AS root"))
        hops = 2 * hops
    return links
