"""Tests for benchmark decontamination. All benchmark items in this file are synthetic."""

import math
import random
import unicodedata
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from caregrade.llm import decontamination, key_filter, tables
from caregrade.llm.decontamination import (
    ContainmentSettings,
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from caregrade.llm.words import bare_words
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"

# Maps each benchmark item to the variant that appears in a document.
QUOTED_ITEMS = {
    "Who wrote Moby Dick": "Who wrote Moby Dick",
    "Which planet is the closest to the sun?": "“Which planet is the closest to the sun?”",
    "It's what the ship's cook didn't say": "It’s what the ship’s cook didn’t say",
    "世界上最高的山是哪一座": "他们问了一个问题。世界上最高的山是哪一座。没有人知道",
    "日本で一番長い川は何ですか": "先生は日本で一番長い川は何ですかと聞いた",
    "Wie heißt die größte Straße": "WIE HEISST DIE GRÖSSTE STRASSE",
    "Où est le café préféré": unicodedata.normalize(
        "NFD", "Où\xa0est le café pré\xadféré"
    ),
    "Define the first 10 figures": "—Deﬁne the ﬁrst １０ ﬁgures…",
    "Ulaanbaatar": "(Ulaanbaatar)",
}


@pytest.fixture(scope="module")
def leaky():
    rng = random.Random(1)
    items = [
        generate_text(rng, size)
        for size in (3, 4, 5, 6, 9, 14, 20, 37, 60, 150, 700) * 2
    ]
    texts = [
        f"{generate_text(rng, size)} {replace_random_words(rng, item, n_edits)}. {generate_text(rng, size)}"
        for item in items
        for size, n_edits in ((0, 0), (40, 1), (300, 3), (8000, 0))
    ]
    texts += [
        " ".join(item.split()[: len(item.split()) * 3 // 4 + 1]) for item in items
    ]
    items += [None, "", "too short"]
    texts += [*EDGE_CASE_TEXTS, "Too short!", "far too short indeed", "too", "short"]
    texts += [" ".join(items[:5]).upper()]
    return dict(enumerate(items)), dict(enumerate(texts))


def collect_contamination(spark, texts: dict, items: dict, **settings) -> list[tuple]:
    input_dfs = create_documents_df(spark, texts.values()), table(
        spark, ITEM_SCHEMA, items.items()
    )
    return collect_rows(
        find_contamination(*input_dfs, ContainmentSettings(**settings)).drop(
            "containment"
        )
    )


def test_finds_short_quoted_and_cjk_items_in_long_documents(spark):
    rng = random.Random(2)
    near_misses = [
        "Who really wrote Moby Dick",
        "世界上最高的楼是哪一栋",
        "Ulaanbaatars",
    ]
    passages = [*QUOTED_ITEMS.values(), *near_misses]
    texts = [
        f"{generate_text(rng, 500)} {passage} {generate_text(rng, 500)}"
        for passage in passages
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(QUOTED_ITEMS))
    matches = collect_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id", "containment"
    )
    assert matches == [(i, i, 1.0) for i in range(len(QUOTED_ITEMS))]
    assert collect_column_by_id(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        8,
        9,
        10,
        11,
    ]


def test_span_offsets_refer_to_original_text(spark):
    prefix = "😀 Ärger ﬁnal " * 30_000
    suffix = " and so on"
    texts = [prefix + passage + suffix for passage in QUOTED_ITEMS.values()]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(QUOTED_ITEMS))
    spans = collect_column_by_id(
        find_contamination(docs_df, benchmark_df, locate=True), "spans"
    )
    expected = [passage.strip("“”?—…()") for passage in QUOTED_ITEMS.values()]
    expected[3:5] = list(QUOTED_ITEMS)[3:5]
    assert [
        text[start:end] for text, ((start, end),) in zip(texts, spans, strict=True)
    ] == expected


def test_redaction_removes_all_contamination_and_preserves_clean_text(spark, leaky):
    items, texts = leaky
    repeated_item_text = f"First, {items[5]}. And much later it says: {items[5]}"
    docs_df = table(
        spark,
        "doc_id long, text string",
        [*texts.items(), *[(None, repeated_item_text)] * 2],
    )
    docs_df = add_conflicting_columns(docs_df, "identity", "spans", "changes", "n_cuts")
    redacted_df = redact_contamination(
        docs_df, table(spark, ITEM_SCHEMA, items.items()), min_item_words=1
    )
    assert redacted_df.columns == docs_df.columns

    rows = collect_rows(redacted_df, "doc_id", "text", "n_cuts", "spans")
    assert (
        rows[:2]
        == [(None, "First, <REMOVED>. And much later it says: <REMOVED>", 2, "own")] * 2
    )
    redacted_texts = {doc_id: text for doc_id, text, _, _ in rows[2:]}
    assert brute_force.find_contaminated_pairs(redacted_texts, items) == []
    contaminated_ids = {
        pair[0] for pair in brute_force.find_contaminated_pairs(texts, items)
    }
    assert {
        doc_id for doc_id in texts if redacted_texts[doc_id] != texts[doc_id]
    } == contaminated_ids
    assert {doc_id for doc_id, _, n_cuts, _ in rows[2:] if n_cuts} == contaminated_ids


@pytest.mark.parametrize("threshold", [0.75, 0.25])
def test_contamination_matches_brute_force(spark, leaky, threshold):
    items, texts = leaky
    expected = brute_force.find_contaminated_pairs(texts, items, threshold)
    assert collect_contamination(spark, texts, items, threshold=threshold) == expected


def test_results_are_unchanged_when_index_is_too_large_to_broadcast_or_filter(
    spark, leaky
):
    items, texts = leaky
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with (
        mock.patch.object(tables, "_MAX_BROADCAST_ROWS", 0),
        mock.patch.object(key_filter, "_SLOT_BITS", 2),
        mock.patch.object(decontamination, "_ITEMS_PER_ROW", 2),
    ):
        assert collect_contamination(
            session, texts, items
        ) == brute_force.find_contaminated_pairs(texts, items)


def test_only_contaminated_rows_are_dropped(spark, leaky):
    items, texts = leaky
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts.values()), "identity", "keys", "item"
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, ITEM_SCHEMA, items.items()), min_item_words=1
    )
    assert clean_df.columns == docs_df.columns
    contaminated_ids = {
        pair[0] for pair in brute_force.find_contaminated_pairs(texts, items)
    }
    assert collect_column_by_id(clean_df, "doc_id") == sorted(
        texts.keys() - contaminated_ids
    )


def test_documents_are_scanned_once_for_large_benchmark_with_shared_phrase(spark):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [
        f"which of the following is true of {generate_text(rng, 25)}"
        for _ in range(50_000)
    ]
    texts = [
        f"which of the following is true of {generate_text(rng, 200)}"
        for _ in range(500)
    ]
    texts[7] += f" {items[-1]}"

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, texts).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    matches_df = find_contamination(
        docs_df, table(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert collect_rows(matches_df, "doc_id", "item_id") == [(7, len(items) - 1)]
    assert rows_read.value == len(texts)


def test_handles_threshold_boundary_null_ids_and_duplicates(spark):
    item = "a b c d e f g h"
    rows = [(None, "a b c d e f g"), (1, item), (1, item), (2, "a b c d e f")]
    benchmark_df = table(spark, ITEM_SCHEMA, [(None, item), (4, item), (4, item)])
    matches_df = find_contamination(
        table(spark, "doc_id long, text string", rows), benchmark_df
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "containment") == [
        (None, None, 0.75),
        (None, 4, 0.75),
        *[(1, None, 1.0)] * 2,
        *[(1, 4, 1.0)] * 2,
    ]


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    text = "one two three four five"
    assert find_contamination(
        create_documents_df(spark, []), table(spark, ITEM_SCHEMA, [(0, text)])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [text]), table(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert redact_contamination(
        create_documents_df(spark, []), table(spark, ITEM_SCHEMA, [(0, text)])
    ).isEmpty()


def test_documents_are_not_shuffled(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, ["x"]), table(spark, ITEM_SCHEMA, [(0, "a b c d")])
    )
    assert (
        "Exchange hash" not in clean_df._jdf.queryExecution().executedPlan().toString()
    )


def test_signature_false_negative_rate_is_within_bound():
    settings = ContainmentSettings()
    for size in (1, 2, 15, 16, 63, 64, 127, 1000, 10**6):
        n_shared, n_sampled = math.ceil(0.75 * size), settings.signature_length(size)
        rejected_overlaps = range(settings.least_agreeing(size))
        n_rejected_samples = sum(
            math.comb(n_shared, n) * math.comb(size - n_shared, n_sampled - n)
            for n in rejected_overlaps
        )
        assert (
            n_rejected_samples / math.comb(size, n_sampled) <= settings.miss_probability
        )
        assert len(rejected_overlaps) > 0.4 * n_sampled


def test_unspaced_scripts_are_tokenized_per_character_with_combining_marks():
    words = bare_words(pa.array(["No.1：东京tower", "", "น้ำ «ΟΔΟΣ» οδος"]))
    assert words.lengths.tolist() == [5, 0, 4]
    assert words.distinct.take(words.codes).to_pylist() == [
        *("no", "1", "东", "京", "tower"),
        *("น้ํ", "า", "οδοσ", "οδοσ"),
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(1).integers(2**64, size=105_000, dtype=np.uint64)
    member_keys_df = spark.createDataFrame(
        pa.table({"key": keys[:5000].view(np.int64)})
    )
    matched_indices = key_filter.build_key_filter(member_keys_df).passing(keys)
    assert (
        matched_indices[:5000].tolist() == list(range(5000))
        and len(matched_indices) < 5020
    )
