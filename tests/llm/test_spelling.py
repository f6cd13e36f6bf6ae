"""The misspellings in this file are synthetic test data."""

import itertools
import random

import numpy as np
import pytest

from caregrade.llm import spelling
from caregrade.llm.automata import find_single_edit_pairs, build_minimal_acceptor
from caregrade.llm.spelling import SpellingSettings, group_spellings, extract_words
from caregrade.llm.tables import working_tables
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    add_conflicting_columns,
)


def create_occurrences_df(spark, word_counts: dict):
    counts_df = table(spark, "word string, n int", word_counts.items())
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


def test_acceptor_has_one_state_per_distinct_suffix_set():
    word_lists = [["taps", "tips", "tops"], ["aps", "ips", "ops"], ["ax", "😀x"], [""]]
    acceptor = build_minimal_acceptor(sum(word_lists, []), np.array([0, 3, 6, 8]))
    suffix_sets = {
        frozenset(
            other[prefix_len:]
            for other in words
            if other[:prefix_len] == word[:prefix_len]
        )
        for words in word_lists
        for word in words
        for prefix_len in range(len(word) + 1)
    }
    assert len(acceptor.heights) == len(suffix_sets) == 7
    assert acceptor.heights[acceptor.initials].tolist() == [4, 3, 2, 0]


def test_single_edit_pairs_include_substitutions_and_every_deletion_position():
    acceptor = build_minimal_acceptor(
        ["ale", "all", "ill", "al", "le"], np.array([0, 3])
    )
    columns, word_indices = find_single_edit_pairs(acceptor, np.array([[0, 0], [0, 1]]))
    assert sorted(zip(columns, *word_indices, strict=True)) == [
        *[(0, 0, 1), (0, 1, 2)],
        *[(1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 0)],
    ]


@pytest.mark.parametrize("partition_words", [2, 10_000])
def test_groups_match_brute_force(spark, partition_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aab\0é😀", k=rng.randint(1, 8))) for _ in range(6000)}
    word_counts = {
        word: rng.choice([1] * 20 + [2, 2, 4, 8, 16, 32]) for word in sorted(words)
    }
    settings = SpellingSettings(1, 1, form_ratio=2, partition_words=partition_words)
    groups_df = group_spellings(create_occurrences_df(spark, word_counts), settings)
    assert collect_rows(groups_df) == brute_force.find_spelling_groups(
        word_counts, ratio=2
    )


def test_handles_thresholds_ties_and_transitive_corrections(spark):
    word_counts = {
        **{
            "necessary": 625,
            "necesary": 125,
            "necesery": 25,
            "nesesery": 5,
            "nesesry": 4,
        },
        **{"colour": 24, "colours": 5, "color": 900, None: 9},
        **{"tiered": 5, "tiéred": 25, "tizred": 25},
    }
    df = add_conflicting_columns(
        create_occurrences_df(spark, word_counts), "n", "id", "form", "root"
    )
    assert collect_rows(group_spellings(df)) == [
        ("colour", None, "colour", 24, 1, None),
        ("colours", None, "colours", 5, 1, None),
        ("necesary", "necessary", "necessary", 125, 2, 625),
        ("necesery", "necesary", "necessary", 25, 2, 125),
        ("necessary", None, "necessary", 625, 1, None),
        ("nesesery", "necesery", "necessary", 5, 1, 25),
        ("tiered", "tizred", "tizred", 5, 2, 25),
        ("tizred", None, "tizred", 25, 2, None),
        ("tiéred", None, "tiéred", 25, 2, None),
    ]


def test_compares_very_long_words_without_truncation(spark):
    long_word = "a" * 50_000
    texts = [*EDGE_CASE_TEXTS * 25, *[long_word[1:], f"{long_word[2:]}bb"] * 5]
    groups_df = group_spellings(extract_words(create_documents_df(spark, texts)))
    assert collect_rows(groups_df) == [
        (long_word[1:], long_word, long_word, 5, 1, 25),
        (long_word, None, long_word, 25, 1, None),
        (f"{long_word[2:]}bb", None, f"{long_word[2:]}bb", 5, 0, None),
    ]


def test_common_prefix_does_not_cause_partition_skew(spark):
    suffixes = itertools.product("abcdefgh", repeat=4)
    rows = (
        (word_id, "counter" + "".join(suffix))
        for word_id, suffix in enumerate(suffixes)
    )
    with working_tables(spark, "test") as store:
        partitioned_df = spelling._partition_vocabulary(
            table(spark, "id long, word string", rows), 100, store
        )
        assert (
            max(
                size
                for _, size in partitioned_df.groupBy("partition").count().collect()
            )
            <= 100
        )


def test_extract_words_preserves_case_of_accented_letters(spark):
    rows = [
        (None, "ÉCOLE d'Été×2 Straße_x Ābc"),
        (1, None),
        (2, "12"),
        (3, "No"),
        (3, "No"),
    ]
    input_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "word"
    )
    assert collect_rows(extract_words(input_df)) == [
        *((None, word) for word in ("bc", "d", "straße", "x", "École", "Été×")),
        *[(3, "no")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_words(create_documents_df(spark, []))).collect() == []
    )
