import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from caregrade.llm.katz import (
    fit_katz,
    compute_good_turing_counts,
    read_katz,
    score_corpus,
)
from caregrade.llm.packed_rows import (
    lookup_keys,
    pack,
    route_to_shards,
    sum_by_key,
    unpack,
)
from caregrade.llm.vocabulary import encode_corpus, fit_encode_corpus
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    table,
    add_conflicting_columns,
)

WORDS = [f"w{rank}" for rank in range(150)]


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    weights = [1 / rank**1.3 for rank in range(1, len(WORDS) + 1)]
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(60))) for _ in range(count)
    ]


TRAINING_TEXTS = [
    *generate_zipf_texts(1, 80),
    *["Always Together"] * 9,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def corpus(spark):
    return fit_encode_corpus(create_documents_df(spark, TRAINING_TEXTS))


@pytest.fixture(scope="module", params=[2, 4])
def model(request, spark, corpus, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("katz"))
    fit_katz(corpus, model_dir, order=request.param, shard_tokens=400)
    return read_katz(spark, model_dir)


def test_scores_match_brute_force(spark, model):
    texts = [
        *TRAINING_TEXTS,
        *generate_zipf_texts(2, 20),
        "never seen w1 w0 words",
        "always apart",
    ]
    scores_df = score_corpus(
        encode_corpus(create_documents_df(spark, texts), model.vocabulary), model
    )
    reference_model = brute_force.KatzBackoffModel(
        TRAINING_TEXTS, len(model.discounted)
    )
    assert model.shards > 5
    assert collect_column_by_id(scores_df, "score") == pytest.approx(
        list(map(reference_model.score, texts)), rel=1e-9
    )


def test_probabilities_sum_to_one_for_each_context(spark, model):
    known_tokens = [row.token for row in model.vocabulary.collect()]
    contexts = ["", "w0", "w0 w0 w1", "always", "w3 unknown"]
    texts = [
        f"{context} {token}"
        for context in contexts
        for token in (*known_tokens, "unknown")
    ]
    encoded = encode_corpus(create_documents_df(spark, texts), model.vocabulary)
    token_scores = iter(
        collect_column_by_id(
            score_corpus(encoded, model, per_token=True), "token_scores"
        )
    )
    for context in contexts:
        *known_probs, oov_prob = (
            10 ** next(token_scores)[len(context.split())]
            for _ in range(len(known_tokens) + 1)
        )
        assert sum(known_probs) + (len(known_tokens) + 1) * oov_prob == pytest.approx(
            1, abs=1e-12
        )


def test_held_out_rows_are_scored_but_excluded_from_training(spark, tmp_path):
    rows = [
        (1, "A b a", False),
        (1, "A b a", False),
        (None, None, None),
        (2, "a c", True),
    ]
    docs_df = table(spark, "doc_id long, text string, aside boolean", rows)
    corpus = fit_encode_corpus(
        add_conflicting_columns(docs_df, "block", "held_out"), col("aside")
    )
    scores_df = score_corpus(corpus, fit_katz(corpus, str(tmp_path)))
    assert collect_rows(
        scores_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == [
        (None, False, 1, 1, 9),
        (1, False, 4, 4, 9),
        (1, False, 4, 4, 9),
        (2, True, 3, 2, 9),
    ]
    expected = math.log10(5 / 13 * 1 / 13 * 4 / 13)
    assert scores_df.filter("held_out").first().base_score == pytest.approx(expected)


@pytest.mark.parametrize("texts", [[], ["only held out", None]])
def test_empty_training_set_yields_zero_log_probability(spark, tmp_path, texts):
    corpus = fit_encode_corpus(create_documents_df(spark, texts), lit(True))
    scores_df = score_corpus(corpus, fit_katz(corpus, str(tmp_path)))
    assert collect_rows(scores_df, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(texts)


def test_text_longer_than_block_is_scored_without_truncation(spark, tmp_path):
    corpus = fit_encode_corpus(
        create_documents_df(
            spark, ["short", "tick-tock tock-tick " * 350_000]
        ).coalesce(1)
    )
    scores_df = score_corpus(corpus, fit_katz(corpus, str(tmp_path)))
    assert corpus.blocks.count() == 2
    assert collect_column_by_id(scores_df, "n_known") == [2, 700_001]


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounted_counts = np.array(compute_good_turing_counts(count_of_counts)) / 4096
    assert (np.arange(6) - discounted_counts) @ count_of_counts[:6] == pytest.approx(
        count_of_counts[1], rel=1e-3
    )
    assert compute_good_turing_counts([0, 3, 0, 1]) == [0, 2048, 6144]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 2)))
def test_packed_rows_round_trip(rows):
    assert (
        list(map(tuple, unpack(pack(np.array(rows, np.int64).reshape(-1, 2)), 2)))
        == rows
    )


def test_composite_keys_wider_than_int64_do_not_collide():
    large_key = 2**40
    rows = np.array(
        [
            [large_key, large_key, 1],
            [large_key, 0, 2],
            [0, large_key, 3],
            [large_key, large_key, 4],
        ]
    )
    summed = sum_by_key(rows, 2)
    assert summed.tolist() == [
        [0, large_key, 3],
        [large_key, 0, 2],
        [large_key, large_key, 5],
    ]
    assert lookup_keys(
        summed, np.array([[large_key, large_key], [large_key, 1]])
    ).tolist() == [[5], [0]]


@pytest.mark.parametrize("column", [0, 1])
def test_frequent_word_does_not_skew_shards(column):
    keys = np.zeros((20_000, 2), np.int64)
    keys[:, column] = np.arange(20_000)
    assert np.diff(route_to_shards(keys, 50).bounds).max() < 1.25 * 400
