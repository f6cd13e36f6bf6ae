import random

import pytest

from caregrade.llm.spotsigs import (
    COMMON_WORDS,
    SpotSettings,
    fingerprint_texts,
    group_fingerprints,
    learn_anchors,
    length_partition,
)
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    replace_random_words,
    table,
    add_conflicting_columns,
    generate_words,
)

PAIR_SCHEMA = "id long, text string, other string"


def generate_article(rng: random.Random, num_words: int) -> str:
    return " ".join(
        rng.choice(("The", "of", "is,")) if rng.random() < 0.3 else word
        for word in generate_words(rng, num_words)
    )


def compare(spark, pairs, **options):
    pairs_df = table(
        spark, PAIR_SCHEMA, [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    )
    return fingerprint_texts(
        add_conflicting_columns(pairs_df, "fingerprint", "near_other"),
        ["other"],
        **options,
    )


@pytest.mark.parametrize(
    ("threshold", "chain", "distance"), [(0.1, 2, 1), (0.6, 3, 2), (1, 1, 1)]
)
def test_pruning_preserves_similarities_at_or_above_threshold(
    spark, threshold, chain, distance
):
    rng = random.Random(1)
    texts = [generate_article(rng, size) for size in (3, 8, 40, 200) * 10 + (2500,)]
    pairs = [
        *(
            (
                text,
                replace_random_words(rng, text, rng.randrange(len(text.split())) // 2),
            )
            for text in texts
        ),
        *((text, text[: len(text) // rng.randint(1, 12)]) for text in texts),
        *((text, f"{text} {text}") for text in texts[:8]),
        *((left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS),
    ]
    settings = SpotSettings(chain_words=chain, distance=distance)
    exact_similarities = [
        brute_force.multiset_jaccard(
            *(
                brute_force.spot_signatures(text, COMMON_WORDS, chain, distance)
                for text in pair
            )
        )
        for pair in pairs
    ]
    actual = collect_column_by_id(
        compare(spark, pairs, threshold=threshold, settings=settings), "near_other"
    )
    assert actual == [
        similarity if similarity >= threshold else 0.0
        for similarity in exact_similarities
    ]


def test_boilerplate_without_stopwords_does_not_change_fingerprint(spark):
    article = "The storm closed schools and flooded roads in several northern towns."
    row = compare(
        spark, [(article, f"Home | News | Sport\n{article.upper()}\nContact | Jobs")]
    ).first()
    assert len(row.fingerprint) == 3 * 8
    assert (row.other_fingerprint, row.near_other) == (row.fingerprint, 1.0)


def test_inserting_anchor_changes_only_nearby_signatures(spark):
    words = generate_words(random.Random(3), 300, "ru")
    variants = (
        [*words[:position], "the", *words[position:]] for position in (0, 5, 150, 300)
    )
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    assert min(collect_column_by_id(compare(spark, pairs), "near_other")) > 0.9


def test_anchors_are_top_words_by_document_frequency_per_language(spark):
    rng = random.Random(4)
    rows = [
        *(("en", generate_article(rng, 60)) for _ in range(200)),
        *(("ru", f"И {' '.join(generate_words(rng, 3, 'ru'))} в") for _ in range(3)),
        ("en", "loud " * 5000),
        ("de", "nur einmal"),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    input_df = add_conflicting_columns(
        table(spark, "lang string, text string", rows), "word", "texts", "place"
    )
    anchors = learn_anchors(input_df, per_language=3)
    assert anchors == brute_force.anchors(rows, 3)
    assert {"the", "of", "is", "и", "в"} <= set(anchors) and "loud" not in anchors
    assert learn_anchors(input_df, max_anchors=3) == ("is", "of", "the")
    assert learn_anchors(input_df.limit(0)) == ()


def test_groups_null_and_duplicate_ids_by_fingerprint(spark):
    fingerprint = "0000000a" * 4
    similar_fingerprint = "0000000a" * 3
    rows = [
        (None, fingerprint),
        (7, similar_fingerprint),
        (7, similar_fingerprint),
        (9, fingerprint),
        (7, "ffffffff"),
        (3, None),
        (4, ""),
    ]
    input_df = add_conflicting_columns(
        table(spark, "doc_id long, fingerprint string", rows), "spots", "digest"
    )
    assert collect_rows(group_fingerprints(input_df)) == [
        *[(None, 7, False), (3, 3, True), (4, 4, True)],
        *[(7, 7, True)] * 3,
        (9, 7, False),
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_article(rng, size) for size in (30, 60, 120, 120)]
    near_duplicates = [
        replace_random_words(rng, text, rng.randrange(9)) for text in originals * 20
    ]
    truncated_texts = [
        text[: len(text) * tenths // 10]
        for text in originals
        for tenths in range(1, 10)
    ]
    texts = [*near_duplicates, *truncated_texts, *EDGE_CASE_TEXTS * 2]
    groups_df = group_fingerprints(fingerprint_texts(create_documents_df(spark, texts)))
    assert collect_column_by_id(
        groups_df, "component_id"
    ) == brute_force.find_connected_components(
        [brute_force.spot_signatures(text, COMMON_WORDS) for text in texts],
        lambda left, right: left and brute_force.multiset_jaccard(left, right) >= 0.75,
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.75, 1.0])
def test_compatible_lengths_fall_in_same_or_adjacent_partitions(threshold):
    for length in range(1, 2000):
        max_match_length = int(length / threshold + 1e-6)
        assert (
            length_partition(max_match_length, threshold)
            - length_partition(length, threshold)
            <= 1
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_fingerprints(fingerprint_texts(create_documents_df(spark, []))).collect()
        == []
    )
