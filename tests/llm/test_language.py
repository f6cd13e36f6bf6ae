import math
import random
import string
from collections import Counter

import pytest

from caregrade.llm.language import (
    fit_language_filter,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from caregrade.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"

# Synthetic sentences in Italian, Finnish and Polish.
FOREIGN_TEXT = (
    "la città si riempie di persone che vanno al mercato per comprare frutta fresca e verdura"
    " mentre i bambini giocano nella piazza davanti alla chiesa e gli anziani parlano del tempo",
    "aamulla aurinko nousi järven takaa ja kylän asukkaat lähtivät metsään poimimaan marjoja"
    " sillä kesä oli ollut lämmin ja sateinen joten sato näytti tänä vuonna erityisen hyvältä",
    "wczoraj wieczorem poszliśmy nad rzekę żeby popatrzeć jak rybacy wracają do portu a potem"
    " długo rozmawialiśmy przy herbacie o książkach które przeczytaliśmy podczas ostatniej zimy",
)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 80, lang)) for lang in SYLLABLES for _ in range(20)
    ]
    return [*rows, rows[0], (None, "unlabelled words"), ("xx", None), ("yy", "123")]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(table(spark, LABELLED_SCHEMA, training))


def test_fit_ignores_languages_without_alphabetic_text(model):
    assert model.languages == ["de", "en", "ru"]


def test_identifies_short_held_out_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 100
    texts = [generate_text(rng, 4, lang).upper() for lang in languages]
    predicted = collect_column_by_id(
        identify_languages(create_documents_df(spark, texts), model), "lang_pred"
    )
    assert sum(map(str.__eq__, predicted, languages)) >= 0.97 * len(languages)


def test_score_approximates_trigram_cosine_similarity(spark, model, training):
    def compute_trigram_weights(texts):
        padded_words = [f" {word} " for text in texts for word in text.split()]
        counts = Counter(
            word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
        )
        return {trigram: math.sqrt(n / counts.total()) for trigram, n in counts.items()}

    text = generate_text(random.Random(3), 30, "de")
    german_weights = compute_trigram_weights(
        text for lang, text in training if lang == "de"
    )
    exact_cosine = sum(
        weight * german_weights.get(trigram, 0)
        for trigram, weight in compute_trigram_weights([text]).items()
    )
    scores = collect_column_by_id(
        identify_languages(create_documents_df(spark, [text]), model), "score"
    )
    assert scores == [pytest.approx(exact_cosine, abs=0.05)]


def test_scores_match_brute_force(spark, model, training):
    rng = random.Random(7)
    texts = [
        generate_text(rng, size, lang).title()
        for lang in SYLLABLES
        for size in (1, 30, 400)
    ]
    prototypes = {
        name: brute_force.build_language_profile(
            text for lang, text in training if lang == name
        )
        for name in model.languages
    }
    predictions = sorted(
        identify_languages(create_documents_df(spark, texts), model).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        profile = brute_force.build_language_profile([text])
        score, lang = max(
            (profile @ prototype, name) for name, prototype in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-8))


def test_learned_thresholds_reject_junk_and_keep_clean_texts(spark, medium_folder):
    rng = random.Random(8)
    clean_df = read_table(spark, medium_folder, "documents")
    noise_words = [
        "".join(rng.choices(string.ascii_lowercase, k=n % 8 + 2)) for n in range(9000)
    ]
    junk_texts = [
        " ".join(rng.choices(vocabulary, k=size))
        for vocabulary in (noise_words, *map(str.split, FOREIGN_TEXT))
        for size in (10, 30, 100, 3000) * 25
    ]
    mislabelled_df = table(
        spark, LABELLED_SCHEMA, [("en", text) for text in junk_texts[:100:3]]
    )
    train_df, test_df = (
        clean_df.filter(f"doc_id % 2 = {parity}").select("lang", "text")
        for parity in (0, 1)
    )
    model = fit_language_filter(train_df.union(mislabelled_df))

    accepted_ids = collect_column_by_id(
        filter_by_language(create_documents_df(spark, junk_texts), model), "doc_id"
    )
    assert (
        max(Counter(doc_id // 100 for doc_id in accepted_ids).values(), default=0) <= 5
    )
    assert filter_by_language(test_df, model).count() >= 0.99 * test_df.count()


def test_language_filter_fits_prototypes_on_all_texts(spark, model, training):
    rare_language_row = ("el", "καλημέρα κόσμε, τι κάνεις σήμερα")
    filter_model = fit_language_filter(
        table(spark, LABELLED_SCHEMA, [*training, rare_language_row])
    )
    assert (
        filter_model.languages
        == list(filter_model.breadths)
        == ["de", "el", "en", "ru"]
    )
    assert (filter_model.prototypes[[0, 2, 3]] == model.prototypes).all()


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    text = generate_text(rng, 5000, "en") + " " + generate_text(rng, 100_000, "ru")
    assert collect_column_by_id(
        identify_languages(create_documents_df(spark, [text]), model), "lang_pred"
    ) == ["ru"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS), "score"),
        model,
    )
    assert predictions_df.columns.count("score") == 1
    assert [
        lang == "und" for lang in collect_column_by_id(predictions_df, "lang_pred")
    ] == [True] * 4 + [False] * 3
    assert collect_column_by_id(predictions_df, "score")[:4] == [0.0] * 4


def test_results_are_independent_of_adjacent_rows_and_partitioning(
    spark, model, training
):
    refitted_model = fit_languages(
        table(spark, LABELLED_SCHEMA, training[::-1]).repartition(5)
    )
    assert (refitted_model.prototypes == model.prototypes).all()
    rng = random.Random(5)
    text = generate_text(rng, 50)
    texts = [text, generate_text(rng, 90, "ru"), text, None, "z", text]
    scores = collect_column_by_id(
        identify_languages(create_documents_df(spark, texts), model), "score"
    )
    assert scores[0] == scores[2] == scores[5]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        table(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert collect_column_by_id(
        identify_languages(create_documents_df(spark, ["words"]), tied_model),
        "lang_pred",
    ) == ["a"]


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        generate_text(random.Random(6), 10),
        "καλημέρα κόσμε, τι κάνεις σήμερα",
        "12 + 34",
        None,
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts), "score", "lang_pred"
    )
    assert (
        filter_by_language(docs_df, model).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    docs_df = create_documents_df(spark, ["words", "1", None])
    assert (
        collect_column_by_id(identify_languages(docs_df, model), "lang_pred")
        == ["und"] * 3
    )
    assert collect_column_by_id(filter_by_language(docs_df, model), "doc_id") == [0]


def test_empty_input_returns_no_rows(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
