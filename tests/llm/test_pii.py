"""All addresses, numbers and keys in this file are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caregrade.llm.pii.boosting import calibrate, fit_trees, sigmoid
from caregrade.llm.pii.candidates import find_candidates
from caregrade.llm.pii.evaluation import evaluate_redaction
from caregrade.llm.pii.examples import (
    PII_TEMPLATES,
    generate_example,
    generate_synthetic_examples,
)
from caregrade.llm.pii.model import fit_span_model
from caregrade.llm.pii.redaction import detect_pii, redact
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
    generate_words,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus_df = create_documents_df(
        spark, [*(generate_text(rng, 60) for _ in range(20)), *EDGE_CASE_TEXTS]
    )
    return fit_span_model(generate_synthetic_examples(corpus_df))


def test_redacts_pii(spark, model):
    cases = {
        "😀 Write to jo.doe@mail.example.com!": "😀 Write to [EMAIL]!",
        "or to jo [at] example [dot] org instead": "or to [EMAIL] instead",
        "seen from 192.0.2.17 and 2001:db8::8a2e:370": "seen from [IP] and [IP]",
        "paid with 4111 1111 1111 1111.": "paid with [CARD].",
        "mistyped 4111111111111112 9807915762804490%%% twice": "mistyped [CARD] [CARD]%%% twice",
        "ring +1 (202) 555-0143 or (202) 555-0199": "ring [PHONE] or [PHONE]",
        "ring +1 (202) 555-0143 4111111111111112": "ring [PHONE] [CARD]",
        "Phone: 2025550143": "Phone: [PHONE]",
        "SSN 000123456 on file": "SSN [SSN] on file",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    }
    assert collect_column_by_id(
        redact(create_documents_df(spark, cases), model), "text"
    ) == list(cases.values())


def test_does_not_redact_hard_negatives(spark, model):
    texts = [
        "Order number 4111111111111112 has shipped",
        "the counter reached 2025550143 overnight",
        "fixed in commit 0123456789abcdef0123456789abcdef01234567",
        "pi is about 3.1415926535897932 and e is less",
        "champions in 1998 2002 2006 2011 at 10:45:30",
        "not an address: 310.420.530.640",
    ]
    assert (
        collect_column_by_id(redact(create_documents_df(spark, texts), model), "text")
        == texts
    )


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    rng = random.Random(10**6)
    vocabulary = generate_words(rng, 300, "de")
    examples = [generate_example(rng, vocabulary) for _ in range(1500)]
    df = create_documents_df(spark, [example["text"] for example in examples])
    labeled_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    detected_spans = [
        (doc_id, span.kind, span.start, span.end, span.validated)
        for doc_id, spans in enumerate(
            collect_column_by_id(detect_pii(df, model), "spans")
        )
        for span in spans
    ]
    model_spans = {span[:-1] for span in detected_spans if not span[-1]}
    assert len(labeled_spans & {span[:-1] for span in detected_spans}) >= 0.97 * len(
        labeled_spans
    )
    assert len(labeled_spans & model_spans) >= 0.97 * len(model_spans) > 500


def test_generalizes_to_held_out_templates(spark):
    corpus_df = create_documents_df(spark, [generate_text(random.Random(3), 2000)])
    num_labeled = 0
    num_recalled = 0
    for fold in range(4):
        held_out_templates = PII_TEMPLATES[fold::4]
        fold_model = fit_span_model(
            generate_synthetic_examples(
                corpus_df, forms={*PII_TEMPLATES} - {*held_out_templates}
            )
        )
        metrics_df = evaluate_redaction(
            generate_synthetic_examples(corpus_df, 1000, held_out_templates), fold_model
        )
        overall = metrics_df.filter("kind IS NULL").first()
        num_labeled = num_labeled + overall.marked
        num_recalled = num_recalled + overall.marked * overall.recall
    assert num_recalled >= 0.9 * num_labeled > 3000


def test_samples_contexts_from_entire_long_document(spark):
    corpus_df = create_documents_df(spark, ["opening " * 5000 + "closing " * 5000])
    examples_df = generate_synthetic_examples(corpus_df, 400)
    for word in ("opening", "closing"):
        assert examples_df.filter(f"contains(text, '{word}')").count() > 120


def test_evaluation_reports_precision_and_recall_per_kind(spark, model):
    rows = [
        ("mail jo@example.org or Jo", [("email", 5, 19), ("name", 23, 25), None]),
        ("from 192.0.2.17", None),
        (None, None),
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    assert collect_rows(evaluate_redaction(table(spark, schema, rows), model)) == [
        (None, 2, 2, 0.5, 0.5),
        ("email", 1, 1, 1.0, 1.0),
        ("ip", 0, 1, None, 0.0),
        ("name", 1, 0, 0.0, None),
    ]


TEXT_FRAGMENTS = [
    *"a.@-_ +()\n0",
    "12",
    "255",
    "256",
    "007",
    "b.c",
    "1.2.3",
    "4111111111111111",
    "+49 30 ",
]


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_validated_candidates_match_reference_patterns(text):
    validated = {
        candidate[:3] for candidate in find_candidates(text) if candidate.validated
    }
    assert validated == set(brute_force.find_validated_spans(text))


def test_validated_spans_bypass_model_thresholds(spark, model):
    reject_all_model = model._replace(thresholds=dict.fromkeys(model.thresholds, 2.0))
    text = "+10.20.30.140 tracking 4111111111111111 (202) 555-0199"
    row = detect_pii(create_documents_df(spark, [text]), reject_all_model).first()
    assert [span[:3] for span in row.spans] == [
        ("ip", 1, 13),
        ("card", 23, 39),
        ("phone", 0, 13),
    ]
    assert row.redacted == "[PHONE] tracking [CARD] (202) 555-0199"


def test_handles_edge_case_and_very_long_texts(spark, model):
    repetitive_texts = [
        fragment * 100_000 for fragment in ("7", "a1 ", "a.", "@", "+1")
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *repetitive_texts]
    df = add_conflicting_columns(create_documents_df(spark, texts), "spans", "redacted")
    redacted_df = redact(df, model)
    assert redacted_df.columns == df.columns
    assert collect_column_by_id(redacted_df, "text") == texts
    assert redact(create_documents_df(spark, []), model).collect() == []

    long_text = generate_text(random.Random(2), 50_000)
    actual = collect_column_by_id(
        redact(create_documents_df(spark, [f"{long_text} jo@example.org"]), model),
        "text",
    )
    assert actual == [f"{long_text} [EMAIL]"]


def test_rejects_too_few_training_examples(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(table(spark, schema, [("jo@example.org", None), (None, [None])]))


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000], trees=30, depth=3)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_calibration_corrects_overconfident_margins():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 6, 30_000)
    labels = rng.random(len(margins)) < sigmoid(margins / 3)
    test_margins = np.array([-6.0, -2.0, 0.0, 3.0])
    calibrated = np.interp(test_margins, *calibrate(margins, labels))
    assert calibrated == pytest.approx(sigmoid(test_margins / 3), abs=0.05)


def test_detection_on_synthetic_examples_uses_one_python_worker_per_task(spark, model):
    examples_df = generate_synthetic_examples(
        create_documents_df(spark, ["some plain words"]), 20
    )
    plan = (
        detect_pii(examples_df, model)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("EvalPython") == 1
