import random

import pyarrow.parquet as pq

import corpus_pipeline
from caregrade.llm.bpe import decode_tokens, read_ranks
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_decontamination import QUOTED_ITEMS

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 30)
    german_text = generate_text(rng, 40, "de")
    texts = {
        1: original,
        2: replace_random_words(rng, original, 2),
        3: f"{generate_text(rng, 20_000)} {benchmark_text}",
        # The email address is synthetic.
        4: f"{german_text} jo@example.org",
        5: "12345 !!!",
        6: None,
        7: "",
        None: generate_text(rng, 50),
    }
    rows = [
        (doc_id, text, {4: "de", None: None}.get(doc_id, "en"), None, None)
        for doc_id, text in texts.items()
    ]
    benchmark_df = table(
        spark, "item_id long, text string", [(0, benchmark_text), (None, None)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    input_df = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows * 2), "score", "spans", "token_ids"
    )

    docs_df, ids_per_stage = input_df, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append([doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")])

    assert ids_per_stage == [
        [None, None, 1, 1, 2, 2, 3, 3, 4, 4],
        [None, 1, 3, 4],
        *[[None, 1, 4]] * 3,
    ]
    redacted_row = (
        spark.read.parquet(str(tmp_path / "pii")).filter("doc_id = 4").first()
    )
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{german_text} [EMAIL]",
        len(german_text) + 8,
    )
    assert collect_rows(
        decode_tokens(docs_df, read_ranks()), "doc_id", "decoded", "round_trips"
    ) == [
        (None, texts[None].encode(), True),
        (1, original.encode(), True),
        (4, redacted_row.text.encode(), True),
    ]


def test_removes_low_quality_duplicate_and_contaminated_documents(
    spark, medium_folder, tmp_path
):
    def read_rows(table_name: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{medium_folder}/{table_name}.parquet")
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    rng = random.Random(2)
    document_rows = read_rows("documents")
    benchmark_rows = read_rows("benchmark")
    quotes_by_item = dict(list(QUOTED_ITEMS.items())[:4])
    english_words = [
        word
        for row in document_rows[:50]
        if row[1] and row[2] == "en"
        for word in row[1].split()
    ]
    contaminated_texts = [
        f"{' '.join(rng.sample(english_words, 900))} {quote}"
        for quote in quotes_by_item.values()
    ]
    gibberish_texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=900)) for _ in range(20)
    ]
    injected_rows = [
        (-n, text, "en", None, None)
        for n, text in enumerate(contaminated_texts + gibberish_texts, 1)
    ]
    table(spark, DOCUMENT_SCHEMA, document_rows + injected_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = table(
        spark,
        "item_id long, text string",
        [*benchmark_rows, *enumerate(quotes_by_item, 10**6)],
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    texts = dict(sorted(row[:2] for row in document_rows))
    deduplicated_ids = {
        [*texts][component]
        for component in brute_force.find_near_duplicate_components([*texts.values()])
    }
    clean_ids = deduplicated_ids - {
        pair[0]
        for pair in brute_force.find_contaminated_pairs(texts, dict(benchmark_rows))
    }
    round_trips_by_id = dict(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trips")
    )
    assert round_trips_by_id.keys() <= clean_ids and len(
        round_trips_by_id
    ) >= 0.99 * len(clean_ids)
    assert all(round_trips_by_id.values())


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("benchmark", "item_id long, text string"),
    ):
        table(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
