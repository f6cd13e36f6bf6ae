"""Convert raw documents into token IDs for language model training.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Its output is written to shared storage as Parquet and read back by the next stage.

All stages process texts without truncation and return no rows for empty input. All but the last
preserve their input columns, even if an operator uses the same column names internally.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from caregrade.llm.batches import whole_text
from caregrade.llm.bpe import encode_and_decode, read_ranks
from caregrade.llm.decontamination import drop_contaminated
from caregrade.llm.language import fit_language_filter, filter_by_language
from caregrade.llm.near_duplicates import drop_near_duplicates
from caregrade.llm.pii.examples import generate_synthetic_examples
from caregrade.llm.pii.model import fit_span_model
from caregrade.llm.pii.redaction import redact
from caregrade.llm.tables import keep, read_table, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``.

    Each language's threshold is learned from held-out texts and increases with text length. If no
    document has a language label, only null texts and texts without letters are dropped. Duplicate
    rows are kept or dropped together, and extra columns pass through.
    """
    return filter_by_language(docs, fit_language_filter(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per exact or near-duplicate group.

    Null texts and texts without words never match another text and are kept. Long texts are
    compared in full, and extra columns pass through.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains any ``benchmark`` item of at least four words.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and extra columns
    pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII throughout each text with placeholder tags and recompute ``n_chars``.

    Null texts retain their original ``n_chars``. All rows are kept, including duplicates, and extra
    columns pass through.
    """
    redacted_df = redact(docs, fit_span_model(generate_synthetic_examples(docs)))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the tokens decode back to the text. Null texts are treated as empty
    and have no tokens. Long texts are encoded in full, duplicate rows are each encoded, and other
    columns are dropped.
    """
    return encode_and_decode(docs.select("doc_id", "text"), read_ranks()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == whole_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each intermediate table once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as previous_stack:
        for name, stage in intermediate_stages:
            with ExitStack() as current_stack:
                materialize = current_stack.enter_context(working_tables(spark, name))
                docs = materialize(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
        return keep(last_stage(spark, docs, sf_dir), last_name)
