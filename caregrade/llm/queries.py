"""Predefined queries using the corpus operators. Each takes a SparkSession and a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    transform,
    when,
)

from caregrade.llm.bpe import encode_and_decode, read_ranks
from caregrade.llm.decontamination import find_contamination
from caregrade.llm.katz import fit_katz, score_corpus
from caregrade.llm.language import fit_languages, identify_languages
from caregrade.llm.licenses import LICENSE_NAMES, scan_licenses
from caregrade.llm.near_duplicates import group_near_duplicates
from caregrade.llm.page_outcomes import label_pages
from caregrade.llm.pii.examples import generate_synthetic_examples
from caregrade.llm.pii.model import fit_span_model
from caregrade.llm.pii.redaction import detect_pii
from caregrade.llm.simhash import group_simhashes, simhash_texts
from caregrade.llm.tables import read_table
from caregrade.llm.url_filter import ALLOW, BLOCK, Rules, classify_urls
from caregrade.llm.vocabulary import fit_encode_corpus
from caregrade.llm.warc.reader import read_archives
from caregrade.llm.warc.writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    write_archives,
)
from caregrade.sources.files import create_scratch_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, of=5)
    model = fit_languages(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under a Katz model trained on six of seven folds."""
    corpus = fit_encode_corpus(
        read_table(spark, folder, "documents"), held_out=_is_in_fold(2, of=7)
    )
    scores = score_corpus(
        corpus, fit_katz(corpus, create_scratch_folder(spark, "katz"))
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def url_verdicts(
    spark: SparkSession, folder: str, rules: Rules = URL_RULES
) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to host reputation."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_pages(pages), rules
    ).drop("url")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact license name match positions and all its notice labels."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    name_matches = F.filter(
        "notices", lambda notice: notice["phrase"].isin(license_names)
    )
    return scanned.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        array_min("named.word").alias("first_word"),
        array_max("named.word").alias("last_word"),
        array_join(array_sort(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        _format_spans("notices", "label").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's validated PII counts by kind and all the spans to redact."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    detected = detect_pii(
        documents, fit_span_model(generate_synthetic_examples(documents))
    )

    def count_validated(kind: str) -> Column:
        matching_spans = F.filter("validated", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return detected.withColumn(
        "validated", F.filter("spans", lambda span: span["validated"])
    ).select(
        "doc_id",
        *map(count_validated, ("email", "ip", "card", "phone")),
        sha2(_format_spans("validated", "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and decoded bytes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(documents, read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and its overlap."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return each page's record."""
    archive_folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)

    def get_long_header(headers_col: str, name: str) -> Column:
        return col(headers_col)[name.lower()].cast("long")

    is_response = col("record_type") == "response"
    size = when(is_response, length("payload"))
    digest = when(is_response, sha1("payload"))
    return read_archives(spark, archive_folder).select(
        get_long_header("headers", PAGE_ID_HEADER).alias("page_id"),
        size.otherwise(get_long_header("http_headers", "Content-Length")).alias(
            "payload_bytes"
        ),
        digest.otherwise(col("payload_digest")).alias("payload_digest"),
        "record_type",
        get_long_header("headers", REFERS_TO_PAGE_ID_HEADER).alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = group_simhashes(simhash_texts(documents))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans_col: str, field: str) -> Column:
    parts = transform(
        spans_col, lambda s: concat_ws(":", s[field], s["start"], s["end"])
    )
    return array_join(parts, ",")
