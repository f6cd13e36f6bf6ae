"""Check the built-in queries on the sample tables against pure-Python reference implementations."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken

from caregrade.llm import queries
from caregrade.llm.bpe import SPLIT_PATTERN, read_ranks
from caregrade.llm.page_outcomes import label_pages
from caregrade.llm.tables import read_table
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_column_by_id


def read(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(document: dict, num_folds: int) -> int:
    return zlib.crc32(b"%d" % document["doc_id"]) % num_folds


@pytest.fixture(scope="module")
def sample(medium_folder):
    return read(medium_folder, "documents")


def test_document_languages_are_accurate_on_held_out_documents(
    spark, medium_folder, sample
):
    actual = collect_rows(queries.document_languages(spark, medium_folder))
    assert [row[:2] for row in actual] == [
        (doc["doc_id"], assign_fold(doc, 5) == 0) for doc in sample
    ]
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(actual, sample, strict=True)
        if row[1] and doc["text"] and doc["lang"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_document_likelihoods_match_reference(spark, medium_folder, sample):
    reference_model = brute_force.KatzBackoffModel(
        [doc["text"] for doc in sample if assign_fold(doc, 7) != 2], 2
    )
    unigram_counts = reference_model.following[()]
    total_tokens = reference_model.totals[()]
    actual = collect_rows(queries.document_likelihoods(spark, medium_folder))
    for row, doc in zip(actual, sample, strict=True):
        token_counts = [
            unigram_counts[token] for _, token in reference_model.steps(doc["text"])
        ]
        add_one_log_prob = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert row[:5] == (
            doc["doc_id"],
            assign_fold(doc, 7) == 2,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        )
        assert row[5:7] == pytest.approx(
            (add_one_log_prob, reference_model.score(doc["text"])), rel=1e-9
        )


def test_url_verdicts_match_reference(spark, medium_folder):
    pages = collect_rows(
        label_pages(read_table(spark, medium_folder, "pages")), "page_id", "url", "bad"
    )
    parsed_urls = [brute_force.parse_host_and_path(url) for _, url, _ in pages]
    outcomes = (
        (host, page[2]) for (host, _), page in zip(parsed_urls, pages, strict=True)
    )
    posteriors = brute_force.compute_host_posteriors(outcomes)
    actual = collect_rows(queries.url_verdicts(spark, medium_folder))
    for row, (host, path) in zip(actual, parsed_urls, strict=True):
        rule = brute_force.find_longest_matching_rule(queries.URL_RULES, host, path)
        alpha, beta = posteriors[host]
        fallback_verdict = (
            "block" if brute_force.beta_cdf(alpha, beta, 0.5) < 0.05 else "allow"
        )
        assert row[1:5] == (
            host,
            path,
            rule,
            queries.URL_RULES.get(rule, fallback_verdict),
        )
        assert row[5] == pytest.approx(alpha / (alpha + beta))


def test_document_licenses_match_reference(spark, medium_folder, sample):
    actual = collect_rows(queries.document_licenses(spark, medium_folder))
    for row, doc in zip(actual, sample, strict=True):
        mentions = brute_force.find_license_mentions(doc["text"])
        starts = [start for start, _ in mentions]
        labels = {label for _, label in mentions}
        assert row[:3] == (
            doc["doc_id"],
            len(brute_force.tokenize_alphanumeric(doc["text"])),
            len(mentions),
        )
        assert row[3:5] == (min(starts, default=None), max(starts, default=None))
        assert row[5] == ",".join(sorted(labels))
        assert labels <= set(row[6].split(","))


def test_personal_data_spans_match_reference(spark, medium_folder, sample):
    actual = collect_rows(queries.personal_data_spans(spark, medium_folder))
    for row, doc in zip(actual, sample, strict=True):
        spans = brute_force.find_validated_spans(doc["text"])
        counts_by_kind, serialized_spans = Counter(span[0] for span in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        counts = (counts_by_kind[kind] for kind in ("email", "ip", "card", "phone"))
        assert row[:6] == (doc["doc_id"], *counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row[6].split(","))


def test_near_duplicate_groups_match_reference(spark, medium_folder, sample):
    expected = brute_force.find_near_duplicate_components(
        [doc["text"] for doc in sample]
    )
    actual = collect_column_by_id(
        queries.near_duplicate_groups(spark, medium_folder), "component_id"
    )
    assert actual == [sample[index]["doc_id"] for index in expected]


def test_token_digests_match_tiktoken(spark, medium_folder, sample):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(),
        "special_tokens": {},
    }
    encode = tiktoken.Encoding("plain", **options).encode_ordinary
    actual = collect_rows(queries.token_digests(spark, medium_folder))
    for row, doc in zip(actual, sample, strict=True):
        text = doc["text"] or ""
        token_ids = list(map(str, encode(text)))
        assert row == (
            doc["doc_id"],
            len(token_ids),
            sha256(" ".join(token_ids)),
            sha256(text),
        )


def test_benchmark_leaks_match_reference(spark, medium_folder, sample):
    benchmark_items = {
        item["item_id"]: item["text"] for item in read(medium_folder, "benchmark")
    }
    contaminated_pairs = brute_force.find_contaminated_pairs(
        {doc["doc_id"]: doc["text"] for doc in sample}, benchmark_items
    )
    expected = [(*pair, pair[4] / pair[3]) for pair in contaminated_pairs]
    assert collect_rows(queries.benchmark_leaks(spark, medium_folder)) == expected != []


def test_archived_pages_match_reference(spark, medium_folder):
    pages = read(medium_folder, "pages")
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    actual = collect_rows(queries.archived_pages(spark, medium_folder))
    for row, (page_id, payload) in zip(actual, payloads.items(), strict=True):
        response_id = last_id_by_payload.get(payload, page_id)
        assert row[:3] == (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        assert row[3:] == (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )


def test_simhash_groups_match_reference(spark, medium_folder, sample):
    fingerprints = [brute_force.simhash(doc["text"]) for doc in sample]
    components = brute_force.find_simhash_components(fingerprints)
    assert collect_rows(queries.simhash_groups(spark, medium_folder).drop("kept")) == [
        (doc["doc_id"], f"{fingerprint:016x}", sample[component]["doc_id"])
        for doc, fingerprint, component in zip(
            sample, fingerprints, components, strict=True
        )
    ]
