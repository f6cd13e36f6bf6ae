import itertools
import math
import random

import numpy as np
import pytest

from caregrade.llm.beta import beta_quantile
from caregrade.llm.domains import COMMON_SUFFIXES, read_suffix_list, with_domains
from caregrade.llm.page_outcomes import label_pages
from caregrade.llm.queries import url_verdicts
from caregrade.llm.reputation import score_host_reputation
from caregrade.llm.tables import working_tables
from caregrade.llm.url_filter import classify_urls
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_column_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def labelled(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * num_bad + [
        (f"http://{host}/", False)
    ] * num_good


def test_longest_matching_rule_takes_precedence(spark):
    rules = {
        "org/": "block",
        "example.org/en/": "allow",
        "example.org/en/1": "block",
        "a.test/": "allow",
        "test/ab": "block",
    }
    cases = {
        "HTTP://WWW.Example.ORG/en/12?x=/y#z": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "example.org/en/"),
        "https://counterexample.org/en/2": ("counterexample.org", "/en/2", "org/"),
        "https://example.org?to=http://b.org/": ("example.org", "", None),
        "ftp://a.test/abc": ("a.test", "/abc", "a.test/"),
        "http://É.test/" + "p" * 50_000: ("É.test", "/" + "p" * 50_000, None),
        "example.org/en/1": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), *enumerate(cases)]
    pages_df = add_conflicting_columns(
        table(spark, PAGES, rows), "host", "rule", "bad", "bad_rate"
    )
    classified_df = classify_urls(pages_df, table(spark, OUTCOMES, []), rules)
    assert collect_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "bad"
    )[::2] == [
        (page_id, *case, rules.get(case[2], "allow"), "own")
        for page_id, case in enumerate(cases.values())
    ]


def test_reputation_blocks_only_with_enough_evidence(spark):
    outcomes = [
        *(row for n in range(40) for row in labelled(f"www.fine{n}.test", n % 2, 12)),
        *(row for n in range(12) for row in labelled(f"h{n}.spam.test", 10, 0)),
        *(row for n in range(30) for row in labelled(f"user{n}.blogs.test", 1, 10)),
        *labelled("huge.blogs.test", 3000, 0),
        *labelled("unlucky.test", 1, 0),
        *[(None, None), ("http://unlabelled.test/", None)],
    ]
    expected_verdicts = {
        "http://h1.spam.test/": "block",
        "http://user@H1.spam.test.:8080/": "block",
        "http://unseen.spam.test/": "block",
        "http://huge.blogs.test/": "block",
        "http://huge.blogs.test/kept/page": "allow",
        "http://unseen.blogs.test/": "allow",
        "http://unlucky.test/": "allow",
        "http://www.fine1.test/": "allow",
        "http://unseen.example/": "allow",
    }
    pages_df = table(spark, PAGES, enumerate(expected_verdicts))
    classified_df = classify_urls(
        pages_df, table(spark, OUTCOMES, outcomes), {"blogs.test/kept/": "allow"}
    )
    assert collect_column_by_id(classified_df, "verdict") == list(
        expected_verdicts.values()
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates, rows = random.Random(1), {}, []
    for domain in range(60):
        domain_mean = rng.betavariate(2, 4)
        for host_index in range(10):
            host = f"h{host_index}.d{domain}.{('com', 'co.uk')[domain % 2]}"
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            rows += [
                (host, rng.random() < true_rates[host])
                for _ in range(rng.randint(1, 15))
            ]
    host_scores = score_host_reputation(
        table(spark, "host string, bad boolean", rows)
    ).collect()
    assert {
        (row.suffix, row.host.endswith(f".{row.domain}")) for row in host_scores
    } == {
        ("com", True),
        ("co.uk", True),
    }
    shrinkage_squared_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in host_scores
    )
    raw_squared_error = sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in host_scores
    )
    assert shrinkage_squared_error < 0.4 * raw_squared_error
    assert (
        0.91
        < np.mean([row.least_bad_rate < true_rates[row.host] for row in host_scores])
        < 0.99
    )
    assert (
        7 < np.mean([row.alpha + row.beta - row.labelled for row in host_scores]) < 20
    )


def test_posteriors_match_reference(spark):
    rng, rows = random.Random(2), []
    for suffix, domain, host_index in itertools.product(
        ("com", "org", "test"), range(6), range(4)
    ):
        rate = rng.betavariate(1 + domain, 2 + len(suffix))
        host = f"h{host_index}.d{domain}.{suffix}"
        rows += [(host, rng.random() < rate) for _ in range(rng.randint(1, 40))]
    expected = brute_force.compute_host_posteriors(rows)
    host_scores = score_host_reputation(
        table(spark, "host string, bad boolean", rows)
    ).collect()
    assert len(host_scores) == len(expected)
    for row in host_scores:
        assert (row.alpha, row.beta) == pytest.approx(
            tuple(expected[row.host]), rel=1e-9
        )
        lower_tail_prob = brute_force.beta_cdf(row.alpha, row.beta, row.least_bad_rate)
        assert lower_tail_prob == pytest.approx(0.05, abs=1e-3)


def test_blocks_hosts_based_on_page_content_only(spark, tmp_path):
    # The hosts and their pages are synthetic.
    rng = random.Random(3)
    word_count_by_host = {
        "garden.example.net": 9,
        "casino-pills.example.net": 90,
        "news.test": 90,
    }
    page_template = "<nav>{0}</nav><p>Welcome to {0}. {1}</p><footer>{0} {2}</footer>"
    rows = [
        (
            f"http://{host}/{n}",
            page_template.format(
                host, generate_text(rng, num_words), generate_text(rng, 99)
            ),
        )
        for host, num_words in word_count_by_host.items()
        for n in range(20)
    ] + [(None, None), ("no scheme", "")]
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    table(spark, f"{PAGES}, html string", rows_with_ids).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert (
        collect_column_by_id(verdicts_df, "verdict") == ["block"] * 20 + ["allow"] * 42
    )
    assert collect_rows(verdicts_df, "host", "path", "rule")[:2] == [("", "", None)] * 2


def test_labels_thin_content_and_garbled_pages_as_bad(spark):
    text = "word " * 50
    cases = {
        f"<p>{text}</p>": False,
        f"<HEADER>{text}</HEADER><!-- {text} --><script>{text}": True,
        text.replace("word", "word$$$"): True,
        "<script>" * 100_000: True,
        "": True,
        None: None,
    }
    pages_df = add_conflicting_columns(
        table(spark, "page_id long, html string", enumerate(cases)), "bad"
    )
    assert collect_column_by_id(label_pages(pages_df), "bad") == list(cases.values())


def test_joins_large_rules_table(spark):
    patterns = [
        *(f"s{n}.test/" for n in range(50_000)),
        *(f"big.test/{n}" for n in range(50_000)),
    ]
    rules = {
        pattern: ("allow", "block")[index % 2] for index, pattern in enumerate(patterns)
    }
    urls = [
        *(
            f"http://www.{prefix}{n}.test/x"
            for prefix in ("s", "xs")
            for n in (0, 49_999, 50_000)
        ),
        *(f"http://big.test/{n}" for n in (7, 49_998, 50_001, 1_234_567, "other")),
        f"http://{'a.' * 20_000}big.test/11",
    ]
    rule_rows = [*rules.items(), ("BIG.test/49998", "block")]
    classified_df = classify_urls(
        table(spark, PAGES, enumerate(urls)),
        table(spark, OUTCOMES, []),
        table(spark, "rule string, verdict string", rule_rows),
    )
    expected_rules = [
        brute_force.find_longest_matching_rule(
            rules, *brute_force.parse_host_and_path(url)
        )
        for url in urls
    ]
    verdict_by_rule = {**rules, "big.test/49998": "block", None: "allow"}
    assert collect_column_by_id(classified_df, "rule") == expected_rules
    assert collect_column_by_id(classified_df, "verdict") == [
        verdict_by_rule[rule] for rule in expected_rules
    ]


def test_suffix_list_supports_wildcards_exceptions_and_idns(spark, tmp_path):
    def extract_domains(sites, suffixes):
        with working_tables(spark, "test") as store:
            domains_df = with_domains(
                table(spark, "site string", zip(sites)), suffixes, store
            )
            return {
                site: (domain, suffix) for site, domain, suffix in domains_df.collect()
            }

    (tmp_path / "list.dat").write_text(
        "// Made up\n\nuk\nco.uk note\n*.ck\n!www.ck\n公司.cn\n"
    )
    cases = {
        "a.b.co.uk": ("b.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "a.b.any.ck": ("b.any.ck", "any.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "a.b.公司.cn": ("b.公司.cn", "公司.cn"),
        "a.b.xn--55qx5d.cn": ("b.xn--55qx5d.cn", "xn--55qx5d.cn"),
        "a.b.co.il": ("co.il", "il"),
        "192.0.2.1": ("192.0.2.1", ""),
    }
    assert (
        extract_domains(cases, read_suffix_list(spark, f"{tmp_path}/list.dat")) == cases
    )
    assert extract_domains(["a.b.co.il"], COMMON_SUFFIXES) == {
        "a.b.co.il": ("b.co.il", "co.il")
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(table(spark, PAGES, []), table(spark, OUTCOMES, [])).collect()
        == []
    )


def test_rejects_malformed_rules(spark):
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(
            table(spark, PAGES, []), table(spark, OUTCOMES, []), {"org": "block"}
        )


def test_beta_quantiles_match_closed_forms():
    alpha, beta = np.array([[7, 1, 0.5, 0.02, 4e9], [1, 30, 0.5, 1, 4e9]])
    normal_approximation = 0.5 - 1.644854 * math.sqrt(0.25 / 8e9)
    expected = [
        0.05 ** (1 / 7),
        1 - 0.95 ** (1 / 30),
        math.sin(0.025 * math.pi) ** 2,
        0,
        normal_approximation,
    ]
    assert beta_quantile(alpha, beta, 0.05) == pytest.approx(expected, abs=1e-8)
