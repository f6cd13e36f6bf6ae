"""Split host names into their registered domain and public suffix.

Rules follow the Public Suffix List format, including wildcards and exceptions. Hosts are joined
against a table of rules, so there is no limit on the size of the list.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    explode,
    expr,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
)

from caregrade.llm.batches import add_columns
from caregrade.llm.tables import Store

Suffixes = DataFrame | Collection[str]

# Common second-level labels under country-code TLDs, as in co.uk, com.br or ac.il.
_SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
_COUNTRY_CODES = map("".join, itertools.product(string.ascii_lowercase, repeat=2))

# An approximation of the Public Suffix List. Every TLD is also implicitly a suffix.
COMMON_SUFFIXES = (
    *map(".".join, itertools.product(_SECOND_LEVEL_LABELS, _COUNTRY_CODES)),
    "blogspot.com",
    "github.io",
)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a suffix list into a ``rule`` column, with IDN rules in both Unicode and Punycode."""

    def expand_rule_forms(rules: pa.Array) -> Iterator[dict]:
        for rule in rules.to_pylist():
            yield {"forms": [rule, _to_ascii_rule(rule)]}

    rules = spark.read.text(path).select(
        regexp_extract("value", r"^\S*", 0).alias("rule")
    )
    rules = rules.filter("rule != '' AND NOT startswith(rule, '//')")
    with_forms = add_columns(
        rules, "forms array<string>", lambda: expand_rule_forms, lower("rule")
    )
    return with_forms.select(explode(array_distinct("forms")).alias("rule"))


def with_domains(sites: DataFrame, suffixes: Suffixes, store: Store) -> DataFrame:
    """Return each distinct ``site`` with its registered ``domain`` and public ``suffix``.

    A matching exception rule takes precedence; otherwise the rule with the most labels applies.
    A site that is itself a suffix or an IP address is its own domain. IP addresses have an empty
    suffix.
    """
    if not isinstance(suffixes, DataFrame):
        rules_table = pa.table({"rule": pa.array(list(suffixes), pa.string())})
        suffixes = sites.sparkSession.createDataFrame(rules_table)
    rules = store(suffixes.select("rule"))

    candidate_rules_expr = (
        "array(tail, concat('*.', substring_index(tail, '.', 1 - labels)), '!' || tail)"
    )
    matched = (
        sites.select(
            "site",
            posexplode(host_suffixes("site", rules, "rule")).alias("place", "tail"),
        )
        .selectExpr("site", "tail", "place + 1 AS labels")
        .withColumn("name", explode(expr(candidate_rules_expr)))
        .join(rules, col("name") == col("rule"), "left")
        .groupBy("site")
        .agg(
            expr("max(labels - 1) FILTER (WHERE startswith(rule, '!')) AS excepted"),
            expr("max(labels) FILTER (WHERE rule IS NOT NULL) AS longest"),
        )
    )
    is_ip_address = col("site").rlike(r"^([0-9.]*|\[.*\])$")
    domain, suffix = (
        expr(
            f"substring_index(site, '.', -coalesce(excepted, longest, 1) - {extra_labels})"
        )
        for extra_labels in (1, 0)
    )
    return matched.select(
        "site",
        when(is_ip_address, col("site")).otherwise(domain).alias("domain"),
        when(is_ip_address, "").otherwise(suffix).alias("suffix"),
    )


def host_suffixes(host_col: str, rules: DataFrame, rule_host_col: str) -> Column:
    """Return an array of a host's suffixes, shortest first, up to the longest rule's label count."""

    def count_labels(col_name: str) -> Column:
        return size(split(col_name, r"\."))

    max_labels = rules.agg(F.max(count_labels(rule_host_col))).first()[0] or 1
    label_counts = sequence(lit(1), least(count_labels(host_col), lit(max_labels)))
    return transform(
        label_counts, lambda n: call_function("substring_index", host_col, lit("."), -n)
    )


def _to_ascii_rule(rule: str) -> str:
    labels = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in rule.removeprefix("!").split(".")
    )
    return "!" * rule.startswith("!") + ".".join(labels)
