"""Allow or block URLs by explicit rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import StructType

from caregrade.frames import create_local_df
from caregrade.llm.batches import temp_column_name, whole_text
from caregrade.llm.domains import COMMON_SUFFIXES, Suffixes, host_suffixes
from caregrade.llm.reputation import score_host_reputation
from caregrade.llm.tables import Store, keep, working_tables

Rules = DataFrame | Mapping[str, str]

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Rules | None = None,
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Suffixes = COMMON_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``least_bad_rate``.

    ``rules`` is a DataFrame of any size or a mapping. It maps each ``rule``, a host and path prefix
    such as ``example.org/ads/``, to a ``verdict`` of ``allow`` or ``block``. A rule matches a
    ``url`` on that host or its subdomains whose path starts with the prefix. The longest match
    wins, with ties going to the longer host; a rule listed with both verdicts blocks. If no rule
    matches, a URL is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given
    ``confidence``. ``outcomes`` holds the labels: a ``url`` and a nullable ``bad`` flag.

    A URL that is null or has no ``://`` gets an empty host and path, and the empty host is scored
    like any other. URLs are not truncated. The output has one row per row of ``pages``, including
    duplicates, so empty input returns no rows. Existing columns with the same names as the output
    columns are overwritten.
    """
    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    labels_df = outcomes.select(
        url_host("url").alias("host"), col("bad").cast("boolean")
    )
    with working_tables(pages.sparkSession, "urls") as store:
        rules = _validate_rules(
            pages.sparkSession, {} if rules is None else rules, store
        )
        host_paths_df = store(parsed_df.select("host", "path").distinct())
        labels_df = labels_df.unionByName(
            host_paths_df.select("host"), allowMissingColumns=True
        )
        host_scores_df = score_host_reputation(
            labels_df, confidence=confidence, suffixes=suffixes
        )
        reputation_verdict = when(
            col("least_bad_rate") > max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        # Host scores are materialized, so Spark broadcasts them if small or else splits skewed hosts.
        verdicts_df = keep(
            host_paths_df.join(
                _match_longest_prefix_rules(host_paths_df, rules, store),
                ["host", "path"],
                "left",
            )
            .join(host_scores_df.select("host", "bad_rate", "least_bad_rate"), "host")
            .withColumn("verdict", coalesce("verdict", reputation_verdict)),
            "verdicts",
        )
    struct_name = temp_column_name()
    struct_col = col(struct_name)
    join_condition = (col("host") == struct_col["host"]) & (
        col("path") == struct_col["path"]
    )
    joined_df = parsed_df.join(
        verdicts_df.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return joined_df.withColumns(
        {column: struct_col[column] for column in verdicts_df.columns}
    ).drop(struct_name)


def url_host(column: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(whole_text(column), _HOST_AND_PATH_PATTERN, 1))


def url_path(column: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(whole_text(column), _HOST_AND_PATH_PATTERN, 2)


def _validate_rules(spark: SparkSession, rules: Rules, store: Store) -> DataFrame:
    """Validate and deduplicate rules, returning ``rule``, lowercase ``rule_host`` and ``verdict``."""
    if not isinstance(rules, DataFrame):
        schema = StructType.fromDDL("rule string, verdict string")
        rules = create_local_df(spark, list(rules.items()), schema)
    is_valid = col("rule").rlike("^[^/]+/") & col("verdict").isin(ALLOW, BLOCK)
    if invalid := rules.filter(~coalesce(is_valid, lit(False))).first():
        raise ValueError(
            f"a rule maps 'host/path' to allow or block, unlike {invalid.rule!r}"
        )
    host = _ascii_lower(substring_index("rule", "/", 1))
    rule = concat(host, substr("rule", length(host) + 1))
    return store(
        rules.groupBy(rule.alias("rule"), host.alias("rule_host")).agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def _match_longest_prefix_rules(
    host_paths_df: DataFrame, rules_df: DataFrame, store: Store
) -> DataFrame:
    """Return the longest matching rule, if any, for each host and path, using two equi-joins.

    The first join finds the path prefix lengths used by a host's rules, so the second can use the
    full rule as its join key. Even on a host with many rules, each path therefore fans out to only
    one row per distinct prefix length.
    """
    prefix_length = length("rule") - length("rule_host")
    prefix_lengths_df = store(
        rules_df.groupBy("rule_host").agg(collect_set(prefix_length).alias("cuts"))
    )
    ranked_rule = struct(length("rule"), length("rule_host"), "rule", "verdict")
    return (
        host_paths_df.withColumn(
            "rule_host", explode(host_suffixes("host", prefix_lengths_df, "rule_host"))
        )
        .join(prefix_lengths_df, "rule_host")
        .withColumn("cut", expr("explode(filter(cuts, cut -> cut <= length(path)))"))
        .select("host", "path", expr("rule_host || left(path, cut) AS rule"))
        .join(rules_df, "rule")
        .groupBy("host", "path")
        .agg(F.max(ranked_rule).alias("ruling"))
        .select("host", "path", "ruling.rule", "ruling.verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
