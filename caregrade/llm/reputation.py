"""Empirical-Bayes reputation scores for web hosts.

The model is hierarchical: a host's bad-page rate is drawn from a beta distribution centred on its
registered domain's rate, a domain's on its suffix's, and a suffix's on the crawl-wide rate. The
intraclass correlation (ICC) at each level is estimated from all the data by the method of moments.

A bottom-up pass aggregates counts, down-weighted by the ICC so that one very large host cannot
dominate its domain. A top-down pass then gives each node a leave-one-out prior, which excludes
that node's own counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    substring_index,
    var_samp,
)

from caregrade.llm.batches import add_columns
from caregrade.llm.beta import beta_quantile
from caregrade.llm.domains import COMMON_SUFFIXES, Suffixes, with_domains
from caregrade.llm.tables import Store, keep, working_tables

# These ICCs bound the prior strength to 1-1,000 pages, with 10 when siblings give no estimate.
_MIN_SPREAD = 1 / 1001
_DEFAULT_SPREAD = 1 / 11
_MAX_SPREAD = 1 / 2
_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")


def score_host_reputation(
    page_labels: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Suffixes = COMMON_SUFFIXES,
) -> DataFrame:
    """Score each ``host`` from page-level rows with a boolean ``bad`` label.

    Returns ``host``, its registered ``domain`` and ``suffix``, the ``labelled`` and ``bad`` page
    counts of its site, the posterior ``alpha`` and ``beta``, the posterior mean ``bad_rate``, and
    ``least_bad_rate``, a lower bound that the true rate exceeds with probability ``confidence``.

    Null labels are not counted, but their hosts are still scored, from the prior alone if needed.
    Duplicate rows are each counted. A null host is treated as the empty string. Hosts that differ
    only in user name, port or a trailing dot are one site, and an IP address is its own domain.
    Empty input returns an empty result.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must be in (0, 1)")

    def compute_lower_bounds(alpha: pa.Array, beta: pa.Array) -> Iterator[dict]:
        unique_params, inverse = np.unique(
            np.stack((alpha, beta)), axis=1, return_inverse=True
        )
        bounds = beta_quantile(*unique_params, 1 - confidence)[inverse.ravel()]
        return ({"least_bad_rate": bound} for bound in bounds.tolist())

    counts = page_labels.groupBy(coalesce("host", lit("")).alias("host")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    with working_tables(page_labels.sparkSession, "reputation") as store:
        hosts = store(_with_domain_hierarchy(counts, suffixes, store))
        nodes, child_levels = (
            store(_sum_weighted_counts(hosts, _HIERARCHY_LEVELS, lit(1))),
            [],
        )
        for level in range(1, len(_HIERARCHY_LEVELS)):
            parent_keys = _HIERARCHY_LEVELS[level:]
            icc = _intraclass_correlation(nodes, parent_keys)
            child_levels.append((nodes, parent_keys, icc))
            nodes = store(
                _sum_weighted_counts(nodes, parent_keys, _weight_for_parent(icc))
            )

        scores = _with_posterior(nodes, lit(0.5), lit(0.5))
        for nodes, parent_keys, icc in reversed(child_levels):
            scores = store(_shrink_to_parent(nodes, scores, parent_keys, icc))

        scores = (
            hosts.select("host", "site").join(scores.drop("crawl"), "site").drop("site")
        )
        scores = scores.withColumn("bad_rate", expr("alpha / (alpha + beta)"))
        result = add_columns(
            scores,
            "least_bad_rate double",
            lambda: compute_lower_bounds,
            "alpha",
            "beta",
        )
        return keep(result, "hosts")


def _with_domain_hierarchy(
    hosts: DataFrame, suffixes: Suffixes, store: Store
) -> DataFrame:
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    sites = store(hosts.withColumn("site", site))
    return sites.join(with_domains(sites, suffixes, store), "site").withColumn(
        "crawl", lit(0)
    )


def _sum_weighted_counts(
    nodes: DataFrame, keys: tuple[str, ...], weight: Column
) -> DataFrame:
    return nodes.groupBy(*keys).agg(
        *(F.sum(col(name) * weight).alias(name) for name in ("labelled", "bad"))
    )


def _weight_for_parent(icc: float) -> Column:
    """Return the weight of a node's page in its parent's counts (the inverse design effect)."""
    return 1 / (1 + (col("labelled") - 1) * icc)


def _intraclass_correlation(nodes: DataFrame, parent_keys: tuple[str, ...]) -> float:
    """Estimate the ICC from the variance of sibling rates in excess of sampling noise."""
    rate = col("bad") / col("labelled")
    sibling_stats = (
        nodes.filter("labelled > 0")
        .groupBy(*parent_keys)
        .agg(
            count("*").alias("siblings"),
            avg(rate).alias("mean"),
            var_samp(rate).alias("observed"),
            avg(1 / col("labelled")).alias("chance"),
        )
        .filter("siblings > 1")
        .withColumn("per_page", expr("mean * (1 - mean) + observed / siblings"))
    )
    excess, max_excess = sibling_stats.selectExpr(
        "sum(observed - per_page * chance)", "sum(per_page * (1 - chance))"
    ).first()
    return (
        min(max(excess / max_excess, _MIN_SPREAD), _MAX_SPREAD)
        if max_excess
        else _DEFAULT_SPREAD
    )


def _shrink_to_parent(
    nodes: DataFrame, parents: DataFrame, parent_keys: tuple[str, ...], icc: float
) -> DataFrame:
    weight = _weight_for_parent(icc)
    leave_one_out_count = col("alpha") + col("beta") - col("labelled") * weight
    prior_mean = (col("alpha") - col("bad") * weight) / leave_one_out_count
    # The prior variance combines between-sibling variance with uncertainty in the parent's rate.
    prior_strength = 1 / (icc + (1 - icc) / (leave_one_out_count + 1)) - 1
    joined = nodes.join(
        parents.select(*parent_keys, "alpha", "beta"), list(parent_keys)
    )
    return _with_posterior(
        joined, prior_strength * prior_mean, prior_strength * (1 - prior_mean)
    )


def _with_posterior(
    nodes: DataFrame, prior_alpha: Column, prior_beta: Column
) -> DataFrame:
    good_count = col("labelled") - col("bad")
    return nodes.withColumns(
        {"alpha": prior_alpha + col("bad"), "beta": prior_beta + good_count}
    )
