"""Test sketch-based estimates and samples against exact results."""

import numpy as np
import pandas as pd
import pytest

from caregrade.audits import queries as audits
from caregrade.audits.extracts import ProviderSketchStore
from caregrade.audits.release import estimate_coverage
from caregrade.audits.spot_checks import sample_providers_by_stratum
from caregrade.reports.queries import approx_score_quantiles
from tests.building import source
from tests.comparing import run_sql_definition, collect_rows
from tests.dirty import generate_dirty_tables

STRATUM_KEYS = ["category_key", "payer_group"]


@pytest.fixture(scope="module")
def published(mixed_folder):
    return run_sql_definition("publish_scores", mixed_folder).to_pandas()


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def compute_expected_reach(cost_rows):
    valid_rows = [row for row in cost_rows if row[0] is not None and row[2] is not None]
    return {
        (payer, date): (
            approx_count(
                len(
                    {row[0] for row in valid_rows if row[2] == payer and row[4] == date}
                )
            ),
            approx_count(
                len(
                    {row[0] for row in valid_rows if row[2] == payer and row[4] <= date}
                )
            ),
        )
        for _, _, payer, _, date, _ in valid_rows
    }


def test_coverage_includes_all_grouping_sets(spark, mixed_folder, published):
    expected = {}
    for group_cols in (STRATUM_KEYS, ["category_key"], ["payer_group"], []):
        for _, group in (
            published.groupby(group_cols) if group_cols else [((), published)]
        ):
            key = tuple(
                group[column].iloc[0] if column in group_cols else None
                for column in STRATUM_KEYS
            )
            expected[key] = (len(group), approx_count(group.provider_id.nunique()))
    estimates = collect_rows(audits.approx_coverage(spark, mixed_folder))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_coverage_estimate_is_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id div 2 AS provider_id", "id % 2 AS category_key", "'001' AS payer_group"
    )
    assert (
        collect_rows(estimate_coverage(df), "provider_estimate")
        == [(approx_count(300_000),)] * 6
    )


def test_quantiles_are_observed_scores_within_rank_tolerance(
    spark, mixed_folder, published
):
    estimates = collect_rows(approx_score_quantiles(spark, mixed_folder))
    assert [row[0] for row in estimates] == sorted(published.category_key.unique())
    for category, count, *quantiles in estimates:
        scores = np.sort(published.composite_score[published.category_key == category])
        assert count == len(scores) and quantiles == sorted(quantiles)
        for probability, quantile in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            ranks = np.flatnonzero(abs(scores - quantile) < 1e-9) + 1
            assert abs(ranks - probability * count).min() <= 1 + 0.01 * count


def test_reach_counts_distinct_providers_per_date_and_cumulatively(spark, dirty_folder):
    estimates = collect_rows(audits.approx_provider_reach(spark, dirty_folder))
    assert {row[:2]: row[2:] for row in estimates} == compute_expected_reach(
        generate_dirty_tables()["cost_scores"]
    )


def test_reach_merges_overlapping_batches_from_separate_runs(spark, tmp_path):
    rows = generate_dirty_tables()["cost_scores"]
    for batch in (rows[:1000], rows[600:]):
        ProviderSketchStore(spark, str(tmp_path)).add(
            source(spark, "cost_scores", batch)
        )
    estimates = collect_rows(ProviderSketchStore(spark, str(tmp_path)).estimate())
    assert {row[:2]: row[2:] for row in estimates} == compute_expected_reach(rows)


def test_sample_returns_up_to_five_providers_per_stratum_with_max_scores(
    spark, mixed_folder, published
):
    sample = audits.audit_sample(spark, mixed_folder).toPandas()
    max_scores = published.groupby([*STRATUM_KEYS, "provider_id"]).composite_score.max()
    stratum_sizes = max_scores.groupby(STRATUM_KEYS).size()

    indexed_sample = sample.set_index(
        [*STRATUM_KEYS, "provider_id"], verify_integrity=True
    )
    np.testing.assert_allclose(
        indexed_sample.composite_score, max_scores[indexed_sample.index]
    )
    assert (
        sample.groupby(STRATUM_KEYS).size().to_dict()
        == stratum_sizes.clip(upper=5).to_dict()
    )
    assert (
        sample.groupby(STRATUM_KEYS).stratum_size.max().to_dict()
        == stratum_sizes.to_dict()
    )


def test_sample_is_deterministic_and_unbiased(spark):
    df = spark.range(20_000).selectExpr(
        "id % 20 AS provider_id",
        "id div 20 AS category_key",
        "'001' AS payer_group",
        "1D AS composite_score",
    )
    sample = collect_rows(sample_providers_by_stratum(df, seed=1))
    assert sample == collect_rows(
        sample_providers_by_stratum(df.repartition(5), seed=1)
    )
    assert sample != collect_rows(sample_providers_by_stratum(df, seed=2))
    provider_counts = pd.Series(row[2] for row in sample).value_counts()
    assert len(provider_counts) == 20 and provider_counts.between(200, 300).all()
