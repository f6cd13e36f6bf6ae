"""Tests that exploded score rows are aggregated with a partition count based on input size."""

import re

import pytest

from caregrade import STANDARD, Release, ScoringPlan
from caregrade.audits import verification
from caregrade.plans.history import score_history
from caregrade.plans.steps import STEPS
from caregrade.reports.changes import find_band_changes
from caregrade.reports.summaries import summarize_scores
from caregrade.sources.releases import ReleaseConfig
from tests.building import create_df
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def plan(spark, example_folder):
    return ScoringPlan.from_folder(spark, example_folder)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffle_below(operator_pattern: str, physical_plan: str) -> str:
    """Return the first hash shuffle below the first plan operator that matches the pattern."""
    return re.search(
        f"{operator_pattern}(?s:.*?)(Exchange hashpartitioning.*)", physical_plan
    )[1]


def test_subtotals_are_repartitioned_by_input_size(plan):
    physical_plan = get_physical_plan(summarize_scores(plan.raw_scores))
    assert "REPARTITION_BY_NUM" in find_shuffle_below("Generate.*subset", physical_plan)


def test_subtotals_count_provider_once_across_payer_buckets(spark):
    raw_df = create_df(
        spark,
        "provider_id long, payer_group string, care_level int, is_md_do boolean, score double",
        [
            (provider, payer, 1, True, 0.5)
            for provider in (1, 1, 2, None)
            for payer in ("001", "X", None)
        ],
    ).selectExpr("*", "'Score' AS score_flag")
    counts = collect_rows(
        summarize_scores(raw_df), "grouped_by", "row_count", "provider_count"
    )
    assert len(counts) == 4 + 4 * 3
    assert {("payer" in grouped_by, *rest) for grouped_by, *rest in counts} == {
        (False, 12, 2),
        (True, 4, 2),
    }


def test_category_history_is_merged_without_extra_shuffle(plan):
    above_first_shuffle = get_physical_plan(score_history(plan.sources)).split(
        "Exchange hashpartitioning"
    )[0]
    assert re.search(r"Window(?s:.*)explode\(_specialties", above_first_shuffle)


def test_release_comparison_is_partitioned_by_payer_bucket(plan):
    published_df = plan.with_stored("published").published
    physical_plan = get_physical_plan(find_band_changes(published_df, published_df))
    assert re.search(
        "_lane.*REPARTITION_BY_NUM", find_shuffle_below("Aggregate", physical_plan)
    )


@pytest.fixture(scope="module")
def release(plan):
    stored_plan = plan.with_stored("raw_scores").with_stored("published")
    return Release(
        stored_plan.raw_scores, stored_plan.published, ReleaseConfig(STANDARD)
    )


def test_release_verification_is_repartitioned_by_input_size(release):
    physical_plan = get_physical_plan(verification.summarize_verification(release))
    assert "REPARTITION_BY_NUM" in find_shuffle_below(
        r"keys=\[[^]]*category_name", physical_plan
    )


def test_violations_are_not_recomputed_in_filters(release):
    filters = re.findall(
        r"- Filter .*", get_physical_plan(verification.find_release_violations(release))
    )
    assert filters and not any("experience" in condition for condition in filters)


def test_pillar_join_and_aggregation_are_repartitioned_by_input_size(plan):
    physical_plan = get_physical_plan(STEPS["collapse_pillars"].rows(plan))
    assert "REPARTITION_BY_NUM" in find_shuffle_below("Aggregate", physical_plan)
    assert "REPARTITION_BY_NUM" in find_shuffle_below("Join", physical_plan)


def test_undated_pillars_join_intervals_without_extra_shuffle(plan):
    above_first_shuffle = get_physical_plan(score_history(plan.sources)).split(
        "Exchange hashpartitioning"
    )[0]
    assert re.search(r"Join \[_lane.*_owner", above_first_shuffle)


def test_best_scores_are_shuffled_by_provider_as_one_row_per_bucket(plan):
    physical_plan = get_physical_plan(plan.office_visit_scores)
    assert "(provider_id" in find_shuffle_below(
        r"Generate inline\(array\(struct\(_tier", physical_plan
    )
