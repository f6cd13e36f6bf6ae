"""Tests against hand-calculated results, to catch bugs shared by the jobs and their reference SQL."""

from decimal import Decimal

import pytest

from caregrade import STANDARD, ScoringPlan, folder_locations, publish
from caregrade.audits import attrition, pillars, release
from caregrade.plans.reweighting import rescore_with_weights
from caregrade.reports.explanations import pillar_contributions
from tests.comparing import collect_rows, collect_scores
from tests.example import EXPECTED_SCORES


@pytest.fixture(scope="module")
def plan(spark, example_folder):
    return ScoringPlan.from_folder(spark, example_folder).with_stored("category_scores")


@pytest.fixture(scope="module")
def stored(spark, example_folder, tmp_path_factory):
    return publish(
        spark, folder_locations(example_folder), str(tmp_path_factory.mktemp("release"))
    )


def test_published_scores(stored):
    assert collect_scores(stored.published) == pytest.approx(EXPECTED_SCORES, abs=1e-9)
    assert stored.raw.count() == 35
    assert stored.roster_providers == 3


def test_weighted_sums_and_denominators(plan):
    columns = ("provider_id", "category_key", "care_level", "score_flag", "num", "den")
    assert collect_rows(
        plan.category_scores.filter("payer_group IN ('003', 'MLP')"), *columns
    ) == [
        (1, 163, 2, "Score", Decimal("40.79"), 100),
        (1, 485, 1, "Score", Decimal("22.43"), 80),
        (1, 486, 3, "Score", Decimal("45.86"), 100),
        (2, 461, 4, "Score", Decimal("34.4"), 100),
        (2, 485, 4, "No Score", None, 100),
        *[(3, 515, 3, "Score", Decimal("27.2745"), 90)] * 2,
        *[(3, 701, None, "No Score", None, 100)] * 2,
    ]


def test_office_visit_means(plan):
    assert collect_rows(plan.office_visit_scores) == [
        pytest.approx((1, True, 0.45325, None, None, 0.438675, 0.45325)),
        pytest.approx((2, False, None, None, None, 0.344, 0.344)),
        (3, True, None, None, None, None, None),
    ]


def test_numeric_comparison_ranks_85_above_9(spark, example_folder):
    plan = ScoringPlan.from_folder(spark, example_folder, spec=STANDARD.numeric())
    expected = {
        key: 80.0 if key[0] == 2 else score for key, score in EXPECTED_SCORES.items()
    }
    assert collect_scores(plan.published) == pytest.approx(expected, abs=1e-9)


def test_release_counts(stored):
    assert collect_rows(
        release.compute_release_counts(stored.raw, stored.published)
    ) == [
        ("category_count", None, 5),
        ("provider_count", None, 3),
        ("row_count", None, 23),
        ("scores_by_level", None, 18),
        ("scores_by_level", 2, 2),
        ("scores_by_level", 3, 8),
        ("scores_by_level", 4, 1),
    ]


def test_coverage(stored):
    expected_by_payer = {"001": 5, "003": 5, "005": 3, "524": 3, "MLP": 4, "UPG": 3}
    assert (
        dict(collect_rows(release.payer_coverage(stored.published)))
        == expected_by_payer
    )
    assert pillars.pillar_coverage(stored.raw).first().asDict() == {
        "aoc_providers": 1,
        "aoc_keys": 4,
        "experience_keys": 11,
        "patient_providers": 1,
        "patient_keys": 1,
        "cost_provider_payers": 3,
        "profile_aoc_providers": 1,
    }


def test_dropped_providers(plan, stored):
    dropped_df = attrition.find_dropped_providers(plan.sources, stored.raw)
    assert collect_rows(dropped_df) == [(4, "no_category"), (5, "no_specialty")]


def test_stored_scores_can_be_explained_and_reweighted(plan):
    score_df = plan.category_scores.filter("category_key = 163 AND payer_group = '001'")
    contribution_cols = [f"{name}_part" for name in STANDARD.pillar_names]
    assert collect_rows(
        pillar_contributions(score_df), *contribution_cols, "top_pillar"
    ) == [pytest.approx((24.5, 0.24, 3.05, 5, 16, "experience"))]

    equal_weights = dict.fromkeys(STANDARD.pillar_names, Decimal("0.2"))
    rescored_df = rescore_with_weights(
        score_df, STANDARD.with_weights({**STANDARD.weights, 2: equal_weights})
    )
    assert collect_rows(rescored_df, "old_score", "new_score") == [
        pytest.approx((0.4879, 0.5236))
    ]
