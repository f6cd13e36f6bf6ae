"""Test steps, audits and reports against hand-computed rows, including nulls and boundaries."""

import logging
from decimal import Decimal

import pytest

from caregrade.audits.grain import incomplete_payers
from caregrade.audits.identity import find_identity_score_gaps
from caregrade.audits.inputs import reconcile_quality_scores
from caregrade.audits.spot_checks import threshold_review
from caregrade.catalog import QUERIES
from caregrade.frames import create_local_df
from caregrade.reports import changes, directory, standings
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from tests.building import make_extract_metadata, create_df, source, write_sources
from tests.comparing import collect_rows
from tests.example import PAYERS

TABLES = {
    "providers": [(1, True), (2, False), (3, None), (4, True), (None, True)],
    "provider_specialties": [(1, 10), (1, 20), (2, 20), (3, 20), (4, 30)],
    "specialties": [(10, "A"), (20, ""), (30, "C")],
    "specialty_categories": [
        (10, 515, "MIND"),
        (10, 461, "KNEE"),
        (20, 461, "KNEE"),
        (30, 7, ""),
    ],
    "category_levels": [(461, 1), (515, 3)],
    "cost_scores": [
        (1, 10, "001", 9, *make_extract_metadata(1)),
        (1, 10, "001", 20, *make_extract_metadata(2)),
        (1, 20, "001", 85, *make_extract_metadata(1)),
        (1, None, "777", 50, *make_extract_metadata(1)),
        (2, 20, "MLP", 60, *make_extract_metadata(1)),
        (2, 20, None, 70, *make_extract_metadata(1)),
    ],
    "aoc_scores": [(1, 10, "PRV", Decimal("100.000"), *make_extract_metadata(1))],
    "experience_scores": [
        (1, 461, "KNEE", 80),
        (1, 515, "MIND", 100),
        (2, 461, "KNEE", 50),
    ],
    "patient_scores": [(1, 50), (2, 80)],
    "quality_scores": [(1, Decimal("78.00"))],
    "office_visit_providers": [(1,), (4,), (None,)],
}

# Provider 1 at level 1: 0.20 * 80 + 0.35 * 78 + 0.15 * 61 + 0.10 * 100 + 0.20 * 9 = 64.25,
# and at level 3: 0.45 * 100 + 0.45 * 78 + 0.10 * 100 = 90.1, once for each of its two payers.
MEAN = (0.6425 + 2 * 0.901) / 3

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "build_roster": (
        "provider_id specialty_id specialty_code category_key category_name care_level",
        [
            (None, None, None, None, None, None),
            (1, 10, "A", 461, "KNEE", 1),
            (1, 10, "A", 515, "MIND", 3),
            *((provider, 20, None, 461, "KNEE", 1) for provider in (1, 2, 3)),
            (4, 30, "C", 7, None, None),
        ],
    ),
    "override_level": (
        "provider_id care_level",
        [(None, None), (1, 1), (1, 1), (1, 3), (2, 4), (3, 1), (4, None)],
    ),
    "filter_roster": (
        "provider_id specialty_id category_key",
        [(1, 10, 461), (1, 10, 515), (1, 20, 461), (2, 20, 461), (3, 20, 461)],
    ),
    "provider_roster": (
        "provider_id payer_group",
        [*[(1, "001")] * 3, *[(1, "777")] * 3, (2, None), (2, "MLP"), (3, None)],
    ),
    "assemble_pillars": (
        "provider_id specialty_id category_key payer_group experience cost",
        [
            (1, 10, 461, "001", "80", "9"),
            (1, 10, 461, "777", "80", None),
            (1, 10, 515, "001", "100", "9"),
            (1, 10, 515, "777", "100", None),
            (1, 20, 461, "001", "80", "85"),
            (1, 20, 461, "777", "80", None),
            (2, 20, 461, None, "50", None),
            (2, 20, 461, "MLP", "50", "60"),
            (3, 20, 461, None, None, None),
        ],
    ),
    "collapse_pillars": (
        "provider_id category_key payer_group aoc experience patient cost quality",
        [
            (1, 461, "001", 100, "80", "61", "9", "78.00"),
            (1, 461, "777", 100, "80", "61", None, "78.00"),
            (1, 515, "001", 100, "100", "61", "9", "78.00"),
            (1, 515, "777", 100, "100", "61", None, "78.00"),
            (2, 461, None, 0, "50", "80", None, None),
            (2, 461, "MLP", 0, "50", "80", "60", None),
            (3, 461, None, 0, None, None, None, None),
        ],
    ),
    "split_by_payer": (
        "provider_id side",
        [*[(1, "has_payer")] * 4, (2, "has_payer"), (2, "no_payer"), (3, "no_payer")],
    ),
    "expand_payers": (
        "provider_id payer_group cost",
        [(provider, payer, None) for provider in (2, 3) for payer in PAYERS],
    ),
    "tag_cohorts": (
        "provider_id specialty_id category_key bh uncat",
        [
            (None, None, None, 0, 1),
            (1, 10, 461, 0, 1),
            (1, 10, 515, 1, 0),
            (1, 20, 461, 0, 1),
            (4, 30, 7, 0, 1),
        ],
    ),
    "visit_candidates": (
        "provider_id score fm bh",
        [(1, 0.6425, 0, 1), (1, 0.901, 0, 1), (1, 0.901, 0, 1), (2, 0.59, None, None)],
    ),
    "cohort_means": ("provider_id cohort mean", [(1, "bh", MEAN), (1, "uncat", MEAN)]),
    "office_visit_drivers": (
        "place cohort category_key payer_group",
        [(1, "bh", 515, "001"), (2, "bh", 515, "777"), (3, "bh", 461, "001")],
    ),
    "provider_pillar_profile": (
        "provider_id aoc_mean experience_mean patient_mean cost_mean quality_mean",
        [(1, 100, 90, 61, 9, 78), (2, 0, 50, 80, 60, 0.61)],
    ),
    "provider_funnel": (
        "stage_number provider_count",
        list(enumerate([4, 3, 3, 3, 2, 2], 1)),
    ),
    "incomplete_payers": (
        "provider_id category_key row_count",
        [(1, 461, 2), (1, 515, 2), (2, 461, 2), (3, 461, 1)],
    ),
    "grain_check": (
        "stage row_count key_count",
        [
            ("complete_payers", 17, 16),
            ("pillar_scores", 7, 7),
            ("publish_scores", 10, 10),
        ],
    ),
    "drill_down": (
        "provider_id care_level score payer_group",
        [*((2, 4, None, payer) for payer in PAYERS), (2, 4, 0.59, "MLP")],
    ),
    "threshold_review": (
        "finding category_key payer_group",
        [("high_score", 515, "001"), ("high_score", 515, "777")],
    ),
    "off_scale_pillars": (
        "provider_id pillar value row_count highest_score",
        [(1, "quality", 78, 3, 90.1)],
    ),
    # The newer cost of 20 replaces 9, so the max cost is 85: 64.25 + 0.20 * (85 - 9) = 79.45.
    "current_cost_scores": (
        "provider_id category_key payer_group composite_score",
        [
            (1, 461, "001", 79.45),
            *((1, 485, payer, (79.45 + 2 * 90.1) / 3) for payer in PAYERS),
            (1, 515, "001", 90.1),
            (1, 515, "777", 90.1),
            (2, 461, "MLP", 59),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("by-hand"), TABLES)


@pytest.fixture(scope="module")
def results(run_ahead, folder):
    return run_ahead(folder)


@pytest.fixture
def published(spark):
    """Return a factory that builds a published table from (provider, category, payer, score)."""

    def build_df(*rows):
        named_rows = [
            (provider_id, category_key, "OFFICE VISIT" * (category_key == 485), *rest)
            for provider_id, category_key, *rest in rows
        ]
        return create_local_df(spark, named_rows, PUBLISHED_SCHEMA)

    return build_df


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, results, query):
    columns, expected = EXPECTED[query]
    actual = collect_rows(
        spark.createDataFrame(results[query].result()), *columns.split()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_roster_logs_provider_count(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "caregrade"):
        QUERIES["provider_roster"](spark, folder)
    assert "the roster holds 3 providers" in caplog.messages


def test_current_costs_do_not_change_scores_with_zero_cost_weight(spark, tmp_path):
    cost_rows = [*TABLES["cost_scores"], (1, 10, None, 5, *make_extract_metadata(3))]
    folder = write_sources(tmp_path, {**TABLES, "cost_scores": cost_rows})
    current_rows, published_rows = (
        collect_rows(QUERIES[query](spark, folder).filter("category_key = 515"))
        for query in ("current_cost_scores", "publish_scores")
    )
    assert {row[3] for row in current_rows} == {*PAYERS, "777"}
    assert current_rows == published_rows


def test_payer_coverage_is_complete_at_expected_count(published):
    published_df = published((1, 5, "a", 1.0), (1, 5, None, 1.0), (1, None, "a", 1.0))
    assert collect_rows(incomplete_payers(published_df, expected=2)) == [(1, None, 1)]


def test_values_equal_to_threshold_are_not_flagged(spark):
    rows = [(1, 1, "5", 90, 0.9), (2, 1, "0", 89, 0.900001), (3, 3, "0", 100, 0.5)]
    schema = "provider_id long, care_level int, cost string, den int, score double"
    scores_df = create_df(spark, schema, [*rows, (4, None, "0", 100, None)]).selectExpr(
        "*",
        "'Score' AS score_flag",
        *(f"NULL AS {name}" for name in ("is_md_do", "category_key", "category_name")),
        "'001' AS payer_group",
    )
    assert collect_rows(threshold_review(scores_df), "provider_id", "finding") == [
        (2, finding) for finding in ("high_score", "low_den", "zero_cost")
    ]


def test_quality_reconciliation_reports_only_differences_above_tolerance(spark):
    # The weighted mean of the detail rows is (3 * 0.40 + 0.80) / 4 = 0.50.
    components = [
        (3, "0.40"),
        (3, "0.40"),
        (1, "0.80"),
        (0, "0.10"),
        (None, "0.10"),
        (5, None),
    ]
    detail_rows = [
        (None, 1, measures, score and Decimal(score), "PRV")
        for measures, score in components
    ]
    score_rows = [
        (1, Decimal("0.60")),
        (1, Decimal("0.61")),
        (1, None),
        (2, Decimal("0.99")),
    ]
    mismatches_df = reconcile_quality_scores(
        source(spark, "quality_scores", score_rows),
        source(spark, "quality_detail", detail_rows),
    )
    assert collect_rows(mismatches_df) == [(1, Decimal("0.61"), 4, 0.5)]


def test_score_gaps_require_two_ids_in_same_identity_group(spark, published):
    members = [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    groups_df = create_df(
        spark, "provider_id long, group_id long, group_size long", members
    )
    published_df = published(
        *[(1, None, "a", 40.0), (2, None, "a", 70.0), (3, None, "a", 99.0)],
        *[(1, 5, "a", 10.0), (1, 5, "a", 20.0), (2, 5, "b", 30.0)],
    )
    assert collect_rows(find_identity_score_gaps(published_df, groups_df)) == [
        (1, None, "a", 2, 40.0, 70.0)
    ]


def test_score_changes_and_band_transitions_between_releases(published):
    old_df = published(
        (1, 5, "a", 50.0), (2, 5, "a", 60.0), (3, 5, "a", 90.5), (5, 5, "a", 55.0)
    )
    new_df = published(
        (1, 5, "a", 50.01), (2, 5, "a", 51.0), (4, 5, "a", 90.0), (5, 5, "a", 55.0)
    )
    assert collect_rows(changes.band_transitions(old_df, new_df)) == [
        (None, "80-90", 1),
        ("50-60", "50-60", 2),
        ("<=50", "50-60", 1),
        (">90", None, 1),
    ]
    actual = collect_rows(
        changes.release_changes(old_df, new_df), "provider_id", "change_type"
    )
    assert actual == [(1, "up"), (2, "down"), (3, "removed"), (4, "added")]


def test_tied_providers_share_peer_rank_but_not_leaderboard_position(published):
    scores = [(1, 70.0), (1, 10.0), (2, 90.0), (3, 70.0), (4, 20.0)]
    published_df = published(*((provider, 5, "a", score) for provider, score in scores))
    assert collect_rows(
        standings.category_leaders(published_df, 2), "place", "provider_id"
    ) == [(1, 2), (2, 1)]
    assert collect_rows(
        standings.peer_percentiles(published_df),
        "provider_id",
        "peer_rank",
        "percentile",
    ) == [
        (1, 2, 75.0),
        (2, 1, 100.0),
        (3, 2, 75.0),
        (4, 4, 25.0),
    ]


def test_provider_scorecard_and_payer_score_matrix(published):
    published_df = published(
        *[
            (1, 485, "001", 99.0),
            (1, 6, "001", 80.0),
            (1, 5, "mlp", 80.0),
            (1, 5, "001", 20.0),
        ],
        (2, 5, "MLP", 30.0),
    )
    assert collect_rows(directory.build_provider_scorecard(published_df)) == [
        (1, 99.0, 2, 2, 60.0, 80.0, 5),
        (2, None, 1, 1, 30.0, 30.0, 5),
    ]
    matrix_df = directory.build_payer_score_matrix(published_df).filter(
        "category_key = 5"
    )
    assert collect_rows(
        matrix_df, "provider_id", "score_001", "score_mlp", "other_payers"
    ) == [
        (1, 20.0, None, 1),
        (2, None, 30.0, 0),
    ]
