"""Test that the score history matches scoring each release separately."""

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from caregrade import STANDARD, ScoringPlan, folder_locations
from caregrade.definitions import build_definition_sql
from caregrade.layout import SCORE_KEY
from caregrade.operators.release import best_scores
from caregrade.plans.history import (
    backfill_history,
    merge_periods,
    score_history,
    get_scores_as_of,
)
from caregrade.sources.readers import as_of, read_folder
from caregrade.sources.schemas import DATED_SOURCES, SCORING_SOURCES
from caregrade.sources.writers import materialize
from tests.building import make_extract_metadata, create_df, write_sources
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.example import TABLES

JAN, FEB, MAR, APR, MAY = (dt.date(2025, month, 1) for month in range(1, 6))

RESTATED_TABLES = {
    **TABLES,
    "cost_scores": [
        *TABLES["cost_scores"],
        (1, 10, "001", 70, *make_extract_metadata(2)),
        (1, 10, "001", 9, *make_extract_metadata(3, days_later=90)),
        (3, 30, "001", None, *make_extract_metadata(2)),
        (3, 30, "003", 5, *make_extract_metadata(4)),
    ],
    "aoc_scores": [
        *TABLES["aoc_scores"],
        (1, 99, "PRV", Decimal(60), *make_extract_metadata(5)),
    ],
}


@pytest.fixture(scope="module")
def restated_folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("restated"), RESTATED_TABLES)


def compute_scores_as_of(as_of_date, folder):
    with duckdb.connect() as connection:
        for name in SCORING_SOURCES:
            relation = connection.read_parquet(f"{folder}/{name}.parquet")
            predicate = (
                f"snapshot_date <= '{as_of_date}'" if name in DATED_SOURCES else "true"
            )
            relation.filter(predicate).create_view(name)
        published = connection.sql(build_definition_sql("publish_scores"))
        max_scores = published.aggregate(
            f"{', '.join(SCORE_KEY)}, max(composite_score)"
        ).fetchall()
    return {row[:-1]: row[-1] for row in max_scores}


def compute_expected_periods(folder):
    dates_sql = " UNION ".join(
        f"SELECT snapshot_date FROM {name}" for name in DATED_SOURCES
    )
    periods, open_periods, previous_scores = [], {}, {}
    for date in sorted(run_sql(dates_sql, folder)[0].to_pylist()):
        scores = compute_scores_as_of(date, folder)
        unchanged_keys = {
            key
            for key in scores.keys() & previous_scores
            if abs(scores[key] - previous_scores[key]) < 1e-9
        }
        for key in previous_scores.keys() - unchanged_keys:
            open_periods.pop(key)["valid_to"] = date
        for key in scores.keys() - unchanged_keys:
            key_fields = zip(SCORE_KEY, key, strict=True)
            open_periods[key] = dict(
                key_fields, valid_from=date, valid_to=None, composite_score=scores[key]
            )
            periods.append(open_periods[key])
        previous_scores = scores
    return pa.Table.from_pylist(periods)


def test_history_matches_per_release_scoring(spark, mixed_folder):
    history_df = score_history(read_folder(spark, mixed_folder))
    assert_same_rows(history_df, compute_expected_periods(mixed_folder))


def test_backfill_is_idempotent_and_matches_hand_computed_periods(
    spark, restated_folder, tmp_path
):
    locations = folder_locations(restated_folder)
    output_path = str(tmp_path / "history")
    first_run = backfill_history(spark, locations, output_path).toArrow()
    history_df = backfill_history(spark, locations, output_path, "overwrite")
    assert_same_rows(history_df, first_run)

    periods = {}
    for *key, valid_from, valid_to, score in collect_rows(history_df):
        periods.setdefault(tuple(key), []).append(
            (valid_from, valid_to, round(score, 9))
        )
    # Costs are compared as strings, so "70" < "80" < "9". The May aoc extract adds one point.
    assert periods[1, 163, "001"] == [
        (JAN, MAR, 48.79),
        (MAR, MAY, 34.59),
        (MAY, None, 35.59),
    ]
    assert periods[1, 486, "003"] == [(FEB, MAY, 45.86), (MAY, None, 46.86)]
    # Provider 3 is expanded to all six payers until its first cost row specifies a payer.
    assert periods[3, 515, "001"] == [(JAN, None, 30.305)]
    assert periods[3, 515, "003"] == [(JAN, FEB, 30.305), (APR, None, 30.305)]
    assert periods[3, 515, "005"] == [(JAN, FEB, 30.305)]


def test_history_respects_custom_spec(spark, restated_folder):
    spec = replace(
        STANDARD.numeric().with_pillar("aoc", grain="specialty"), payers=("001", "X")
    )
    sources = read_folder(spark, restated_folder)
    march_plan = ScoringPlan(as_of(sources, dict.fromkeys(DATED_SOURCES, MAR)), spec)
    assert_same_rows(
        get_scores_as_of(score_history(sources, spec), MAR),
        best_scores(march_plan.published),
    )


def test_change_detection_compares_against_previous_release(spark):
    periods = [
        (JAN, FEB, 1.0),
        (FEB, MAR, 1 + 6e-10),
        (MAR, APR, 1 + 12e-10),
        (APR, None, 0.5),
    ]
    scores_df = create_df(
        spark,
        "provider_id long, category_key long, payer_group string,"
        " valid_from date, valid_to date, composite_score double",
        [(1, 2, "001", *period) for period in (*periods, (APR, None, 0.25))],
    )
    merged = collect_rows(
        merge_periods(scores_df), "valid_from", "valid_to", "composite_score"
    )
    assert merged == [(JAN, APR, 1.0), (APR, None, 0.5)]


def test_cost_row_with_null_specialty_and_score_still_adds_payer(spark, tmp_path):
    cost_rows = [
        *RESTATED_TABLES["cost_scores"],
        (3, None, "NEW", None, *make_extract_metadata(3)),
    ]
    provider_rows = [*TABLES["providers"], (1, None), (3, False)]
    folder = write_sources(
        tmp_path,
        {**RESTATED_TABLES, "cost_scores": cost_rows, "providers": provider_rows},
    )
    history = score_history(read_folder(spark, folder)).toArrow()
    assert "NEW" in history["payer_group"].to_pylist()
    assert_same_rows(history, compute_expected_periods(folder))


def test_history_handles_office_visit_key_collision_with_dirty_rows(spark, tmp_path):
    # Synthetic edge cases: a second name for the category key, plus null, blank and duplicate values.
    dirty_rows = {
        "providers": [(None, True), (1, True), (2, None)],
        "provider_specialties": [(1, 10), (1, 30), (1, None), (2, 999), (None, 10)],
        "specialty_categories": [(10, 485, "Office Visit"), (10, 485, None)],
        "experience_scores": [(1, 485, "Office Visit", 99)],
        "office_visit_providers": [(1,), (3,), (None,)],
        "cost_scores": [
            (provider, 10, payer, 95, *make_extract_metadata(4))
            for provider in (1, 1, None)
            for payer in ("005", "NEW", "", None)
        ],
    }
    tables = {
        name: [*rows, *dirty_rows.get(name, [])]
        for name, rows in RESTATED_TABLES.items()
    }
    folder = write_sources(tmp_path, tables)
    expected = compute_expected_periods(folder)
    assert (1, 485, "NEW") in {
        tuple(map(row.get, SCORE_KEY)) for row in expected.to_pylist()
    }
    assert_same_rows(score_history(read_folder(spark, folder)), expected)


@pytest.fixture(scope="module")
def plans(spark, restated_folder):
    """Return the physical plans of the history and its materialized intermediate tables."""
    with mock.patch(
        "caregrade.plans.history.materialize", wraps=materialize
    ) as materialize_spy:
        dfs = {"history": score_history(read_folder(spark, restated_folder))}
    dfs |= {call.args[1]: call.args[0] for call in materialize_spy.call_args_list}
    return {
        name: str(df._jdf.queryExecution().executedPlan()) for name, df in dfs.items()
    }


def test_office_visits_are_exploded_by_payer_after_shuffle(plans):
    assert re.search(
        r"Generate explode.*payer_group.*\n.*Exchange hash", plans["history"]
    )


def test_specialties_are_passed_to_scoring_once_for_all_periods(plans):
    assert re.search(r"AS _owner.*_specialties", plans["history"])


def test_payers_are_colocated_by_lane_without_extra_shuffle(plans):
    assert re.search(
        r"partitioning\(provider_id\S+ specialty_id\S+ _lane", plans["cost_scores"]
    )
    assert [plans[name].count("Exchange") for name in DATED_SOURCES] == [2, 2]
