"""Tests for verifying a stored release against its own spec. All corruption here is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from caregrade import STANDARD, folder_locations, publish
from caregrade.audits.verification import (
    find_release_violations,
    summarize_verification,
)
from caregrade.operators.release import publish_scores
from tests.comparing import collect_rows

CATEGORY_ROW_FILTER = "provider_id = 1 AND category_key = 163 AND payer_group = '001'"
VISIT_ROW_FILTER = "provider_id = 2 AND category_key = 485 AND payer_group = 'UPG'"


@pytest.fixture(scope="module")
def release(spark, example_folder, tmp_path_factory):
    return publish(
        spark, folder_locations(example_folder), str(tmp_path_factory.mktemp("release"))
    )


def update_rows(df, condition: str, **values: str):
    updates = {
        name: expr(f"if({condition}, {value}, {name})")
        for name, value in values.items()
    }
    return df.withColumns(updates)


def replace_raw_scores(release, raw_df):
    return replace(release, raw=raw_df, published=publish_scores(raw_df))


def collect_faults(release, **options) -> list[tuple]:
    columns = (
        "check_name",
        "payer_group",
        "field",
        "round(stored, 6)",
        "round(expected, 6)",
    )
    return collect_rows(
        find_release_violations(release, **options).selectExpr(*columns)
    )


def test_valid_release_passes_all_checks(release):
    assert collect_rows(summarize_verification(release)) == [
        ("arithmetic", 17, 0),
        ("office_visits", 3, 0),
        ("publication", 23, 0),
    ]
    assert collect_faults(replace_raw_scores(release, release.raw.limit(0))) == []


def test_dirty_sources_with_numeric_spec_produce_valid_release(
    spark, dirty_folder, tmp_path
):
    numeric_release = publish(
        spark, folder_locations(dirty_folder), str(tmp_path), spec=STANDARD.numeric()
    )
    assert collect_faults(numeric_release) == []


def test_modified_pillar_fails_arithmetic_check(release):
    assert collect_faults(
        replace_raw_scores(
            release, update_rows(release.raw, CATEGORY_ROW_FILTER, aoc="0")
        )
    ) == [
        ("arithmetic", "001", "aoc_missing", 0, 10),
        ("arithmetic", "001", "den", 100, 90),
        ("arithmetic", "001", "missing_points", 0, 10),
        ("arithmetic", "001", "num", 48.79, 43.79),
        ("arithmetic", "001", "score", 0.4879, 0.486556),
    ]


def test_unparseable_pillar_is_reported_without_raising(release):
    assert collect_faults(
        replace_raw_scores(
            release, update_rows(release.raw, CATEGORY_ROW_FILTER, cost="'n/a'")
        )
    ) == [
        ("arithmetic", "001", "cost", None, None),
        ("arithmetic", "001", "num", 48.79, None),
        ("arithmetic", "001", "score", 0.4879, None),
        ("arithmetic", "001", "score_flag", 1, 0),
    ]


def test_detects_modified_missing_and_duplicate_published_rows(release):
    df = update_rows(
        release.published, CATEGORY_ROW_FILTER, composite_score="99D"
    ).filter(f"NOT ({VISIT_ROW_FILTER})")
    df = df.unionByName(df.filter("category_key = 461"))
    assert collect_faults(replace(release, published=df)) == [
        ("publication", "001", "composite_score", 99, 48.79),
        ("publication", "MLP", "rows", 2, 1),
        ("publication", "UPG", "rows", 0, 1),
    ]


def test_office_visits_require_all_standard_payers_and_same_score(release):
    raw_df = update_rows(
        release.raw, VISIT_ROW_FILTER, payer_group="'777'", score="NULL"
    )
    assert collect_faults(replace_raw_scores(release, raw_df)) == [
        ("office_visits", None, "rows", 1, 0),
        ("office_visits", None, "score", None, 0.344),
        ("office_visits", "UPG", "rows", 0, 1),
    ]


def test_rounded_scores_pass_with_higher_tolerance(release):
    rounded_df = release.published.withColumn(
        "composite_score", expr("decimal(composite_score)")
    )
    rounded_release = replace(release, published=rounded_df)
    assert len(collect_faults(rounded_release)) == 23
    assert collect_faults(rounded_release, tolerance=0.5) == []
    with pytest.raises(ValueError, match="at least 0"):
        find_release_violations(release, -1)
