"""Tests that stored releases are atomic, reproducible and independently auditable."""

import datetime as dt
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from caregrade import (
    STANDARD,
    SourceError,
    folder_locations,
    publish,
    read_release,
    restore,
)
from caregrade.audits.release import RELEASE_AUDITS, audit_release
from caregrade.plans.publishing import get_release_target
from caregrade.sources import releases
from caregrade.sources.weights import WeightsTable
from tests.building import make_extract_metadata, create_df, write_sources
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    collect_scores,
)
from tests.example import EXPECTED_SCORES, TABLES
from tests.stopping import Stopped

EXPERIENCE_ONLY_WEIGHTS = {
    **dict.fromkeys(STANDARD.pillar_names, Decimal(0)),
    "experience": Decimal(1),
}
REVISED_WEIGHTS = {**STANDARD.weights, 2: EXPERIENCE_ONLY_WEIGHTS}
JANUARY_EXTRACT_DATES = {"cost_scores": dt.date(2025, 1, 1)}


@pytest.fixture(scope="module")
def locations(example_folder):
    return folder_locations(example_folder)


@pytest.fixture(scope="module")
def output(spark, locations, tmp_path_factory):
    """Return a folder with a dated release and undated runs before and after a weights revision."""
    folder = str(tmp_path_factory.mktemp("releases"))
    publish(spark, locations, folder)
    publish(spark, locations, folder, extract_dates=JANUARY_EXTRACT_DATES)
    weights_table = WeightsTable(spark, f"{folder}/weights", STANDARD.pillar_names)
    weights_table.revise(2, EXPERIENCE_ONLY_WEIGHTS, dt.date(2026, 4, 1))
    publish(spark, locations, folder, "overwrite")
    return folder


@pytest.fixture(scope="module")
def first(spark, output):
    return read_release(spark, output, releases.list_release_runs(spark, output)[0])


def test_publish_writes_nothing_if_source_is_missing(spark, locations, tmp_path):
    with pytest.raises(SourceError, match="quality_scores"):
        publish(
            spark,
            {**locations, "quality_scores": locations["providers"]},
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_publish_writes_nothing_if_either_output_table_exists(
    spark, locations, tmp_path
):
    (tmp_path / "composite_scores").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark, locations, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["composite_scores"]
    with pytest.raises(FileNotFoundError, match="no finished release"):
        read_release(spark, str(tmp_path))


def test_rerun_uses_revised_weights_and_retains_earlier_run(spark, output, first):
    latest = read_release(spark, output)
    scores = collect_scores(latest.published)
    assert scores.keys() == EXPECTED_SCORES.keys()
    assert (scores[1, 163, "001"], scores[1, 486, "001"]) == pytest.approx((70, 45.86))
    assert (first.spec, latest.spec.weights) == (STANDARD, REVISED_WEIGHTS)
    assert collect_scores(first.published) == pytest.approx(EXPECTED_SCORES)


def test_dated_release_is_reproducible_after_weights_revision(spark, locations, output):
    dated_release = read_release(
        spark, get_release_target(output, JANUARY_EXTRACT_DATES)
    )
    later_keys = EXPECTED_SCORES.keys() - collect_scores(dated_release.published).keys()
    assert later_keys == {(1, 163, "003"), (1, 486, "003")}

    rerun = publish(
        spark, locations, output, "overwrite", extract_dates=JANUARY_EXTRACT_DATES
    )
    assert rerun.run != dated_release.run
    assert_same_rows(rerun.raw, dated_release.raw)

    reweighted = publish(
        spark,
        locations,
        output,
        "overwrite",
        extract_dates=JANUARY_EXTRACT_DATES,
        weights=REVISED_WEIGHTS,
    )
    assert collect_scores(reweighted.published)[1, 163, "001"] == pytest.approx(70)
    assert len(releases.list_release_runs(spark, output)) == 2


@pytest.mark.parametrize(
    "step", ["publish_scores", "files.write_text", "files.create_marker"]
)
def test_failure_after_any_write_leaves_previous_release_intact(
    spark, output, first, tmp_path, step
):
    target = str(tmp_path)
    new_release = read_release(spark, output)
    old_release = releases.store_release(first.raw, first.recipe, target)
    with mock.patch(f"{releases.__name__}.{step}", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        releases.store_release(new_release.raw, new_release.recipe, target)
    assert len(list(tmp_path.glob("run_*/raw_scores/_SUCCESS"))) == 2

    current = read_release(spark, target)
    assert (current.run, current.spec) == (old_release.run, STANDARD)
    assert_same_rows(current.raw, first.raw)
    assert_same_rows(current.published, first.published)

    releases.store_release(new_release.raw, new_release.recipe, target)
    assert_same_rows(read_release(spark, target).published, new_release.published)


def test_unapproved_run_writes_only_raw_table(spark, first, tmp_path):
    def has_no_null_scores(raw_df):
        return raw_df.filter("score IS NULL").isEmpty()

    with pytest.raises(releases.ReleaseWithheld):
        releases.store_release(
            first.raw, first.recipe, str(tmp_path), has_no_null_scores
        )
    assert [path.name for path in tmp_path.glob("*/*")] == ["raw_scores"]


def test_restore_uses_recorded_extract_dates_weights_and_cohort_flags(spark, tmp_path):
    target = str(tmp_path / "store")
    original_folder = write_sources(tmp_path / "before", {**TABLES, "aoc_scores": []})
    flags_df = create_df(
        spark,
        "provider_id long, bh int, fm int, peds int, uncat int",
        [(3, 1, 0, 0, 0)],
    )
    original = publish(
        spark, folder_locations(original_folder), target, cohort_flags=flags_df
    )
    expected_dates = {"cost_scores": dt.date(2025, 2, 1), "aoc_scores": None}
    assert releases.read_release_config(spark, target).extract_dates == expected_dates

    weights_table = WeightsTable(spark, f"{target}/weights", STANDARD.pillar_names)
    weights_table.revise(2, EXPERIENCE_ONLY_WEIGHTS, dt.date(2026, 4, 1))
    cost_rows = [*TABLES["cost_scores"], (1, 10, "001", 99, *make_extract_metadata(3))]
    updated_folder = write_sources(
        tmp_path / "after", {**TABLES, "cost_scores": cost_rows}
    )
    restored = restore(spark, folder_locations(updated_folder), target, original.run)

    assert releases.list_release_runs(spark, target) == [original.run, restored.run]
    assert_same_rows(read_release(spark, target).raw, original.raw)
    assert collect_scores(restored.published)[3, 485, "001"] == pytest.approx(30.305)
    assert weights_table.active_weights() == REVISED_WEIGHTS


@pytest.mark.parametrize("kept", ["raw_scores", "composite_scores"])
def test_audit_writes_nothing_if_table_is_missing(spark, first, tmp_path, kept):
    original_write_table = releases.write_table

    def write_single_table(df, location):
        return original_write_table(df, location) if location.endswith(kept) else df

    with mock.patch.object(releases, "write_table", write_single_table):
        releases.store_release(first.raw, first.recipe, str(tmp_path / "store"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        audit_release(spark, str(tmp_path / "store"), str(tmp_path / "audit"))
    assert not (tmp_path / "audit").exists()


def test_preexisting_catalog_table_is_not_replaced_without_overwrite(spark, locations):
    spark.sql("CREATE DATABASE occupied")
    spark.range(1).write.saveAsTable("occupied.composite_scores")
    with pytest.raises(FileExistsError, match="choose overwrite"):
        publish(spark, locations, "table:occupied")
    tables_df = spark.sql("SHOW TABLES IN occupied").filter("NOT isTemporary")
    assert collect_rows(tables_df, "tableName") == [("composite_scores",)]


def test_catalog_weights_table_is_created_once_and_retains_history(
    spark, example_folder
):
    spark.sql("CREATE DATABASE weighted")
    weights_table = WeightsTable(spark, "table:weighted.weights", STANDARD.pillar_names)
    weights_table.create(STANDARD.weights, dt.date(2026, 3, 1))
    weights_table.create(REVISED_WEIGHTS, dt.date(2026, 3, 2))
    expected = run_sql_definition("weights_table", example_folder).drop_columns(
        "category_count"
    )
    assert_same_rows(spark.table("weighted.weights"), expected)

    weights_table.revise(2, EXPERIENCE_ONLY_WEIGHTS, dt.date(2026, 4, 1))
    assert weights_table.active_weights() == REVISED_WEIGHTS
    assert collect_rows(
        spark.table("weighted.weights").filter("NOT active"), "care_level"
    ) == [(2,)]


def test_all_audits_reflect_stored_scores(spark, output, example_folder, tmp_path):
    findings = audit_release(spark, output, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(RELEASE_AUDITS)
    assert ("row_count", None, 23) in collect_rows(findings["counts"])
    assert findings["office_visits"].count() == 12
    # Under the standard weights all 23 scores are at most 50.
    assert collect_rows(findings["score_bands"].filter("row_count > 0")) == [
        ("50-60", 6, 6),
        ("60-70", 2, 0),
        ("<=50", 15, 6),
    ]
    assert_same_rows(
        findings["pillar_profile"],
        run_sql_definition("provider_pillar_profile", example_folder),
    )
    for name in ("payer_coverage", "pillar_coverage"):
        assert_same_rows(findings[name], run_sql_definition(name, example_folder))


def test_releases_and_audits_round_trip_through_catalog(spark, locations):
    spark.sql("CREATE DATABASE released")
    publish(spark, locations, "table:released", weights=REVISED_WEIGHTS)
    with pytest.raises(FileExistsError):
        publish(spark, locations, "table:released")
    latest = publish(spark, locations, "table:released", "overwrite")
    publish(spark, locations, "table:released", extract_dates=JANUARY_EXTRACT_DATES)

    assert spark.table("released.weights").count() == 4
    assert spark.catalog.tableExists(f"released.composite_scores_{latest.run}")
    assert collect_scores(spark.table("released.composite_scores")) == pytest.approx(
        EXPECTED_SCORES
    )
    assert_same_rows(
        spark.table("released.raw_scores"), read_release(spark, "table:released").raw
    )
    assert (
        read_release(
            spark, get_release_target("table:released", JANUARY_EXTRACT_DATES)
        ).published.count()
        == 21
    )

    audit_release(spark, "table:released", "table:released", names=["counts"])
    assert ("row_count", None, 23) in collect_rows(spark.table("released.audit_counts"))
