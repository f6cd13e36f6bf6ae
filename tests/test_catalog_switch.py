"""Test that a database's published views and its audits always resolve to the same release."""

import datetime as dt
import itertools
from contextlib import suppress

import pytest
from pyspark.errors import AnalysisException

from caregrade import STANDARD, promote, read_release
from caregrade.sources import releases
from caregrade.sources.weights import WeightsTable
from tests.stopping import Stopped, stop_at_change
from tests.workspaces import (
    TABLE_NAMES,
    RELEASE_CONFIG,
    read_providers_from_release,
    read_providers_from_catalog,
    collect_provider_ids,
    create_raw_df,
    workspace,
)


@pytest.mark.parametrize(
    ("holding", "for_good"),
    [("nothing", True), ("release", True), ("tables", False), ("tables", True)],
)
def test_promotion_failure_at_any_step_keeps_readers_on_old_release(
    spark, holding, for_good
):
    old_ids = [] if holding == "nothing" else [1]
    missing_table_count = 0
    for step in itertools.count():
        database = workspace(spark, holding)
        target = f"table:{database}"
        run_id = releases.store_candidate(
            create_raw_df(spark, 2), RELEASE_CONFIG, target
        ).run
        with suppress(Stopped), stop_at_change(step, for_good):
            promote(spark, target, run_id)
            break
        catalog_ids = read_providers_from_catalog(spark, database)
        assert catalog_ids == [old_ids] * len(catalog_ids)
        assert read_providers_from_release(spark, database) == [old_ids, old_ids]
        missing_table_count += len(catalog_ids) < 2

        promote(spark, target, run_id)
        assert (
            read_providers_from_catalog(spark, database)
            == read_providers_from_release(spark, database)
            == [[2], [2]]
        )
    assert step >= 3
    if holding != "nothing":
        # A name fails to resolve only if the job is killed between the table rename and view creation.
        assert missing_table_count == (2 if holding == "tables" and for_good else 0)


@pytest.mark.parametrize("holding", ["tables", "table and view", "release and table"])
def test_replacing_existing_tables_requires_overwrite_and_keeps_backups(spark, holding):
    database = workspace(spark, holding)
    target = f"table:{database}"
    prior_run_count = holding.count("release")
    assert read_release(spark, target).run is None
    with pytest.raises(FileExistsError):
        releases.validate_target(spark, target, "error")

    run_id = releases.store_release(create_raw_df(spark, 2), RELEASE_CONFIG, target).run
    assert (
        read_providers_from_catalog(spark, database)
        == read_providers_from_release(spark, database)
        == [[2], [2]]
    )
    assert releases.list_release_runs(spark, target)[prior_run_count:] == [run_id]
    for name in TABLE_NAMES:
        backup_df = spark.table(
            f"{database}.{name}_before_run_{prior_run_count + 1:06d}"
        )
        assert collect_provider_ids(backup_df) == [1]


def test_interrupted_first_release_does_not_block_retry(spark):
    target = f"table:{workspace(spark, 'nothing')}"
    with pytest.raises(Stopped), stop_at_change(4, for_good=True):
        releases.store_release(create_raw_df(spark, 1), RELEASE_CONFIG, target)
    releases.validate_target(spark, target, "error")


def test_release_with_dropped_table_can_be_replaced(spark):
    database = workspace(spark, "tables")
    target = f"table:spark_catalog.{database}"
    broken_release = releases.store_release(
        create_raw_df(spark, 2), RELEASE_CONFIG, target
    )
    spark.sql(f"DROP TABLE {database}.composite_scores_{broken_release.run}")
    with pytest.raises(AnalysisException):
        read_release(spark, target)
    releases.store_release(create_raw_df(spark, 3), RELEASE_CONFIG, target)
    assert (
        read_providers_from_catalog(spark, database)
        == read_providers_from_release(spark, database)
        == [[3], [3]]
    )


def test_unrelated_view_named_current_release_is_not_overwritten(spark):
    database = workspace(spark, "nothing")
    spark.sql(f"CREATE VIEW {database}.current_release AS SELECT 5L AS provider_id")
    with pytest.raises(FileExistsError, match="made elsewhere"):
        releases.store_release(
            create_raw_df(spark, 1), RELEASE_CONFIG, f"table:{database}"
        )
    assert collect_provider_ids(spark.table(f"{database}.current_release")) == [5]


def test_each_view_scans_only_its_table_with_column_pruning_and_predicate_pushdown(
    spark,
):
    database = workspace(spark, "release")
    for name, other_name in (TABLE_NAMES, TABLE_NAMES[::-1]):
        df = (
            spark.table(f"{database}.{name}")
            .filter("provider_id = 1")
            .select("payer_group")
        )
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert f"{name}_run_" in plan and other_name not in plan
        assert "EqualTo(provider_id,1)" in plan
        assert "struct<provider_id:bigint,payer_group:string>" in plan


def test_views_reflect_schema_changes_across_sessions(spark):
    database = workspace(spark, "release")
    reader_session = spark.newSession()
    assert read_providers_from_catalog(reader_session, database) == [[1], [1]]
    extra_column_df = create_raw_df(spark, 2).selectExpr("*", "3 AS safety")
    for raw_df in (extra_column_df, create_raw_df(spark, 3)):
        releases.store_release(raw_df, RELEASE_CONFIG, f"table:{database}")
        assert (
            reader_session.table(f"{database}.raw_scores").collect() == raw_df.collect()
        )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_only_candidates_based_on_current_release_can_be_promoted(
    spark, tmp_path, in_catalog
):
    target = f"table:{workspace(spark, 'nothing')}" if in_catalog else str(tmp_path)
    first, second = (
        releases.store_candidate(create_raw_df(spark, n), RELEASE_CONFIG, target)
        for n in (1, 2)
    )
    assert releases.find_release(spark, target) is None
    for _ in range(2):
        promote(spark, target, second.run)
    assert releases.list_release_runs(spark, target) == [second.run]
    assert releases.candidate_runs(spark, target) == [first.run]
    assert collect_provider_ids(read_release(spark, target, first.run).published) == [1]
    with pytest.raises(ValueError, match="restore it instead"):
        promote(spark, target, first.run)
    with pytest.raises(FileNotFoundError):
        promote(spark, target, "run_000002_unknown")


def test_plain_weights_table_can_be_revised(spark):
    database = workspace(spark, "nothing")
    source_table = WeightsTable(spark, f"table:{database}.made", STANDARD.pillar_names)
    source_table.create(STANDARD.weights, dt.date(2026, 3, 1))
    source_table.read().write.saveAsTable(f"{database}.weights")

    plain_table = WeightsTable(
        spark, f"table:{database}.weights", STANDARD.pillar_names
    )
    plain_table.revise(2, STANDARD.weights[1], dt.date(2026, 4, 1))
    assert plain_table.active_weights() == {**STANDARD.weights, 2: STANDARD.weights[1]}
