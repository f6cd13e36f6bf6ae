"""Tests for reverting to an earlier release, regardless of the current state of its sources."""

import itertools
from contextlib import suppress
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest

from caregrade import STANDARD, read_release, revert
from caregrade.sources import releases, writers
from tests.stopping import Stopped, stop_at_change
from tests.workspaces import (
    RELEASE_CONFIG,
    read_providers_from_release,
    read_providers_from_catalog,
    collect_provider_ids,
    create_raw_df,
    workspace,
)


def test_revert_restores_rows_and_config_as_new_run(spark, tmp_path):
    target = str(tmp_path)
    config = releases.ReleaseConfig(STANDARD.numeric())
    first = releases.store_release(create_raw_df(spark, 1), config, target)
    second = releases.store_release(create_raw_df(spark, 2), RELEASE_CONFIG, target)
    reverted = revert(spark, target, first.run)

    assert releases.release_history(spark, target) == [
        first.run,
        second.run,
        reverted.run,
    ]
    current = read_release(spark, target)
    assert (current.run, current.recipe) == (reverted.run, config)
    assert (
        collect_provider_ids(current.raw)
        == collect_provider_ids(current.published)
        == [1]
    )
    assert collect_provider_ids(read_release(spark, target, second.run).raw) == [2]


def test_revert_restores_preexisting_tables_exactly(spark):
    database = workspace(spark, "tables")
    target = f"table:{database}"
    table_name = f"{database}.composite_scores"
    spark.sql(f"INSERT INTO {table_name} VALUES (9, 7, 'ADDED BY HAND', '001', 1)")
    run = releases.store_release(create_raw_df(spark, 2), RELEASE_CONFIG, target).run

    assert releases.release_history(spark, target) == ["before_run_000001", run]
    revert(spark, target, "before_run_000001")
    assert (
        read_providers_from_catalog(spark, database)
        == read_providers_from_release(spark, database)
        == [[1], [1, 9]]
    )


def test_failure_at_any_step_leaves_current_release_intact(spark):
    database = workspace(spark, "release")
    target = f"table:{database}"
    first_run = read_release(spark, target).run
    releases.store_release(create_raw_df(spark, 2), RELEASE_CONFIG, target)
    for step in itertools.count():
        with suppress(Stopped), stop_at_change(step, for_good=True):
            revert(spark, target, first_run)
            break
        assert (
            read_providers_from_catalog(spark, database)
            == read_providers_from_release(spark, database)
            == [[2], [2]]
        )
    assert step >= 3
    assert (
        read_providers_from_catalog(spark, database)
        == read_providers_from_release(spark, database)
        == [[1], [1]]
    )


@pytest.mark.parametrize("run", ["run_000007_unknown", "before_run_000001"])
def test_unknown_run_is_rejected_before_any_write(spark, tmp_path, run):
    with pytest.raises(FileNotFoundError, match=run):
        revert(spark, str(tmp_path), run)
    assert list(tmp_path.iterdir()) == []


def read_input_files(df) -> dict[Path, bytes]:
    paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return {path: path.read_bytes() for path in paths}


def test_revert_copies_files_byte_for_byte(spark, tmp_path):
    target = str(tmp_path / "my releases")
    first = releases.store_release(create_raw_df(spark, 1), RELEASE_CONFIG, target)
    reverted = revert(spark, target, first.run)
    for original_df, copied_df in (
        (first.raw, reverted.raw),
        (first.published, reverted.published),
    ):
        for path, content in read_input_files(original_df).items():
            assert (
                read_input_files(copied_df)[
                    Path(str(path).replace(first.run, reverted.run))
                ]
                == content
            )
        assert copied_df.collect() == original_df.collect()


@pytest.mark.parametrize("can_open", [[False, False], [True, False] * 2])
def test_revert_rewrites_rows_with_spark_if_arrow_cannot_open_storage(
    spark, tmp_path, can_open
):
    first = releases.store_release(
        create_raw_df(spark, 1), RELEASE_CONFIG, str(tmp_path)
    )
    with mock.patch.object(writers, "_arrow_can_open", side_effect=can_open):
        reverted = revert(spark, str(tmp_path), first.run)
    assert reverted.raw.collect() == first.raw.collect()
    assert reverted.published.collect() == first.published.collect()
    assert not writers._arrow_can_open("elsewhere://store/part-0.parquet")
