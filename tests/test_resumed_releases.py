"""Tests that an interrupted release resumes from its stored tables unless its inputs changed."""

import datetime as dt
from decimal import Decimal
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from caregrade import STANDARD, folder_locations, publish, read_release
from caregrade.plans import publishing
from caregrade.sources import releases
from caregrade.sources.readers import CATALOG_PREFIX
from caregrade.sources.writers import create_scratch_database
from tests.building import to_source_table, create_df, write_sources
from tests.comparing import assert_same_rows, run_sql_definition
from tests.dirty import generate_dirty_tables
from tests.example import TABLES
from tests.stopping import Stopped

EXPERIENCE_ONLY_WEIGHTS = {
    **dict.fromkeys(STANDARD.pillar_names, Decimal(0)),
    "experience": Decimal(1),
}


class ScoringAttemptedError(Exception):
    """Raised by the patched ScoringPlan when the job tries to score the sources."""


def patch_scoring_to_fail():
    return mock.patch.object(
        publishing, "ScoringPlan", side_effect=ScoringAttemptedError
    )


def run_with_approval_denied(run_publish):
    with pytest.raises(releases.ReleaseWithheld):
        run_publish(approve=lambda raw_df: False)


@pytest.mark.parametrize(
    "tables", [generate_dirty_tables(), {}], ids=["dirty", "empty"]
)
def test_unapproved_run_resumes_from_raw_table(spark, tmp_path, tables):
    folder = write_sources(tmp_path / "my 100% sources", tables)
    target = str(tmp_path / "store")
    run_publish = partial(
        publish, spark, folder_locations(folder), target, "overwrite", resume=True
    )
    run_with_approval_denied(run_publish)
    with patch_scoring_to_fail():
        run_with_approval_denied(run_publish)
        assert releases.find_release(spark, target) is None
        resumed = run_publish()

    stored = read_release(spark, target)
    rescored = run_publish()
    assert releases.list_release_runs(spark, target) == [resumed.run, rescored.run]
    assert (stored.recipe, resumed.roster_providers) == (
        rescored.recipe,
        rescored.roster_providers,
    )
    assert_same_rows(stored.raw, rescored.raw)
    assert_same_rows(stored.published, rescored.published)


def test_held_candidate_is_promoted_without_rescoring(spark, example_folder):
    target = CATALOG_PREFIX + create_scratch_database(spark, "resumed")
    run_publish = partial(
        publish, spark, folder_locations(example_folder), target, resume=True
    )
    candidate = run_publish(hold=True)
    with patch_scoring_to_fail():
        run_with_approval_denied(run_publish)
        assert run_publish(hold=True).run == candidate.run
        assert releases.get_current_run(spark, target) is None
        assert (
            run_publish().run
            == candidate.run
            == releases.get_current_run(spark, target)
        )
    published_df = read_release(spark, target).published
    assert_same_rows(published_df, run_sql_definition("publish_scores", example_folder))


def test_changed_or_unverifiable_state_forces_rescoring(spark, tmp_path):
    locations = folder_locations(write_sources(tmp_path / "sources", TABLES))
    target = tmp_path / "store"
    run_publish = partial(
        publish, spark, output=str(target), locations=locations, resume=True
    )
    run_with_approval_denied(run_publish)

    def assert_rescores(**options):
        with patch_scoring_to_fail(), pytest.raises(ScoringAttemptedError):
            run_publish(**options)

    flags_df = create_df(
        spark,
        "provider_id long, bh int, fm int, peds int, uncat int",
        [(3, 1, 0, 0, 0)],
    )
    view_name = f"{create_scratch_database(spark, 'sources')}.providers"
    doctors_query = f"SELECT * FROM parquet.`{locations['providers']}` WHERE is_md_do"
    spark.sql(f"CREATE VIEW {view_name} AS {doctors_query}")
    assert_rescores(resume=False)
    assert_rescores(weights={**STANDARD.weights, 2: EXPERIENCE_ONLY_WEIGHTS})
    assert_rescores(spec=STANDARD.numeric())
    assert_rescores(
        extract_dates={"cost_scores": dt.date(2025, 1, 1)}, make_current=True
    )
    assert_rescores(cohort_flags=flags_df)
    assert_rescores(locations={**locations, "providers": CATALOG_PREFIX + view_name})

    pq.write_table(
        to_source_table("providers", TABLES["providers"][::-1]), locations["providers"]
    )
    assert_rescores()

    run_with_approval_denied(run_publish)
    with mock.patch.object(
        releases, "publish_scores", side_effect=Stopped
    ), pytest.raises(Stopped):
        run_publish()
    assert_rescores()
