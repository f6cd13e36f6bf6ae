"""Tests for streaming jobs, including recovery after a mid-batch failure."""

import random
import re
from contextlib import nullcontext
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from caregrade import STANDARD
from caregrade.plans.current_costs import CurrentCosts
from caregrade.sources.readers import read_folder
from caregrade.streaming.feeds import StreamingJob, read_feed
from caregrade.streaming.intake import CostIngestionJob
from caregrade.streaming.maxima import PillarMaxima
from caregrade.streaming.monitoring import FeedMonitor
from caregrade.streaming.queries import stream_score_alerts
from caregrade.streaming.replay import replay
from caregrade.streaming.rescoring import LiveScores, ScoreAlerts
from tests import example
from tests.brute_force import compute_published_rows
from tests.building import to_source_table, make_extract_metadata, source, write_sources
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    collect_scores,
)
from tests.dirty import generate_dirty_tables
from tests.stopping import stop_at_commit


def split_into_batches(source_name, num_batches):
    """Shuffle a source's dirty rows and split them into batches."""
    rows = generate_dirty_tables()[source_name]
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[start::num_batches] for start in range(num_batches)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that fails each batch once at the given commit, then restarts the job."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_with_failures(make_job, source_name, failures):
        def process_available(failure=None):
            job = make_job(str(tmp_path / "workspace"))
            stream_df = read_feed(spark, source_name, str(landing_dir))
            with failure or nullcontext():
                job.start(stream_df, available_now=True).awaitTermination()
            return job

        for batch_id, rows in enumerate(split_into_batches(source_name, len(failures))):
            pq.write_table(
                to_source_table(source_name, rows), landing_dir / f"{batch_id}.parquet"
            )
            with pytest.raises(StreamingQueryException, match="Stopped"):
                process_available(failures[batch_id])
            job = process_available()
        return job

    return run_with_failures


def get_score_band(score):
    return sum(round(score, 9) > threshold for threshold in (50, 60, 70, 80, 90))


def compute_max_scores(cost_rows):
    rows = compute_published_rows(
        {**generate_dirty_tables(), "cost_scores": cost_rows}, STANDARD
    )
    return {
        (row[0], row[1], row[3]): row[4] for row in sorted(rows, key=lambda row: row[4])
    }


def test_scores_and_alerts_recover_from_failure_at_each_commit(
    spark, run, dirty_folder
):
    sources = read_folder(spark, dirty_folder)
    failures = [
        stop_at_commit("scores"),
        stop_at_commit("alerts"),
        stop_at_commit("alerts", once_committed=True),
    ]
    job = run(
        lambda workspace: ScoreAlerts(spark, sources, workspace),
        "cost_scores",
        failures,
    )

    expected, received = [], []
    for batch_id, rows in enumerate(split_into_batches("cost_scores", len(failures))):
        old, new = compute_max_scores(received), compute_max_scores(
            received := received + rows
        )
        expected += [
            (batch_id, *key, old[key], new[key])
            for key in old.keys() & new.keys()
            if get_score_band(old[key]) != get_score_band(new[key])
        ]
    assert {row[0] for row in expected} == {0, 1, 2}
    alerts = collect_rows(job.alerts().drop("old_band", "new_band"))
    assert alerts == [pytest.approx(row) for row in sorted(expected)]
    assert_same_rows(
        job.published(), run_sql_definition("publish_scores", dirty_folder)
    )


def test_restart_with_different_spec_rescores_all_providers(
    spark, example_folder, tmp_path
):
    sources = read_folder(spark, example_folder)
    LiveScores(spark, sources, str(tmp_path)).process(sources["cost_scores"], 0)
    for spec, expected_score in ((STANDARD.numeric(), 80), (STANDARD, 34.4)):
        published_df = LiveScores(spark, sources, str(tmp_path), spec).published()
        assert collect_scores(published_df)[2, 461, "MLP"] == pytest.approx(
            expected_score
        )


def test_single_provider_batch_reads_only_its_bucket(spark, small_folder, tmp_path):
    sources = read_folder(spark, small_folder)
    costs_df = sources["cost_scores"]
    alerts_job = ScoreAlerts(spark, sources, str(tmp_path), buckets=5)
    maxima_job = PillarMaxima(spark, str(tmp_path), STANDARD.pillar("cost"), buckets=5)
    current_costs = CurrentCosts(spark, str(tmp_path), buckets=5)

    def process_batch(batch_df, batch_id):
        alerts_job.process(batch_df, batch_id)
        maxima_job.process(batch_df, batch_id)
        current_costs.merge(batch_df)

    process_batch(costs_df, 0)
    single_row_df = source(spark, "cost_scores", costs_df.dropna().take(1))
    read_parquet = DataFrameReader.parquet
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
    ) as spy:
        process_batch(single_row_df, 1)

    paths = [
        path
        for call in spy.mock_calls
        for path in call.args[1:]
        if str(tmp_path) in path
    ]
    buckets_read = [
        re.fullmatch(r".*/(\w+)/[^/]+/_bucket=(\d)", path).groups() for path in paths
    ]
    tables = {
        "costs",
        "scores",
        "packed_providers",
        "provider_cohorts",
        "maxima",
        "current_costs",
    }
    assert {table for table, _ in buckets_read} >= tables
    assert len({bucket for table, bucket in buckets_read if table in tables}) == 1
    for table in tables:
        assert len({path.name for path in tmp_path.glob(f"{table}/*/_bucket=*")}) == 5


def test_alert_includes_old_and_new_bands(spark, tmp_path):
    costs = [
        *example.TABLES["cost_scores"],
        (1, 10, "001", 99, *make_extract_metadata(9)),
    ]
    folder = write_sources(tmp_path, {**example.TABLES, "cost_scores": costs})
    assert collect_rows(stream_score_alerts(spark, folder)) == [
        pytest.approx((1, 1, 163, "001", 48.79, 52.59, "<=50", "50-60"))
    ]


def test_ingestion_writes_each_row_exactly_once(spark, run, dirty_folder):
    failures = [stop_at_commit(table) for table in ("quarantine", "clean", "ledger")]
    job = run(
        lambda workspace: CostIngestionJob(spark, workspace), "cost_scores", failures
    )

    expected = run_sql_definition("cost_intake_outcomes", dirty_folder)
    assert_same_rows(job.outcomes(), expected)
    totals = expected.to_pandas().groupby("outcome").row_count.sum()
    assert job.clean().drop("loaded_at").distinct().count() == totals["accepted"]
    assert job.clean().count() == totals["accepted"]
    assert collect_rows(job.quarantined().groupBy("outcome").count()) == [
        ("bad_key", totals["bad_key"]),
        ("bad_score", totals["bad_score"]),
    ]


def test_maxima_count_each_row_once(spark, run, dirty_folder):
    pillar = STANDARD.pillar("experience")
    failures = [stop_at_commit("maxima"), stop_at_commit("maxima", once_committed=True)]
    job = run(
        lambda workspace: PillarMaxima(spark, workspace, pillar),
        pillar.source,
        failures,
    )
    assert_same_rows(job.read(), run_sql_definition("experience_maxima", dirty_folder))


def test_monitor_counts_each_row_once(spark, run, dirty_folder):
    failures = [stop_at_commit("daily", once_committed=True), stop_at_commit("daily")]
    monitor = run(
        lambda workspace: FeedMonitor(spark, workspace), "cost_scores", failures
    )
    assert_same_rows(
        monitor.read(), run_sql_definition("daily_feed_figures", dirty_folder)
    )


@pytest.mark.parametrize("months", [range(1, 13), [4] * 12])
def test_replay_delivers_each_row_once_across_batches(spark, tmp_path, months):
    rows = [
        (index, None, "", None, *make_extract_metadata(month))
        for index, month in enumerate(months)
    ]
    batches = []

    class RecordingJob(StreamingJob):
        def process(self, batch_df, batch_id):
            batches.append(collect_rows(batch_df))

    replay(
        source(spark, "cost_scores", rows), RecordingJob("cost_scores", str(tmp_path))
    )
    received = [row for batch in batches for row in batch]
    assert len(batches) == 3 and sorted(received) == rows
    assert [row[-1] for row in received] == [row[-1] for row in rows]


def test_large_batches_produce_same_scores_and_alerts(spark, dirty_folder, tmp_path):
    first_batch, second_batch = split_into_batches("cost_scores", 2)
    with mock.patch("caregrade.streaming.rescoring.fills_tasks", return_value=True):
        job = ScoreAlerts(
            spark, read_folder(spark, dirty_folder), str(tmp_path), buckets=2
        )
        for batch_id, rows in enumerate((first_batch, second_batch + first_batch[::3])):
            job.process(source(spark, "cost_scores", rows), batch_id)

    snapshots = [
        compute_max_scores(rows)
        for rows in ([], first_batch, first_batch + second_batch)
    ]
    expected = [
        (batch_id, *key)
        for batch_id, (old, new) in enumerate((snapshots[:2], snapshots[1:]))
        for key in old.keys() & new.keys()
        if get_score_band(old[key]) != get_score_band(new[key])
    ]
    assert [alert[:4] for alert in collect_rows(job.alerts())] == sorted(expected)
    assert_same_rows(
        job.published(), run_sql_definition("publish_scores", dirty_folder)
    )
