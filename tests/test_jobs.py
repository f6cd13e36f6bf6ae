"""Test the batch jobs' stored output, input validation and failure recovery."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from caregrade import STANDARD, SpecError, folder_locations
from caregrade.plans import incremental
from caregrade.plans.current_costs import CurrentCosts
from caregrade.plans.resuming import run_stages
from caregrade.sources.readers import read_folder
from caregrade.sources.versioned import VersionedTable
from caregrade.sources.weights import WeightsTable
from tests.building import make_extract_metadata, source
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    collect_scores,
)
from tests.dirty import generate_dirty_tables
from tests.example import EXPECTED_SCORES, TABLES
from tests.stopping import Stopped, stop_at_commit

MARCH = dt.date(2026, 3, 1)
APRIL = dt.date(2026, 4, 1)
EXPERIENCE_ONLY_WEIGHTS = {
    **dict.fromkeys(STANDARD.pillar_names, Decimal(0)),
    "experience": Decimal(1),
}


@pytest.fixture
def locations(example_folder):
    return folder_locations(example_folder)


@pytest.fixture
def weights(spark, tmp_path):
    table = WeightsTable(spark, str(tmp_path / "weights"), STANDARD.pillar_names)
    table.create(STANDARD.weights, MARCH)
    return table


class TestWeightsTable:
    def test_create_is_noop_when_table_exists(self, weights):
        weights.create({1: EXPERIENCE_ONLY_WEIGHTS}, APRIL)
        assert weights.active_weights() == STANDARD.weights
        assert collect_rows(weights.read(), "as_of") == [(MARCH,)] * 4

    def test_revision_keeps_history_and_is_idempotent(self, weights):
        weights.revise(1, EXPERIENCE_ONLY_WEIGHTS, APRIL)
        weights.revise(1, EXPERIENCE_ONLY_WEIGHTS, APRIL)
        level_one_df = weights.read().filter("care_level = 1")
        assert collect_rows(level_one_df, "as_of", "active") == [
            (MARCH, False),
            (APRIL, True),
        ]
        assert weights.active_weights() == {
            **STANDARD.weights,
            1: EXPERIENCE_ONLY_WEIGHTS,
        }

    def test_weights_can_be_reverted_on_same_day(self, weights):
        for revision in (
            EXPERIENCE_ONLY_WEIGHTS,
            STANDARD.weights[2],
            EXPERIENCE_ONLY_WEIGHTS,
        ):
            weights.revise(1, revision, APRIL)
            assert weights.active_weights()[1] == revision
        assert weights.read().filter("care_level = 1").count() == 4

    def test_unknown_level_cannot_be_revised(self, weights):
        with pytest.raises(SpecError, match="no level 9"):
            weights.revise(9, EXPERIENCE_ONLY_WEIGHTS, APRIL)

    def test_weights_must_sum_to_one(self, weights):
        with pytest.raises(SpecError, match="sum to 1.10"):
            weights.revise(
                1, {**EXPERIENCE_ONLY_WEIGHTS, "cost": Decimal("0.10")}, APRIL
            )
        assert weights.read().count() == 4

    def test_duplicate_active_rows_for_level_are_rejected(
        self, spark, weights, tmp_path
    ):
        stored_df = weights.read()
        underlying_table = VersionedTable(
            spark, str(tmp_path / "weights"), stored_df.schema
        )
        underlying_table.add(stored_df.filter("care_level = 3"))
        with pytest.raises(SpecError, match="level 3 has two active rows"):
            weights.active_weights()

    def test_missing_table_cannot_be_revised(self, spark, tmp_path):
        missing_table = WeightsTable(
            spark, str(tmp_path / "absent"), STANDARD.pillar_names
        )
        with pytest.raises(FileNotFoundError, match="no weights table"):
            missing_table.revise(1, EXPERIENCE_ONLY_WEIGHTS, APRIL)

    def test_table_with_mismatched_pillars_is_rejected(self, spark, weights, tmp_path):
        with pytest.raises(SpecError, match="must weight exactly"):
            WeightsTable(
                spark, str(tmp_path / "weights"), ["cost", "charm"]
            ).active_weights()


class TestResume:
    def test_restart_reruns_only_uncommitted_stages(self, spark, locations, tmp_path):
        with stop_at_commit("raw_scores"), pytest.raises(Stopped):
            list(run_stages(spark, locations, str(tmp_path)))
        assert list(tmp_path.glob("raw_scores/**/*.parquet"))

        stages = list(run_stages(spark, locations, str(tmp_path)))
        assert [stage.reused for stage in stages] == [True, False, False]
        assert [stage.rows.count() for stage in stages] == [20, 35, 23]
        assert collect_scores(stages[-1].rows) == pytest.approx(EXPECTED_SCORES)
        assert all(
            stage.reused for stage in run_stages(spark, locations, str(tmp_path))
        )

    def test_stage_is_not_reused_after_spec_change(self, spark, locations, tmp_path):
        next(run_stages(spark, locations, str(tmp_path)))
        assert not next(
            run_stages(spark, locations, str(tmp_path), STANDARD.numeric())
        ).reused


class TestIncrementalRescore:
    def test_merge_removes_stale_rows_and_is_idempotent(
        self, spark, example_folder, tmp_path
    ):
        sources = read_folder(spark, example_folder)
        table = incremental.open_live_scores_table(spark, str(tmp_path / "live"))
        incremental.rescore_all_if_stale(table, sources)

        rows = [
            (3, 30, "524", 20, *make_extract_metadata(3)),
            (None, 30, "524", 20, *make_extract_metadata(3)),
        ]
        extract_df = source(spark, "cost_scores", rows)
        sources["cost_scores"] = source(
            spark, "cost_scores", TABLES["cost_scores"] + rows
        )
        with stop_at_commit("live"), pytest.raises(Stopped):
            incremental.apply_extract(table, sources, extract_df)
        assert collect_scores(table.read()) == pytest.approx(EXPECTED_SCORES)

        remaining_scores = {
            key: score
            for key, score in EXPECTED_SCORES.items()
            if key[0] != 3 or key[2] == "524"
        }
        for _ in range(2):
            assert collect_rows(
                incremental.apply_extract(table, sources, extract_df)
            ) == [(3,)]
            assert collect_scores(table.read()) == pytest.approx(remaining_scores)

    def test_weight_change_triggers_full_rescore(self, spark, example_folder, tmp_path):
        sources = read_folder(spark, example_folder)
        table = incremental.open_live_scores_table(spark, str(tmp_path))
        extract_df = sources["cost_scores"].filter("provider_id = 2")
        revised_spec = STANDARD.with_weights(
            {**STANDARD.weights, 3: EXPERIENCE_ONLY_WEIGHTS}
        )
        revised_scores = {
            key: {486: 90, 515: 60}[key[1]]
            for key in EXPECTED_SCORES
            if key[1] in (486, 515)
        }
        revised_scores |= {
            key: (90 + 90 + 48.79 + 40.79) / 4
            for key in EXPECTED_SCORES
            if key[:2] == (1, 485)
        }
        for spec, overrides in (
            (STANDARD, {}),
            (revised_spec, revised_scores),
            (STANDARD, {}),
        ):
            incremental.apply_extract(table, sources, extract_df, spec)
            assert collect_scores(table.read()) == pytest.approx(
                EXPECTED_SCORES | overrides
            )


class TestCurrentCosts:
    def test_merge_is_independent_of_batching_order_and_replays(
        self, spark, dirty_folder, tmp_path
    ):
        rows = generate_dirty_tables()["cost_scores"]
        shuffled = random.Random(4).sample(rows, len(rows))
        current_costs = CurrentCosts(spark, str(tmp_path))
        for batch in (shuffled[900:], shuffled[:1000]):
            current_costs.merge(source(spark, "cost_scores", batch))
        quarantined = collect_rows(current_costs.quarantined())
        current_costs.merge(source(spark, "cost_scores", shuffled[900:]))

        assert_same_rows(
            current_costs.read(),
            run_sql_definition("merge_cost_extracts", dirty_folder),
        )
        assert collect_rows(current_costs.quarantined()) == quarantined
        assert Counter(quarantined) == Counter({row for row in rows if None in row[:3]})

    @pytest.mark.parametrize("sizes", [[2], [1, 1]])
    def test_quarantine_deduplicates_within_and_across_batches(
        self, spark, tmp_path, sizes
    ):
        row = (None, 10, "001", 5, *make_extract_metadata(1))
        current_costs = CurrentCosts(spark, str(tmp_path))
        for batch_size in sizes:
            current_costs.merge(source(spark, "cost_scores", [row] * batch_size))
        assert collect_rows(current_costs.quarantined()) == [row]
