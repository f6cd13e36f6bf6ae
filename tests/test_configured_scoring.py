"""Test scoring with various specs against a brute-force reference on the same dirty data."""

import random
from dataclasses import replace
from decimal import Decimal
from importlib import resources

import pytest

from caregrade import STANDARD, ScoringPlan
from caregrade.frames import create_local_df
from caregrade.plans.queries import configured_scoring_run
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from caregrade.sources.spec_file import parse_spec
from caregrade.spec import Cohort, Gate, LevelOverride, OfficeVisit, Pillar, ScoringSpec
from tests.brute_force import compute_published_rows
from tests.building import create_df, write_sources
from tests.comparing import assert_same_rows, collect_rows
from tests.dirty import generate_dirty_tables


def weights(**pillar_weights):
    return {name: Decimal(weight) for name, weight in pillar_weights.items()}


SPECS = {
    "standard": STANDARD,
    "numeric": STANDARD.numeric(),
    "every grain and option": ScoringSpec(
        pillars=(
            Pillar(
                "order",
                "cost_scores",
                "payer",
                default=Decimal(7),
                default_competes=True,
            ),
            Pillar(
                "price",
                "cost_scores",
                "payer",
                compare="numeric",
                remap={999: 100, -1: 0},
            ),
            Pillar("field", "aoc_scores", "specialty", decimals=1),
            Pillar(
                "spend",
                "cost_scores",
                "specialty",
                default=Decimal(5),
                default_competes=True,
            ),
            Pillar("craft", "experience_scores", "provider", compare="numeric"),
        ),
        gates={
            1: Gate(()),
            3: Gate(("price", "field"), md_do_only=False),
            5: Gate(("order",)),
        },
        weights={
            1: weights(
                order="0.1", price="0.2", field="0.3", spend="0.15", craft="0.25"
            ),
            2: weights(order="0", price="1", field="0", spend="0", craft="0"),
            3: weights(order="0", price="0.5", field="0.5", spend="0", craft="0"),
            5: weights(
                order="0.33", price="0.33", field="0.01", spend="0.33", craft="0"
            ),
        },
        payers=("mlp", "it's \\ new", "001"),
        cohorts=(Cohort("rest", top_k=1), Cohort("group", (486, 515))),
        level_override=LevelOverride((9101, 9103), care_level=3),
        office_visit=OfficeVisit(1, 'O\'BRIEN, "QUOTED" \\ É'),
    ),
    "one pillar and none by payer": replace(
        STANDARD,
        pillars=(Pillar("quality", "quality_scores", compare="numeric"),),
        gates={},
        weights={1: weights(quality="1"), 3: weights(quality="1")},
        cohorts=(Cohort("everyone"),),
        level_override=LevelOverride((), care_level=4),
        column_order=(),
    ),
}


def build_expected_df(spark, tables, spec):
    rows = compute_published_rows(tables, spec)
    assert rows
    return create_local_df(spark, rows, PUBLISHED_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("name", SPECS)
def test_scores_match_brute_force(spark, tmp_path, name, seed):
    tables = generate_dirty_tables(seed)
    plan = ScoringPlan.from_folder(
        spark, write_sources(tmp_path, tables), spec=SPECS[name]
    )
    assert_same_rows(plan.published, build_expected_df(spark, tables, SPECS[name]))


def test_supports_many_standard_payers(spark, dirty_folder):
    spec = replace(STANDARD, payers=(*(f"P{i}" for i in range(61)), *STANDARD.payers))
    published_df = ScoringPlan.from_folder(spark, dirty_folder, spec=spec).published
    assert_same_rows(
        published_df, build_expected_df(spark, generate_dirty_tables(), spec)
    )


def test_bundled_example_spec_runs_end_to_end(spark, dirty_folder):
    spec_json = (
        resources.files("caregrade.plans").joinpath("example_spec.json").read_text()
    )
    published_df = configured_scoring_run(spark, dirty_folder)
    assert_same_rows(
        published_df,
        build_expected_df(spark, generate_dirty_tables(), parse_spec(spec_json)),
    )


def test_duplicated_and_reordered_source_rows_produce_identical_scores(
    spark, dirty_folder, tmp_path
):
    shuffled_tables = {
        name: random.Random(0).sample(rows * 2, 2 * len(rows))
        for name, rows in generate_dirty_tables().items()
    }
    shuffled_plan = ScoringPlan.from_folder(
        spark, write_sources(tmp_path, shuffled_tables)
    )
    baseline_plan = ScoringPlan.from_folder(spark, dirty_folder)
    assert collect_rows(shuffled_plan.raw_scores) == collect_rows(
        baseline_plan.raw_scores
    )


@pytest.mark.parametrize("stored", [None, "packed_providers"])
def test_scoring_provider_subset_matches_full_run(spark, dirty_folder, stored):
    full_plan = ScoringPlan.from_folder(spark, dirty_folder)
    rows = compute_published_rows(generate_dirty_tables(), STANDARD)
    selected_ids = sorted({row[0] for row in rows})[::3]
    subset_df = create_df(
        spark,
        "provider_id long",
        [(provider_id,) for provider_id in [*selected_ids, None]],
    )
    precomputed_stages = {stored: full_plan.stage(stored)} if stored else {}
    assert_same_rows(
        ScoringPlan(full_plan.sources, only=subset_df, **precomputed_stages).published,
        create_local_df(
            spark, [row for row in rows if row[0] in selected_ids], PUBLISHED_SCHEMA
        ),
    )
