"""Test that pushing spot-check filters down to the sources does not change the result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caregrade.audits.spot_checks import drill_down_stage
from caregrade.catalog import QUERIES
from caregrade.definitions import build_definition_sql
from caregrade.plans.steps import STEPS
from caregrade.sources.readers import read_folder
from tests.comparing import assert_same_rows, run_sql

STEP_FILTERS = {
    "override_level": {"category_key": 461, "is_md_do": False},
    "provider_roster": {"is_md_do": None},
    "assemble_pillars": {"category_key": 461, "is_md_do": True},
    "flag_eligibility": {"category_name": "OFFICE VISIT", "payer_group": "001"},
    "pillar_scores": {"is_md_do": None, "payer_group": None},
    "tag_cohorts": {"provider_id": None},
    "office_visit_rows": {"is_md_do": False},
    "publish_scores": {"category_key": 485},
}


@pytest.fixture(scope="module")
def found(spark, mixed_folder):
    sources = read_folder(spark, mixed_folder)
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda stage_filter: drill_down_stage(sources, *stage_filter).toArrow(),
            STEP_FILTERS.items(),
        )
        return dict(zip(STEP_FILTERS, tables, strict=True))


@pytest.mark.parametrize("stage", STEP_FILTERS)
def test_drill_down_matches_filtered_stage_output(found, mixed_folder, stage):
    predicates = (
        f"{column} IS NULL" if value is None else f"{column} = {value!r}"
        for column, value in STEP_FILTERS[stage].items()
    )
    expected = run_sql(
        f"FROM ({build_definition_sql(stage)}) WHERE {' AND '.join(predicates)}",
        mixed_folder,
    )
    assert expected.num_rows > 0
    assert_same_rows(found[stage], expected)


def test_stage_names_match_query_names():
    assert STEPS.keys() <= QUERIES.keys()
    with pytest.raises(ValueError, match="unknown stage 'packed'"):
        drill_down_stage({}, "packed", {})
