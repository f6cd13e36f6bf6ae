"""Test that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from caregrade.catalog import QUERIES
from caregrade.definitions import is_defined
from tests.comparing import assert_same_rows, run_sql_definition

DEFINITIONS = {
    **{name: name for name in QUERIES if is_defined(name)},
    "collapse_pillars": "pillar_scores",
    "stream_rescore": "publish_scores",
    "stream_cost_intake": "cost_intake_outcomes",
    "stream_pillar_maxima": "experience_maxima",
    "stream_feed_monitor": "daily_feed_figures",
}


@pytest.fixture(scope="module")
def results(run_ahead, mixed_folder):
    return run_ahead(mixed_folder)


@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_definition(results, mixed_folder, query):
    expected = run_sql_definition(DEFINITIONS[query], mixed_folder)
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
