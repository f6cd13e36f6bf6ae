"""Tests for tracing selected providers through each stage from roster to publication."""

from collections import Counter

import pytest

from caregrade.audits.trace import select_providers, trace_providers
from caregrade.sources.readers import read_folder
from tests.building import make_extract_metadata, write_sources
from tests.comparing import collect_rows
from tests.example import TABLES


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Provider 2 maps to category 461 via two specialties and has a null and an empty payer."""
    costs = [(2, 21, "MLP", 7), (2, 21, "", 30), (2, 21, None, 99)]
    tables = {
        **TABLES,
        "provider_specialties": [*TABLES["provider_specialties"], (2, 21), (2, 21)],
        "specialty_categories": [*TABLES["specialty_categories"], (21, 461, "CAT 461")],
        "cost_scores": [
            *TABLES["cost_scores"],
            *((*cost, *make_extract_metadata(1)) for cost in costs),
        ],
    }
    return read_folder(spark, write_sources(tmp_path_factory.mktemp("traced"), tables))


@pytest.mark.parametrize(
    ("ids", "equals", "chosen"),
    [
        ([5, 2, 77], None, [2, 5]),
        ([], {"category_key": 485}, [1, 2]),
        ([1, 3], {"category_key": 485}, [1]),
        ([], {"care_level": 4}, [2]),
        ([], {"payer_group": None}, [2, 3]),
    ],
)
def test_selects_providers_by_id_or_roster_values(sources, ids, equals, chosen):
    assert collect_rows(select_providers(sources, ids, equals)) == [
        (provider,) for provider in chosen
    ]


def test_trace_reports_cost_per_specialty(sources):
    rows = trace_providers(sources, select_providers(sources, [2, 5])).collect()
    assert Counter((row.provider_id, row.stage) for row in rows) == {
        (2, "roster"): 3,
        (2, "specialty"): 6,
        (2, "category"): 14,
        (2, "office_visit"): 6,
        (2, "published"): 13,
        (5, "roster"): 1,
    }
    assert {
        (row.specialty_id, row.payer_group): row.cost
        for row in rows
        if (row.stage, row.category_key) == ("specialty", 461)
    } == {(20, "MLP"): "60", (20, None): None, (21, "MLP"): "7", (21, None): "30"}


def test_rejects_invalid_arguments(sources):
    with pytest.raises(ValueError, match="choose providers"):
        select_providers(sources)
    with pytest.raises(ValueError, match="unknown stages"):
        trace_providers(sources, sources["providers"], ["pillars"])
