import json
from decimal import Decimal

import pytest

from caregrade import STANDARD, SpecError
from caregrade.sources.spec_file import format_spec, parse_spec

EQUAL_WEIGHTS = dict.fromkeys(STANDARD.pillar_names, 0.2)


def with_weights(level_one_weights):
    return {
        "weights": {
            "1": level_one_weights,
            "2": EQUAL_WEIGHTS,
            "3": EQUAL_WEIGHTS,
            "4": EQUAL_WEIGHTS,
        }
    }


def with_pillar(**fields):
    pillar = {"name": "only", "source": "patient_scores", **fields}
    return {"pillars": [pillar], "gates": {}, "weights": {"1": {pillar["name"]: 1}}}


@pytest.mark.parametrize("spec", [STANDARD, STANDARD.numeric()])
def test_spec_round_trips_through_json(spec):
    assert parse_spec(format_spec(spec)) == spec


def test_omitted_sections_default_to_standard_spec():
    spec = parse_spec('{"payers": ["A"]}')
    assert (spec.payers, spec.weights, spec.pillars) == (
        ("A",),
        STANDARD.weights,
        STANDARD.pillars,
    )


def test_weights_are_parsed_as_exact_decimals():
    spec = parse_spec(
        json.dumps(with_weights({**EQUAL_WEIGHTS, "aoc": 0.1, "cost": 0.3}))
    )
    assert spec.weights[1]["cost"] == Decimal("0.3")


@pytest.mark.parametrize(
    ("document", "problem"),
    [
        (with_weights({**EQUAL_WEIGHTS, "cost": 0.25}), "sum to 1.05"),
        (
            with_weights({**EQUAL_WEIGHTS, "cost": 0.195, "aoc": 0.205}),
            "whole hundredths",
        ),
        (with_weights({**EQUAL_WEIGHTS, "cost": -0.2, "aoc": 0.6}), "not negative"),
        (with_weights({"experience": 1}), "must weight exactly"),
        ({"weights": {"1": EQUAL_WEIGHTS}}, "level 2 has a gate but no weights"),
        ({"gates": {"1": {"required": ["charm"]}}}, "unknown pillars"),
        ({"gates": {"1": {"required": "cost"}}}, "not of type list"),
        ({"gates": {"first": {"required": []}}}, "section gates"),
        ({"payers": []}, "non-empty"),
        ({"payers": ["001", "001"]}, "must not repeat"),
        ({"payers": [1]}, "not of type str"),
        ({"cohorts": [{"name": "a", "category_keys": [1]}]}, "exactly one cohort"),
        ({"cohorts": [{"name": "a", "top_k": 0}]}, "top_k"),
        ({"cohorts": [{"name": "cost"}]}, "names of their own"),
        (
            {"cohorts": [{"name": "a"}, {"name": "b", "category_keys": [1, 1]}]},
            "one cohort only",
        ),
        ({"column_order": ["aoc"]}, "every pillar once"),
        (with_pillar(source="providers"), "source must be one of"),
        (with_pillar(grain="category"), "not recorded by category"),
        (with_pillar(compare="roughly"), "compare must be one of"),
        (with_pillar(default=60.5), "does not fit int"),
        (with_pillar(name="score"), "taken by a column"),
        (with_pillar(name="drop table"), "lower-case letters"),
        (with_pillar(colour="red"), "unknown fields"),
        ({"pillar": []}, "unknown section"),
        ([], "JSON object"),
    ],
)
def test_invalid_specs_are_rejected(document, problem):
    with pytest.raises(SpecError, match=problem):
        parse_spec(json.dumps(document))


def test_invalid_json_is_rejected():
    with pytest.raises(SpecError, match="not JSON"):
        parse_spec("payers: [A]")
