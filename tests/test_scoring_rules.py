"""Tests for scoring rule edge cases, using one synthetic provider per case."""

from collections import defaultdict
from decimal import Decimal
from functools import cache

import pytest

from caregrade import STANDARD, ScoringPlan
from caregrade.operators import scoring
from tests.building import make_extract_metadata, create_df, write_sources
from tests.comparing import collect_rows
from tests.example import PAYERS

# Specialty IDs, each mapped to a single category as (key, name, care level).
LEVEL_1, LEVEL_3, OVERRIDE, VISIT, LEVELLESS_VISIT, RESPELLED, FM, BH, PEDS, TWIN = (
    range(1, 11)
)
CATEGORIES = {
    LEVEL_1: (10, "ONE", 1),
    LEVEL_3: (30, "THREE", 3),
    OVERRIDE: (461, "OVERRIDE", 1),
    VISIT: (485, "OFFICE VISIT", 3),
    LEVELLESS_VISIT: (700, "OFFICE VISIT", None),
    RESPELLED: (485, "Office Visit", 3),
    FM: (486, "FAMILY", 3),
    BH: (515, "BEHAVIOUR", 3),
    PEDS: (496, "CHILDREN", 3),
    TWIN: (30, "THREE", 3),
}

# In each case, "has" maps specialties to experience scores. The other keys are optional inputs.
CASES = {
    "text_maximum": {"has": {LEVEL_3: [9, 85, 100]}},
    "decimal_zero": {"has": {LEVEL_3: [60]}, "quality": ["0.00"]},
    "negative": {"has": {LEVEL_3: [-1]}},
    "remap_first": {"has": {LEVEL_3: [60]}, "patient": [50, 55]},
    "aoc_rounding": {"has": {LEVEL_3: [60]}, "aoc": ["1.005", "0.004"]},
    "aoc_null_competes": {"has": {LEVEL_3: [60]}, "aoc": ["-5.000", None]},
    "foreign_cost": {"has": {LEVEL_1: [60]}, "cost": [(LEVEL_3, "001", 70)]},
    "two_routes": {
        "has": {LEVEL_3: [60], TWIN: []},
        "cost": [(LEVEL_3, "001", 70), (TWIN, "001", 8)],
    },
    "odd_payer": {"has": {LEVEL_3: [60]}, "cost": [(LEVEL_3, "XYZ", 70)]},
    "blank_and_own": {
        "has": {LEVEL_3: [60]},
        "cost": [(LEVEL_3, None, 5), (LEVEL_3, "001", 70)],
    },
    "blank_repeats": {
        "has": {LEVEL_3: [60]},
        "cost": [(LEVEL_3, None, 5), (LEVEL_3, "001", 0)],
    },
    "empty_payer": {"has": {LEVEL_3: [60]}, "cost": [(LEVEL_3, "", 44)]},
    "unknown_credential": {
        "has": {OVERRIDE: [60]},
        "md": None,
        "cost": [(OVERRIDE, "001", 70)],
    },
    "no_degree": {
        "has": {OVERRIDE: [60], VISIT: [60]},
        "md": False,
        "cost": [(OVERRIDE, "001", 70)],
    },
    "levelless_visit": {"has": {LEVELLESS_VISIT: [60]}},
    "respelled_visit": {"has": {RESPELLED: [60]}},
    "copies_fill_top": {"has": {FM: [90], LEVEL_3: [10]}},
    "bh_before_peds": {"has": {BH: [90], PEDS: [10]}},
    "unlisted": {"has": {LEVEL_3: [60]}, "listed": False},
}


def build_case_tables():
    tables = defaultdict(list)
    for specialty_id, (key, name, level) in CATEGORIES.items():
        tables["specialty_categories"].append((specialty_id, key, name))
        tables["category_levels"] += [(key, level)] if level else []
    for provider_id, case in enumerate(CASES.values()):
        tables["providers"].append((provider_id, case.get("md", True)))
        tables["office_visit_providers"] += (
            [(provider_id,)] if case.get("listed", True) else []
        )
        for specialty_id, scores in case["has"].items():
            tables["provider_specialties"].append((provider_id, specialty_id))
            key, name, _ = CATEGORIES[specialty_id]
            tables["experience_scores"] += [
                (provider_id, key, name, score) for score in scores
            ]
        tables["cost_scores"] += [
            (provider_id, *row, *make_extract_metadata(1))
            for row in case.get("cost", [])
        ]
        tables["patient_scores"] += [
            (provider_id, score) for score in case.get("patient", [])
        ]
        tables["quality_scores"] += [
            (provider_id, Decimal(s)) for s in case.get("quality", [])
        ]
        tables["aoc_scores"] += [
            (provider_id, None, None, s and Decimal(s), *make_extract_metadata(1))
            for s in case.get("aoc", [])
        ]
    return tables


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    folder = write_sources(tmp_path_factory.mktemp("cases"), build_case_tables())
    return ScoringPlan.from_folder(spark, folder)


@pytest.fixture(scope="module")
def look(plan):
    """Return a function that selects columns from one case's rows at a given stage."""
    collect_stage = cache(lambda stage: plan.stage(stage).collect())

    def get_case_rows(case, *columns, stage="category_scores"):
        provider_id = list(CASES).index(case)
        provider_rows = (
            row for row in collect_stage(stage) if row.provider_id == provider_id
        )
        return sorted(
            (tuple(row[column] for column in columns) for row in provider_rows),
            key=repr,
        )

    return get_case_rows


def test_scores_are_compared_as_strings(look):
    assert set(look("text_maximum", "experience")) == {("9",)}


def test_decimal_zero_passes_gate_and_keeps_its_weight(look):
    assert set(look("decimal_zero", "quality", "score_flag", "quality_missing")) == {
        ("0.00", "Score", 0)
    }


def test_numeric_comparison_takes_max_and_rejects_decimal_zero(plan):
    scores_df = ScoringPlan(plan.sources, STANDARD.numeric()).category_scores
    first_two_cases_df = scores_df.filter("provider_id < 2 AND payer_group = '001'")
    assert collect_rows(first_two_cases_df, "experience", "score_flag") == [
        (60, "No Score"),
        (100, "Score"),
    ]


def test_negative_score_does_not_count_as_present(look):
    assert set(look("negative", "experience", "score_flag", "den")) == {
        ("-1", "No Score", 100)
    }


def test_patient_score_is_remapped_before_taking_max(look):
    assert set(look("remap_first", "patient")) == {("61",)}


def test_imputed_patient_and_quality_scores_keep_their_weight(look):
    columns = ("patient", "quality", "patient_missing", "quality_missing")
    assert set(look("text_maximum", *columns)) == {("61", "0.61", 0, 0)}


def test_aoc_is_rounded_half_up(look):
    assert set(look("aoc_rounding", "aoc", "aoc_missing")) == {(Decimal("1.01"), 0)}


def test_null_aoc_is_treated_as_zero_in_max(look):
    assert set(look("aoc_null_competes", "aoc", "aoc_missing")) == {(0, 10)}


def test_payer_comes_from_any_specialty_but_cost_requires_matching_specialty(look):
    assert look("foreign_cost", "payer_group", "cost", "score_flag") == [
        ("001", "0", "No Score")
    ]


def test_cost_is_max_across_specialties(look):
    assert look("two_routes", "payer_group", "cost") == [("001", "8")]


def test_rows_with_payer_are_not_expanded_to_all_payers(look):
    assert look("odd_payer", "payer_group", "cost") == [("XYZ", "70")]


def test_null_payer_is_expanded_alongside_explicit_payer(look):
    expanded_rows = [(payer, "0") for payer in PAYERS]
    assert look("blank_and_own", "payer_group", "cost") == sorted(
        [*expanded_rows, ("001", "70")]
    )


def test_expanded_row_identical_to_explicit_row_is_deduplicated(look):
    assert len(look("blank_repeats", "cost", stage="completed_payers")) == 7
    assert look("blank_repeats", "payer_group", "cost") == [
        (payer, "0") for payer in PAYERS
    ]


def test_empty_payer_is_joined_to_cost_before_expansion(look):
    assert look("empty_payer", "payer_group", "cost") == [
        (payer, "44") for payer in PAYERS
    ]


def test_null_credential_gets_no_level_override_or_score(look):
    assert look("unknown_credential", "care_level", "score_flag") == [(1, "No Score")]


def test_non_md_do_provider_gets_office_visit_scores_from_other_categories(look):
    assert look("no_degree", "category_key", "care_level", "score_flag") == [
        (461, 4, "Score"),
        (485, 4, "No Score"),
    ]
    assert (
        look("no_degree", "composite_score", stage="published")
        == [pytest.approx((61.75,))] * 7
    )


def test_office_visit_without_care_level_has_null_score(look):
    assert set(look("levelless_visit", "score_flag", "den", "score")) == {
        ("Score", 100, None)
    }
    assert look("levelless_visit", "payer_group", stage="published") == []


def test_office_visit_is_matched_by_name_not_key(look):
    names = look("respelled_visit", "category_name", stage="published")
    assert names == [("OFFICE VISIT",)] * 6 + [("Office Visit",)] * 6


def test_expanded_payer_rows_of_one_category_can_fill_top_four(look):
    max_score = max(look("copies_fill_top", "score"))
    assert look("copies_fill_top", "score", stage="office_visit_scores") == [
        pytest.approx(max_score)
    ]


def test_behavioural_health_takes_precedence_over_paediatrics(look):
    [(bh_mean, peds_mean, score)] = look(
        "bh_before_peds", "bh_mean", "peds_mean", "score", stage="office_visit_scores"
    )
    assert score == bh_mean < peds_mean


def test_unlisted_provider_office_visit_scores_are_null_and_unpublished(look):
    assert (
        look("unlisted", "category_key", "score", stage="raw_scores")[6:]
        == [(485, None)] * 6
    )
    assert set(look("unlisted", "category_key", stage="published")) == {(30,)}


def test_stored_cohort_flags_override_computed_flags(spark, plan):
    provider_id = list(CASES).index("unlisted")
    flags_df = create_df(
        spark,
        "provider_id long, bh int, fm int, peds int, uncat int",
        [(provider_id, 0, 0, 1, 0)],
    )
    scores_df = ScoringPlan(plan.sources, provider_cohorts=flags_df).office_visit_scores
    assert collect_rows(
        scores_df.filter("score IS NOT NULL"), "provider_id", "peds_mean"
    ) == [pytest.approx((provider_id, 0.30305))]


def test_stored_string_rows_with_zero_total_weight_have_null_score(spark):
    df = create_df(
        spark,
        "is_md_do boolean, category_name string, care_level int, aoc decimal(18,6), "
        "experience string, patient string, cost string, quality string",
        [(True, "OFFICE VISIT", 3, Decimal(0), None, None, None, "0")],
    )
    imputed_df = scoring.impute_pillars(df, STANDARD.pillars)
    weighted_df = scoring.compute_weighted_scores(
        scoring.assess_pillars(imputed_df, STANDARD, STANDARD.pillars), STANDARD
    )
    assert collect_rows(weighted_df, "score_flag", "den", "num", "score") == [
        ("Score", 0, 0, None)
    ]
