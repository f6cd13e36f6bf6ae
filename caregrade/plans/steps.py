"""Registry of scoring steps, keyed by query name and listed in pipeline order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from caregrade.frames import union_with_label
from caregrade.operators import cohorts, office_visits, payers, pillars, roster, scoring
from caregrade.plans.stages import ScoringPlan
from caregrade.sources.schemas import (
    CATEGORY_SOURCES,
    COHORT_SOURCES,
    DIRECTORY_SOURCES,
    ROSTER_SOURCES,
    SCORING_SOURCES,
)


class Step(NamedTuple):
    """A step's required ``sources`` and the ``rows`` function that builds it from a plan."""

    sources: Sequence[str]
    rows: Callable[[ScoringPlan], DataFrame]


def _build_level_override_rows(plan: ScoringPlan) -> DataFrame:
    roster_df = roster.build_roster(roster.deduplicate_directory(plan.sources))
    return roster.override_level(roster_df, plan.spec.level_override)


def _build_category_roster(plan: ScoringPlan) -> DataFrame:
    return roster.category_roster(plan.sources, plan.spec)


def _build_specialty_pillars(plan: ScoringPlan) -> DataFrame:
    return pillars.assemble_pillars(
        _build_category_roster(plan), plan.sources, plan.spec
    )


def _build_assembled_pillars(plan: ScoringPlan) -> DataFrame:
    return scoring.cast_to_storage_types(
        _build_specialty_pillars(plan), plan.spec.pillars
    )


def _build_collapsed_pillars(plan: ScoringPlan) -> DataFrame:
    return scoring.to_score_table(
        pillars.collapse_pillars(_build_specialty_pillars(plan), plan.spec), plan.spec
    )


def _build_payer_split(plan: ScoringPlan) -> DataFrame:
    no_payer_df, has_payer_df = payers.split_by_payer(plan.pillar_scores)
    return union_with_label(
        {"no_payer": no_payer_df, "has_payer": has_payer_df}, "side"
    )


def _build_expanded_payers(plan: ScoringPlan) -> DataFrame:
    no_payer_df, _ = payers.split_by_payer(plan.pillar_scores)
    return payers.expand_payers(no_payer_df, plan.spec.payers)


def _build_imputed_pillars(plan: ScoringPlan) -> DataFrame:
    return scoring.impute_pillars(plan.completed_payers, plan.spec.pillars)


def _build_visit_candidates(plan: ScoringPlan) -> DataFrame:
    cohort_flags_df = plan.with_stored("provider_cohorts").provider_cohorts
    return office_visits.visit_candidates(plan.category_scores, cohort_flags_df)


def _build_cohort_means(plan: ScoringPlan) -> DataFrame:
    return office_visits.cohort_means(_build_visit_candidates(plan), plan.spec)


def _build_office_visit_rows(plan: ScoringPlan) -> DataFrame:
    return office_visits.office_visit_rows(plan.office_visit_scores, plan.spec)


STEPS = {
    "build_roster": Step(
        DIRECTORY_SOURCES, lambda plan: roster.build_roster(plan.sources)
    ),
    "override_level": Step(DIRECTORY_SOURCES, _build_level_override_rows),
    "filter_roster": Step(DIRECTORY_SOURCES, _build_category_roster),
    "provider_roster": Step(ROSTER_SOURCES, lambda plan: plan.provider_roster),
    "assemble_pillars": Step(CATEGORY_SOURCES, _build_assembled_pillars),
    "collapse_pillars": Step(CATEGORY_SOURCES, _build_collapsed_pillars),
    "pillar_scores": Step(CATEGORY_SOURCES, lambda plan: plan.pillar_scores),
    "split_by_payer": Step(CATEGORY_SOURCES, _build_payer_split),
    "expand_payers": Step(CATEGORY_SOURCES, _build_expanded_payers),
    "complete_payers": Step(CATEGORY_SOURCES, lambda plan: plan.completed_payers),
    "impute_pillars": Step(CATEGORY_SOURCES, _build_imputed_pillars),
    "flag_eligibility": Step(CATEGORY_SOURCES, lambda plan: plan.flagged),
    "renormalize_weights": Step(
        CATEGORY_SOURCES, lambda plan: plan.category_scores.drop("num", "score")
    ),
    "category_scores": Step(CATEGORY_SOURCES, lambda plan: plan.category_scores),
    "tag_cohorts": Step(
        COHORT_SOURCES, lambda plan: cohorts.tag_cohorts(plan.sources, plan.spec)
    ),
    "provider_cohorts": Step(COHORT_SOURCES, lambda plan: plan.provider_cohorts),
    "visit_candidates": Step(SCORING_SOURCES, _build_visit_candidates),
    "cohort_means": Step(SCORING_SOURCES, _build_cohort_means),
    "office_visit_scores": Step(SCORING_SOURCES, lambda plan: plan.office_visit_scores),
    "office_visit_rows": Step(SCORING_SOURCES, _build_office_visit_rows),
    "raw_scores": Step(SCORING_SOURCES, lambda plan: plan.raw_scores),
    "publish_scores": Step(SCORING_SOURCES, lambda plan: plan.published),
}


def get_step(name: str) -> Step:
    """Return the step registered under the given query name."""
    if name not in STEPS:
        raise ValueError(f"unknown stage {name!r}; expected one of {', '.join(STEPS)}")
    return STEPS[name]
