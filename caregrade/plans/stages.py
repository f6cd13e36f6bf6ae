"""Scoring pipeline stages, composed as lazily evaluated DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caregrade.operators import (
    cohorts,
    office_visits,
    packing,
    payers,
    release,
    roster,
    scoring,
    unpacking,
)
from caregrade.operators.partitioning import repartition_by_bucket
from caregrade.sources.readers import Sources, read_folder
from caregrade.sources.schemas import SCORING_SOURCES
from caregrade.sources.writers import materialize
from caregrade.spec import Pillar, ScoringSpec
from caregrade.standard import STANDARD

# Stages that a plan can materialize or accept precomputed, in pipeline order.
STAGES = (
    "provider_roster",
    "packed_providers",
    "packed",
    "pillar_scores",
    "completed_payers",
    "flagged",
    "workings",
    "category_scores",
    "provider_cohorts",
    "office_visit_scores",
    "raw_scores",
    "published",
)


class ScoringPlan:
    """Scoring pipeline from the sources to the published table. Stages are evaluated lazily.

    Args:
        sources: Source tables by name. Only those needed by the requested stages are required.
        spec: The scoring rules.
        only: Provider IDs to restrict scoring to. Providers are scored independently.
        stored: Precomputed stages, by name, to use instead of recomputing them.
    """

    def __init__(
        self,
        sources: Sources,
        spec: ScoringSpec = STANDARD,
        only: DataFrame | None = None,
        **stored: DataFrame,
    ) -> None:
        self.sources = sources
        self.spec = spec
        self._only = only
        self._stored = stored
        for name, stage_df in stored.items():
            setattr(
                self, _validate_stage(name), roster.filter_to_providers(stage_df, only)
            )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        source_names: Sequence[str] = SCORING_SOURCES,
        spec: ScoringSpec = STANDARD,
    ) -> ScoringPlan:
        """Create a plan from the named source tables in ``folder``."""
        return cls(read_folder(spark, folder, source_names), spec)

    def stage(self, name: str) -> DataFrame:
        """Return the DataFrame for the named stage; see :data:`STAGES`."""
        return getattr(self, _validate_stage(name))

    def with_stored(self, name: str) -> ScoringPlan:
        """Eagerly materialize a stage to a scratch table and return a plan that reads from it."""
        return self._given(name, materialize(self.stage(name), name))

    def with_cohort_flags(self, flags_df: DataFrame | None) -> ScoringPlan:
        """Return a plan that uses precomputed cohort flags or tags, if provided."""
        if flags_df is None:
            return self
        return self._given("provider_cohorts", cohorts.merge_flags(flags_df, self.spec))

    @cached_property
    def provider_roster(self) -> DataFrame:
        """All combinations of provider, specialty, category, level and payer to score."""
        return roster.filter_to_providers(
            roster.provider_roster(self.sources, self.spec), self._only
        )

    @cached_property
    def packed_providers(self) -> DataFrame:
        """Scoring inputs packed per provider, excluding payers and costs."""
        return packing.pack_providers(self.sources, self.spec, self._only)

    @cached_property
    def packed(self) -> DataFrame:
        """Scoring inputs packed per provider, including payers and costs."""
        providers_df = self.packed_providers
        return packing.join_payers(
            providers_df, self.sources, self.spec, self._only, self._deal
        )

    @cached_property
    def pillar_scores(self) -> DataFrame:
        """Each pillar's maximum value per provider, category, level and payer."""
        return scoring.to_score_table(
            unpacking.unpack_payers(self._categories, self.spec), self.spec
        )

    @cached_property
    def completed_payers(self) -> DataFrame:
        """Pillar rows, with rows that have no payer expanded to every standard payer."""
        return payers.complete_payers(self.pillar_scores, self.spec.payers)

    @cached_property
    def flagged(self) -> DataFrame:
        """Payer-completed rows with imputed pillars and eligibility flags."""
        df = unpacking.unpack_payers(self._assessed_categories, self.spec)
        df = self._assess(
            payers.complete_payers(df, self.spec.payers), self.spec.payer_pillars
        )
        return scoring.to_score_table(
            scoring.flag_eligibility(df, self.spec), self.spec
        )

    @cached_property
    def workings(self) -> DataFrame:
        """Category scores with numeric pillar values and intermediate calculation columns.

        Reports that compute on pillar values can use this instead of ``category_scores`` to
        avoid parsing the values back from strings.
        """
        df = unpacking.unpack_completed_payers(self._assessed_categories, self.spec)
        return scoring.compute_weighted_scores(
            self._assess(df, self.spec.payer_pillars), self.spec
        )

    @cached_property
    def category_scores(self) -> DataFrame:
        """Deduplicated flagged rows with their weighted scores."""
        return scoring.to_score_table(self.workings, self.spec)

    @cached_property
    def provider_cohorts(self) -> DataFrame:
        """Each office-visit provider's cohort flags."""
        return roster.filter_to_providers(
            cohorts.provider_cohorts(self.sources, self.spec), self._only
        )

    @cached_property
    def office_visit_scores(self) -> DataFrame:
        """The mean of each scored provider's top category scores."""
        scores_df = (
            self.category_scores if "category_scores" in self._stored else self.workings
        )
        return office_visits.office_visit_scores(
            scores_df, self.provider_cohorts, self.spec
        )

    @cached_property
    def raw_scores(self) -> DataFrame:
        """All scored and unscored category rows, with office-visit rows rebuilt."""
        visits_df = office_visits.office_visit_rows(self.office_visit_scores, self.spec)
        return release.raw_scores(self.category_scores, visits_df, self.spec)

    @cached_property
    def published(self) -> DataFrame:
        """The composite score per provider, category and payer."""
        return release.publish_scores(self.raw_scores)

    @cached_property
    def _categories(self) -> DataFrame:
        # The category and office-visit branches both reuse this shuffle, which is cheaper
        # than materializing the exploded rows for the second branch.
        partitioned_df = (
            self._deal(self.packed) if "packed" in self._stored else self.packed
        )
        return unpacking.unpack_categories(partitioned_df, self.sources, self.spec)

    @cached_property
    def _assessed_categories(self) -> DataFrame:
        return self._assess(self._categories, self.spec.shared_pillars)

    def _deal(self, packed_df: DataFrame) -> DataFrame:
        return repartition_by_bucket(
            packed_df, self.sources["providers"] if self._only is None else self._only
        )

    def _given(self, name: str, stage_df: DataFrame) -> ScoringPlan:
        return ScoringPlan(
            self.sources, self.spec, self._only, **{**self._stored, name: stage_df}
        )

    def _assess(self, df: DataFrame, pillars: Sequence[Pillar]) -> DataFrame:
        return scoring.assess_pillars(
            scoring.impute_pillars(df, pillars), self.spec, pillars
        )


def _validate_stage(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
    return stage
