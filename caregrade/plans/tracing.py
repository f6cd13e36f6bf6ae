"""Entry points that run the intermediate steps between stored stages on a source folder.

A normal scoring run fuses these steps. Use them to trace how a provider's score was derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrade.plans.stages import ScoringPlan
from caregrade.plans.steps import STEPS


def override_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct roster rows after the level override, including unmatched providers."""
    return _run_step(spark, folder, "override_level")


def filter_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roster rows that match a named category, before payers are joined."""
    return _run_step(spark, folder, "filter_roster")


def assemble_pillars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pillar values per provider, specialty, category and payer."""
    return _run_step(spark, folder, "assemble_pillars")


def collapse_pillars(spark: SparkSession, folder: str) -> DataFrame:
    """Return pillar scores computed by aggregating per-specialty rows instead of by packing."""
    return _run_step(spark, folder, "collapse_pillars")


def split_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pillar rows with a ``side`` column marking those that payer completion expands."""
    return _run_step(spark, folder, "split_by_payer")


def expand_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each pillar row without a payer into one row per standard payer."""
    return _run_step(spark, folder, "expand_payers")


def impute_pillars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payer-completed rows with missing pillars filled with defaults."""
    return _run_step(spark, folder, "impute_pillars")


def renormalize_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row with the weights dropped for zero-valued pillars and the remaining total."""
    return _run_step(spark, folder, "renormalize_weights")


def visit_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored candidate rows for office-visit scoring, with their cohort flags."""
    return _run_step(spark, folder, "visit_candidates")


def cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's mean score per cohort, before cohort precedence is applied."""
    return _run_step(spark, folder, "cohort_means")


def office_visit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rebuilt office-visit rows for the raw table."""
    return _run_step(spark, folder, "office_visit_rows")


def _run_step(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return STEPS[name].rows(ScoringPlan.from_folder(spark, folder, STEPS[name].sources))
