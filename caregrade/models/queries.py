"""Entry points that fit each model on a folder of source tables. Fit metrics are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrade.audits.pillars import provider_pillar_profile
from caregrade.models import (
    anomalies,
    credential,
    experience,
    patient,
    principal,
    segments,
)
from caregrade.plans.stages import ScoringPlan
from caregrade.reports.queries import pillar_correlations
from caregrade.sources.readers import read_folder, read_table
from caregrade.sources.schemas import SCORE_SOURCES


def adjusted_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's mean experience score, adjusted for category effects."""
    return experience.adjusted_experience(
        read_table(spark, folder, "experience_scores")
    )


def predict_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Predict experience for both scored and unscored provider-category pairs."""
    table_names = ["experience_scores", "provider_specialties", "specialty_categories"]
    return experience.predict_experience(read_folder(spark, folder, table_names)).rows


def predict_credential(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each provider's probability of being an MD or DO from its specialties."""
    sources = read_folder(spark, folder, ["providers", "provider_specialties"])
    return credential.predict_credential(sources).rows


def predict_patient_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each provider's patient score from its other pillars."""
    sources = read_folder(spark, folder, ["providers", *SCORE_SOURCES])
    return patient.predict_patient_score(sources).rows


def principal_pillar_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Derive pillar weights from the first principal component of provider profiles."""
    return principal.principal_pillar_weights(pillar_correlations(spark, folder))


def provider_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster providers into four segments with similar pillar profiles."""
    profile = provider_pillar_profile(ScoringPlan.from_folder(spark, folder).raw_scores)
    return segments.provider_segments(profile).rows


def provider_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank providers by how anomalous their pillar profile is for their specialties."""
    plan = ScoringPlan.from_folder(spark, folder)
    return anomalies.provider_anomalies(
        provider_pillar_profile(plan.raw_scores),
        plan.sources["provider_specialties"],
        plan.spec.pillar_names,
    )
