"""Entry points that run each report on a source folder with the standard spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrade.audits.pillars import provider_pillar_profile
from caregrade.operators.domains import build_domain_lookup, label_domains
from caregrade.operators.top_k import top_k_means
from caregrade.plans.queries import EARLIER_EXTRACT_DATES
from caregrade.plans.stages import ScoringPlan
from caregrade.reports import changes, directory, explanations, standings, summaries
from caregrade.sources.readers import as_of, read_folder, read_table
from caregrade.sources.schemas import CATEGORY_SOURCES


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten providers per category and payer group."""
    return standings.category_leaders(ScoringPlan.from_folder(spark, folder).published)


def peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's rank and percentile within its category and payer group."""
    return standings.peer_percentiles(ScoringPlan.from_folder(spark, folder).published)


def specialty_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of providers' mean published scores per specialty."""
    plan = ScoringPlan.from_folder(spark, folder)
    return standings.compute_specialty_benchmarks(
        plan.published, plan.sources["provider_specialties"]
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quantiles per category, for setting tiers."""
    return standings.estimate_score_quantiles(
        ScoringPlan.from_folder(spark, folder).published
    )


def top_k_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's top-4, top-5 and overall mean cost score."""
    costs_df = read_table(spark, folder, "cost_scores").filter(
        "provider_id IS NOT NULL"
    )
    k_by_column = {"top4_mean": 4, "top5_mean": 5, "all_mean": None}
    return top_k_means(costs_df, ["provider_id"], "score", k_by_column)


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per published provider."""
    return directory.build_provider_scorecard(
        ScoringPlan.from_folder(spark, folder).published
    )


def payer_score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each provider's category scores into one column per standard payer group."""
    return directory.build_payer_score_matrix(
        ScoringPlan.from_folder(spark, folder).published
    )


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize published scores by care level, credential and payer group, with all subtotals."""
    return summaries.summarize_scores(ScoringPlan.from_folder(spark, folder).raw_scores)


def quality_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize measure-weighted quality by specialty and named domain."""
    sources = read_folder(spark, folder, ["quality_detail", "provider_specialties"])
    labelled_df = label_domains(sources["quality_detail"], build_domain_lookup(spark))
    return summaries.summarize_quality_domains(
        labelled_df, sources["provider_specialties"]
    )


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize membership and scores for each combination of office-visit cohorts."""
    plan = ScoringPlan.from_folder(spark, folder)
    return summaries.compute_cohort_overlap(
        plan.provider_cohorts, plan.office_visit_scores
    )


def pillar_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise pillar correlations across providers."""
    plan = ScoringPlan.from_folder(spark, folder)
    profile_df = provider_pillar_profile(plan.raw_scores)
    return summaries.compute_pillar_correlations(profile_df, plan.spec.pillar_names)


def pillar_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category score into pillar contributions."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return explanations.pillar_contributions(plan.workings)


def pillar_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score change from excluding each pillar, aggregated by care level."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return explanations.pillar_sensitivity(plan.workings)


def office_visit_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category scores averaged into each provider's office-visit score."""
    plan = ScoringPlan.from_folder(spark, folder)
    return explanations.office_visit_drivers(
        plan.category_scores, plan.provider_cohorts
    )


def office_visit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each office-visit score with an alternative that counts each category once."""
    plan = ScoringPlan.from_folder(spark, folder)
    return explanations.compute_office_visit_by_category(
        plan.category_scores, plan.office_visit_scores, plan.provider_cohorts
    )


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scores added, removed or changed by the later extracts."""
    return changes.release_changes(*_score_earlier_and_current(spark, folder))


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count score band transitions between the earlier and current extracts."""
    return changes.band_transitions(*_score_earlier_and_current(spark, folder))


def _score_earlier_and_current(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    sources = read_folder(spark, folder)
    return (
        ScoringPlan(as_of(sources, EARLIER_EXTRACT_DATES)).published,
        ScoringPlan(sources).published,
    )
