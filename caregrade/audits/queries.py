"""Entry points that run each audit on a folder of source tables using the standard spec."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from caregrade.audits import (
    attrition,
    extracts,
    grain,
    identity,
    inputs,
    lookups,
    pillars,
    release,
    spot_checks,
    trace,
    verification,
)
from caregrade.functions.scores import IS_SCORED
from caregrade.plans.publishing import publish
from caregrade.plans.queries import (
    EARLIER_EXTRACT_DATES,
    REVISED_LEVEL,
    REVISED_WEIGHTS,
)
from caregrade.plans.stages import ScoringPlan
from caregrade.plans.steps import get_step
from caregrade.sources.files import create_scratch_folder
from caregrade.sources.readers import folder_locations, read_folder, read_table
from caregrade.sources.releases import ReleaseConfig, read_release
from caregrade.sources.schemas import CATEGORY_SOURCES, DIRECTORY_SOURCES
from caregrade.sources.writers import materialize
from caregrade.standard import STANDARD

# Default spot-check filter: providers without an MD or DO degree in one of the override categories.
OVERRIDE_CHECK = {"category_key": 461, "is_md_do": False}


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the scoring sources' schemas and count their null keys and duplicates."""
    return inputs.validate_sources(read_folder(spark, folder))


def text_maximum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source keys whose lexicographic max score is lower than their numeric max."""
    source_names = [pillar.source for pillar in STANDARD.pillars if pillar.is_text]
    return inputs.audit_lexicographic_max(read_folder(spark, folder, source_names))


def heavy_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers with at least 0.1% of the cost rows, which are likely catch-all IDs."""
    return inputs.find_skewed_providers(read_table(spark, folder, "cost_scores"))


def quality_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality scores that disagree with the separately delivered domain-level detail."""
    sources = read_folder(spark, folder, ["quality_scores", "quality_detail"])
    return inputs.reconcile_quality_scores(
        sources["quality_scores"], sources["quality_detail"]
    )


def cost_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each payer's cost distribution between consecutive extracts."""
    return extracts.compute_cost_drift(read_table(spark, folder, "cost_scores"))


def cost_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost scores that change by 25 or more between consecutive extracts."""
    return extracts.find_cost_jumps(read_table(spark, folder, "cost_scores"))


def approx_provider_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per payer and extract; estimate per-extract and cumulative provider counts."""
    sketch_store = extracts.ProviderSketchStore(
        spark, create_scratch_folder(spark, "reach")
    )
    sketch_store.add(read_table(spark, folder, "cost_scores"))
    return sketch_store.estimate()


def provider_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group provider IDs that belong to the same clinician, based on shared NPIs."""
    return identity.group_providers_by_identity(
        read_table(spark, folder, "quality_detail")
    )


def identity_score_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score ranges of clinicians published under multiple provider IDs."""
    published_df = ScoringPlan.from_folder(spark, folder).published
    return identity.find_identity_score_gaps(
        published_df, provider_identity_groups(spark, folder)
    )


def level_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Count the providers affected and unaffected by the care level override."""
    sources = read_folder(spark, folder, DIRECTORY_SOURCES)
    return attrition.summarize_level_overrides(sources, STANDARD.level_override)


def unmatched_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pillar source's rows by roster match outcome."""
    return attrition.summarize_unmatched_scores(
        read_folder(spark, folder, CATEGORY_SOURCES)
    )


def provider_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct providers at each stage from the source to the published table."""
    plan = ScoringPlan.from_folder(spark, folder).with_stored("packed")
    return attrition.provider_funnel(
        {
            "source": plan.sources["providers"],
            "roster": plan.provider_roster,
            "pillars": plan.pillar_scores,
            "weighted": plan.category_scores,
            "eligible": plan.category_scores.filter(IS_SCORED),
            "published": plan.published,
        }
    )


def provider_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider with no published score, along with the step that dropped it."""
    plan = ScoringPlan.from_folder(spark, folder)
    return attrition.find_dropped_providers(plan.sources, plan.raw_scores)


def incomplete_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the (provider, category) pairs with fewer rows than there are standard payers."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    findings_df = grain.incomplete_payers(
        plan.pillar_scores, expected=len(plan.spec.payers)
    )
    return materialize(findings_df, "incomplete_payers")


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the (provider, category, payer) key is unique at three pipeline stages."""
    plan = ScoringPlan.from_folder(spark, folder).with_stored("packed")
    return grain.grain_check(
        {
            "pillar_scores": plan.pillar_scores,
            "complete_payers": plan.completed_payers,
            "publish_scores": plan.published,
        }
    )


def grain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the raw table and summarize their conflicting values."""
    return grain.grain_conflicts(ScoringPlan.from_folder(spark, folder).raw_scores)


def no_score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize why rows fail eligibility at each care level."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return pillars.no_score_reasons(plan.category_scores)


def imputation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-category rate of scores that use default or remapped values."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return pillars.compute_imputation_rates(plan.category_scores, plan.sources)


def off_scale_pillars(spark: SparkSession, folder: str) -> DataFrame:
    """Return providers whose scores use a pillar value outside its source's scale."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return pillars.off_scale_pillars(plan.workings)


def provider_pillar_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's mean pillar scores across its scored categories."""
    return pillars.provider_pillar_profile(
        ScoringPlan.from_folder(spark, folder).raw_scores
    )


def pillar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the providers and keys whose scores use measured pillar values."""
    return pillars.pillar_coverage(ScoringPlan.from_folder(spark, folder).raw_scores)


def drill_down(
    spark: SparkSession,
    folder: str,
    stage: str = "category_scores",
    equals: Mapping[str, object] = OVERRIDE_CHECK,
) -> DataFrame:
    """Return the rows of a scoring stage that match every column value in ``equals``."""
    return spot_checks.drill_down_stage(
        read_folder(spark, folder, get_step(stage).sources), stage, equals
    )


def provider_trace(
    spark: SparkSession,
    folder: str,
    equals: Mapping[str, object] = OVERRIDE_CHECK,
    stages: Sequence[str] | None = None,
) -> DataFrame:
    """Return all rows, from roster to publication, for providers with a matching roster row."""
    sources = read_folder(spark, folder)
    return trace.trace_providers(
        sources, trace.select_providers(sources, equals=equals), stages
    )


def threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows with a very high score, a high missing weight, or a score without a cost."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return spot_checks.threshold_review(plan.category_scores)


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible stratified sample of five providers per category and payer."""
    return spot_checks.sample_providers_by_stratum(
        ScoringPlan.from_folder(spark, folder).published, seed=seed
    )


def qa_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a release, audit the stored tables, and return the audit's counts."""
    output_path = create_scratch_folder(spark, "release")
    publish(spark, folder_locations(folder), output_path)
    audit_names = ["counts", "office_visits"]
    return release.audit_release(
        spark, output_path, f"{output_path}/audit", names=audit_names
    )["counts"]


def audit_stored_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish with revised weights, run all audits on the stored tables, and list their counts."""
    output_path = _publish_revised(spark, folder)
    return release.summarize_audits(
        release.audit_release(spark, output_path, f"{output_path}/audit")
    )


def release_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Publish with revised weights and verify the stored tables against the stored spec."""
    return verification.summarize_verification(
        read_release(spark, _publish_revised(spark, folder))
    )


def release_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Publish with revised weights and list the stored values that violate the standard spec."""
    stored_release = read_release(spark, _publish_revised(spark, folder))
    return verification.find_release_violations(
        replace(stored_release, recipe=ReleaseConfig(STANDARD))
    )


def stored_release_lookup(
    spark: SparkSession,
    folder: str,
    equals: Mapping[str, object] = OVERRIDE_CHECK,
    above: Decimal = Decimal("0.90"),
) -> DataFrame:
    """Publish a release from earlier extracts and search it for matching providers and high scores."""
    locations = folder_locations(folder)
    output_path = create_scratch_folder(spark, "release")
    publish(
        spark,
        locations,
        output_path,
        extract_dates=EARLIER_EXTRACT_DATES,
        make_current=True,
    )
    return lookups.search_release(
        read_release(spark, output_path), equals=equals, above=above
    )


def office_visit_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published office-visit scores."""
    return release.get_office_visit_rows(
        ScoringPlan.from_folder(spark, folder).published
    )


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count published scores per score band, overall and for office visits."""
    return release.score_bands(ScoringPlan.from_folder(spark, folder).published)


def payer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the (provider, category) pairs published for each payer group."""
    return release.payer_coverage(ScoringPlan.from_folder(spark, folder).published)


def approx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct published providers by category, by payer, by both and overall."""
    return release.estimate_coverage(ScoringPlan.from_folder(spark, folder).published)


def _publish_revised(spark: SparkSession, folder: str) -> str:
    """Publish a release with revised weights for one care level and return its path."""
    output_path = create_scratch_folder(spark, "release")
    revised_weights = {**STANDARD.weights, REVISED_LEVEL: REVISED_WEIGHTS}
    publish(spark, folder_locations(folder), output_path, weights=revised_weights)
    return output_path
