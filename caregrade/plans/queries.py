"""Entry points that run scoring stages and jobs on a source folder with the standard spec.

These functions write to a scratch folder on shared storage. To persist results, call the
underlying jobs with your own output locations, or use the CLI.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from contextlib import suppress
from decimal import Decimal
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from caregrade.audits.release import compute_category_totals, compute_payer_totals
from caregrade.frames import union_with_label
from caregrade.operators import cohorts, domains, pillars, roster
from caregrade.plans import history, incremental, publishing, resuming
from caregrade.plans.current_costs import (
    CurrentCosts,
    current_rows,
    iter_quarterly_batches,
)
from caregrade.plans.reweighting import rescore_with_weights
from caregrade.plans.stages import ScoringPlan
from caregrade.sources import exports, releases
from caregrade.sources.files import create_scratch_folder
from caregrade.sources.readers import (
    CATALOG_PREFIX,
    folder_locations,
    resolve_location,
    read_folder,
    read_location,
    read_table,
)
from caregrade.sources.schemas import (
    CATEGORY_SOURCES,
    COHORT_SOURCES,
    DIRECTORY_SOURCES,
    ROSTER_SOURCES,
)
from caregrade.sources.spec_file import parse_spec
from caregrade.sources.weights import WeightsTable, with_stored_weights
from caregrade.sources.writers import materialize, create_scratch_database
from caregrade.standard import STANDARD

logger = logging.getLogger(__name__)

RUN_DATE = dt.date(2026, 3, 1)

# Extract cutoff dates for the earlier release.
EARLIER_EXTRACT_DATES = {
    "cost_scores": dt.date(2025, 9, 1),
    "aoc_scores": dt.date(2025, 7, 1),
}

# Revised level 1 weights and their effective date.
REVISED_LEVEL = 1
REVISION_DATE = dt.date(2026, 4, 1)
REVISED_WEIGHTS = {
    "experience": Decimal("0.25"),
    "quality": Decimal("0.30"),
    "patient": Decimal("0.15"),
    "aoc": Decimal("0.05"),
    "cost": Decimal("0.25"),
}


def load_patient_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the headerless patient extract with named columns and scores of 50 replaced."""
    extract_df = read_table(spark, folder, "patient_scores")
    return materialize(
        pillars.prepare_scores(extract_df, STANDARD.pillar("patient")), "patients"
    )


def label_domains(
    spark: SparkSession, folder: str, lookup: DataFrame | None = None
) -> DataFrame:
    """Materialize the quality detail with domain names from ``lookup`` or the standard lookup."""
    lookup = domains.build_domain_lookup(spark) if lookup is None else lookup
    labelled_df = domains.label_domains(
        read_table(spark, folder, "quality_detail"), lookup
    )
    return materialize(labelled_df, "quality_by_domain")


def weights_table(
    spark: SparkSession, folder: str, as_of: dt.date = RUN_DATE
) -> DataFrame:
    """Create the weights table and return it with the category count for each care level."""
    category_counts_df = (
        read_table(spark, folder, "category_levels")
        .groupBy("care_level")
        .agg(count_distinct("category_key").alias("category_count"))
    )
    table = WeightsTable(
        spark, create_scratch_folder(spark, "weights"), STANDARD.pillar_names
    )
    table.create(STANDARD.weights, as_of)
    return (
        table.read()
        .join(category_counts_df, "care_level", "left")
        .fillna({"category_count": 0})
    )


def build_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return all providers, including unmatched ones, with specialties, categories and levels."""
    return roster.build_roster(read_folder(spark, folder, DIRECTORY_SOURCES))


def provider_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the roster of combinations to score and log its distinct provider count."""
    plan = ScoringPlan.from_folder(spark, folder, ROSTER_SOURCES)
    roster_df = materialize(plan.provider_roster, "provider_roster")
    logger.info(
        "the roster holds %d providers",
        roster_df.select("provider_id").distinct().count(),
    )
    return roster_df


def pillar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each pillar's maximum value per provider, category, level and payer."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return materialize(plan.pillar_scores, "pillar_scores")


def complete_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the pillar rows, expanding rows without a payer to every standard payer."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return materialize(plan.completed_payers, "completed_payers")


def flag_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the payer-completed rows with imputed pillars and eligibility flags."""
    plan = ScoringPlan.from_folder(spark, folder, CATEGORY_SOURCES)
    return materialize(plan.flagged, "flagged")


def category_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the category scores using the active weights from a stored weights table."""
    sources = read_folder(spark, folder, CATEGORY_SOURCES)
    spec = with_stored_weights(
        spark, STANDARD, create_scratch_folder(spark, "weights"), RUN_DATE
    )
    return materialize(ScoringPlan(sources, spec).category_scores, "category_scores")


def tag_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize cohort tags per office-visit provider, specialty and category."""
    tags_df = cohorts.tag_cohorts(read_folder(spark, folder, COHORT_SOURCES), STANDARD)
    return materialize(tags_df, "cohort_tags")


def provider_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each office-visit provider's cohort flags."""
    plan = ScoringPlan.from_folder(spark, folder, COHORT_SOURCES)
    return materialize(plan.provider_cohorts, "provider_cohorts")


def office_visit_scores(
    spark: SparkSession, folder: str, cohort_flags: DataFrame | None = None
) -> DataFrame:
    """Materialize each provider's office-visit score, using ``cohort_flags`` if provided."""
    plan = ScoringPlan.from_folder(spark, folder).with_cohort_flags(cohort_flags)
    return materialize(plan.office_visit_scores, "office_visit_scores")


def raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize all scored and unscored category rows, with office-visit rows rebuilt."""
    return materialize(ScoringPlan.from_folder(spark, folder).raw_scores, "raw_scores")


def publish_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full scoring job and read back the published table."""
    output_path = create_scratch_folder(spark, "release")
    return publishing.publish(spark, folder_locations(folder), output_path).published


def snapshot_scores(
    spark: SparkSession,
    folder: str,
    extract_dates: Mapping[str, dt.date] = EARLIER_EXTRACT_DATES,
) -> DataFrame:
    """Reproduce a point-in-time release from the extracts up to the given dates."""
    locations = folder_locations(folder)
    output_path = create_scratch_folder(spark, "release")
    return publishing.publish(
        spark, locations, output_path, extract_dates=extract_dates
    ).published


def versioned_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, revise weights, abort a run, resume it and roll back; return payer totals per step.

    The current release is re-read after each step to capture what a downstream reader would see.
    """
    locations = folder_locations(folder)
    store_path = create_scratch_folder(spark, "release")
    publish = partial(
        publishing.publish, spark, locations, store_path, "overwrite", run_date=RUN_DATE
    )
    weights = WeightsTable(
        spark, f"{store_path}/{publishing.WEIGHTS_TABLE}", STANDARD.pillar_names
    )
    release_by_step = {}

    first_release = publish(extract_dates=EARLIER_EXTRACT_DATES, make_current=True)
    release_by_step["first"] = releases.read_release(spark, store_path)

    weights.revise(REVISED_LEVEL, REVISED_WEIGHTS, REVISION_DATE)
    with suppress(releases.ReleaseWithheld):
        publish(approve=lambda raw_df: False, resume=True)
    release_by_step["stopped"] = releases.read_release(spark, store_path)

    publish(resume=True)
    release_by_step["second"] = releases.read_release(spark, store_path)

    publishing.restore(spark, locations, store_path, first_release.run)
    release_by_step["restored"] = releases.read_release(spark, store_path)
    return union_with_label(
        {
            step: compute_payer_totals(release)
            for step, release in release_by_step.items()
        },
        "step",
    )


def catalog_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish to a new catalog database, read its tables by name and return category totals."""
    target = CATALOG_PREFIX + create_scratch_database(spark, "release")
    publishing.publish(spark, folder_locations(folder), target, run_date=RUN_DATE)
    table_locations = (
        resolve_location(target, name)
        for name in (releases.RAW_TABLE, releases.PUBLISHED_TABLE)
    )
    return compute_category_totals(releases.read_tables(spark, *table_locations))


def reverted_release(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite an earlier catalog release, revert to it, and read its scores by table name."""
    locations = folder_locations(folder)
    target = CATALOG_PREFIX + create_scratch_database(spark, "revert")
    publish = partial(
        publishing.publish, spark, locations, target, "overwrite", run_date=RUN_DATE
    )
    first_release = publish(extract_dates=EARLIER_EXTRACT_DATES, make_current=True)
    publish()
    releases.revert(spark, target, first_release.run)
    return read_location(spark, resolve_location(target, releases.PUBLISHED_TABLE))


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history of each published score, with a validity period per value."""
    output_path = f"{create_scratch_folder(spark, 'history')}/score_history"
    return history.backfill_history(spark, folder_locations(folder), output_path)


def configured_scoring_run(
    spark: SparkSession, folder: str, spec_json: str | None = None
) -> DataFrame:
    """Run the full scoring job with a JSON spec, defaulting to the bundled example."""
    if spec_json is None:
        spec_json = (
            resources.files(__package__).joinpath("example_spec.json").read_text()
        )
    spec = parse_spec(spec_json)
    output_path = create_scratch_folder(spark, "release")
    return publishing.publish(
        spark, folder_locations(folder), output_path, spec=spec
    ).published


def numeric_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published scores with all pillars compared as numbers instead of strings."""
    return ScoringPlan.from_folder(spark, folder, spec=STANDARD.numeric()).published


def specialty_aoc_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published scores with each AOC score limited to its specialty's categories."""
    spec = STANDARD.with_pillar("aoc", grain="specialty")
    return ScoringPlan.from_folder(spark, folder, spec=spec).published


def current_cost_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published scores using the latest record of each cost instead of the maximum.

    Only costs change: a row without a specialty or payer still adds its payer to the roster.
    """
    sources = read_folder(spark, folder)
    return ScoringPlan(
        {**sources, "cost_scores": current_rows(sources["cost_scores"])}
    ).published


def resume_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a staged run after its first stage, resume it, and summarize each stage."""
    locations = folder_locations(folder)
    checkpoint_dir = create_scratch_folder(spark, "stages")
    next(resuming.run_stages(spark, locations, checkpoint_dir))
    return resuming.summarize_stages(
        resuming.run_stages(spark, locations, checkpoint_dir)
    )


def incremental_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Publish without the latest cost extract, apply it incrementally, and flag refreshed rows."""
    sources = read_folder(spark, folder)
    costs_df = sources["cost_scores"]
    latest_date = costs_df.agg(F.max("snapshot_date")).first()[0]
    is_new = col("snapshot_date") == lit(latest_date)

    table = incremental.open_live_scores_table(
        spark, create_scratch_folder(spark, "live-scores")
    )
    incremental.rescore_all_if_stale(
        table, {**sources, "cost_scores": costs_df.filter(~is_new)}
    )
    affected_df = incremental.apply_extract(table, sources, costs_df.filter(is_new))

    refreshed_df = affected_df.withColumn("refreshed", lit(True))
    return (
        table.read()
        .join(refreshed_df, "provider_id", "left")
        .fillna({"refreshed": False})
    )


def merge_cost_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cost rows into a current-costs table in quarterly batches."""
    batches = iter_quarterly_batches(read_table(spark, folder, "cost_scores"))
    current_costs = CurrentCosts(spark, create_scratch_folder(spark, "costs"))
    for batch_df in batches:
        current_costs.merge(batch_df)
    return current_costs.read()


def weights_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Revise the stored level 1 weights and return each score before and after the revision."""
    sources = read_folder(spark, folder, CATEGORY_SOURCES)
    table = WeightsTable(
        spark, create_scratch_folder(spark, "weights"), STANDARD.pillar_names
    )
    table.create(STANDARD.weights, RUN_DATE)
    plan = ScoringPlan(sources, STANDARD.with_weights(table.active_weights()))
    table.revise(REVISED_LEVEL, REVISED_WEIGHTS, REVISION_DATE)
    return rescore_with_weights(
        plan.workings, STANDARD.with_weights(table.active_weights())
    )


def payer_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published scores by payer, overwrite the export, and return its row counts."""
    published_df = materialize(
        ScoringPlan.from_folder(spark, folder).published, "published"
    )
    output_path = f"{create_scratch_folder(spark, 'exports')}/by_payer"
    exports.export_by_payer(published_df, output_path)
    return exports.export_by_payer(published_df, output_path, mode="overwrite")
