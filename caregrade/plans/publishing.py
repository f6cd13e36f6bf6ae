"""Batch job that reads the sources, scores them and writes a release."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caregrade.operators.roster import rostered_providers
from caregrade.plans.stages import ScoringPlan
from caregrade.sources import releases
from caregrade.sources.files import get_input_file_metadata
from caregrade.sources.readers import (
    CATALOG_PREFIX,
    ExtractDates,
    Sources,
    as_of,
    get_latest_extract_dates,
    resolve_location,
    read_sources,
)
from caregrade.sources.spec_file import fingerprint
from caregrade.sources.weights import with_stored_weights
from caregrade.spec import ScoringSpec, Weights
from caregrade.standard import STANDARD

logger = logging.getLogger(__name__)

WEIGHTS_TABLE = "weights"


def publish(
    spark: SparkSession,
    locations: Mapping[str, str],
    output: str,
    mode: str = "error",
    *,
    spec: ScoringSpec = STANDARD,
    extract_dates: Mapping[str, dt.date] | None = None,
    make_current: bool = False,
    weights: Weights | None = None,
    cohort_flags: DataFrame | None = None,
    run_date: dt.date | None = None,
    approve: releases.ApprovalCheck | None = None,
    hold: bool = False,
    resume: bool = False,
) -> releases.Release:
    """Score the sources and write the raw table, the published table and the release config.

    Nothing is written unless every source matches its schema and the target is available. An
    interrupted run leaves the previous release intact. The config records the latest extract
    used from each dated source, so :func:`restore` ignores later ones.

    Args:
        spark: The Spark session.
        locations: The location of each of the eleven scoring sources.
        output: A directory or ``table:<database>`` for the release and the weights table. The
            first run creates that table from ``spec``; later runs score with its active rows.
        mode: ``"error"`` fails if a release exists; ``"overwrite"`` replaces it, even if it
            is a pair of plain catalog tables. The replaced data is retained.
        spec: The scoring rules.
        extract_dates: The latest extract to include for each dated source. A dated release has
            its own location, given by :func:`get_release_target`, and keeps its weights on rerun.
        make_current: Write a dated release as the current release of ``output`` instead.
        weights: Weights that override any stored ones.
        cohort_flags: Stored cohort flags to use instead of computing them.
        run_date: The date of newly created weights. Defaults to today.
        approve: A validation check on the stored raw table. If it fails, nothing is published and
            :class:`~caregrade.sources.releases.ReleaseWithheld` is raised.
        hold: Stage the run as a candidate for :func:`~caregrade.sources.releases.promote`.
        resume: Reuse the tables of an interrupted run that also set this option, if the rules,
            weights, dates and source files are all unchanged. Runs with catalog sources or
            ``cohort_flags`` always rescore, since file metadata cannot show whether those changed.
    """
    sources = read_sources(spark, locations)
    pinned_dates = extract_dates or {}
    target = output if make_current else get_release_target(output, pinned_dates)
    releases.validate_target(spark, target, mode)

    if (
        weights is None
        and target != output
        and releases.list_release_runs(spark, target)
    ):
        weights = releases.read_release_config(spark, target).spec.weights
    if weights is None:
        spec = with_stored_weights(
            spark, spec, resolve_location(output, WEIGHTS_TABLE), run_date
        )
    else:
        spec = spec.with_weights(weights)

    label = (
        _compute_input_fingerprint(locations, sources, spec, pinned_dates)
        if resume and cohort_flags is None
        else None
    )
    if label and (resumed := releases.resume_candidate(spark, target, label, approve)):
        if not hold:
            releases.promote(spark, target, resumed.run)
        return _with_roster_count(resumed, target, rostered_providers(sources).count())

    unpinned_sources = {
        name: df for name, df in sources.items() if name not in pinned_dates
    }
    config = releases.ReleaseConfig(
        spec,
        {**get_latest_extract_dates(unpinned_sources), **pinned_dates},
        cohort_flags,
    )
    return _score_and_release(sources, config, target, approve, hold, label)


def restore(
    spark: SparkSession, locations: Mapping[str, str], target: str, run: str
) -> releases.Release:
    """Rescore an earlier run using its stored config and make the result the current release.

    The weights table is neither read nor modified. Undated sources are read in their current
    state, and late-arriving rows for the recorded extracts are included.
    """
    config = releases.read_release_config(spark, target, run)
    releases.validate_target(spark, target, "overwrite")
    return _score_and_release(read_sources(spark, locations), config, target)


def get_release_target(output: str, extract_dates: Mapping[str, dt.date]) -> str:
    """Return ``output``, or a snapshot path under it if extract dates are pinned."""
    path_parts = [f"{source}-{date}" for source, date in sorted(extract_dates.items())]
    return f"{output}/snapshots/{'_'.join(path_parts)}" if path_parts else output


def _compute_input_fingerprint(
    locations: Mapping[str, str],
    sources: Sources,
    spec: ScoringSpec,
    extract_dates: ExtractDates,
) -> str | None:
    """Return a fingerprint of all scoring inputs, or None if any source is a catalog table."""
    if any(locations[name].startswith(CATALOG_PREFIX) for name in sources):
        return None
    file_metadata = {name: get_input_file_metadata(df) for name, df in sources.items()}
    return fingerprint(
        spec, {name: str(date) for name, date in extract_dates.items()}, file_metadata
    )


def _score_and_release(
    sources: Sources,
    recipe: releases.ReleaseConfig,
    target: str,
    approve: releases.ApprovalCheck | None = None,
    hold: bool = False,
    label: str | None = None,
) -> releases.Release:
    providers_df = rostered_providers(sources)
    spark = providers_df.sparkSession
    store_fn = releases.store_candidate if hold else releases.store_release
    # Count providers in the background, since executors would otherwise idle during planning.
    with ThreadPoolExecutor(max_workers=1) as pool:
        count_future = pool.submit(inheritable_thread_target(spark)(providers_df.count))
        plan = ScoringPlan(as_of(sources, recipe.extract_dates), recipe.spec)
        raw_df = plan.with_cohort_flags(recipe.cohort_flags).raw_scores
        release = store_fn(raw_df, recipe, target, approve, label)
    return _with_roster_count(release, target, count_future.result())


def _with_roster_count(
    release: releases.Release, target: str, roster_providers: int
) -> releases.Release:
    logger.info(
        "stored %s in %s from %d providers", release.run, target, roster_providers
    )
    return replace(release, roster_providers=roster_providers)
