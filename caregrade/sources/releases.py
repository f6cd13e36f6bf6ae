"""Versioned release storage: the raw table, the published table and the config that produced them.

A run first stages all three under new names as a candidate, which is then promoted atomically.
If a run is interrupted, readers see either the complete new release or the previous one. Earlier
runs and candidates remain readable. Concurrent writers are not supported.

A target is either a folder or ``table:<database>``. For a folder, promotion creates a marker file.
For a database, the tables are in the session's catalog and promotion redefines the
``current_release`` view, through which ``raw_scores``, ``composite_scores`` and
:func:`read_release` all resolve. Configs and the release log are stored under the database location.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caregrade.operators.release import publish_scores
from caregrade.sources import files
from caregrade.sources.readers import CATALOG_PREFIX, ExtractDates, read_location
from caregrade.sources.spec_file import format_spec, parse_spec
from caregrade.sources.views import VersionedViewGroup
from caregrade.sources.writers import validate_save_mode, copy_table, write_table
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

RAW_TABLE = "raw_scores"
PUBLISHED_TABLE = "composite_scores"
SWITCH_VIEW = "current_release"

_TABLES = (RAW_TABLE, PUBLISHED_TABLE)
_RUN_PREFIX = "run_"
_MIGRATED_PREFIX = "before_"
_RELEASE_LOG_DIR = "_releases"
_SPEC_FILE = "rules.json"
_EXTRACT_DATES_FILE = "extract_dates.json"
_COHORT_FLAGS_DIR = "cohort_flags"
_COMPLETE_MARKER = "_complete"
_SCORED_PREFIX = "_scored_"
_PUBLISHING_MARKER = "_publishing"

ApprovalCheck = Callable[[DataFrame], bool]


class ReleaseWithheld(RuntimeError):
    """A run failed its approval check, so the previous release remains current."""


@dataclass(frozen=True)
class ReleaseConfig:
    """The inputs, other than the source tables, needed to reproduce a release."""

    spec: ScoringSpec
    extract_dates: ExtractDates = field(default_factory=dict)
    cohort_flags: DataFrame | None = None


@dataclass(frozen=True)
class Release:
    """A stored release. ``roster_providers`` is not persisted; only the producing run sets it."""

    raw: DataFrame
    published: DataFrame
    recipe: ReleaseConfig
    run: str | None = None
    roster_providers: int | None = None

    @property
    def spec(self) -> ScoringSpec:
        """The scoring spec used for this release, including weights."""
        return self.recipe.spec


def store_release(
    raw: DataFrame,
    recipe: ReleaseConfig,
    target: str,
    approve: ApprovalCheck | None = None,
    label: str | None = None,
) -> Release:
    """Store raw scores as the target's current release and return it as read from storage."""
    candidate = store_candidate(raw, recipe, target, approve, label)
    promote(raw.sparkSession, target, candidate.run)
    return candidate


def store_candidate(
    raw: DataFrame,
    recipe: ReleaseConfig,
    target: str,
    approve: ApprovalCheck | None = None,
    label: str | None = None,
) -> Release:
    """Stage raw scores as an unpromoted candidate and return it as read from storage.

    ``approve`` is called with the stored raw table, and the run aborts if it returns False.
    ``label`` is a fingerprint of all scoring inputs that lets :func:`resume_candidate` find the run.
    """
    spark = raw.sparkSession
    run = _generate_run_id(spark, target)
    folder = f"{_get_target_folder(spark, target)}/{run}"
    raw = write_table(raw, get_table_location(target, run, RAW_TABLE))
    if label:
        _write_release_config(spark, f"{folder}/{_SCORED_PREFIX}{label}", recipe)
        files.create_marker(
            spark, f"{folder}/{_SCORED_PREFIX}{label}/{_COMPLETE_MARKER}"
        )
    _check_approval(approve, raw, target, run)
    if label:
        files.create_marker(spark, f"{folder}/{_PUBLISHING_MARKER}")
    return _write_published_table(raw, recipe, target, run)


def resume_candidate(
    spark: SparkSession, target: str, label: str, approve: ApprovalCheck | None = None
) -> Release | None:
    """Resume an interrupted run with this label as a candidate, or return None if there is none.

    Only runs started since the current release are considered. Nothing is overwritten, so runs
    that were interrupted mid-write or whose tables have been deleted are skipped.
    """
    target_folder = _get_target_folder(spark, target)
    run_prefix = _get_next_run_prefix(spark, target)
    for run in (
        name
        for name in files.list_names(spark, target_folder)
        if name.startswith(run_prefix)
    ):
        config_folder = f"{target_folder}/{run}/{_SCORED_PREFIX}{label}"
        if not files.exists(spark, f"{config_folder}/{_COMPLETE_MARKER}"):
            continue
        if _is_complete(spark, target, run):
            if tables := _read_run_tables(spark, target, run, _TABLES):
                _check_approval(approve, tables[0], target, run)
                return Release(
                    *tables, _load_config_from_folder(spark, config_folder), run
                )
        elif not files.exists(spark, f"{target_folder}/{run}/{_PUBLISHING_MARKER}"):
            if tables := _read_run_tables(spark, target, run, [RAW_TABLE]):
                _check_approval(approve, tables[0], target, run)
                files.create_marker(
                    spark, f"{target_folder}/{run}/{_PUBLISHING_MARKER}"
                )
                return _write_published_table(
                    tables[0],
                    _load_config_from_folder(spark, config_folder),
                    target,
                    run,
                )
    return None


def promote(spark: SparkSession, target: str, run: str) -> None:
    """Promote a candidate to the current release, switching both tables atomically.

    This is idempotent. A candidate superseded by another run is rejected. In the catalog, external
    tables and views under the published names are preserved as ``<name>_before_run_<number>``.
    """
    if _resolve_completed_run(spark, target, run) == get_current_run(spark, target):
        return
    if not run.startswith(_get_next_run_prefix(spark, target)):
        raise ValueError(
            f"{run} was made before the current release; restore it instead"
        )
    view_group = _get_view_group(spark, target)
    if view_group is None:
        _log_run(spark, target, run)
        return
    # The view group only records the current run, so log the previous run before switching.
    for previous_run in list_release_runs(spark, target)[-1:]:
        _log_run(spark, target, previous_run)
    view_group.take_over(_get_migrated_version(spark, target), like=run)
    view_group.turn(run)


def revert(spark: SparkSession, target: str, run: str) -> Release:
    """Roll back to the stored data of an earlier run without reading any source.

    ``run`` is an entry of :func:`release_history` or a candidate. Its two tables and config are
    copied to a new run, so the history is append-only and the old run can be deleted afterwards.
    The weights table is neither read nor modified.
    """
    source_release = _open_run(spark, target, run)
    new_run = _generate_run_id(spark, target)
    # Migrated tables may have any format and layout, so rewrite their rows instead of copying files.
    write_fn = write_table if run.startswith(_MIGRATED_PREFIX) else copy_table
    raw = write_fn(source_release.raw, get_table_location(target, new_run, RAW_TABLE))
    published = write_fn(
        source_release.published, get_table_location(target, new_run, PUBLISHED_TABLE)
    )
    reverted = _complete(
        Release(raw, published, source_release.recipe, new_run), target
    )
    promote(spark, target, new_run)
    return reverted


def read_release(spark: SparkSession, target: str, run: str | None = None) -> Release:
    """Read a target's current release, a candidate, or an entry of :func:`release_history`.

    A database's current release is always the data exposed under its two published table names.
    If that data was written externally, it has no run ID and is assumed to use the standard spec.
    """
    release = _open_run(spark, target, run) if run else find_release(spark, target)
    if release is None:
        raise FileNotFoundError(f"{target} has no finished release")
    return release


def find_release(spark: SparkSession, target: str) -> Release | None:
    """Return the current release as :func:`read_release` does, or None if there is none."""
    if run := get_current_run(spark, target):
        return _open_run(spark, target, run)
    view_group = _get_view_group(spark, target)
    migrated_version = _get_migrated_version(spark, target)
    if view_group is None or not view_group.is_occupied(migrated_version):
        return None
    names = [view_group.source_of(name, migrated_version) for name in _TABLES]
    if None in names:
        raise FileNotFoundError(
            f"{target} lacks the table {_TABLES[names.index(None)]}"
        )
    return read_tables(spark, *(CATALOG_PREFIX + name for name in names))


def read_tables(
    spark: SparkSession, raw: str, published: str, spec: ScoringSpec = STANDARD
) -> Release:
    """Read a release from the locations of its two tables, such as ``table:db.raw_scores``."""
    return Release(
        read_location(spark, raw), read_location(spark, published), ReleaseConfig(spec)
    )


def read_release_config(
    spark: SparkSession, target: str, run: str | None = None
) -> ReleaseConfig:
    """Read the config of a completed run, even if the run's tables have been deleted.

    Migrated tables have no stored config and are assumed to use the standard spec.
    """
    if run and _is_migrated(spark, target, run):
        return ReleaseConfig(STANDARD)
    return _load_config_from_folder(
        spark,
        f"{_get_target_folder(spark, target)}/{_resolve_completed_run(spark, target, run)}",
    )


def get_current_run(spark: SparkSession, target: str) -> str | None:
    """The run that a target shows; None if it shows nothing, or tables made elsewhere."""
    view_group = _get_view_group(spark, target)
    if view_group is None:
        return max(list_release_runs(spark, target), default=None)
    return _get_view_group_run(view_group) if view_group.controls_names() else None


def list_release_runs(spark: SparkSession, target: str) -> list[str]:
    """List the runs that have been promoted at a target, oldest first."""
    logged_runs = files.list_names(
        spark, f"{_get_target_folder(spark, target)}/{_RELEASE_LOG_DIR}"
    )
    view_group = _get_view_group(spark, target)
    return sorted(
        {*logged_runs, view_group and _get_view_group_run(view_group)} - {None}
    )


def release_history(spark: SparkSession, target: str) -> list[str]:
    """List a target's promoted runs and the migrated versions they replaced, oldest first."""
    history = []
    for run in list_release_runs(spark, target):
        migrated_version = _MIGRATED_PREFIX + run.rpartition("_")[0]
        history += (
            [migrated_version, run]
            if _is_migrated(spark, target, migrated_version)
            else [run]
        )
    return history


def candidate_runs(spark: SparkSession, target: str) -> list[str]:
    """List a target's completed runs that were never promoted."""
    names = set(files.list_names(spark, _get_target_folder(spark, target)))
    unreleased = names.difference(list_release_runs(spark, target))
    return sorted(name for name in unreleased if _is_complete(spark, target, name))


def validate_target(spark: SparkSession, target: str, mode: str) -> None:
    """Raise if a release cannot be written to the target with this save mode."""
    validate_save_mode(mode)
    folder = _get_target_folder(spark, target)
    view_group = _get_view_group(spark, target)
    if mode == "overwrite":
        return
    if view_group is None:
        has_tables = any(files.exists(spark, f"{folder}/{name}") for name in _TABLES)
    else:
        has_tables = view_group.is_occupied(_get_migrated_version(spark, target))
    if has_tables or list_release_runs(spark, target):
        raise FileExistsError(
            f"a release exists at {target}; choose overwrite to replace it"
        )


def get_table_location(target: str, run: str, table: str) -> str:
    """Return the location of the given table for a run."""
    if target.startswith(CATALOG_PREFIX):
        return f"{CATALOG_PREFIX}{_database(target)}.{table}_{run}"
    return f"{target}/{run}/{table}"


def _open_run(spark: SparkSession, target: str, run: str) -> Release:
    config = read_release_config(spark, target, run)
    raw, published = (
        read_location(spark, get_table_location(target, run, name)) for name in _TABLES
    )
    return Release(raw, published, config, run)


def _read_run_tables(
    spark: SparkSession, target: str, run: str, names: Sequence[str]
) -> list[DataFrame] | None:
    """Read the named tables of a run, or return None if any is missing."""
    try:
        return [
            read_location(spark, get_table_location(target, run, name))
            for name in names
        ]
    except AnalysisException:
        return None


def _check_approval(
    approve: ApprovalCheck | None, raw: DataFrame, target: str, run: str
) -> None:
    if approve is not None and not approve(raw):
        location = get_table_location(target, run, RAW_TABLE)
        raise ReleaseWithheld(f"the scores at {location} were not approved")


def _write_published_table(
    raw: DataFrame, recipe: ReleaseConfig, target: str, run: str
) -> Release:
    published = write_table(
        publish_scores(raw), get_table_location(target, run, PUBLISHED_TABLE)
    )
    return _complete(Release(raw, published, recipe, run), target)


def _complete(release: Release, target: str) -> Release:
    """Write the config and completion marker after a run's tables, making it a candidate."""
    spark = release.raw.sparkSession
    folder = f"{_get_target_folder(spark, target)}/{release.run}"
    _write_release_config(spark, folder, release.recipe)
    files.create_marker(spark, f"{folder}/{_COMPLETE_MARKER}")
    return release


def _write_release_config(
    spark: SparkSession, folder: str, recipe: ReleaseConfig
) -> None:
    dates_json = json.dumps(
        dict(recipe.extract_dates), default=dt.date.isoformat, sort_keys=True
    )
    files.write_text(spark, f"{folder}/{_SPEC_FILE}", format_spec(recipe.spec))
    files.write_text(spark, f"{folder}/{_EXTRACT_DATES_FILE}", dates_json)
    if recipe.cohort_flags is not None:
        write_table(recipe.cohort_flags, f"{folder}/{_COHORT_FLAGS_DIR}")


def _load_config_from_folder(spark: SparkSession, folder: str) -> ReleaseConfig:
    dates = json.loads(files.read_text(spark, f"{folder}/{_EXTRACT_DATES_FILE}"))
    flags_path = f"{folder}/{_COHORT_FLAGS_DIR}"
    return ReleaseConfig(
        spec=parse_spec(files.read_text(spark, f"{folder}/{_SPEC_FILE}")),
        extract_dates={
            name: date and dt.date.fromisoformat(date) for name, date in dates.items()
        },
        cohort_flags=(
            read_location(spark, flags_path)
            if files.exists(spark, flags_path)
            else None
        ),
    )


def _resolve_completed_run(spark: SparkSession, target: str, run: str | None) -> str:
    run_id = run or get_current_run(spark, target)
    if run_id and (
        _is_complete(spark, target, run_id)
        or run_id in list_release_runs(spark, target)
    ):
        return run_id
    raise FileNotFoundError(f"{target} has no finished {run or 'release'}")


def _is_complete(spark: SparkSession, target: str, run: str) -> bool:
    marker = f"{_get_target_folder(spark, target)}/{run}/{_COMPLETE_MARKER}"
    return run.startswith(_RUN_PREFIX) and files.exists(spark, marker)


def _log_run(spark: SparkSession, target: str, run: str) -> None:
    marker = f"{_get_target_folder(spark, target)}/{_RELEASE_LOG_DIR}/{run}"
    if not files.exists(spark, marker):
        files.create_marker(spark, marker)


def _get_next_run_prefix(spark: SparkSession, target: str) -> str:
    """Return the run ID prefix shared by all candidates for the next release."""
    return f"{_RUN_PREFIX}{len(list_release_runs(spark, target)) + 1:06d}"


def _generate_run_id(spark: SparkSession, target: str) -> str:
    return f"{_get_next_run_prefix(spark, target)}_{uuid.uuid4().hex[:8]}"


def _get_migrated_version(spark: SparkSession, target: str) -> str:
    """The version that tables made elsewhere become; the same until a run replaces them."""
    return _MIGRATED_PREFIX + _get_next_run_prefix(spark, target)


def _is_migrated(spark: SparkSession, target: str, version: str) -> bool:
    if (
        not version.startswith(_MIGRATED_PREFIX)
        or _get_view_group(spark, target) is None
    ):
        return False
    tables = (get_table_location(target, version, name) for name in _TABLES)
    return all(
        spark.catalog.tableExists(table.removeprefix(CATALOG_PREFIX))
        for table in tables
    )


def _get_target_folder(spark: SparkSession, target: str) -> str:
    """Return a folder target as is, or a hidden folder under a catalog target's database location."""
    if not target.startswith(CATALOG_PREFIX):
        return target
    database_uri = spark.catalog.getDatabase(_database(target)).locationUri
    return f"{database_uri}/_caregrade/{target.partition('/')[2]}".rstrip("/")


def _database(target: str) -> str:
    return target.removeprefix(CATALOG_PREFIX).partition("/")[0]


def _get_view_group(spark: SparkSession, target: str) -> VersionedViewGroup | None:
    """Return a database's published view group, or None for folders and dated snapshots."""
    if not target.startswith(CATALOG_PREFIX) or "/" in target:
        return None
    return VersionedViewGroup(spark, _database(target), SWITCH_VIEW, _TABLES)


def _get_view_group_run(view_group: VersionedViewGroup) -> str | None:
    version = view_group.version()
    return version if version and version.startswith(_RUN_PREFIX) else None
