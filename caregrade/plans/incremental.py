"""Incrementally update a published table by rescoring only the providers whose data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrade.operators.partitioning import fills_tasks
from caregrade.plans.stages import ScoringPlan
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import PUBLISHED_SCHEMA
from caregrade.sources.spec_file import fingerprint
from caregrade.sources.versioned import VersionedTable
from caregrade.sources.writers import materialize
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD


def open_live_scores_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> VersionedTable:
    """Open a published scores table in which each provider's rows are replaced as a unit."""
    keys = ["provider_id"]
    return VersionedTable(
        spark, path, PUBLISHED_SCHEMA, keys, buckets=buckets, many_per_key=True
    )


def get_distinct_providers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null provider IDs, materialized so Spark has size statistics."""
    return materialize(df.select("provider_id").dropna().distinct(), "providers")


def get_spec_label(table: VersionedTable, spec: ScoringSpec) -> str:
    """Return the label of the last full scoring run if it used ``spec``, otherwise a new label."""
    previous_labels = [label for label in table.labels() if label.startswith("rules-")]
    spec_fingerprint = fingerprint(spec)
    is_unchanged = previous_labels and previous_labels[-1].endswith(spec_fingerprint)
    return (
        previous_labels[-1]
        if is_unchanged
        else f"rules-{len(previous_labels)}-{spec_fingerprint}"
    )


def rescore_all_if_stale(
    table: VersionedTable, sources: Sources, spec: ScoringSpec = STANDARD
) -> bool:
    """Fully rescore the table unless it already matches ``spec``; return True if rescored."""
    label = get_spec_label(table, spec)
    is_stale = label not in table.labels()
    if is_stale:
        scores_df = ScoringPlan(sources, spec).published
        table.overwrite(scores_df, label, bulk=fills_tasks(sources["providers"]))
    return is_stale


def apply_extract(
    table: VersionedTable,
    sources: Sources,
    extract_df: DataFrame,
    spec: ScoringSpec = STANDARD,
) -> DataFrame:
    """Rescore the providers in a new extract and replace their rows in a single commit.

    ``sources`` must already include the extract, since a provider's score depends on all its
    rows. Rows that scoring no longer produces are deleted. The new rows do not depend on the
    stored ones, so the merge is idempotent and safe to retry. A table that is new, or was scored
    with different rules or weights, is fully rescored instead, so it never mixes specs.
    Returns the distinct providers in the extract.
    """
    affected_providers_df = get_distinct_providers(extract_df)
    if not rescore_all_if_stale(table, sources, spec):
        scores_df = ScoringPlan(sources, spec, only=affected_providers_df).published
        table.add(
            scores_df,
            replacing=affected_providers_df,
            bulk=fills_tasks(affected_providers_df),
        )
    return affected_providers_df
