"""Incrementally update published scores from streaming cost rows and alert on band changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from caregrade.operators.partitioning import fills_tasks
from caregrade.plans.incremental import (
    open_live_scores_table,
    get_distinct_providers,
    get_spec_label,
)
from caregrade.plans.stages import ScoringPlan
from caregrade.reports.changes import find_band_changes
from caregrade.sources.readers import Sources
from caregrade.sources.schemas import SOURCE_SCHEMAS, build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.spec import GRAIN_KEYS, ScoringSpec
from caregrade.standard import STANDARD
from caregrade.streaming.feeds import StreamingJob, format_batch_label

_COST_COLUMNS = (*GRAIN_KEYS["payer"], "score")
_COST_SCHEMA = StructType(
    [SOURCE_SCHEMAS["cost_scores"][name] for name in _COST_COLUMNS]
)
_ALERT_SCHEMA = build_schema(
    batch_id=LongType(),
    provider_id=LongType(),
    category_key=LongType(),
    payer_group=StringType(),
    old_score=DoubleType(),
    new_score=DoubleType(),
    old_band=StringType(),
    new_band=StringType(),
)
_STATIC_STAGES = ("packed_providers", "provider_cohorts")


class LiveScores(StreamingJob):
    """Streaming job that updates the published table from cost rows; other sources are static.

    The first run in a workspace materializes the cost-independent stages and the initial scores,
    computed without cost rows. Each batch then rescores only the affected providers from those
    tables and the cost rows received so far, reading only the matching buckets of each. No state
    is held in memory and late rows are never dropped. Restarting with different rules or weights
    first rescores all providers, so the table never mixes specs. Different rules may select a
    different cost for a key, so every distinct cost is stored rather than only the maximum.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        workspace: str,
        spec: ScoringSpec = STANDARD,
        buckets: int | None = None,
    ) -> None:
        super().__init__("cost_scores", workspace)

        def open_table(
            name: str, schema: StructType, keys: Sequence[str]
        ) -> VersionedTable:
            return VersionedTable(
                spark, f"{workspace}/{name}", schema, keys, buckets=buckets
            )

        self._sources, self._spec = sources, spec
        self._costs = open_table("costs", _COST_SCHEMA, _COST_COLUMNS)
        self._scores = open_live_scores_table(spark, f"{workspace}/scores", buckets)
        self._static: dict[str, VersionedTable] = {}
        label = get_spec_label(self._scores, spec)
        is_bulk = fills_tasks(sources["providers"])
        for stage in _STATIC_STAGES:
            stage_df = ScoringPlan(sources, spec).stage(stage)
            self._static[stage] = open_table(stage, stage_df.schema, ["provider_id"])
            self._static[stage].overwrite(stage_df, label, is_bulk)
        self._scores.overwrite(self._plan().published, label, is_bulk)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch of cost rows and replace the affected providers' scores."""
        self._rescore(batch_df, format_batch_label(batch_id))

    def published(self) -> DataFrame:
        """Return the published table as of the last committed batch."""
        return self._scores.read()

    def _rescore(self, batch_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Commit a batch and return the affected providers and their new scores."""
        costs_df = (
            batch_df.filter("provider_id IS NOT NULL").select(*_COST_COLUMNS).distinct()
        )
        affected_df = get_distinct_providers(self._costs.add(costs_df, label))
        scores_df = self._plan(affected_df).published
        is_bulk = fills_tasks(affected_df)
        return affected_df, self._scores.add(
            scores_df, label, replacing=affected_df, bulk=is_bulk
        )

    def _plan(self, providers_df: DataFrame | None = None) -> ScoringPlan:
        # The plan applies its own provider filter, and duplicate cost rows do not affect scores.
        sources = {
            **self._sources,
            "cost_scores": self._costs.scan_buckets(providers_df),
        }
        static_dfs = {
            stage: table.scan_buckets(providers_df)
            for stage, table in self._static.items()
        }
        return ScoringPlan(sources, self._spec, providers_df, **static_dfs)


class ScoreAlerts(LiveScores):
    """Live scoring job that also records an alert whenever a batch changes a score's band.

    Alerts compare the table versions immediately before and after a batch and are committed under
    that batch's label, so each alert is written exactly once, even across restarts.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rescore the affected providers and record an alert for each band change."""
        label = format_batch_label(batch_id)
        affected_df, new_scores_df = self._rescore(batch_df, label)
        # Filtering to many providers would need a shuffle, so read whole buckets in that case.
        # Unaffected providers have no new score and cannot trigger an alert.
        read_scores = (
            self._scores.read_buckets if fills_tasks(affected_df) else self._scores.read
        )
        changes_df = find_band_changes(
            read_scores(affected_df, before=label), new_scores_df, self._spec
        )
        self._alerts.add(changes_df.selectExpr(f"{batch_id}L AS batch_id", "*"), label)

    def alerts(self) -> DataFrame:
        """Return all alerts so far, each with the ID of the batch that triggered it."""
        return self._alerts.read()

    @cached_property
    def _alerts(self) -> VersionedTable:
        return VersionedTable(
            self._scores.spark, f"{self.workspace}/alerts", _ALERT_SCHEMA
        )
