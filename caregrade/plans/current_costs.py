"""Maintain the current cost per provider, specialty and payer by upserting dated extracts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_date, trunc

from caregrade.functions.sql import all_of
from caregrade.sources.schemas import SOURCE_SCHEMAS
from caregrade.sources.versioned import VersionedTable
from caregrade.spec import GRAIN_KEYS

_KEYS = GRAIN_KEYS["payer"]
_HAS_COMPLETE_KEY = all_of(f"{key} IS NOT NULL" for key in _KEYS)


class CurrentCosts:
    """The current costs table, plus a quarantine table for rows with a null key column."""

    def __init__(
        self, spark: SparkSession, workspace: str, buckets: int | None = None
    ) -> None:
        schema = SOURCE_SCHEMAS["cost_scores"]

        def open_table(name: str, keys: Sequence[str]) -> VersionedTable:
            return VersionedTable(
                spark, f"{workspace}/{name}", schema, keys, buckets=buckets
            )

        self._current = open_table("current_costs", _KEYS)
        self._quarantine = open_table("quarantine", schema.names)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert one batch of cost scores.

        The result is independent of arrival order and the quarantine is deduplicated, so
        batches may arrive late, overlap or be replayed.
        """
        df = batch_df.select(*self._current.schema.names)
        self._quarantine.add(df.filter(f"NOT {_HAS_COMPLETE_KEY}").distinct())
        self._current.upsert(df.filter(_HAS_COMPLETE_KEY), combine=current_rows)

    def read(self) -> DataFrame:
        """Return the current score and its extract date per provider, specialty and payer."""
        return self._current.read().drop("loaded_at")

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined rows."""
        return self._quarantine.read()


def current_rows(cost_scores: DataFrame) -> DataFrame:
    """Deduplicate by key, preferring the latest extract, then latest load, then highest score.

    Null keys are grouped like any other value.
    """
    latest_record = F.max(struct("snapshot_date", "loaded_at", "score")).alias("winner")
    return cost_scores.groupBy(*_KEYS).agg(latest_record).select(*_KEYS, "winner.*")


def iter_quarterly_batches(cost_scores: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar quarter of ``loaded_at``, in chronological order."""
    quarter_starts = (
        cost_scores.select(trunc(to_date("loaded_at"), "quarter")).distinct().collect()
    )
    for (quarter_start,) in sorted(quarter_starts):
        start_ts = f"TIMESTAMP_NTZ'{quarter_start}'"
        yield cost_scores.filter(
            f"loaded_at >= {start_ts} AND loaded_at < {start_ts} + INTERVAL 3 MONTHS"
        )
