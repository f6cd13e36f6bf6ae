"""Ingest streaming cost rows: quarantine invalid rows, then deduplicate and store the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from caregrade.frames import union_all
from caregrade.functions.sql import case_when
from caregrade.sources.schemas import SOURCE_SCHEMAS, build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.streaming.feeds import StreamingJob, format_batch_label

_COST_SCHEMA = SOURCE_SCHEMAS["cost_scores"]
_QUARANTINE_SCHEMA = StructType([*_COST_SCHEMA, StructField("outcome", StringType())])
_LEDGER_SCHEMA = build_schema(
    snapshot_date=DateType(), outcome=StringType(), row_count=LongType()
)

# Rows that match on these columns are duplicate deliveries of the same record.
_DEDUP_KEYS = ["provider_id", "specialty_id", "payer_group", "score", "snapshot_date"]

_REJECTION_REASON_EXPR = case_when(
    [
        ("provider_id IS NULL OR specialty_id IS NULL", "'bad_key'"),
        ("payer_group IS NULL OR payer_group = ''", "'bad_key'"),
        ("score IS NULL OR score NOT BETWEEN 0 AND 100", "'bad_score'"),
    ]
)


class CostIngestionJob(StreamingJob):
    """Maintain a clean cost table, a quarantine table and a ledger of row counts by outcome.

    Rows are deduplicated against the clean table rather than in streaming state, so duplicates
    are caught however late they arrive and memory use does not grow with the history.
    """

    def __init__(self, spark: SparkSession, workspace: str) -> None:
        super().__init__("cost_scores", workspace)
        self._clean = VersionedTable(
            spark, f"{workspace}/clean", _COST_SCHEMA, compact_after=None
        )
        self._quarantine = VersionedTable(
            spark, f"{workspace}/quarantine", _QUARANTINE_SCHEMA
        )
        self._ledger = VersionedTable(spark, f"{workspace}/ledger", _LEDGER_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route a micro-batch to the clean and quarantine tables and record its outcome counts."""
        label = format_batch_label(batch_id)
        checked_df = batch_df.selectExpr("*", f"{_REJECTION_REASON_EXPR} AS outcome")
        self._quarantine.add(checked_df.filter("outcome IS NOT NULL"), label)
        accepted_df = self._clean.add(
            self._unseen(checked_df.filter("outcome IS NULL")), label
        )
        self._ledger.add(_count_batch_outcomes(checked_df, accepted_df), label)

    def clean(self) -> DataFrame:
        """Return the accepted rows."""
        return self._clean.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid rows, with the rejection reason in ``outcome``."""
        return self._quarantine.read()

    def outcomes(self) -> DataFrame:
        """Return cumulative row counts by snapshot date and outcome."""
        total = F.sum("row_count").alias("row_count")
        return self._ledger.read().groupBy("snapshot_date", "outcome").agg(total)

    def _unseen(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows, keeping the earliest, and drop those already in the clean table.

        Clean files are sorted by snapshot date, so predicate pushdown skips other snapshots.
        """
        dates = [
            row.snapshot_date
            for row in valid_df.select("snapshot_date").distinct().collect()
        ]
        existing_df = self._clean.read().filter(col("snapshot_date").isin(dates))
        return (
            valid_df.groupBy(*_DEDUP_KEYS)
            .agg(F.min("loaded_at").alias("loaded_at"))
            .join(existing_df, _DEDUP_KEYS, "anti")
            .sortWithinPartitions("snapshot_date")
        )


def _count_batch_outcomes(checked_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Count a batch's rows by snapshot date and outcome; valid rows not accepted are duplicates."""
    outcomes_df = union_all(
        [
            checked_df.select("snapshot_date", "outcome"),
            accepted_df.selectExpr("snapshot_date", "'accepted' AS outcome"),
        ]
    )
    return (
        outcomes_df.groupBy("snapshot_date")
        .agg(
            expr("count_if(outcome = 'bad_key') AS bad_key"),
            expr("count_if(outcome = 'bad_score') AS bad_score"),
            expr("count_if(outcome = 'accepted') AS accepted"),
            expr(
                "count_if(outcome IS NULL) - count_if(outcome = 'accepted') AS duplicate"
            ),
        )
        .unpivot("snapshot_date", None, "outcome", "row_count")
        .filter("row_count > 0")
    )
