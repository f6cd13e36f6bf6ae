"""Track daily volume and data quality metrics for the cost feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from caregrade.frames import union_all
from caregrade.sources.schemas import build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.streaming.feeds import StreamingJob, format_batch_label

LATE_AFTER_DAYS = 30

_TOTAL_COLUMNS = ("row_count", "late_rows", "null_scores", "score_sum")
_SCHEMA = build_schema(
    load_date=DateType(),
    payer_group=StringType(),
    **dict.fromkeys(_TOTAL_COLUMNS, LongType()),
    mean_score=DoubleType(),
)


class FeedMonitor(StreamingJob):
    """Streaming job that counts the cost feed's rows, late rows and null scores by day and payer.

    Each batch is added to the persisted totals, so out-of-order rows are never dropped.
    The table has one row per day and payer regardless of volume, so it is overwritten in full.
    """

    def __init__(self, spark: SparkSession, workspace: str) -> None:
        super().__init__("cost_scores", workspace)
        self._table = VersionedTable(spark, f"{workspace}/daily", _SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the daily metrics."""
        increments_df = batch_df.selectExpr(
            "date(loaded_at) AS load_date",
            "payer_group",
            "1L AS row_count",
            f"bigint(datediff(date(loaded_at), snapshot_date) >= {LATE_AFTER_DAYS}) AS late_rows",
            "bigint(score IS NULL) AS null_scores",
            "bigint(score) AS score_sum",
        )
        metrics_df = (
            union_all([increments_df, self._table.read()])
            .groupBy("load_date", "payer_group")
            .agg(*(F.sum(column).alias(column) for column in _TOTAL_COLUMNS))
            .selectExpr(
                "*", "try_divide(score_sum, row_count - null_scores) AS mean_score"
            )
        )
        self._table.overwrite(metrics_df, format_batch_label(batch_id))

    def read(self) -> DataFrame:
        """Return the daily metrics as of the last committed batch."""
        return self._table.read().drop("score_sum")
