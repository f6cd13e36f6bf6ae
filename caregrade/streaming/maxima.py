"""Incrementally maintain a pillar's maximum value per key from a stream of source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from caregrade.functions import pillar_values as values
from caregrade.operators.scoring import cast_to_storage_types
from caregrade.sources.schemas import SOURCE_SCHEMAS, build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.spec import Pillar
from caregrade.streaming.feeds import StreamingJob, format_batch_label


class PillarMaxima(StreamingJob):
    """Streaming job that maintains a table of one pillar's maximum value and row count per key.

    There is one key per table row and keys never expire, so the table itself serves as the state.
    Each batch is merged with the existing rows for its keys, reading only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        workspace: str,
        pillar: Pillar,
        buckets: int | None = None,
    ) -> None:
        super().__init__(pillar.source, workspace)
        self._pillar = pillar
        source_schema = SOURCE_SCHEMAS[pillar.source]
        schema = build_schema(
            **{key: source_schema[key].dataType for key in pillar.keys},
            **{pillar.name: pillar.value_type},
            row_count=LongType(),
        )
        path = f"{workspace}/maxima"
        self._table = VersionedTable(spark, path, schema, pillar.keys, buckets=buckets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, dropping rows with null keys because they can never match."""
        pillar = self._pillar
        updates_df = batch_df.dropna(subset=list(pillar.keys)).selectExpr(
            *pillar.keys,
            f"{values.prepare_score(pillar)} AS `{pillar.name}`",
            "1L AS row_count",
        )
        self._table.upsert(updates_df, self._combine, format_batch_label(batch_id))

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return cast_to_storage_types(self._table.read(), [self._pillar])

    def _combine(self, df: DataFrame) -> DataFrame:
        column = f"`{self._pillar.name}`"
        return df.groupBy(*self._pillar.keys).agg(
            expr(f"{values.max_value(self._pillar, column)} AS {column}"),
            F.sum("row_count").alias("row_count"),
        )
