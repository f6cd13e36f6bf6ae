"""Audits of changes between consecutive cost extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
)
from pyspark.sql.types import BinaryType, DateType, StringType

from caregrade.functions.sketches import hll_sketch
from caregrade.functions.sql import array
from caregrade.sources.schemas import build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.spec import GRAIN_KEYS

_EXTRACT_KEYS = ("payer_group", "snapshot_date")
_BIN_STARTS = range(1, 101, 10)


def compute_cost_drift(cost_scores: DataFrame) -> DataFrame:
    """Compute each extract's population stability index (PSI) against the payer's previous one.

    Valid scores are bucketed into ten bins. Add-one smoothing keeps an empty bin from making
    the index infinite.
    """
    bin_shares = array(
        f"(count_if(score BETWEEN {start} AND {start + 9}) + 1) / (count(*) + {len(_BIN_STARTS)})"
        for start in _BIN_STARTS
    )
    psi_terms = "zip_with(shares, previous_shares, (p, q) -> (p - q) * ln(p / q))"
    payer_window = Window.partitionBy("payer_group").orderBy("snapshot_date")
    return (
        cost_scores.filter("payer_group IS NOT NULL AND score BETWEEN 1 AND 100")
        .groupBy(*_EXTRACT_KEYS)
        .agg(
            count("*").alias("row_count"),
            avg("score").alias("mean_score"),
            expr(f"{bin_shares} AS shares"),
        )
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(payer_window),
                "previous_shares": lag("shares").over(payer_window),
            }
        )
        .selectExpr(
            "* EXCEPT (shares, previous_shares)",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS drift",
        )
    )


def find_cost_jumps(cost_scores: DataFrame, threshold: int = 25) -> DataFrame:
    """Find cost scores that change by at least ``threshold`` between consecutive extracts.

    Each (provider, specialty, payer) series is first aggregated to its maximum score per
    extract, which bounds the window partition size by the number of extract dates.
    """
    series_keys = GRAIN_KEYS["payer"]
    series_window = Window.partitionBy(*series_keys).orderBy("snapshot_date")
    return (
        cost_scores.dropna(subset=[*series_keys, "score"])
        .groupBy(*series_keys, "snapshot_date")
        .agg(F.max("score").alias("score"))
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(series_window),
                "previous_score": lag("score").over(series_window),
            }
        )
        .filter(f"abs(bigint(score) - previous_score) >= {threshold}")
    )


class ProviderSketchStore:
    """Persisted HyperLogLog sketches of the distinct providers per payer and extract.

    Cumulative counts are computed by merging sketches, so old extracts are never rescanned.
    Late-arriving or duplicate rows can be added at any time without double-counting providers.
    """

    _SCHEMA = build_schema(
        payer_group=StringType(), snapshot_date=DateType(), providers=BinaryType()
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sketches = VersionedTable(spark, path, self._SCHEMA)

    def add(self, cost_scores: DataFrame) -> None:
        """Build and store sketches for a new batch of cost rows."""
        sketches_df = (
            cost_scores.dropna(subset=["provider_id", "payer_group"])
            .groupBy(*_EXTRACT_KEYS)
            .agg(expr(f"{hll_sketch('provider_id')} AS providers"))
        )
        self._sketches.add(sketches_df)

    def estimate(self) -> DataFrame:
        """Estimate each payer's distinct providers, both per extract and cumulatively."""
        cumulative_window = Window.partitionBy("payer_group").orderBy("snapshot_date")
        return (
            self._sketches.read()
            .groupBy(*_EXTRACT_KEYS)
            .agg(hll_union_agg("providers").alias("providers"))
            .select(
                *_EXTRACT_KEYS,
                hll_sketch_estimate("providers").alias("extract_providers"),
                hll_sketch_estimate(
                    hll_union_agg("providers").over(cumulative_window)
                ).alias("cumulative_providers"),
            )
        )
