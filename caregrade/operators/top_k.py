"""Top-k rows and top-k means per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from caregrade.frames import union_all


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``place`` column with the 1-based row number within each group.

    Each group is sorted in a single task, so use this only when group sizes are bounded;
    otherwise use :func:`top_k`.
    """
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so each task emits at most ``k`` rows
    per group, even for skewed groups.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return with_row_number(df, group_cols, order_by).filter(f"place <= {k}")


def mean_of_top_k(value_col: str, k: int) -> str:
    """Build a SQL aggregate that averages ``value_col`` over rows with ``place <= k``."""
    return f"avg(if(place <= {k}, {value_col}, NULL))"


def top_k_means(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k_by_column: Mapping[str, int | None],
) -> DataFrame:
    """Compute ``value_count`` and the mean of the ``k`` highest values for each group.

    ``k_by_column`` maps each output column to its ``k``, or to ``None`` to average all values.
    Nulls are ignored, ties count separately, and groups with fewer than ``k`` values use them all.
    """
    values_df = df.select(*group_cols, col(value_col).cast("double").alias("_value"))
    totals_df = values_df.groupBy(*group_cols).agg(
        expr("count(_value) AS _n"), expr("avg(_value) AS _mean")
    )
    max_k = max((k for k in k_by_column.values() if k is not None), default=1)
    top_df = top_k(
        values_df.filter("_value IS NOT NULL"), group_cols, [desc("_value")], max_k
    )
    mean_exprs = (
        expr("max(_mean)" if k is None else mean_of_top_k("_value", k)).alias(name)
        for name, k in k_by_column.items()
    )
    return (
        union_all([totals_df, top_df])
        .groupBy(*group_cols)
        .agg(F.max("_n").alias("value_count"), *mean_exprs)
    )
