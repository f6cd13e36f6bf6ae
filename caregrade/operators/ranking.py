"""Exact ranks and quantiles within groups of any size.

A plain window function sorts each group in a single task, and one group may contain every
provider. Here each group is split into value ranges. Row counts give each range its rank offset,
and the ranges are then ranked in parallel. An oversized range is subdivided until it is small
enough or contains a single value, whose rows all tie and need no sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from caregrade.functions.scores import to_fixed_point
from caregrade.operators.salting import with_salted_aggregate
from caregrade.sources.writers import materialize

ROWS_PER_TASK = 2_000_000

# Range widths as powers of two, in units of 1e-9: from about one score point down to one unit.
_WIDTH_BITS = (30, 20, 10, 0)
# monotonically_increasing_id() stores the row number within a partition in its low bits.
_ROW_BITS = 33


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``group_size`` and ``rank``, which is 1 plus the count of higher values in the group.

    Values are compared at nine decimal places. The value and group columns must not be null. The
    input is read several times, so it is materialized to a scratch table first.
    """
    binned_df = materialize(df, "ranked").selectExpr(
        "*",
        f"{to_fixed_point(value_col)} AS _ticks",
        "0L AS _above",
        "0L AS group_size",
        "true AS _crowded",
    )
    for width_bits in _WIDTH_BITS:
        binned_df = binned_df.withColumn("_range", shiftright("_ticks", width_bits))
        range_counts_df = materialize(
            _count_ranges(binned_df.filter("_crowded"), group_cols), "ranges"
        )
        binned_df = binned_df.join(
            range_counts_df, [*group_cols, "_range"], "left"
        ).selectExpr(
            *(f"`{column}`" for column in df.columns),
            "_ticks",
            "coalesce(_offset, _above) AS _above",
            "greatest(group_size, _parent_rows) AS group_size",
            f"coalesce(_rows > {rows_per_task}, false) AS _crowded",
        )
        if range_counts_df.filter(f"_rows > {rows_per_task}").isEmpty():
            break

    # A range that is still oversized has a single value, so salting it does not change the ranks.
    salt = when(col("_crowded"), xxhash64(*df.columns))
    # Spark sorts fastest on the first key, so lead with a hash that distinguishes the ranges.
    range_keys = (xxhash64(*group_cols, "_above"), *group_cols, "_above", salt)
    range_window = Window.partitionBy(*range_keys).orderBy(desc("_ticks"))
    rank = col("_above") + F.rank().over(range_window)
    return binned_df.select(*df.columns, "group_size", rank.alias("rank"))


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: materialize(
        df, "sorted"
    ),
) -> DataFrame:
    """Add ``position``, a zero-based global row number in the given order.

    The rows are sorted in parallel and materialized; only per-partition row counts are collected.
    """
    index_in_partition = monotonically_increasing_id() % 2**_ROW_BITS
    sorted_df = materialize_fn(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "position": index_in_partition}
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = np.cumsum(
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(-1, max(partition_sizes, default=0))
        ]
    )
    position = lit(offsets)[col("_part")] + col("position")
    return sorted_df.withColumn("position", position).drop("_part")


def with_scalable_row_number(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, a one-based row number within each non-null key, for groups of any size."""
    numbered_df = with_global_row_number(
        materialize(df, "unsorted"), [key_col, *order_by]
    )
    with_offset_df = with_salted_aggregate(
        numbered_df, key_col, "_first", F.min, col("position")
    )
    return with_offset_df.select(
        *df.columns, expr("int(position - _first + 1) AS place")
    )


def quantiles_of_ranked(value_col: str, fractions: Mapping[str, float]) -> list[str]:
    """Return SQL aggregates for exact, linearly interpolated quantiles of each group.

    They apply to the output of :func:`rank_in_groups`.
    """

    def value_at(position: str) -> str:
        return f"min(if(group_size - rank >= {position}, {value_col}, NULL))"

    quantile_exprs = []
    for name, fraction in fractions.items():
        position = f"({fraction}D * (group_size - 1))"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        quantile_exprs.append(
            f"{low} + ({position} - floor({position})) * ({high} - {low}) AS {name}"
        )
    return quantile_exprs


def _count_ranges(oversized_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each range's row count, rank offset within its group and parent range's row count."""
    parent_window = Window.partitionBy(*group_cols, "_above")
    cumulative_count = F.sum("_rows").over(parent_window.orderBy(desc("_range")))
    return (
        oversized_df.groupBy(*group_cols, "_above", "_range")
        .agg(count("*").alias("_rows"))
        .select(
            *group_cols,
            "_range",
            "_rows",
            (col("_above") + cumulative_count - col("_rows")).alias("_offset"),
            F.sum("_rows").over(parent_window).alias("_parent_rows"),
        )
    )
