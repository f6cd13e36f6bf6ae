"""Add a group-level aggregate to every row, using salting to avoid skew.

A window function would put a whole group in one task. So would joining an aggregate back, since
adaptive query execution does not split a skewed join that has an aggregate on one side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64


def with_salted_aggregate(
    df: DataFrame,
    key_col: str,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over rows sharing a non-null ``key_col``.

    The salt is a hash of the whole row, so rows should be mostly distinct. ``agg_fn`` is applied
    per salt and then across salts, so it must support two-stage aggregation, as ``min``, ``max``
    and ``sum`` do.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(num_salts)))
    aggregated_df = (
        salted_df.groupBy(key_col, "_salt")
        .agg(agg_fn(value).alias(output_col))
        .withColumn(
            output_col, agg_fn(col(output_col)).over(Window.partitionBy(key_col))
        )
    )
    return salted_df.join(aggregated_df, [key_col, "_salt"]).drop("_salt")
