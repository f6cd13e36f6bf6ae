"""Helpers for combining DataFrames and creating small constant ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caregrade.functions.sql import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Like :func:`union_all`, with a leading column that labels each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {label_column}", "*")
        for label, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its exact size."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Spark knows is empty, so it optimizes away joins and unions."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)
