"""Expand rows with a null payer to the standard payer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caregrade.functions.sql import array, literal


def split_by_payer(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a null payer and the rows with a non-null payer."""
    return df.filter("payer_group IS NULL"), df.filter("payer_group IS NOT NULL")


def expand_payers(df: DataFrame, payers: Sequence[str]) -> DataFrame:
    """Explode every row into one row per payer."""
    return df.withColumn("payer_group", expr(f"explode({array(map(literal, payers))})"))


def complete_payers(df: DataFrame, payers: Sequence[str]) -> DataFrame:
    """Explode each row with a null payer into one row per payer, in a single pass.

    Other rows pass through unchanged, so a provider with two payers keeps just those two.
    """
    payers_expr = (
        f"if(payer_group IS NULL, {array(map(literal, payers))}, array(payer_group))"
    )
    return df.withColumn("payer_group", expr(f"explode({payers_expr})"))
