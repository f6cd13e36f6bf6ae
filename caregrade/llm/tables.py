"""Read and write tables on shared storage.

Materializing intermediate tables truncates lineage, and the data survives executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from caregrade.llm.settings import freeing_shuffles
from caregrade.sources.files import create_scratch_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_ROWS = 500_000

# A row may hold megabytes, so keep row groups small and check their size from the first row on.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table that lasts until the Spark application ends."""
    return save(df, f"{create_scratch_folder(df.sparkSession, name)}/{name}")


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow numeric table with this many rows is small enough to broadcast."""
    return rows <= _MAX_BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow numeric table if it is within the row limit.

    Larger tables use a shuffle join, where adaptive query execution can split skewed keys.
    """
    return broadcast(stored) if fits_broadcast(stored.count()) else stored


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: save(df, f"{folder}/{next(table_ids)}")
