"""Helpers for building DataFrames and Parquet files from inline test data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregrade.frames import create_local_df
from caregrade.sources.schemas import SOURCE_SCHEMAS

Tables = Mapping[str, Sequence[tuple]]


def make_extract_metadata(
    month: int, days_later: int = 0
) -> tuple[dt.date, dt.datetime]:
    """Return the ``snapshot_date`` and ``loaded_at`` for a row in the given month's extract."""
    return dt.date(2025, month, 1), dt.datetime(2025, month, 1, 6) + dt.timedelta(
        days_later
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def source(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the named source's declared schema."""
    return create_local_df(spark, rows, SOURCE_SCHEMAS[name])


def to_source_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table in the source's file layout; the patient extract is headerless."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    if name != "patient_scores":
        return table
    null_columns = [
        pa.nulls(len(rows), pa.int32() if i == 4 else pa.string()) for i in range(1, 7)
    ]
    return pa.table(
        [table[0], *null_columns, table[1]], names=[f"_c{i}" for i in range(8)]
    )


def write_sources(folder: Path, tables: Tables, on_top_of: str | None = None) -> str:
    """Write every source as Parquet, combining rows from ``tables`` and the ``on_top_of`` folder.

    Sources with no rows in either are written as empty tables.
    """
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        parts = [to_source_table(name, tables.get(name, []))]
        if on_top_of:
            parts.append(
                pq.read_table(f"{on_top_of}/{name}.parquet").cast(parts[0].schema)
            )
        pq.write_table(pa.concat_tables(parts), folder / f"{name}.parquet")
    return str(folder)
