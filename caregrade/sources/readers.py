"""Read source tables and validate them against their declared schemas.

A location is a Parquet path, or ``table:<name>`` for a table in the session's catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, unix_micros
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from caregrade.frames import union_with_label
from caregrade.sources.schemas import (
    COLUMN_POSITIONS,
    DATED_SOURCES,
    SCORING_SOURCES,
    SOURCE_SCHEMAS,
)

Sources = Mapping[str, DataFrame]

# Inclusive extract cutoff date per source; None means no extract is included.
ExtractDates = Mapping[str, dt.date | None]

CATALOG_PREFIX = "table:"


class SourceError(ValueError):
    """A source is missing or does not match its declared schema."""


def folder_locations(folder: str) -> dict[str, str]:
    """Map each source name to ``<folder>/<name>.parquet``."""
    return {name: f"{folder}/{name}.parquet" for name in SOURCE_SCHEMAS}


def resolve_location(target: str, name: str) -> str:
    """Return the location of a named table in a folder or in ``table:<database>``."""
    return (
        f"{target}.{name}" if target.startswith(CATALOG_PREFIX) else f"{target}/{name}"
    )


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or Parquet path without schema validation."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read and validate one source. Schema errors name the source and the offending column."""
    if name not in SOURCE_SCHEMAS:
        raise SourceError(
            f"unknown source {name!r}; expected one of {sorted(SOURCE_SCHEMAS)}"
        )
    try:
        df = read_location(spark, location)
    except AnalysisException as error:
        raise SourceError(f"source {name}: cannot read {location}") from error

    if name in COLUMN_POSITIONS:
        df = rename_columns_by_position(name, df, COLUMN_POSITIONS[name])
        _validate_source_schema(name, df.schema)
        return df
    df = _convert_timestamps_to_utc(df)
    _validate_source_schema(name, df.schema)
    return df.selectExpr(*SOURCE_SCHEMAS[name].names)


def read_sources(
    spark: SparkSession,
    locations: Mapping[str, str],
    names: Sequence[str] = SCORING_SOURCES,
) -> dict[str, DataFrame]:
    """Read and validate the named sources concurrently, since each requires a file listing."""
    missing = [name for name in names if name not in locations]
    if missing:
        raise SourceError(f"no location is given for {', '.join(missing)}")
    with ThreadPoolExecutor(max_workers=len(SOURCE_SCHEMAS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(read_source),
                spark,
                name,
                locations[name],
            )
            for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures, strict=True)}


def read_folder(
    spark: SparkSession, folder: str, names: Sequence[str] = SCORING_SOURCES
) -> dict[str, DataFrame]:
    """Read and validate the named sources from one folder."""
    return read_sources(spark, folder_locations(folder), names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate a single source from a folder."""
    return read_source(spark, name, folder_locations(folder)[name])


def rename_columns_by_position(
    name: str, df: DataFrame, positions: Mapping[str, int]
) -> DataFrame:
    """Rename a headerless extract's columns by position; unmapped ones become ``_c<position>``."""
    num_columns = len(df.columns)
    min_columns = max(positions.values()) + 1
    if num_columns < min_columns:
        raise SourceError(
            f"source {name}: has {num_columns} columns, needs at least {min_columns}"
        )
    names = {position: column for column, position in positions.items()}
    return df.toDF(
        *(names.get(position, f"_c{position}") for position in range(num_columns))
    )


def as_of(sources: Sources, extract_dates: ExtractDates) -> dict[str, DataFrame]:
    """Filter each source in ``extract_dates`` to snapshots on or before its cutoff date."""
    filtered = {
        name: sources[name].filter(col("snapshot_date") <= date)
        for name, date in extract_dates.items()
    }
    return {**sources, **filtered}


def get_latest_extract_dates(sources: Sources) -> ExtractDates:
    """Return the latest snapshot date of each dated source in ``sources``."""
    latest = {
        name: sources[name].agg(F.max("snapshot_date"))
        for name in DATED_SOURCES
        if name in sources
    }
    return dict(union_with_label(latest, "source").collect()) if latest else {}


def _convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert timestamps to ``TIMESTAMP_NTZ`` in UTC so the session time zone cannot shift dates."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    if not timestamp_columns:
        return df
    epoch = lit("1970-01-01").cast(TimestampNTZType())
    return df.withColumns(
        {
            name: timestamp_add("MICROSECOND", unix_micros(name), epoch)
            for name in timestamp_columns
        }
    )


def _validate_source_schema(name: str, actual_schema: StructType) -> None:
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    for field in SOURCE_SCHEMAS[name]:
        if field.name not in actual_types:
            raise SourceError(f"source {name}: column {field.name} is missing")
        if actual_types[field.name] != field.dataType:
            raise SourceError(
                f"source {name}: column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
