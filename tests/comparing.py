"""Helpers for comparing query results, ignoring row order but counting duplicates."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caregrade.definitions import build_definition_sql
from caregrade.layout import SCORE_KEY
from caregrade.sources.schemas import SOURCE_SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB SQL statement against the source tables in a folder."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, folder: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB."""
    return run_sql(build_definition_sql(name), folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_scores(published_df: DataFrame) -> dict[tuple, float]:
    """Composite scores by provider, category key and payer, which must not repeat."""
    rows = collect_rows(published_df, *SCORE_KEY, "composite_score")
    scores = {row[:-1]: row[-1] for row in rows}
    assert len(scores) == len(rows)
    return scores


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates, with a tolerance for doubles."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if field.type == pa.float64():
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-11, atol=1e-11, err_msg=field.name
            )
        else:
            assert left.equals(right), _describe_first_difference(
                actual, expected, field.name
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{left} != {right}" for left, right in pairs if left[column] != right[column]
    )
