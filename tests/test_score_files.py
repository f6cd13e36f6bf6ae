"""Tests that score tables write Parquet statistics only for columns useful for data skipping."""

import pyarrow.parquet as pq
import pytest

from caregrade.sources.writers import create_scratch_database, write_table
from tests.building import create_df
from tests.comparing import collect_rows

SCHEMA = "provider_id long, category_key long, payer_group string, care_level int, score double"
ROWS = [(1, 7, "001", 2, 0.5), (2, 7, None, None, 0.25), (3, 8, "003", 1, None)]


def get_columns_with_min_max(df) -> set[str]:
    [file_uri] = df.inputFiles()
    column_chunks = pq.read_metadata(file_uri).row_group(0).to_dict()["columns"]
    return {
        c["path_in_schema"]
        for c in column_chunks
        if (c["statistics"] or {}).get("has_min_max")
    }


@pytest.mark.parametrize("in_catalog", [False, True])
def test_only_lookup_columns_have_min_max_stats_but_all_are_filterable(
    spark, tmp_path, in_catalog
):
    prefix = (
        f"table:{create_scratch_database(spark, 'test')}."
        if in_catalog
        else f"{tmp_path}/"
    )
    stored_df = write_table(
        create_df(spark, SCHEMA, ROWS).coalesce(1), f"{prefix}scores"
    )
    assert get_columns_with_min_max(stored_df) == {
        "provider_id",
        "category_key",
        "score",
    }
    expected = {
        "payer_group = '003'": [(3,)],
        "payer_group IS NULL": [(2,)],
        "care_level > 1": [(1,)],
        "care_level IS NOT NULL": [(1,), (3,)],
    }
    assert {
        predicate: collect_rows(stored_df.filter(predicate), "provider_id")
        for predicate in expected
    } == expected


def test_other_tables_have_min_max_stats_for_all_columns(spark, tmp_path):
    df = create_df(spark, SCHEMA, ROWS).drop("provider_id").coalesce(1)
    assert get_columns_with_min_max(write_table(df, f"{tmp_path}/other")) == set(
        df.columns
    )
