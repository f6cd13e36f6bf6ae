import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caregrade.operators.sifting import bloom_prefilter
from caregrade.sources.versioned import VersionedTable
from tests.building import create_df
from tests.comparing import collect_rows
from tests.stopping import Stopped, stop_at_commit

SCHEMA = "name string, amount long"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: VersionedTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), **options
    )


def test_new_table_is_empty(table):
    assert (table().labels(), collect_rows(table().read())) == ([], [])


def test_append_is_idempotent_per_label(table, rows):
    table().add(rows(("a", 1)), "first")
    retried_df = table().add(rows(("a", 9)), "first")
    table().add(rows(("a", 1)))
    table().add(rows(("a", 1)))
    assert collect_rows(retried_df) == [("a", 1)]
    assert collect_rows(table().read()) == [("a", 1)] * 3


def test_label_must_be_path_safe(table, rows):
    with pytest.raises(ValueError, match="label"):
        table().add(rows(("a", 1)), "../elsewhere")


def test_uncommitted_files_are_ignored(table, rows):
    table().overwrite(rows(("a", 1)))
    with stop_at_commit("table"), pytest.raises(Stopped):
        table().add(rows(("b", 2)), "second")
    assert collect_rows(table().read()) == [("a", 1)]

    table().add(rows(("b", 2)), "second")
    assert collect_rows(table().read()) == [("a", 1), ("b", 2)]


def test_keyed_writes_match_dict_model_across_compactions(table, rows):
    rng = random.Random(3)
    keyed_table = table(keys=["name"], compact_after=3, buckets=2)
    model, snapshots = {}, []
    for step in range(8):
        snapshots.append(
            sorted((row for key_rows in model.values() for row in key_rows), key=repr)
        )
        changed_keys = rng.sample([None, "", "a", "b", "c"], 3)
        model |= {name: [(name, step)] * rng.randrange(3) for name in changed_keys}
        new_rows = [row for name in changed_keys for row in model[name]]
        keyed_table.add(
            rows(*new_rows),
            f"step-{step}",
            replacing=rows(*((name, 0) for name in changed_keys)),
        )

    assert sorted(collect_rows(keyed_table.read()), key=repr) == sorted(
        sum(model.values(), []), key=repr
    )
    for step, snapshot in enumerate(snapshots):
        assert (
            sorted(collect_rows(keyed_table.read(before=f"step-{step}")), key=repr)
            == snapshot
        )

    active_dirs = {
        Path(file).parents[1].name for file in keyed_table.read().inputFiles()
    }
    superseded_dirs = [Path(folder) for folder in keyed_table.superseded_folders()]
    assert superseded_dirs and all(
        f.is_dir() and f.name not in active_dirs for f in superseded_dirs
    )


def test_upsert_writes_only_incoming_keys(table, rows):
    def sum_amounts(merged_df):
        return merged_df.groupBy("name").agg(F.sum("amount").alias("amount"))

    keyed_table = table(keys=["name"])
    keyed_table.upsert(rows(("a", 1), ("b", 2)), sum_amounts)
    written_df = keyed_table.upsert(rows(("b", 10), ("b", 10), ("c", 5)), sum_amounts)
    assert collect_rows(written_df) == [("b", 22), ("c", 5)]
    assert collect_rows(keyed_table.read()) == [("a", 1), ("b", 22), ("c", 5)]


def test_only_modified_bucket_is_compacted(table, rows, tmp_path):
    initial_rows = [(f"n{i}", 0) for i in range(40)]
    table(keys=["name"], buckets=4).overwrite(rows(*initial_rows))
    reopened_table = table(keys=["name"], compact_after=2, buckets=9)
    for amount in (1, 2):
        reopened_table.add(rows(("n0", amount)))

    assert len(list(tmp_path.glob("table/*-full-*/_bucket=*"))) == 4
    [compacted_dir] = tmp_path.glob("table/*-fold-*/_bucket=*")
    single_key_df = reopened_table.read(only=rows(("n0", 0)).select("name"))
    assert {Path(file).parts[-3:-1] for file in single_key_df.inputFiles()} == {
        compacted_dir.parts[-2:]
    }
    assert collect_rows(single_key_df) == [("n0", 2)]
    assert collect_rows(reopened_table.read()) == sorted([("n0", 2), *initial_rows[1:]])


def test_appended_rows_are_compacted_at_most_once(spark, table, rows, tmp_path):
    append_table = table(compact_after=2)
    for amount in range(5):
        append_table.add(rows(("a", amount)))
    compacted_dirs = sorted(tmp_path.glob("table/*-fold-*/_bucket=0"))
    assert [
        collect_rows(spark.read.parquet(str(path)), "amount") for path in compacted_dirs
    ] == [
        [(0,), (1,)],
        [(2,), (3,)],
    ]
    assert collect_rows(append_table.read()) == [("a", amount) for amount in range(5)]


def test_bulk_write_preserves_input_partitioning(spark, table, tmp_path):
    def make_sequential_df(num_rows, amount):
        return spark.range(0, num_rows, 1, 3).selectExpr(
            "'n' || id AS name", f"{amount}L AS amount"
        )

    keyed_table = table(keys=["name"], buckets=2)
    keyed_table.overwrite(make_sequential_df(120, 0), bulk=True)
    keyed_table.add(make_sequential_df(90, 1), bulk=True)
    assert len(list(tmp_path.glob("table/*/_bucket=*/part-*"))) == 2 * 3 * 2
    assert collect_rows(keyed_table.read()) == sorted(
        (f"n{i}", int(i < 90)) for i in range(120)
    )
    assert keyed_table.scan_buckets().count() == 120 + 90


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    ids_df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    keys_df = ids_df.filter("id IS NULL OR id % 4 = 0")
    filtered_df = bloom_prefilter(ids_df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 50_100


def test_rows_replaced_by_large_deltas_are_prefiltered_before_join(spark, table):
    def make_random_df(num_rows, seed):
        name_expr = "string(nullif(id div 50, 0)) AS name"
        return spark.range(num_rows).selectExpr(
            name_expr, f"xxhash64(id, {seed}) AS amount"
        )

    base_df = make_random_df(200_000, 1)
    delta1_df = make_random_df(150_000, 2)
    delta2_df = make_random_df(100_000, 3)
    delta2_df = delta2_df.filter("name IS NOT NULL")
    keyed_table = table(keys=["name"], buckets=2, many_per_key=True)
    keyed_table.overwrite(base_df)
    keyed_table.add(delta1_df)
    keyed_table.add(delta2_df, replacing=create_df(spark, "name string", [("3999",)]))

    unchanged_df = base_df.filter("int(name) BETWEEN 3000 AND 3998")
    expected_df = unchanged_df.union(
        delta1_df.filter("name IS NULL OR int(name) >= 2000")
    ).union(delta2_df)
    assert keyed_table.read().toArrow().sort_by("amount").to_pydict() == (
        expected_df.toArrow().sort_by("amount").to_pydict()
    )
    physical_plan = keyed_table.read()._jdf.queryExecution().executedPlan().toString()
    assert re.search("LeftAnti(?s:.*)BroadcastHashJoin.*LeftSemi", physical_plan)


def test_unkeyed_table_stores_rows_without_extra_columns(spark, table, rows):
    stored_df = table().overwrite(rows(("a", 1)))
    assert spark.read.parquet(*stored_df.inputFiles()).columns == ["name", "amount"]
    assert collect_rows(table().add(rows())) == []
    assert collect_rows(table().read()) == [("a", 1)]
