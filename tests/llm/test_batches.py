from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from caregrade.llm.batches import (
    _release_memory_after,
    repartition_by_group,
    map_groups,
    iter_slice_bounds,
)
from caregrade.llm.settings import CORPUS_SETTINGS
from caregrade.llm.simhash import group_simhashes, simhash_texts
from caregrade.llm.tables import broadcast_if_small, working_tables
from caregrade.sources import files
from tests.comparing import collect_rows
from tests.llm.corpora import collect_column_by_id, create_documents_df


def test_slice_bounds_cover_all_rows_within_size_and_row_limits():
    sizes = np.array([0, 0, 0, 0, 6, 4, 1, 99, 0])
    assert list(iter_slice_bounds(sizes, 10, 3)) == [
        (0, 3),
        (3, 6),
        (6, 7),
        (7, 8),
        (8, 9),
    ]


def test_map_groups_streams_large_group_in_sorted_batches(spark):
    def summarize_group(key, batches):
        batch_stats = [(batch["id"].to_numpy(), batch.nbytes) for batch in batches]
        ids = np.concatenate([ids for ids, _ in batch_stats])
        within_size_limit = max(size for _, size in batch_stats) < 10 * 2**20
        yield {
            "key": [key],
            "rows": [len(ids)],
            "fine": [within_size_limit and bool((np.diff(ids) > 0).all())],
        }

    df = spark.range(30_000).selectExpr(
        "least(id, 2) AS key", "id", "repeat('x', 1000) AS pad"
    )
    groups_df = map_groups(
        df, ["key", "id"], "key long, rows long, fine boolean", summarize_group
    )
    assert collect_rows(groups_df) == [(0, 1, True), (1, 1, True), (2, 29_998, True)]


def test_partition_count_scales_with_group_count(spark):
    assert (
        repartition_by_group(spark.range(400), "id", 400).rdd.getNumPartitions() == 100
    )


def test_only_small_tables_are_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for n_rows, is_broadcast in ((500_000, True), (500_001, False)):
        joined_df = session.range(9).join(
            broadcast_if_small(session.range(n_rows)), "id"
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == is_broadcast


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "test") as materialize:
        materialized_df = materialize(spark.range(5))
        assert materialized_df.agg(F.sum("id")).first()[0] == 10
        paths = materialized_df.inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_session_conf_is_not_modified_when_corpus_settings_are_already_set(spark):
    session = spark.newSession()
    for setting in CORPUS_SETTINGS.items():
        session.conf.set(*setting)
    with mock.patch.object(type(session.conf), "set", side_effect=AssertionError):
        groups_df = group_simhashes(
            simhash_texts(create_documents_df(session, ["same", "Same", "other"]))
        )
        assert collect_column_by_id(groups_df, "component_id") == [0, 0, 2]


def test_task_releases_arrow_memory_after_last_result():
    with mock.patch("pyarrow.default_memory_pool") as mock_pool:
        mock_release = mock_pool.return_value.release_unused
        assert [mock_release.call_count for _ in _release_memory_after("ab")] == [0, 0]
    assert mock_release.call_count == 1
