from unittest import mock

import pytest

from caregrade.llm import row_lists, tables
from caregrade.llm.batches import row_id_column
from caregrade.llm.row_lists import listed_rows, split_by_bloom_filter, unlisted_rows
from tests.comparing import collect_rows
from tests.llm.corpora import table

LISTED_ROWS = [
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
    (2, None),
    (3, "long " * 100_000),
]
UNLISTED_ROWS = [(None, None), (1, "same id"), (4, ""), (5, "twice"), (5, "twice")]


def create_df_with_row_identity(spark, rows):
    return table(spark, "doc_id long, text string", rows).select(
        row_id_column(), "doc_id", "text"
    )


def create_numbered_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id AS doc_id", "string(id) AS text")


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    if plan.nodeName() != "Exchange":
        return child_total
    return child_total + plan.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_splits_rows_exactly_below_and_above_broadcast_threshold(spark, broadcast_rows):
    df = create_df_with_row_identity(spark, LISTED_ROWS + UNLISTED_ROWS)
    lookup_df = (
        create_df_with_row_identity(spark, LISTED_ROWS)
        .selectExpr("identity", "7 AS entry")
        .distinct()
    )
    with mock.patch.object(tables, "_MAX_BROADCAST_ROWS", broadcast_rows):
        matched_df = listed_rows(df, lookup_df)
        unmatched_df = unlisted_rows(df, lookup_df)
        assert unlisted_rows(df, lookup_df.limit(0)).count() == len(
            LISTED_ROWS + UNLISTED_ROWS
        )
        assert unlisted_rows(df.limit(0), lookup_df).count() == 0
    assert collect_rows(matched_df, "doc_id", "text", "entry") == [
        (*row, 7) for row in LISTED_ROWS
    ]
    assert collect_rows(unmatched_df, "doc_id", "text") == UNLISTED_ROWS
    assert unmatched_df.columns == df.columns


def test_saturated_bloom_filter_passes_all_rows_without_changing_result(spark):
    df = create_numbered_df(spark, 9000).select(row_id_column(), "doc_id")
    lookup_df = df.filter("doc_id >= 3000").select("identity")
    with (
        mock.patch.object(tables, "_MAX_BROADCAST_ROWS", 0),
        mock.patch.object(row_lists, "_MAX_BLOCKS", 1),
    ):
        assert [
            split_df.count() for split_df in split_by_bloom_filter(df, lookup_df, 6000)
        ] == [9000, 0]
        assert collect_rows(unlisted_rows(df, lookup_df), "doc_id") == [
            (n,) for n in range(3000)
        ]


@pytest.mark.parametrize(
    ("part", "count", "lowest"),
    [(listed_rows, 600_000, 0), (unlisted_rows, 1_400_000, 600_000)],
)
def test_lookup_too_large_to_broadcast_shuffles_few_unmatched_rows(
    spark, part, count, lowest
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = create_numbered_df(session, 2_000_000).select(row_id_column(), "doc_id")
    lookup_df = df.filter("doc_id < 600000").select("identity")
    summary_df = part(df, lookup_df).selectExpr("count(*)", "min(doc_id)")
    assert summary_df.collect() == [(count, lowest)]
    num_unmatched_shuffled = (
        count_shuffled_rows(summary_df._jdf.queryExecution().executedPlan())
        - 2 * 600_000
    )
    assert 0 <= num_unmatched_shuffled < 0.01 * 1_400_000
