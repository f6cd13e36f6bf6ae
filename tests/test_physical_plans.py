"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from caregrade import ScoringPlan
from caregrade.audits.release import compute_published_counts
from caregrade.audits.spot_checks import drill_down_stage
from caregrade.catalog import QUERIES
from caregrade.operators.partitioning import (
    SCORE_TABLE_GROWTH_FACTOR,
    estimate_partition_count,
)
from caregrade.plans.incremental import get_distinct_providers
from caregrade.sources.readers import read_folder

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's plan text. AQE is off as it hides codegen."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    yield get_plan_text
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def plan(spark, small_folder):
    return ScoringPlan.from_folder(spark, small_folder)


def test_scoring_avoids_python_udfs_cross_joins_and_single_partitions(plan, explain):
    plan_text = explain(plan.published)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )


def test_scores_are_aggregated_per_bucket_before_ranking_per_provider(plan, explain):
    _, provider_window, bucket_window = re.split(
        r"\bWindow \[", explain(plan.office_visit_scores)
    )
    assert re.search(
        r"Exchange hashpartitioning(?s:.*)Aggregate.*_lane", provider_window
    )
    assert "_lane" in bucket_window.splitlines()[0]
    assert "explode(_specialties" in bucket_window.split("Exchange hashpartitioning")[0]


def test_exploded_rows_are_never_shuffled_or_aggregated(plan, explain):
    above_last_shuffle = explain(plan.category_scores).split(
        "Exchange hashpartitioning"
    )[0]
    assert "explode(_specialties" in above_last_shuffle
    assert not re.search("Aggregate|Sort", above_last_shuffle)


def test_large_sources_are_scanned_once_with_column_pruning(plan, explain):
    scans = re.findall(
        r"/(\w+_scores)\.parquet.*ReadSchema: struct<(.*)>", explain(plan.published)
    )
    assert sorted(
        (table, re.findall(r"(\w+):", columns)) for table, columns in scans
    ) == [
        ("aoc_scores", ["provider_id", "score"]),
        ("cost_scores", ["provider_id", "specialty_id", "payer_group", "score"]),
        (
            "experience_scores",
            ["provider_id", "category_key", "category_name", "score"],
        ),
        ("patient_scores", ["_c0", "_c7"]),
        ("quality_scores", ["provider_id", "score"]),
    ]


def test_cost_scores_are_scanned_once_in_final_aqe_plan(plan):
    published_df = plan.published
    published_df.collect()
    plan_text = published_df._jdf.queryExecution().executedPlan().toString()
    final_plan = plan_text.split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*payer_group", final_plan)) == 1


def test_provider_subset_is_semi_joined_before_aggregation(plan, explain):
    provider_ids_df = get_distinct_providers(plan.sources["providers"].limit(3))
    lines = explain(
        ScoringPlan(plan.sources, only=provider_ids_df).published
    ).splitlines()
    for table in ("cost_scores", "experience_scores", "aoc_scores"):
        scan_indices = [
            i for i, line in enumerate(lines) if f"/{table}.parquet" in line
        ]
        assert scan_indices
        for scan_index in scan_indices:
            agg_index = max(i for i in range(scan_index) if "partial_" in lines[i])
            assert re.search(
                r"\[provider_id.*LeftSemi", "\n".join(lines[agg_index:scan_index])
            )


def test_drill_down_pushes_filters_to_large_scans(plan, explain):
    filters = {"provider_id": "7", "category_key": 461, "is_md_do": "false"}
    plan_text = explain(drill_down_stage(plan.sources, "category_scores", filters))
    scans = re.findall(
        r"/(provider\w*|\w+_scores)\.parquet.*PushedFilters: \[(.*)\]", plan_text
    )
    assert len(dict(scans)) == 7
    assert all(
        re.search(r"EqualTo\((provider_id|_c0),7\)", pushed) for _, pushed in scans
    )
    assert "EqualTo(category_key,461)" in dict(scans)["experience_scores"]
    assert "EqualTo(is_md_do," in dict(scans)["providers"]


def test_published_counts_use_single_scan(plan, explain):
    stored_df = plan.with_stored("published").published
    assert explain(compute_published_counts(stored_df)).count("FileScan") == 1


def test_no_broadcast_bypasses_auto_broadcast_threshold(spark, plan, explain):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in explain(plan.published)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", ["top_k_mean", "category_leaders"])
def test_top_k_limit_is_applied_before_shuffle(spark, small_folder, explain, query):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(QUERIES[query](spark, small_folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        "numeric_scores",
        "grain_conflicts",
        "no_score_reasons",
        "threshold_review",
        "score_bands",
        "provider_pillar_profile",
        "pillar_contributions",
        "pillar_sensitivity",
        "weights_revision",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_folder, explain, query):
    plan_text = explain(QUERIES[query](spark, small_folder), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_partition_count_scales_with_input_size(spark):
    small_df = spark.range(10**8)
    large_df = spark.range(10**11)
    inputs = (small_df, small_df.join(small_df, "id"), large_df)
    counts = [estimate_partition_count(df, SCORE_TABLE_GROWTH_FACTOR) for df in inputs]
    assert counts == pytest.approx([5960, 2 * 5960, 1000 * 5960], rel=0.001)


def test_packed_row_of_skewed_provider_is_bounded_by_lookup_size(spark, example_folder):
    sources = read_folder(spark, example_folder)
    skewed_df = spark.range(100_000).selectExpr(
        "1L AS provider_id",
        "id AS specialty_id",
        "'001' AS payer_group",
        "id AS category_key",
        "'CAT ' || id AS category_name",
        "int(id) AS score",
    )
    for name in ("provider_specialties", "cost_scores", "experience_scores"):
        sources[name] = skewed_df.select(
            *(c for c in sources[name].columns if c in skewed_df.columns)
        )

    [packed_row] = ScoringPlan(sources).packed.collect()
    assert packed_row["_specialties"] == sorted(packed_row.cost) == [10, 20, 30]
    assert sorted(packed_row.experience.values()) == [163, 461, 486, 515, 701]


def test_other_payers_add_no_extra_shuffle_of_packed_rows(spark, plan, explain):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan_text = explain(plan.category_scores)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    bucket_shuffles = re.findall(
        r"Exchange hashpartitioning\(provider_id\S+, _lane.*?\), (\w+)", plan_text
    )
    assert bucket_shuffles == ["REPARTITION_BY_NUM"] * 2
