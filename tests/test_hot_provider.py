"""Test that a hot provider with many payer codes is scored correctly without partition skew."""

from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from caregrade import ScoringPlan
from caregrade.plans.steps import STEPS
from tests.building import make_extract_metadata, write_sources
from tests.comparing import assert_same_rows, run_sql_definition
from tests.example import TABLES


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    """Write skewed sources: provider 1 uses its top four scores; provider 3 uses all and has no standard payer."""
    skewed_rows = [
        (provider, specialty, f"P{code}", code % 101, *make_extract_metadata(1))
        for provider, specialty, num_codes in ((1, 10, 20_000), (3, 30, 3000))
        for code in range(num_codes)
    ]
    tables = {
        **TABLES,
        "cost_scores": TABLES["cost_scores"] + skewed_rows,
        "office_visit_providers": [*TABLES["office_visit_providers"], (3,)],
    }
    return write_sources(tmp_path_factory.mktemp("hot"), tables)


@pytest.fixture(scope="module")
def results(run_ahead, hot_folder):
    return run_ahead(hot_folder)


@pytest.mark.parametrize(
    "query",
    ["provider_roster", "assemble_pillars", "raw_scores", "office_visit_drivers"],
)
def test_results_match_sql_definitions(results, hot_folder, query):
    assert_same_rows(results[query].result(), run_sql_definition(query, hot_folder))


@pytest.mark.parametrize(
    "step", ["provider_roster", "assemble_pillars", "pillar_scores", "visit_candidates"]
)
def test_hot_provider_does_not_skew_partitions(spark, hot_folder, step):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = STEPS[step].rows(ScoringPlan.from_folder(session, hot_folder))
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 3 * median(partition_sizes)
    assert max(partition_sizes) < sum(partition_sizes) / 3
