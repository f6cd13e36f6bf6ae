"""Test lookups on the raw and published tables of a stored release."""

import pytest

from caregrade import STANDARD
from caregrade.audits.lookups import search_release
from caregrade.sources import releases
from tests.building import create_df
from tests.comparing import collect_rows

RAW_SCHEMA = (
    "provider_id long, is_md_do boolean, category_key long, category_name string,"
    " payer_group string, score_flag string, score double"
)


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    rows = [
        (1, False, 461, "A", "001", "No Score", None),
        (1, False, 7, "B", " 001", "Score", 0.95),
        (1, True, 7, "B", " 001", "Score", 0.95),
        (2, None, 461, "A", "001", "Score", 0.9 + 4e-10),
        (3, True, 461, "A", "001", "Score", 0.9 + 6e-10),
    ]
    output_path = str(tmp_path_factory.mktemp("release"))
    return releases.store_release(
        create_df(spark, RAW_SCHEMA, rows),
        releases.ReleaseConfig(STANDARD),
        output_path,
    )


def test_lookups_keep_unscored_and_duplicate_rows(release):
    result_df = search_release(
        release, equals={"category_key": 461, "is_md_do": False}, above=0.9
    )
    assert result_df.columns == [
        "lookup",
        "stage",
        *release.raw.columns,
        "composite_score",
    ]
    assert collect_rows(
        result_df, "lookup", "stage", "provider_id", "is_md_do", "payer_group"
    ) == [
        *[("high_score", "published", 1, None, " 001")] * 2,
        ("high_score", "published", 3, None, "001"),
        ("high_score", "raw", 1, False, " 001"),
        ("high_score", "raw", 1, True, " 001"),
        ("high_score", "raw", 3, True, "001"),
        *[("provider", "published", 1, None, " 001")] * 2,
        ("provider", "raw", 1, False, " 001"),
        ("provider", "raw", 1, False, "001"),
        ("provider", "raw", 1, True, " 001"),
    ]


def test_id_and_value_filters_must_both_match(release):
    result_df = search_release(release, [1, 2], {"is_md_do": None})
    assert collect_rows(result_df, "stage", "provider_id") == [
        ("published", 2),
        ("raw", 2),
    ]
    assert search_release(release, [1], {"is_md_do": None}).isEmpty()


def test_id_filter_is_pushed_down_to_both_scans(release):
    plan = search_release(release, [3])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(provider_id,3)") == 2 and "Exchange" not in plan


def test_lookup_rejects_missing_filters_and_unknown_columns(release):
    with pytest.raises(ValueError, match="look up providers"):
        search_release(release)
    with pytest.raises(ValueError, match="no columns"):
        search_release(release, equals={"payer": "001"})
