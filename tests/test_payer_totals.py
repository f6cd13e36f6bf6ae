"""Test per-payer totals over the raw and published tables of a release."""

from caregrade import STANDARD
from caregrade.audits.release import compute_payer_totals
from caregrade.sources.releases import ReleaseConfig, Release
from tests.building import create_df
from tests.comparing import collect_rows


def test_each_table_is_aggregated_before_union(spark, capsys):
    raw_df = create_df(
        spark, "payer_group string, score double", [(None, 0.5)] * 2 + [("001", None)]
    )
    published_df = create_df(
        spark,
        "payer_group string, composite_score double",
        [(None, 50.0), ("003", 25.0)],
    )
    totals_df = compute_payer_totals(
        Release(raw_df, published_df, ReleaseConfig(STANDARD))
    )
    totals_df.explain()
    assert capsys.readouterr().out.split("Union")[1].count("partial_count") == 2
    assert collect_rows(totals_df) == [
        (None, 2, 1, 1.0, 50.0),
        ("001", 1, 0, None, None),
        ("003", 0, 1, None, 25.0),
    ]
