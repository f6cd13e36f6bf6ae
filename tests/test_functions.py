import random
from decimal import Decimal

import pytest

from caregrade.functions.scores import assign_band
from caregrade.functions.sql import literal
from caregrade.functions.text_order import from_lexicographic_key, to_lexicographic_key
from tests.building import create_df
from tests.comparing import collect_rows


@pytest.mark.parametrize("scale", [0, 2, 6])
def test_lexicographic_key_matches_string_order_and_round_trips(spark, scale):
    rng = random.Random(0)
    data_type = f"decimal(10,{scale})" if scale else "int"
    unscaled_values = {0, 2**31 - 1, -(2**31)}
    for length in range(10):
        samples = [
            10**length - 1,
            10**length,
            *(rng.randrange(10**length) for _ in range(50)),
        ]
        unscaled_values |= {*samples, *(-number for number in samples)}
    numbers = [
        Decimal(number).scaleb(-scale) if scale else number
        for number in unscaled_values
    ]
    keyed_df = create_df(
        spark, f"n {data_type}", [(n,) for n in [*numbers, None]]
    ).selectExpr(f"{to_lexicographic_key('n', scale)} AS key", "n")
    null_row, *rows = collect_rows(
        keyed_df.selectExpr("*", from_lexicographic_key("key", scale))
    )

    assert null_row == (None, None, None)
    assert [n for _, n, _ in rows] == sorted(numbers, key=str)
    assert all(n == decoded for _, n, decoded in rows)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", 'É\n"', -3, 1e-7, Decimal("1E+2")]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_bands_include_upper_bound_and_tolerate_floating_point_error(spark):
    expected_bands = {
        None: None,
        -4.0: "<=50",
        50.0: "<=50",
        50.00000000000001: "<=50",
        50.000000002: "50-60",
        0.7 * 100: "60-70",
        90.0: "80-90",
        250.0: ">90",
    }
    scores_df = create_df(spark, "score double", [(score,) for score in expected_bands])
    assert (
        dict(collect_rows(scores_df.selectExpr("score", assign_band("score"))))
        == expected_bands
    )
