"""Test edge cases of column expressions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from clickstat.functions import logistic
from clickstat.functions.hashing import hash_normal, hash_percent
from clickstat.functions.parsing import parse_integer_sql
from clickstat.functions.wide import MAX_COMPARED_TOKENS, double_sql, token_code_sql
from tests.brute_force import hash_bucket
from tests.helpers import collect_tuples


def test_integers_are_parsed_strictly(table):
    cases = {
        " 7 ": 7,
        "+12": 12,
        "-2147483648": -(2**31),
        "007": 7,
        **dict.fromkeys(
            ["", "x", "1.5", "1e3", "2147483648", "\x0b7", "7\n", "٣", "+", "1 2"]
        ),
    }
    df = table([(text,) for text in cases], "field string")
    assert (
        dict(collect_tuples(df.selectExpr("field", parse_integer_sql("field"))))
        == cases
    )


def test_loss_is_finite_and_accurate_for_any_margin(table):
    df = table(
        [(-800.0, 1), (800.0, 0), (40.0, 1), (2.0, 0), (1.0, 2)], "z double, y int"
    )
    losses = [
        loss for (loss,) in collect_tuples(df.select(logistic.log_loss(df.z, df.y)))
    ]
    assert losses[:4] == pytest.approx(
        [800, 800, math.exp(-40), 2.126928], rel=1e-6, abs=0
    )
    assert losses[4] is None


def test_zero_margin_predicts_click_but_signed_prediction_is_negative(spark):
    zero = lit(0.0)
    predictions = logistic.prediction(
        logistic.probability(zero)
    ), logistic.signed_prediction(zero)
    assert collect_tuples(spark.range(1).select(*predictions)) == [(1, -1)]


def test_extreme_margins_give_probabilities_of_zero_and_one(spark):
    probabilities = [logistic.probability(lit(margin)) for margin in (-5000.0, 5000.0)]
    assert collect_tuples(spark.range(1).select(*probabilities)) == [(0.0, 1.0)]


def test_hash_percent_matches_md5_reference(spark):
    rows = collect_tuples(spark.range(-5, 50).select("id", hash_percent(col("id"))))
    assert all(bucket == hash_bucket(key) for key, bucket in rows)


def test_hash_normal_has_zero_mean_and_unit_stddev(spark):
    sample = hash_normal(col("id"), 1)
    mean, stddev = spark.range(20_000).select(avg(sample), F.stddev(sample)).first()
    assert (mean, stddev) == pytest.approx((0, 1), abs=0.03)


def test_double_sql_literals_round_trip_exactly(spark):
    numbers = (0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 2**31 - 1)
    assert collect_tuples(spark.range(1).selectExpr(*map(double_sql, numbers))) == [
        numbers
    ]


@pytest.mark.parametrize("size", [0, MAX_COMPARED_TOKENS, 5 * MAX_COMPARED_TOKENS])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_token_lookup_matches_dict_lookup(table, size, data):
    tokens = data.draw(
        st.lists(st.text(), min_size=size + 3, max_size=size + 3, unique=True)
    )
    codes = {token: code for code, token in enumerate(tokens[:size])}
    df = table([(token,) for token in (*tokens, None)], "`a token` string")
    actual = collect_tuples(
        df.selectExpr("*", token_code_sql("a token", codes, other=-1, null=-2))
    )
    assert dict(actual) == {token: codes.get(token, -1) for token in tokens} | {
        None: -2
    }
