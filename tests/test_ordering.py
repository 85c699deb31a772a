"""Tests that operators that partition large groups match their single-task equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from clickstat.operators import joins
from clickstat.operators.ordering import (
    with_row_index,
    with_running_totals,
    top_per_group,
)
from clickstat.operators.split import assign_fold, sample_values, with_split
from clickstat.sources.workspace import ScratchSpace
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize("kind", ["int", "double", "string"])
def test_running_totals_match_window_function(spark, kind):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id % 2) AS team",
        f"CAST(if(id < 3, NULL, (id * 7919 % 1000 - 500) * 9001) AS {kind}) AS value",
        "id % 5 AS n",
    )
    team_window = Window.partitionBy("team")
    preceding_sum = F.sum("n").over(team_window.orderBy("value")) - col("n")
    expected = df.select("*", preceding_sum, F.sum("n").over(team_window))
    actual = with_running_totals(df, ["team"], "value", ["n"])
    assert_same_rows(actual.select(*df.columns, "n_before", "n_total"), expected)


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_row_indices_are_contiguous(spark, size):
    ranked, total = with_row_index(spark.range(size), [desc("id")])
    assert total == size
    assert_same_rows(ranked, [(key, size - 1 - key) for key in range(size)])


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    df = spark.range(5000).selectExpr("id % 2 AS team", "id")
    expected = [
        (key % 2, key, (4999 - key) // 2 + 1) for key in range(5000 - 2 * limit, 5000)
    ]
    assert_same_rows(top_per_group(df, ["team"], [desc("id")], limit), expected)


def test_salted_join_reduces_skew_and_matches_inner_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(8000).selectExpr(
        "if(id % 10 < 8, 0, id) AS k", "id AS salt"
    )
    lookup_df = spark.range(0, 8000, 3).selectExpr("id AS k", "id * 2 AS v")
    joined = joins.salted_join(skewed_df, lookup_df, "k", "salt")
    assert_same_rows(joined, skewed_df.join(lookup_df, "k"))
    sizes = [
        size for _, size in collect_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(sizes) < 0.35 * sum(sizes)


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_KEYS])
def test_semi_join_matches_with_and_without_broadcast(spark, table, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys_df = table([(1,), (1,), (4,), (99,), (None,)], "id bigint")
    assert_same_rows(joins.semi_join(spark.range(6), keys_df, "id"), [(1,), (4,)])


@pytest.mark.parametrize("key", ["id", None])
def test_split_assignment_is_independent_of_other_rows(spark, key):
    splits = dict(collect_tuples(with_split(spark.range(0, 4000, 1, 1), key)))
    superset_splits = dict(collect_tuples(with_split(spark.range(0, 5000, 1, 7), key)))
    assert splits.items() <= superset_splits.items()
    assert list(splits.values()).count("test") == pytest.approx(800, abs=100)


def test_first_of_five_folds_matches_test_split(spark):
    df = with_split(spark.range(500), "id").select("split", assign_fold("id", 5))
    assert set(collect_tuples(df)) == {
        ("test", 0),
        *(("train", fold) for fold in range(1, 5)),
    }


def test_sampling_is_deterministic_and_independent_of_split(spark):
    def draw_sample(num_partitions):
        lines = spark.range(0, 20_000, 1, num_partitions).selectExpr(
            "string(id) AS line"
        )
        sampled = sample_values(lines, "line", 0.05, ScratchSpace(spark, "test"))
        return sorted(collect_tuples(with_split(sampled, "line")))

    sample = draw_sample(1)
    assert sample == draw_sample(7)
    assert len(sample) == pytest.approx(1000, abs=150)
    assert sum(split == "test" for _, split in sample) == pytest.approx(200, abs=70)
