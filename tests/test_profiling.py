"""Tests for profiling custom schemas and for the error bounds of approximate profiles."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from clickstat.operators import frequency, missing, profile, sketches
from clickstat.operators.correlation import correlations
from clickstat.operators.drift import compute_feature_drift
from clickstat.plans import profiling
from clickstat.roles import CLICK_LOG, ColumnRoles
from tests.brute_force import load
from tests.helpers import assert_same_rows, collect_tuples

ROLES = ColumnRoles("y", numeric=("price",), categorical=("site",))
SCHEMA = "y int, price double, site string"


def test_quantiles_are_observed_values_and_null_columns_are_reported(table):
    df = table([(n, None, 5) for n in (1, 2, 3, 4, None)], "a int, empty int, same int")
    actual = profile.shape(frequency.value_counts(df, df.columns))
    expected = [("a", 4, 0, 0, 1, 2, 3, 4, 0.0), ("same", 5, 0, 0, 5, 5, 5, 5, None)]
    assert_same_rows(actual, [*expected, ("empty", 0, 0, 0, *[None] * 5)])


def test_nan_counts_as_missing_only_in_numeric_columns(table):
    df = table(
        [(1, 1.0, "NaN"), (0, math.nan, ""), (0, None, None), (1, 3.0, "")], SCHEMA
    )
    assert_same_rows(
        missing.missing_by_feature(df, ROLES),
        [("price", 2, 0.5, 0.0, 1.0), ("site", 1, 0.25, 0.0, 2 / 3)],
    )
    assert collect_tuples(profile.complete_cases(df, ROLES)) == [(4, 2, 1.0, 0.0, 1, 1)]
    counts = (frequency.value_counts(df, [name]) for name in ROLES.features)
    assert_same_rows(
        profile.describe(*counts, dict(df.dtypes)),
        [
            ("price", "double", 2, 2, 2, 2, 2.0, math.sqrt(2), 1.0, 3.0, 1.0),
            ("site", "string", 3, 1, 2, 2, *[None] * 5),
        ],
    )


def test_missing_patterns_support_more_features_than_bitmask_width(spark):
    names = tuple(f"f{index}" for index in range(70))
    exprs = (f"{'int(NULL)' if n in (0, 62, 63, 69) else 1} AS f{n}" for n in range(70))
    df = spark.range(2).selectExpr("id", *exprs)
    actual = missing.count_missing_patterns(df, ColumnRoles("id", names))
    assert collect_tuples(actual) == [
        ("1" + "0" * 61 + "11" + "0" * 5 + "1", 4, 2, 1.0, 0.5)
    ]


@pytest.mark.parametrize("kind", ["int", "double"])
def test_last_histogram_bin_includes_maximum(table, kind):
    df = table(
        [(0, 3, None), (5, 3, None), (10, None, None)], f"a {kind}, same int, empty int"
    )
    expected = [("a", 1, 0.0, 5.0, 1), ("a", 2, 5.0, 10.0, 2), ("same", 1, 3.0, 3.0, 2)]
    counts = frequency.value_counts(df, df.columns)
    assert_same_rows(profile.compute_histograms(counts, bins=2), expected)


def test_all_null_column_has_zero_cardinality(table):
    counts = frequency.value_counts(table([(None,)], "site string"), ["site"])
    assert collect_tuples(frequency.compute_cardinality(counts)) == [
        ("site", 0, 0, 0, 0, 0)
    ]


def test_correlations_are_numerically_stable_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.integers(0, 9, (400, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < [0.1, 0.5, 0.9])
    df = spark.createDataFrame((pdf + 2_000_000_000).assign(same=0.1))
    for a, b, pair_rows, correlation in collect_tuples(correlations(df, df.columns)):
        if a == "same":
            assert correlation is None
        else:
            assert pair_rows == len(pdf[[a, b]].dropna())
            assert correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-9)


def test_drift_ranges_from_zero_to_one_and_is_null_without_values(table):
    baseline = table([(0, 1.0, "a"), (0, 2.0, "b")], SCHEMA)
    for feed, distance in (
        ([(0, 3.0, "c")], 1.0),
        (collect_tuples(baseline), 0.0),
        ([(0, None, None)], None),
    ):
        drift = compute_feature_drift(baseline, table(feed, SCHEMA), ROLES)
        assert collect_tuples(drift.select("distance")) == [(distance,)] * 2


def test_heavy_hitters_are_detected_with_adversarial_row_order(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    # The token occurs 500 times: twice per batch (just too few to count), the rest in one burst.
    token_expr = "if(id % 500 = 499 OR id < 400, 'thin', string(id)) AS site"
    df = spark.range(0, 50_000, 1, 2).selectExpr(token_expr)
    ((_, token, estimate),) = collect_tuples(sketches.find_heavy_hitters(df, ["site"]))
    assert token == "thin" and 400 <= estimate <= 500


def test_distinct_growth_handles_high_cardinality_across_partitions(spark):
    df = spark.range(0, 600_000, 1, 6).selectExpr(
        "id % 3 AS day", "string(id div 2) AS site"
    )
    actual = sorted(
        collect_tuples(sketches.estimate_distinct_growth(df, ["site"], "day"))
    )
    assert [row[2] for row in actual] == [200_000] * 3
    assert [row[3] for row in actual] == pytest.approx([200_000] * 3, rel=0.05)
    assert [row[4] for row in actual] == pytest.approx(
        [200_000, 300_000, 300_000], rel=0.05
    )


def test_approximate_medians_are_within_rank_error_bounds(spark, data_dir):
    rows = load(data_dir, "impressions")
    actual = collect_tuples(profiling.approx_medians(spark, data_dir))
    assert {feature for feature, *_ in actual} == set(CLICK_LOG.numeric)
    for feature, non_null_count, median in actual:
        values = np.array([row[feature] for row in rows if row[feature] is not None])
        assert non_null_count == len(values) and median in values
        assert max(sum(values < median), sum(values > median)) <= math.ceil(
            0.55 * non_null_count
        )


def test_distinct_growth_is_within_error_bounds(spark, data_dir):
    rows = [row for row in load(data_dir, "impressions") if row["shown_at"]]
    actual = collect_tuples(profiling.approx_distinct_growth(spark, data_dir))
    assert len(actual) == 39 * len({row["shown_at"].date() for row in rows})
    for day, feature, non_null_count, day_distinct, total_distinct in actual:
        dated_values = [
            (r["shown_at"].date(), r[feature]) for r in rows if r[feature] is not None
        ]
        daily_values = [
            value for event_date, value in dated_values if event_date == day
        ]
        cumulative_values = {
            value for event_date, value in dated_values if event_date <= day
        }
        assert non_null_count == len(daily_values)
        assert day_distinct == pytest.approx(len(set(daily_values)), rel=0.05, abs=2)
        assert total_distinct == pytest.approx(len(cumulative_values), rel=0.05, abs=2)


def test_frequent_categories_are_within_error_bounds(spark, data_dir):
    rows = load(data_dir, "impressions")
    feature_tokens = (
        (name, row[name]) for row in rows for name in CLICK_LOG.categorical
    )
    counts = Counter(pair for pair in feature_tokens if pair[1] is not None)
    result = profiling.approx_frequent_categories(spark, data_dir)
    actual = {
        (feature, token): estimate
        for feature, token, estimate in collect_tuples(result)
    }
    assert {
        pair for pair, count in counts.items() if count >= 0.01 * len(rows)
    } <= actual.keys()
    for pair, estimate in actual.items():
        assert counts[pair] >= 0.008 * len(rows)
        assert abs(estimate - counts[pair]) <= 0.002 * len(rows)


def test_redundancy_matches_brute_force_pairwise_comparison(spark, awkward_dir):
    pdf = pd.DataFrame(load(awkward_dir, "impressions"))
    codes = {name: pdf[name].factorize()[0] for name in CLICK_LOG.categorical}
    expected = []
    for b, a in combinations(codes, 2):
        pair = np.array([codes[a], codes[b]])[:, (codes[a] >= 0) & (codes[b] >= 0)]
        left_idx, right_idx = np.triu_indices(pair.shape[1], 1)
        matches = pair[:, left_idx] == pair[:, right_idx]
        (p_a, p_b), p_both = matches.mean(axis=1), matches.all(axis=0).mean()
        normaliser = (p_a + p_b) / 2 - p_a * p_b
        metrics = (
            p_both / p_a,
            p_both / p_b,
            (p_both - p_a * p_b) / normaliser if normaliser else None,
        )
        expected.append(
            (a, b, pair.shape[1], np.unique(pair, axis=1).shape[1], *metrics)
        )
    assert_same_rows(profiling.category_redundancy(spark, awkward_dir), expected)
