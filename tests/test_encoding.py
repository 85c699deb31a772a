"""Test fitting and applying feature encodings."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickstat.operators.fitting import (
    fit_encoding,
    fit_scaling,
    compute_training_statistics,
)
from clickstat.operators.scoring import score_with
from clickstat.operators.sparse import build_indexed_vocabulary, with_positions
from clickstat.operators.split import is_training, with_split
from clickstat.operators.terms import Model
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.models import load_encoding, save_encoding
from clickstat.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_tuples

SITE_ROLES = ColumnRoles("y", categorical=("site",))


@pytest.fixture
def sites(table):
    return lambda tokens: table([(token,) for token in tokens], "site string")


def test_null_counts_towards_top_k_and_is_imputed_with_mode(sites):
    encoding = fit_encoding(sites([None] * 5 + [*"aaaabbbcc"]), SITE_ROLES)
    assert collect_tuples(encoding.bucket(sites([None, *"abc"]))) == [
        ("a",),
        ("a",),
        ("b",),
        ("rare",),
    ]
    assert encoding.categorical[0].train_rows == {"a": 9, "b": 3, "rare": 2}


def test_frequency_ties_sort_by_token_with_nulls_last(sites):
    (site_encoding,) = fit_encoding(
        sites(["b", "a", None] * 2), SITE_ROLES, keep_count=2
    ).categorical
    assert (site_encoding.kept, site_encoding.fill) == (["a", "b"], "a")


def test_mode_outside_top_k_maps_to_rare_bucket(sites):
    encoding = fit_encoding(sites([None, None, "a"]), SITE_ROLES, keep_count=1)
    assert [(term.token, term.if_null) for term in encoding.terms()[1:]] == [
        ("rare", 1.0)
    ]
    assert collect_tuples(encoding.audit(sites([None]))) == [(None, 1, 1, 0)]


def test_unseen_category_sets_no_indicator_without_rare_bucket(sites):
    encoding = fit_encoding(sites("abc"), SITE_ROLES)
    encoded_df = encoding.encode(encoding.audit(sites("bd")), scaled=False, bias=True)
    assert collect_tuples(encoded_df) == [
        ("b", 0, 0, 0, [1, 0, 1, 0]),
        ("d", 0, 1, 1, [1, 0, 0, 0]),
    ]


def test_literal_rare_token_merges_with_rare_bucket_unless_renamed(sites):
    df = sites(["rare", "rare", "x"])
    assert fit_encoding(df, SITE_ROLES, 1).categorical[0].train_rows == {"rare": 3}
    custom_encoding = fit_encoding(df, SITE_ROLES, 1, rare_token="other")
    assert custom_encoding.categorical[0].train_rows == {"other": 1, "rare": 2}


def test_term_scoring_matches_encoded_vectors_with_custom_rare_token(sites):
    df = sites(["rare", "rare", "rare", "x", "x", "y", None])
    encoding = fit_encoding(df, SITE_ROLES, 2, rare_token="other")
    model = Model("m", encoding.terms(), np.array([0.5, 1.0, -2.0, 3.0]))
    for row in score_with(
        encoding.encode(df, bias=True), [model], SITE_ROLES, "other"
    ).collect():
        assert row.margin == pytest.approx(model.weights @ row.features)


def test_fit_error_lists_features_without_training_values(table):
    df = table([(1, None, "a", None)], "n int, blank int, s string, void string")
    roles = ColumnRoles("y", ("n", "blank"), ("s", "void"))
    with pytest.raises(ValueError, match=": blank, void$"):
        fit_encoding(df, roles)
    with pytest.raises(ValueError, match=": blank$"):
        fit_scaling(df, roles)
    with pytest.raises(ValueError, match=": n, blank, s, void$"):
        fit_encoding(df.limit(0), roles)


def test_rejects_keep_count_above_statistics_depth(sites):
    (statistics,) = compute_training_statistics(sites("abc"), SITE_ROLES, depth=2)
    with pytest.raises(ValueError, match="keep_count"):
        statistics.encoding(3)


@pytest.mark.parametrize("fit", [fit_encoding, fit_scaling])
def test_scaling_uses_population_stddev_and_zeroes_constant_features(table, fit):
    df = table([(n, 0.1) for n in (1, 2, 3, 4)], "n int, same double")
    encoding = fit(df, ColumnRoles("y", ("n", "same")))
    assert [feature.spread for feature in encoding.numeric] == [
        pytest.approx(1.118034),
        0,
    ]
    assert encoding.encode(df).first().features == [pytest.approx(-1.341641), 0]


def test_nan_is_imputed_like_null(table):
    df = table([(1.5,), (2.5,), (9.0,), (math.nan,), (None,)], "price double")
    encoding = fit_encoding(df, ColumnRoles("y", ("price",)))
    assert [price for (price,) in collect_tuples(encoding.impute(df))] == [
        1.5,
        2.5,
        9.0,
        2.5,
        2.5,
    ]
    assert collect_tuples(encoding.encode(df, scaled=False))[3][1] == [2.5]


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return with_split(read_table(spark, awkward_dir, "impressions"), CLICK_LOG.key)


def test_encoding_standardises_training_features_and_round_trips_through_storage(
    spark, log, output
):
    train_df = log.filter(is_training()).repartition(7)
    encoding = fit_encoding(train_df, CLICK_LOG, keep_count=12)
    save_encoding(spark, encoding, output)
    assert load_encoding(spark, output) == encoding

    vectors = np.array([row[-1] for row in collect_tuples(encoding.encode(train_df))])
    expected_stddevs = [float(term.spread > 0) for term in encoding.terms()[1:]]
    assert vectors.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert vectors.std(axis=0) == pytest.approx(expected_stddevs, abs=1e-9)


def test_dense_and_sparse_one_hot_encodings_match(table):
    fruits = ["banana", "apple", "orange", "orange", "banana"]
    df = table(enumerate(fruits), "id int, fruit string")
    vocabulary, num_features = build_indexed_vocabulary(df, ["fruit"])
    encoding = fit_encoding(df, ColumnRoles("y", categorical=("fruit",)))
    sparse_df = with_positions(df, ["fruit"], "id", vocabulary)
    encoded_df = encoding.encode(df.join(sparse_df, "id"), scaled=False)
    assert num_features == 3
    assert {
        fruit: (positions, dense)
        for _, fruit, positions, dense in collect_tuples(encoded_df)
    } == {
        "apple": ([0], [1, 0, 0]),
        "banana": ([1], [0, 1, 0]),
        "orange": ([2], [0, 0, 1]),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_positions_are_independent_of_broadcast_threshold(log, broadcast_bytes):
    columns = CLICK_LOG.categorical
    key = CLICK_LOG.key
    vocabulary, _ = build_indexed_vocabulary(log.filter(is_training()), columns)
    null_features_df = log.limit(1).select(lit(-1000).alias(key))
    df = log.unionByName(null_features_df, allowMissingColumns=True)
    expected = collect_tuples(
        with_positions(df, columns, key, vocabulary).select(key, "positions")
    )
    result_df = with_positions(df, columns, key, vocabulary, broadcast_bytes)
    assert (-1000, []) in expected
    assert_same_rows(result_df.select(key, "positions"), expected)
