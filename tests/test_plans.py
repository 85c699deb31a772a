"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from clickstat.operators.sparse import build_indexed_vocabulary, with_positions
from clickstat.plans import features, profiling, scoring
from clickstat.plans.inputs import read_impressions
from clickstat.roles import CLICK_LOG
from tests.helpers import get_physical_plan

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_impressions,
        features.one_hot_dense,
        features.bucket_rare,
        features.impute_missing,
    ],
    ids=lambda query: query.__name__,
)
def test_fitted_transform_compiles_to_single_projection(
    spark, awkward_dir, capsys, query
):
    result = query(spark, awkward_dir)
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_physical_plan(result, capsys)
    )
    result.explain("codegen")
    (max_method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
    )
    assert int(max_method_bytes) < MAX_COMPILED_METHOD_BYTES


def test_top_categories_scan_once_and_prune_before_shuffle(spark, awkward_dir, capsys):
    plan = get_physical_plan(features.frequent_categories(spark, awkward_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert "partial_count" in plan
    assert re.search(r"row_number\(\), 3, Partial", plan)


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffled_joins"), [(1 << 20, 0), (3000, 1)]
)
def test_sparse_vectors_use_single_scan_without_self_join(
    spark, awkward_dir, capsys, broadcast_bytes, shuffled_joins
):
    df = read_impressions(spark, awkward_dir)
    columns = CLICK_LOG.categorical
    vocabulary, _ = build_indexed_vocabulary(df, columns)
    with_positions(df, columns, CLICK_LOG.key, vocabulary, broadcast_bytes).explain()
    plan = capsys.readouterr().out
    nodes = "FileScan parquet", "BroadcastHashJoin", "SortMergeJoin"
    assert [plan.count(node) for node in nodes] == [1, 1, shuffled_joins]


def test_scan_prunes_unused_columns(spark, awkward_dir, capsys):
    plan = get_physical_plan(profiling.top_numeric_values(spark, awkward_dir), capsys)
    expected_schema = ",".join(f"i{index}:int" for index in range(11))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [expected_schema]


def test_label_filter_is_pushed_down(spark, awkward_dir, capsys):
    plan = get_physical_plan(scoring.calibration_table(spark, awkward_dir), capsys)
    assert "PushedFilters: [In(label, [0,1])]" in plan
