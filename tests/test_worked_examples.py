"""Tests for reports on a ten-row table, using hand-calculated expected values."""

import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from clickstat.jobs.profiling import profile_log
from clickstat.plans import features, profiling, scoring, streams
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.tables import SCHEMAS
from tests.brute_force import hash_bucket
from tests.helpers import assert_same_rows

# (label, i0, c0). All other numeric columns are 0, and all other categorical columns are 'same'.
TRAIN_ROWS = [
    (1, 10, "a"),
    (1, 10, "a"),
    (0, 2, "b"),
    (0, 2, "b"),
    (1, None, None),
    (None, None, None),
    (0, -1, "c"),
    (1, -1, "d"),
]
TEST_ROWS = [(0, 2, "a"), (2, 7, "d")]

NOON, LATE, NEXT_DAY = (
    datetime(2025, 3, *parts) for parts in ((10, 12), (10, 13, 0, 1), (11, 9))
)
# (impression_id, request_id, shown_at, received_at, i0, c0). Impression 2 is delivered twice.
FEED_ROWS = [
    (2, 1, NOON, NOON, 0, "a"),
    (2, 1, NOON, NOON, 0, "a"),
    (1, 1, NOON, NOON, 0, "a"),
    (3, 1, None, NOON, None, "new"),
    (4, 2, NOON, LATE, None, None),
    (5, None, NEXT_DAY, NEXT_DAY, 0, "new"),
    (6, None, NEXT_DAY, NEXT_DAY, 0, "rare"),
]
# The predicted probability is 3/4 for token 'a', 1/2 for null and 1/8 for all other tokens.
MODEL_TERMS = [
    ("live", "c0", "a", 0.0, 0.0, 1.0, math.log(3) + 1e-12),
    ("live", "c0", "rare", 0.0, 0.0, 1.0, -math.log(7)),
]


@pytest.fixture(scope="module")
def run(spark, table, tmp_path_factory):
    """Write the sample tables to Parquet and return a function that runs a query on them."""
    data_dir = tmp_path_factory.mktemp("worked")
    train_keys, test_keys = (
        [n for n in range(60) if (hash_bucket(n) < 20) == is_test] for is_test in (0, 1)
    )
    impressions = [
        (key, NOON, *row)
        for key, row in (*zip(train_keys, TRAIN_ROWS), *zip(test_keys, TEST_ROWS))
    ]
    constant_cols = dict.fromkeys(CLICK_LOG.numeric[1:], lit(0))
    constant_cols |= dict.fromkeys(CLICK_LOG.categorical[1:], lit("same"))
    for name, rows in {
        "impressions": impressions,
        "impression_feed": FEED_ROWS,
    }.items():
        schema = SCHEMAS[name].partition("i1 int")[0] + "c0 string"
        table(rows, schema).withColumns(constant_cols).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    table(MODEL_TERMS, SCHEMAS["model_terms"]).write.parquet(
        f"{data_dir}/model_terms.parquet"
    )
    return lambda query: query(spark, str(data_dir))


def filter_by_feature(report_df, feature):
    return report_df.filter(col("feature") == feature).drop("feature")


def test_label_distribution(run):
    expected_train = [
        ("train", 1, 4, 8, 0.5),
        ("train", 0, 3, 8, 0.375),
        ("train", None, 1, 8, 0.125),
    ]
    expected_test = [("test", 0, 1, 2, 0.5), ("test", 2, 1, 2, 0.5)]
    assert_same_rows(run(profiling.label_distribution), expected_train + expected_test)


def test_top_numeric_values_breaks_ties_lexicographically_with_nulls_last(run):
    expected = [(1, 2, 3), (2, -1, 2), (3, 10, 2), (4, None, 2), (5, 7, 1)]
    assert_same_rows(
        filter_by_feature(run(profiling.top_numeric_values), "i0"), expected
    )


def test_top_counts_grid_assigns_distinct_ranks_to_ties(run):
    grid_df = run(profiling.top_counts_grid).select("place", "i0", "c0", "c1")
    assert_same_rows(grid_df, [(1, 3, 3, 10), (2, 2, 2, None), (3, 2, 2, None)])


def test_null_is_ranked_but_excluded_from_vocabulary_coverage(run):
    expected = [
        (3, 2, 4 / 6, 0.5),
        *((top_k, 4, 1.0, 1.0) for top_k in (10, 100, 1000, 10_000)),
    ]
    assert_same_rows(
        filter_by_feature(run(profiling.vocabulary_coverage), "c0"), expected
    )


def test_click_rates_by_token(run):
    expected = [
        ("a", 3, 3, 2, 2 / 3, 4 / 3),
        ("b", 2, 2, 0, 0.0, 0.0),
        ("c", 1, 1, 0, 0.0, 0.0),
        ("d", 2, 1, 1, 1.0, 2.0),
        (None, 2, 1, 1, 1.0, 2.0),
    ]
    assert_same_rows(
        filter_by_feature(run(profiling.category_click_rates), "c0"), expected
    )


def test_equal_numeric_values_share_a_quantile_bin(run):
    # Of the seven labelled values, two are less than 2 and five are less than 10.
    expected = [(1, -1, -1, 2, 1, 0.5), (3, 2, 2, 3, 0, 0.0), (8, 10, 10, 2, 2, 1.0)]
    result_df = filter_by_feature(run(profiling.counter_click_rates), "i0")
    assert_same_rows(result_df, [(0, None, None, 1, 1, 1.0), *expected])


def test_unseen_token_counts_as_new_only_on_first_day(run):
    expected = [(date(2025, 3, 10), 3, 1, 1, 1), (date(2025, 3, 11), 2, 2, 2, 1)]
    assert_same_rows(
        filter_by_feature(run(profiling.unseen_categories), "c0"), expected
    )


def test_feature_slot_correlations(run):
    # Slot 1 is i0 with nulls imputed as 2 (mean 3.25, variance 16.6875). Slot 2 is constant.
    # Slots 14 to 16 are 'a' (including imputed nulls), 'b' and 'rare', in 4, 2 and 2 of 8 rows.
    result_df = run(features.slot_collinearity).select(
        "slot_a", "slot_b", "correlation"
    )
    pairs_df = result_df.filter("100 * slot_a + slot_b IN (201, 1401, 1514, 1615)")
    corr_a_i0 = (24 / 8 - 3.25 / 2) / math.sqrt(16.6875 / 4)
    expected = [
        (2, 1, None),
        (14, 1, corr_a_i0),
        (15, 14, -(3**-0.5)),
        (16, 15, -1 / 3),
    ]
    assert_same_rows(pairs_df, expected)


def test_bucketing_rare_tokens_reduces_mutual_information(run):
    entropy = -4 / 7 * math.log(4 / 7) - 3 / 7 * math.log(3 / 7)
    result_df = filter_by_feature(run(features.bucketing_information_loss), "c0")
    assert_same_rows(result_df, [(5, 3, entropy, entropy - 2 / 7 * math.log(2))])


def test_calibration_assigns_boundary_probability_to_upper_bin(run):
    expected = [(3, 4, 1, 0.125, 0.25), (11, 1, 1, 0.5, 1.0), (16, 3, 2, 0.75, 2 / 3)]
    assert_same_rows(run(scoring.calibration_table).drop("model_name"), expected)


def test_ablating_the_only_feature_gives_chance_level_loss(run):
    loss = -math.log((3 / 4) ** 2 * (1 / 4) * (1 / 2) * (7 / 8) ** 3 * (1 / 8)) / 8
    logit_change = (3 * math.log(3) + 4 * math.log(7)) / 8
    result_df = run(scoring.feature_withholding).filter("feature IN ('c0', 'i0')")
    assert_same_rows(
        result_df,
        [("c0", loss, math.log(2), logit_change, 4), ("i0", loss, loss, 0.0, 0)],
    )


def test_best_ad_breaks_ties_by_lowest_impression_id(run):
    expected = [(1, 3, 1, 0.75, (0.75 + 0.75 + 0.125) / 3), (2, 1, 4, 0.5, 0.5)]
    assert_same_rows(run(scoring.best_ad_per_request), expected)


def test_feed_health_counts_duplicates_only_as_deliveries(run):
    # Each row has 25 other tokens, all outside the model's vocabulary.
    expected = [
        (NOON, 4, 3, 0, 1, 1, 3 * 25 + 1),
        (LATE.replace(second=0), 1, 1, 1, 0, 2, 25),
        (NEXT_DAY, 2, 2, 0, 0, 0, 2 * 25 + 2),
    ]
    assert_same_rows(run(streams.stream_feed_health), expected)


def test_profile_log_returns_expected_reports(spark, tmp_path, output):
    def make_line(row, is_test):
        """Format a row as TSV, padding an extra field until it hashes to the requested split."""
        line = "\t".join("" if value is None else str(value) for value in row) + "\tx"
        while (hash_bucket(line) < 20) != is_test:
            line += "x"
        return line

    lines = [make_line(row, False) for row in TRAIN_ROWS] + [
        make_line(row, True) for row in TEST_ROWS
    ]
    (tmp_path / "log.tsv").write_text("\n".join(lines))
    roles = ColumnRoles("label", ("i0",), ("c0",))
    reports = profile_log(spark, str(tmp_path / "log.tsv"), output, bins=2, roles=roles)
    expected = {
        "columns": [
            ("label", "int", 7, 1, 2, 4, 4 / 7, math.sqrt(2 / 7), 0, 1, 1),
            ("i0", "int", 6, 2, 3, 2, 11 / 3, math.sqrt(388 / 15), -1, 10, 2),
            ("c0", "string", 6, 2, 4, 2, None, None, None, None, None),
        ],
        "top_values": [
            ("i0", 1, -1, 2),
            ("i0", 2, 10, 2),
            ("i0", 3, 2, 2),
            ("i0", 4, None, 2),
        ],
        "top_counts": [(1, 2, 2), (2, 2, 2), (3, 2, 2)],
        "histograms": [
            ("label", 1, 0.0, 0.5, 3),
            ("label", 2, 0.5, 1.0, 4),
            ("i0", 1, -1.0, 4.5, 4),
            ("i0", 2, 4.5, 10.0, 2),
        ],
        "correlations": [("i0", "label", 6, 8 / math.sqrt(194))],
        "complete_cases": [(8, 6, 0.5, math.sqrt(0.3), 0, 1)],
    }
    for name, rows in expected.items():
        assert_same_rows(reports[name], rows)
    label_counts = Counter(
        [("train", row[0]) for row in TRAIN_ROWS]
        + [("test", row[0]) for row in TEST_ROWS]
    )
    result_df = reports["labels"].select("split", "label", "row_count")
    assert_same_rows(
        result_df, [(*group, count) for group, count in label_counts.items()]
    )
