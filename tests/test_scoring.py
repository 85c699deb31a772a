"""Tests for scoring with stored models and for edge cases in evaluation metrics."""

import math

import numpy as np
import pytest

from clickstat.operators import evaluation
from clickstat.operators.scoring import score
from clickstat.plans import scoring
from clickstat.plans.common_sql import DEDUPLICATED_FEED, scores
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources import models
from clickstat.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same_rows, collect_tuples

SCORED_SCHEMA = "id int, model_name string, margin double, y int"


def test_each_term_type_contributes_expected_margin(table, any_model_size):
    terms = [
        ("bias", None, 1.0, 0.0, 1.0, 1.0),
        ("visits", None, 4.0, 2.0, 2.0, 10.0),
        ("site", "a", 1.0, 0.0, 1.0, 100.0),
        ("site", "muted", 0.0, 0.0, 0.0, 7.0),
        ("site", "rare", 0.0, 0.0, 1.0, 1000.0),
        ("elsewhere", None, 1.0, 0.5, 1.0, 7.0),
    ]
    df = table(
        [(2, "a"), (None, None), (6, "A"), (2, "muted")], "visits int, site string"
    )
    model = table([("m", *term) for term in terms], SCHEMAS["model_terms"])
    scored = score(df, model, ColumnRoles("y", ("visits",), ("site",)), "m")
    assert collect_tuples(scored.select("margin")) == [
        (101.0,),
        (111.0,),
        (1021.0,),
        (1.0,),
    ]


def test_rows_with_null_or_duplicate_keys_are_scored_independently(
    table, any_model_size
):
    df = table([(1, "a"), (1, "b"), (None, "c"), (1, "a")], "id int, site string")
    terms = [
        ("m", "site", token, 0.0, 0.0, 1.0, w)
        for token, w in zip("abc", (3.0, 5.0, 7.0))
    ]
    roles = ColumnRoles("y", categorical=("site",), key="id")
    scored = score(df, table(terms, SCHEMAS["model_terms"]), roles)
    assert scored.columns == ["id", "site", "margin", "model_name"]
    expected = [(1, "a", 3.0), (1, "b", 5.0), (None, "c", 7.0), (1, "a", 3.0)]
    assert_same_rows(scored.drop("model_name"), expected)


def test_stored_transforms_are_applied_per_model(table, any_model_size):
    terms = [
        ("plain", "visits", None, 9.0, 0.0, 1.0, 1.0, None),
        ("plain", "site", "rare", 0.0, 0.0, 1.0, 100.0, None),
        ("log", "visits", None, 9.0, 0.0, 1.0, 1.0, "log"),
        ("exact", "visits", "-3", 1.0, 0.0, 1.0, 1.0, "exact"),
        ("exact", "site", "rare", 0.0, 0.0, 1.0, 100.0, "exact"),
    ]
    schema = f"{SCHEMAS['model_terms']}, transform string"
    roles = ColumnRoles("y", ("visits",), ("site",))
    df = table([(-3, "rare"), (2, "other"), (None, None)], "visits int, site string")
    scored = score(df, table(terms, schema), roles)
    actual = (
        scored.groupBy("visits")
        .pivot("model_name", ["exact", "log", "plain"])
        .max("margin")
    )
    expected = [(-3, 101, -math.log(4), 97), (2, 0, math.log(3), 102), (None, 1, 9, 9)]
    assert_same_rows(actual, expected)
    with pytest.raises(ValueError, match="Unknown transform"):
        score(df, table([(*terms[1][:-1], "log")], schema), roles)


def test_join_based_scoring_matches_inline_scoring(spark, awkward_dir, monkeypatch):
    feed, terms = (
        read_table(spark, awkward_dir, t) for t in ("impression_feed", "model_terms")
    )
    columns = ["impression_id", "model_name", "margin"]
    inline_scores = score(feed, terms, CLICK_LOG)
    monkeypatch.setattr(models, "MAX_INLINE_BYTES", 10)
    assert_same_rows(
        score(feed, terms, CLICK_LOG).select(columns), inline_scores.select(columns)
    )


def test_rejects_unknown_model(spark, awkward_dir):
    feed, terms = (
        read_table(spark, awkward_dir, t) for t in ("impression_feed", "model_terms")
    )
    with pytest.raises(ValueError, match="Unknown model: 'Live'"):
        score(feed, terms, CLICK_LOG, "Live")


def test_precision_is_null_when_no_click_is_predicted(table):
    scored = table(
        [(1, "m", -1.0, 1), (2, "m", -2.0, 0), (3, "m", 9.0, 2)], SCORED_SCHEMA
    )
    report = evaluation.classification_report(scored, "y")
    assert collect_tuples(report) == [("m", 0, 1, 0, 1, 0.5, None, 0.0, 0.0, 0.5)]


def test_margins_equal_to_nine_decimals_are_tied(table):
    rows = [(1, "tied", 0.3 + 1e-12, 1), (2, "tied", 0.3, 0), (3, "no clicks", 1.0, 0)]
    report = evaluation.ranking_report(table(rows, SCORED_SCHEMA), "y", ["model_name"])
    actual = report.select("model_name", "auc", "average_precision")
    assert_same_rows(actual, [("tied", 0.5, 0.5), ("no clicks", None, None)])


def test_metrics_exclude_unlabelled_rows_even_when_top_ranked(table):
    rows = [
        (1, "m", 9.0, None),
        (2, "m", 1.0, 1),
        (3, "m", 0.0, 0),
        (1, "blind", 1.0, 2),
    ]
    scored = table(rows, SCORED_SCHEMA)
    ranking = evaluation.ranking_report(scored, "y", ["model_name"])
    assert_same_rows(ranking, [("m", 1, 1, 1.0, 1.0), ("blind", 0, 0, None, None)])
    assert ("blind", 0, None, None, None, None) in collect_tuples(
        evaluation.loss_report(scored, "y")
    )


def test_probability_threshold_is_inclusive(table):
    sweep = evaluation.metrics_by_threshold(
        table([(1, "m", 0.0, 1)], SCORED_SCHEMA), "y"
    )
    rows = sorted(collect_tuples(sweep.select("threshold_pct", "tp", "is_best")))
    assert rows == [(pct, int(pct <= 50), pct == 1) for pct in range(1, 100)]


def test_decile_assignment_breaks_ties_by_key(table):
    scored = table([(key, "m", 1.0, int(key < 3)) for key in range(25)], SCORED_SCHEMA)
    deciles = sorted(collect_tuples(evaluation.lift_by_decile(scored, "y", "id")))
    assert [row[1] for row in deciles] == [3, 2] * 5
    assert deciles[0] == (1, 3, 3, 1.0, pytest.approx(25 / 3), 1.0)


def test_recalibration_pools_adjacent_violators(spark, data_dir, duck):
    labelled_sql = (
        "FROM scores JOIN impressions USING (impression_id) WHERE label IN (0, 1)"
    )
    counts_sql = f"SELECT round(margin, 9), count(*), sum(label) {labelled_sql} GROUP BY 1 ORDER BY 1"
    bins = []
    counts = duck.sql(f"WITH {scores('impressions', 'live')} {counts_sql}")
    for min_margin, row_count, clicks in counts.fetchall():
        while bins and bins[-1][2] * row_count >= clicks * bins[-1][1]:
            min_margin, row_count, clicks = (
                bins[-1][0],
                row_count + bins[-1][1],
                clicks + bins.pop()[2],
            )
        bins.append((min_margin, row_count, clicks))

    def calibrate(margin):
        _, row_count, clicks = max((b for b in bins if b[0] <= margin), default=bins[0])
        return clicks / row_count

    columns = "impression_id, probability, round(margin, 9)"
    feed = duck.sql(
        f"WITH {DEDUPLICATED_FEED}, {scores('feed', 'live')} SELECT {columns} FROM scores"
    )
    expected = [(key, prob, calibrate(margin)) for key, prob, margin in feed.fetchall()]
    assert_same_rows(scoring.recalibration_job(spark, data_dir), expected)


def test_score_cutoffs_are_within_rank_error_bounds(spark, data_dir, duck):
    statement = f"WITH {DEDUPLICATED_FEED}, {scores('feed')} SELECT model_name, list(probability)"
    exact_scores = dict(duck.sql(f"{statement} FROM scores GROUP BY 1").fetchall())
    actual = collect_tuples(scoring.approx_score_cutoffs(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (model, pct) for model in sorted(exact_scores) for pct in (1, 5, 10, 25, 50)
    ]
    for model, pct, count, cutoff in actual:
        diffs = np.array(exact_scores[model]) - cutoff
        assert count == len(diffs) and np.abs(diffs).min() < 1e-9
        assert sum(diffs > 1e-9) <= math.ceil((pct / 100 + 0.002) * count)
        assert sum(diffs < -1e-9) <= math.ceil((1 - pct / 100 + 0.002) * count)
