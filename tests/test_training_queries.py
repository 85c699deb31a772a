"""Tests comparing the training queries with a dense NumPy reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from clickstat.plans import logs, logs_sql, maintenance, signed
from tests import brute_force
from tests.brute_force import (
    DenseDataset,
    load,
    hash_bucket,
    sigmoid,
    start_weights,
    compute_term_values,
)
from tests.helpers import assert_same_rows, collect_tuples


@pytest.fixture(scope="session")
def rows(data_dir):
    return load(data_dir, "impressions")


@pytest.fixture(scope="session")
def problem(rows):
    return DenseDataset.encode(rows)


@pytest.fixture(scope="session")
def start(data_dir, problem):
    return start_weights(data_dir, len(problem.slots))


def test_click_model_from_log_files(spark, data_dir, duck):
    parsed_rows = pa.table(
        duck.sql(f"WITH {logs_sql.PARSED_LINES} FROM parsed")
    ).to_pylist()
    dataset = DenseDataset.encode(
        parsed_rows, np.array([hash_bucket(row["line"]) >= 20 for row in parsed_rows])
    )
    weights = dataset.descend(
        500, 0.1, start_weights(data_dir, len(dataset.slots)), ridge=0.001
    )[-1]
    tp, fn, fp, tn = dataset.confusion(weights)
    sizes = [len(dataset.slots), len(dataset.labelled()[1]), tp + fn + fp + tn]
    metrics = [
        (tp + tn) / sizes[2],
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    ]
    expected = [(*sizes, *dataset.losses(weights), tp, fn, fp, tn, *metrics)]
    assert_same_rows(logs.click_model_job(spark, data_dir), expected)


def test_signed_label_training_uses_summed_gradient(spark, data_dir):
    examples = load(data_dir, "signed_examples")
    ones = np.ones(len(examples), bool)
    columns = [
        np.array([row[c] for row in examples], float) for c in ("i0", "i1", "c0", "c1")
    ]
    x = np.column_stack([ones, *(brute_force.standardise(c, ones) for c in columns)])
    y = np.array([row["label"] for row in examples])
    weights, expected = start_weights(data_dir, 5), []
    for step in range(6):
        weights = weights - 0.1 * x.T @ (-y * sigmoid(-y * (x @ weights)))
        expected.append((step, np.logaddexp(0, -y * (x @ weights)).sum(), *weights))
    assert_same_rows(signed.signed_training_job(spark, data_dir), expected[1:])


def test_daily_refresh_warm_starts_from_previous_day(spark, data_dir, rows):
    terms = [
        term for term in load(data_dir, "model_terms") if term["model_name"] == "live"
    ]
    valid_rows = [row for row in rows if row["shown_at"] and row["label"] in (0, 1)]
    weights = np.array([term["weight"] for term in terms])
    expected = []
    for day in sorted({row["shown_at"].date() for row in valid_rows}):
        day_rows = [row for row in valid_rows if row["shown_at"].date() == day]
        labels = [row["label"] for row in day_rows]
        dataset = DenseDataset(
            terms,
            compute_term_values(day_rows, terms),
            labels,
            np.ones(len(day_rows), bool),
        )
        loss_before = dataset.loss(weights)
        weights = dataset.descend(5, 0.1, weights)[-1]
        expected.append(
            (
                day,
                len(day_rows),
                loss_before,
                dataset.loss(weights),
                np.linalg.norm(weights),
            )
        )
    assert_same_rows(maintenance.daily_model_refresh(spark, data_dir), expected)


def get_slot_weights(result_df, dataset):
    actual = sorted(collect_tuples(result_df))
    assert [(feature, token) for _, feature, token, _ in actual] == dataset.slots
    weights = np.array([weight for *_, weight in actual])
    assert not weights[~dataset.x.any(axis=0)].any()
    return weights


def assert_test_probabilities(result_df, rows, dataset, weights):
    expected = {
        row["impression_id"]: (row["label"], probability)
        for row, probability, is_train in zip(
            rows, sigmoid(dataset.x @ weights), dataset.train
        )
        if not is_train
    }
    actual = collect_tuples(result_df)
    assert sorted((key, label) for key, label, *_ in actual) == sorted(
        (key, label) for key, (label, _) in expected.items()
    )
    assert np.mean([abs(row[2] - expected[row[0]][1]) for row in actual]) < 0.0005
