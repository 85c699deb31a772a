"""Tests for gradients, regularisation and optimisers."""

from dataclasses import replace
from itertools import compress

import numpy as np
import pytest

from clickstat.jobs.signed import train_signed
from clickstat.learning import blocks, descent
from clickstat.learning.descent import (
    DescentSettings,
    Run,
    descend,
    guarded_step,
    run_until_converged,
)
from clickstat.learning.design import (
    DesignMatrix,
    EvaluationPoint,
    prepare_training_examples,
)
from clickstat.operators.fitting import fit_encoding
from clickstat.operators.split import is_training, with_split
from clickstat.roles import ColumnRoles
from clickstat.sources.tables import SCHEMAS
from tests.helpers import collect_tuples

ROLES = ColumnRoles("y", numeric=("price",), categorical=("site", "user"), key="id")


@pytest.fixture(scope="module")
def rows(table):
    rng = np.random.default_rng(5)
    examples = []
    for key in range(500):
        price = rng.normal()
        site = rng.choice([None, *"aabcde"])
        clicked = rng.random() < 1 / (1 + np.exp(1 - price - (site == "b")))
        label = int(clicked) if key % 50 else None
        examples.append((key, label, price, site, str(rng.zipf(1.3))))
    schema = "id int, y int, price double, site string, user string"
    return with_split(table(examples, schema), "id")


@pytest.fixture(scope="module")
def encoding(rows):
    return fit_encoding(rows.filter(is_training()), ROLES)


@pytest.fixture(scope="module")
def design(rows, encoding):
    with prepare_training_examples(rows, ROLES, encoding.terms()).open() as matrix:
        yield matrix


@pytest.fixture(scope="module")
def start(encoding):
    return np.random.default_rng(1).normal(size=len(encoding.terms()))


@pytest.fixture
def passes(monkeypatch):
    """Record the evaluation points of each `DesignMatrix.assess` pass over the data."""
    calls, original_assess = [], DesignMatrix.assess

    def assess_spy(self, points, **kwargs):
        calls.append(points)
        return original_assess(self, points, **kwargs)

    monkeypatch.setattr(DesignMatrix, "assess", assess_spy)
    return calls


@pytest.mark.parametrize(
    ("penalty", "standard", "as_published"),
    [
        ("none", [0, 0, 0, 0], 0),
        ("ridge", [0, 0.4, -0.6, 0], -0.2),
        ("lasso", [0, 0.1, -0.1, 0], 0.5),
    ],
)
def test_penalty_gradients(penalty, standard, as_published):
    weights = np.array([1.0, 2, -3, 0])
    settings = DescentSettings(penalty=penalty, strength=0.1)
    assert settings.penalty_slope(weights) == pytest.approx(standard)
    published_settings = replace(settings, formula="as_published")
    assert published_settings.penalty_slope(weights) == pytest.approx(
        [as_published] * 4
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"penalty": "elastic"},
        {"formula": "new"},
        {"reduction": "max"},
        {"learning_rate": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        DescentSettings(**wrong)


def test_derivatives_match_finite_differences(design, start):
    deltas = 1e-5 * np.eye(len(start))
    (analytic,) = design.assess([EvaluationPoint(start, curved=True)])
    plus, minus = (
        design.assess([EvaluationPoint(start + sign * delta) for delta in deltas])
        for sign in (1, -1)
    )
    numerical_gradient = [
        (a.train.total_loss - b.train.total_loss) / 2e-5 for a, b in zip(plus, minus)
    ]
    numerical_hessian = [(a.gradient - b.gradient) / 2e-5 for a, b in zip(plus, minus)]
    np.testing.assert_allclose(analytic.gradient, numerical_gradient, atol=1e-5)
    np.testing.assert_allclose(analytic.hessian, numerical_hessian, atol=1e-5)


@pytest.mark.parametrize("penalty", ["ridge", "lasso"])
def test_lookahead_matches_plain_descent_in_fewer_passes(
    design, start, passes, penalty
):
    run = Run(DescentSettings(40, 0.3, penalty, 0.02), start)
    baseline_steps = list(descend(design, run, lookahead=1))
    assert len(passes) == 41
    lookahead_steps = list(descend(design, run))
    assert len(passes) - 41 <= 15
    assert [step.number for step in lookahead_steps] == list(range(41))
    for expected, actual in zip(baseline_steps, lookahead_steps):
        np.testing.assert_allclose(expected.weights, actual.weights, rtol=0, atol=1e-10)
        assert expected.test.loss == pytest.approx(actual.test.loss, abs=1e-9)


def test_lookahead_is_disabled_above_rows_per_core_limit(
    design, start, passes, monkeypatch
):
    monkeypatch.setattr(descent, "MAX_LOOKAHEAD_ROWS", 100)
    list(descend(design, Run(DescentSettings(3), start)))
    assert [[point.curved for point in points] for points in passes] == [[False]] * 4


def test_lookahead_adds_no_passes_when_descent_is_unstable(design, start, passes):
    run = Run(DescentSettings(5, learning_rate=50.0, reduction="sum"), start)
    lookahead_steps = list(descend(design, run))
    assert len(passes) <= 6
    baseline_steps = list(descend(design, run, lookahead=1))
    np.testing.assert_allclose(
        lookahead_steps[-1].weights, baseline_steps[-1].weights, rtol=1e-9
    )
    assert 1000 < lookahead_steps[-1].train.loss < np.inf


def test_early_stopping_reports_convergence_status(design, start):
    steps = list(descend(design, Run(DescentSettings(3), start)))
    assert run_until_converged(steps, min_gain=0) == (steps[1:], False)
    assert run_until_converged(steps, min_gain=1) == (steps[1:2], True)


def test_guarded_step_backtracks_until_loss_decreases(design, start):
    before, after, rate = guarded_step(
        design, start, 1024.0, damping=np.ones(len(start))
    )
    assert 0 < rate < 1024 and after.train.loss < before.train.loss


def test_tree_aggregation_is_consistent_after_cache_eviction(
    spark, rows, encoding, start, monkeypatch
):
    with prepare_training_examples(rows, ROLES, encoding.terms()).open() as matrix:
        monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
        (before,) = matrix.assess([EvaluationPoint(start)])
        spark.catalog.clearCache()
        (after,) = matrix.assess([EvaluationPoint(start)])
    assert before.train.confusion == after.train.confusion
    np.testing.assert_allclose(before.gradient, after.gradient)


def test_signed_descent_matches_worked_example(spark, table, output):
    # Eight examples as (label, i0, i1, c0, c1), the initial weights, and the expected results.
    examples = [
        (1, 0, 8, 1, 0),
        (1, 2, 0, 1, 0),
        (-1, 7, 3, 0, 1),
        (-1, 9, 7, 0, 1),
        (1, 3, 9, 0, 1),
        (-1, 5, 9, 0, 1),
        (-1, 8, 5, 1, 0),
        (-1, 4, 8, 1, 0),
    ]
    weights = [
        1.641852608285,
        0.643244872279,
        -1.615330475094,
        -0.577197555423,
        -0.687097226766,
    ]
    first_vector = [-1.63525964, 0.62123652, 1, -1]
    losses = [
        7.701487940180,
        6.146024187375,
        5.006600355698,
        4.183106733189,
        3.591671886746,
    ]
    final_weights = [0.337, -1.15, -1.016, -0.55, -0.714]

    examples_df = table(
        [(key, *row) for key, row in enumerate(examples)], SCHEMAS["signed_examples"]
    )
    weights_df = table(enumerate(weights), SCHEMAS["start_weights"])
    steps = sorted(collect_tuples(train_signed(examples_df, weights_df, output)))
    preview = spark.read.parquet(f"{output}/preview").first()
    assert (preview.features, preview.width) == (pytest.approx(first_vector), 4)
    assert [step[1] for step in steps] == pytest.approx(losses, abs=1e-9)
    assert steps[-1][2:] == pytest.approx(final_weights, abs=5e-4)
