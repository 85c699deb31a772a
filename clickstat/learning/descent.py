"""Full-batch gradient descent with a fixed learning rate, in one fused pass per step.

Each pass computes the gradient and the train and test losses for any number of runs at once.

With lookahead, a run predicts its next steps from the Hessian of the loss, and a single pass
computes the exact gradient at every prediction. A step is accepted only if it is within
:data:`TOLERANCE` of where its gradient was evaluated, so the weights match plain gradient descent.

Lookahead trades extra computation for fewer passes, and is used only where it saves time: when job
startup overhead dominates a pass, or when a run is long enough to amortise the Hessian cost.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from clickstat.functions.wide import double_sql, nan_as_null
from clickstat.learning.design import (
    TEST_PART,
    EvaluationResult,
    DesignMatrix,
    EvaluationPoint,
    SplitMetrics,
)
from clickstat.operators.terms import Term
from clickstat.roles import ColumnRoles

_LOG = logging.getLogger(__name__)

PENALTIES = ("none", "ridge", "lasso")
FORMULAS = ("standard", "as_published")
REDUCTIONS = ("mean", "sum")

TOLERANCE = 1e-10
LOOKAHEAD_STEPS = 128
STEPS_PER_HESSIAN = 32
# Lookahead is faster up to this many rows per core times runs, or for one run at least this long.
MAX_LOOKAHEAD_ROWS = 125_000
MIN_LOOKAHEAD_STEPS = 400
# Above this width, computing Hessians costs more than the passes it saves.
MAX_LOOKAHEAD_WIDTH = 256
# Predictions this far from the last evaluated weights are not worth evaluating.
MAX_PREDICTED_MOVE = 10.0
MAX_HALVINGS = 23


@dataclass(frozen=True)
class DescentSettings:
    """Hyperparameters for the update rule ``w - learning_rate * (gradient + penalty gradient)``.

    The gradient is the ``mean`` or the ``sum`` over the training rows. The ``standard`` penalty
    gradient is ``2 * strength * w`` for ridge and ``strength * sign(w)`` for lasso, and excludes
    the bias. ``as_published`` reproduces legacy runs, which added the same scalar to every slot:
    ``2 * strength * sum(w)`` or ``strength * sum(abs(w))``, with the bias excluded from the sum.
    """

    steps: int = 20
    learning_rate: float = 0.1
    penalty: str = "none"
    strength: float = 0.1
    formula: str = "standard"
    reduction: str = "mean"

    def __post_init__(self) -> None:
        choices = {"penalty": PENALTIES, "formula": FORMULAS, "reduction": REDUCTIONS}
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"Unknown {name} {getattr(self, name)!r}; use one of {allowed}"
                )
        if self.steps < 0 or self.strength < 0 or self.learning_rate <= 0:
            raise ValueError(
                "steps and strength must be at least 0, and learning_rate above 0"
            )

    def penalty_slope(self, weights: np.ndarray) -> np.ndarray:
        """Return the regularisation term added to the gradient. Slot 0 is the bias."""
        if self.penalty == "none":
            return np.zeros_like(weights)
        is_ridge = self.penalty == "ridge"
        if self.formula == "as_published":
            penalty_terms = 2 * weights[1:] if is_ridge else np.abs(weights[1:])
            return np.full_like(weights, self.strength * penalty_terms.sum())
        penalty_terms = 2 * weights[1:] if is_ridge else np.sign(weights[1:])
        return np.concatenate([[0.0], self.strength * penalty_terms])

    def rate(self, rows: int) -> float:
        """Return the effective learning rate for a gradient summed over ``rows`` rows."""
        return (
            self.learning_rate / rows
            if self.reduction == "mean"
            else self.learning_rate
        )

    def update(
        self, weights: np.ndarray, gradient: np.ndarray, rows: int
    ) -> np.ndarray:
        """Return the weights after one step, given the gradient summed over ``rows`` rows."""
        penalty_update = self.learning_rate * self.penalty_slope(weights)
        return weights - (self.rate(rows) * gradient + penalty_update)


class Run(NamedTuple):
    """A training run for one model, with its ``weights`` after ``steps_done`` steps."""

    settings: DescentSettings
    weights: np.ndarray
    layout: int = 0
    held_out: int = TEST_PART
    steps_done: int = 0


class Step(NamedTuple):
    """A run's weights after ``number`` steps, with their train and test metrics."""

    number: int
    weights: np.ndarray
    train: SplitMetrics
    test: SplitMetrics


class _LookaheadPath:
    """A run's upcoming weight vectors. The first is exact and the rest are predicted."""

    def __init__(self, run: Run, lookahead: int) -> None:
        self._run = run
        self._lookahead = lookahead
        self._number = run.steps_done
        self._ahead = [np.asarray(run.weights, float)]

    def points(self) -> list[EvaluationPoint]:
        """Return the points to evaluate in the next pass, or an empty list if the run is done."""
        will_predict = min(self._lookahead, self._run.settings.steps - self._number) > 1
        last = len(self._ahead) - 1
        hessian_indices = (
            {*range(0, last, STEPS_PER_HESSIAN), last} if will_predict else set()
        )
        return [
            EvaluationPoint(
                weights, self._run.layout, self._run.held_out, index in hessian_indices
            )
            for index, weights in enumerate(self._ahead)
        ]

    def advance(self, results: Sequence[EvaluationResult]) -> list[Step]:
        """Accept the steps confirmed by the results for :meth:`points`, and predict the next."""
        if not results:
            return []
        settings = self._run.settings
        n_rows = results[0].train.rows
        accepted: list[Step] = []
        predicted: list[np.ndarray] = []
        weights = self._ahead[0]
        for index in range(settings.steps - self._number + 1):
            nearest = min(index, len(results) - 1)
            result = results[nearest]
            weight_delta = weights - self._ahead[nearest]
            correction = _gradient_change(results, nearest, weight_delta)
            error = max(
                np.abs(weight_delta).max(),
                settings.rate(n_rows) * np.abs(correction).max(),
            )
            if (
                index == nearest
                and not predicted
                and (index == 0 or error <= TOLERANCE)
            ):
                accepted.append(
                    Step(self._number + index, weights, result.train, result.test)
                )
            else:
                predicted.append(weights)
                if len(predicted) == self._lookahead or not error <= MAX_PREDICTED_MOVE:
                    break
            weights = settings.update(weights, result.gradient + correction, n_rows)
        self._number += len(accepted)
        self._ahead = predicted
        return accepted


def _gradient_change(
    results: Sequence[EvaluationResult], place: int, delta: np.ndarray
) -> np.ndarray:
    """Estimate the gradient change at index ``place`` when the weights change by ``delta``.

    Interpolates linearly between the nearest Hessians on either side.
    """
    left = place - place % STEPS_PER_HESSIAN
    right = min(left + STEPS_PER_HESSIAN, len(results) - 1)
    if results[left].hessian is None:
        return np.zeros_like(delta)
    alpha = (place - left) / max(right - left, 1)
    return (1 - alpha) * (results[left].hessian @ delta) + alpha * (
        results[right].hessian @ delta
    )


def _should_use_lookahead(design: DesignMatrix, runs: Sequence[Run]) -> bool:
    if design.rows.shape.width > MAX_LOOKAHEAD_WIDTH:
        return False
    # Lasso is non-smooth at zero, which invalidates predictions too often for long runs to benefit.
    is_long_run = len(runs) == 1 and all(
        run.settings.penalty != "lasso"
        and run.settings.steps - run.steps_done >= MIN_LOOKAHEAD_STEPS
        for run in runs
    )
    return is_long_run or design.rows.rows_per_core * len(runs) <= MAX_LOOKAHEAD_ROWS


def descend_batched(
    design: DesignMatrix, runs: Sequence[Run], lookahead: int | None = None
) -> Iterator[tuple[int, Step]]:
    """Yield (run index, step) pairs as training proceeds, starting with each run's initial state.

    Runs share passes but are otherwise independent. A ``lookahead`` of 1 uses one pass per step.
    Passes run lazily, so a consumer that stops early skips the remaining ones.
    """
    if lookahead is None:
        lookahead = LOOKAHEAD_STEPS if _should_use_lookahead(design, runs) else 1
    paths = [_LookaheadPath(run, lookahead) for run in runs]
    while any(pending_points := [path.points() for path in paths]):
        results = iter(
            design.assess(list(chain(*pending_points)), curvature_type=np.float32)
        )
        for index, (path, points) in enumerate(zip(paths, pending_points)):
            for step in path.advance(list(islice(results, len(points)))):
                losses = step.train.loss, step.test.loss
                _LOG.info(
                    "Run %d step %d: loss %s, on test rows %s",
                    index,
                    step.number,
                    *losses,
                )
                yield index, step


def descend(
    design: DesignMatrix, run: Run, lookahead: int | None = None
) -> Iterator[Step]:
    """Yield a run's initial state, followed by each gradient descent step."""
    return (step for _, step in descend_batched(design, [run], lookahead))


def train_to_final_steps(design: DesignMatrix, runs: Sequence[Run]) -> list[Step]:
    """Train several runs together and return the final step of each."""
    final_steps = dict(descend_batched(design, runs))
    return [final_steps[index] for index in range(len(runs))]


def run_until_converged(
    steps: Iterable[Step], min_gain: float
) -> tuple[list[Step], bool]:
    """Consume :func:`descend` until a step improves the training loss by less than ``min_gain``.

    Returns the steps after the initial state, and whether the stopping criterion was met.
    """
    history: list[Step] = []
    for step in steps:
        history.append(step)
        if len(history) > 1 and history[-2].train.loss - step.train.loss < min_gain:
            return history[1:], True
    return history[1:], False


def counter_damping(
    rows: DataFrame, terms: Sequence[Term], roles: ColumnRoles
) -> np.ndarray:
    """Return damping factors: ``max(1, mean square)`` over ``rows`` for numeric terms, else 1.

    A standardised counter has a mean square near 1. A single outlier, such as a stuck counter, can
    raise it to millions, and that row would dominate the weight without damping.
    """
    numeric_terms = {
        slot: t
        for slot, t in enumerate(terms)
        if t.feature in roles.numeric and t.spread
    }
    value_exprs = nan_as_null(rows, [term.feature for term in numeric_terms.values()])
    mean_square_exprs = [
        f"avg(pow(coalesce({expr}, {double_sql(term.if_null)}) - {double_sql(term.center)}, 2))"
        for expr, term in zip(value_exprs, numeric_terms.values())
    ]
    damping = np.ones(len(terms))
    if mean_square_exprs:
        for slot, mean_square in zip(
            numeric_terms, rows.selectExpr(*mean_square_exprs).first()
        ):
            damping[slot] = max(1.0, (mean_square or 0.0) / terms[slot].spread ** 2)
    return damping


def backtracking_rates(learning_rate: float) -> list[float]:
    """Return the candidate learning rates for backtracking line search, largest first."""
    return [learning_rate / 2**halvings for halvings in range(MAX_HALVINGS + 1)]


def guarded_step(
    design: DesignMatrix, weights: np.ndarray, learning_rate: float, damping: np.ndarray
) -> tuple[Step, Step, float]:
    """Take one unregularised step, halving the rate until the training loss does not increase.

    Each slot's update is divided by its ``damping`` factor. All candidate rates are evaluated in
    one pass. Returns the states before and after the step, and the rate used (0 if all fail).
    """
    (baseline,) = design.assess([EvaluationPoint(weights)])
    before = Step(0, weights, baseline.train, baseline.test)
    rates = backtracking_rates(learning_rate)
    direction = baseline.gradient / baseline.train.rows / damping
    candidates = [EvaluationPoint(weights - rate * direction) for rate in rates]
    for rate, candidate, result in zip(rates, candidates, design.assess(candidates)):
        if result.train.loss <= baseline.train.loss:
            return before, Step(1, candidate.weights, result.train, result.test), rate
    return before, before, 0.0
