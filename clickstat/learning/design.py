"""Design matrix interface for optimisers: evaluates losses and derivatives at given weights."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clickstat.functions.logistic import click_sign
from clickstat.learning.blocks import PackedRows, WeightBatch, RowShape, PassAggregates
from clickstat.operators.split import is_training
from clickstat.operators.terms import RARE, Basis, Projection, Term
from clickstat.roles import ColumnRoles

TEST_PART, TRAIN_PART = 0, 1


class NoTrainingRowsError(ValueError):
    """Raised when the training split has no labelled rows."""

    def __init__(self) -> None:
        super().__init__("There are no labelled training rows")


@dataclass(frozen=True)
class SplitMetrics:
    """A model's confusion counts and losses on the labelled rows of one split."""

    tp: int
    fn: int
    fp: int
    tn: int
    click_loss: float
    other_loss: float

    @classmethod
    def of(
        cls, sums: PassAggregates, vector_index: int, held_out: bool
    ) -> SplitMetrics:
        """Extract one weight vector's training or held-out metrics from the pass aggregates."""
        non_clicks, clicks = map(int, sums.rows[vector_index, int(held_out)])
        fp, tp = map(int, sums.predicted[vector_index, int(held_out)])
        non_click_loss, click_loss = map(
            float, sums.losses[vector_index, int(held_out)]
        )
        return cls(tp, clicks - tp, fp, non_clicks - fp, click_loss, non_click_loss)

    @property
    def confusion(self) -> tuple[int, int, int, int]:
        """The confusion matrix counts as (tp, fn, fp, tn)."""
        return self.tp, self.fn, self.fp, self.tn

    @property
    def clicks(self) -> int:
        """The number of positive examples."""
        return self.tp + self.fn

    @property
    def others(self) -> int:
        """The number of negative examples."""
        return self.fp + self.tn

    @property
    def rows(self) -> int:
        """The number of labelled rows."""
        return self.clicks + self.others

    @property
    def total_loss(self) -> float:
        """The summed cross-entropy."""
        return self.click_loss + self.other_loss

    @property
    def loss(self) -> float | None:
        """The mean cross-entropy, or None if the split is empty."""
        return self.total_loss / self.rows if self.rows else None

    @property
    def loss_as_published(self) -> float | None:
        """The mean loss as computed for legacy loss curves, where every non-click adds ln 2."""
        return (
            (self.click_loss + self.others * math.log(2)) / self.rows
            if self.rows
            else None
        )


class EvaluationPoint(NamedTuple):
    """Weights to evaluate, with their layout, held-out part and whether to compute the Hessian."""

    weights: np.ndarray
    layout: int = 0
    held_out: int = TEST_PART
    curved: bool = False


class EvaluationResult(NamedTuple):
    """Metrics at an :class:`EvaluationPoint`, with derivatives summed over the training rows."""

    train: SplitMetrics
    test: SplitMetrics
    gradient: np.ndarray
    hessian: np.ndarray | None


@dataclass(frozen=True)
class DesignMatrix:
    """Packed training rows, with one projection per model slot layout."""

    rows: PackedRows
    layouts: Sequence[Projection]

    def assess(
        self, points: Sequence[EvaluationPoint], **options: Any
    ) -> list[EvaluationResult]:
        """Evaluate all points in one pass. ``options`` are forwarded to :class:`WeightBatch`."""
        hessian_indices = [index for index, point in enumerate(points) if point.curved]
        coefficients = [
            self.layouts[point.layout].coefficients(point.weights) for point in points
        ]
        held_out = np.array([point.held_out for point in points])
        width = self.rows.shape.width
        sums = self.rows.sums(
            WeightBatch(
                np.array(coefficients), held_out, hessian_indices, width, **options
            )
        )
        hessians = dict(zip(hessian_indices, sums.hessians))

        def build_result(index: int, point: EvaluationPoint) -> EvaluationResult:
            train = SplitMetrics.of(sums, index, False)
            test = SplitMetrics.of(sums, index, True)
            if not train.rows:
                raise NoTrainingRowsError
            per_slot = self.layouts[point.layout].per_slot
            hessian = per_slot(per_slot(hessians[index]).T) if point.curved else None
            return EvaluationResult(
                train, test, per_slot(sums.gradients[index]), hessian
            )

        return [build_result(index, point) for index, point in enumerate(points)]


def split_part() -> Column:
    """Map the ``split`` column to :data:`TEST_PART` or :data:`TRAIN_PART`."""
    return when(is_training(), TRAIN_PART).otherwise(TEST_PART)


@dataclass(frozen=True)
class TrainingExamples:
    """A lazy DataFrame of labelled rows in the input schema of :class:`PackedRows`."""

    rows: DataFrame
    shape: RowShape
    layouts: Sequence[Projection]

    @contextmanager
    def open(self, cache: bool = True) -> Iterator[DesignMatrix]:
        """Pack the rows for training. Disable ``cache`` if only one pass is needed."""
        with PackedRows(self.rows, self.shape, cache) as packed:
            yield DesignMatrix(packed, self.layouts)


def prepare_training_examples(
    rows: DataFrame,
    roles: ColumnRoles,
    *layouts: Sequence[Term],
    part: Column | None = None,
    sign: Column | None = None,
    rare_token: str = RARE,
    keep: Sequence[str] = (),
) -> TrainingExamples:
    """Encode raw ``rows`` as training examples for models that use any of the given term lists.

    By default, ``part`` is derived from the ``split`` column and ``sign`` from the 0/1 label. Rows
    with a null sign are dropped. Columns in ``keep`` are passed through unchanged.
    """
    basis = Basis((term for terms in layouts for term in terms), roles, rare_token)
    part = split_part() if part is None else part
    sign = click_sign(col(roles.label)) if sign is None else sign
    examples_df = rows.filter(sign.isNotNull()).select(
        *keep,
        part.alias("part"),
        sign.alias("sign"),
        basis.values(rows).alias("values"),
        basis.levels().alias("levels"),
    )
    level_ranges = basis.level_ranges()
    shape = RowShape(
        basis.value_count, len(level_ranges), basis.width, level_ranges=level_ranges
    )
    return TrainingExamples(
        examples_df, shape, [basis.projection(terms) for terms in layouts]
    )


def compute_gram_matrix(
    rows: DataFrame, roles: ColumnRoles, terms: Sequence[Term]
) -> np.ndarray:
    """Compute the mean product of each pair of terms over all ``rows``, ignoring labels.

    For terms standardised on these rows, this is their correlation matrix. It equals four times the
    Hessian of the mean loss at zero weights, where every predicted probability is 0.5.
    """
    overrides = {"part": lit(TRAIN_PART), "sign": lit(1)}
    with prepare_training_examples(rows, roles, terms, **overrides).open(
        cache=False
    ) as design:
        (result,) = design.assess([EvaluationPoint(np.zeros(len(terms)), curved=True)])
    return 4 * result.hessian / result.train.rows
