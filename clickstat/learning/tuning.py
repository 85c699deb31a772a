"""Hyperparameter tuning and cross-validation with one encoding fit, one cache and shared passes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickstat.learning.descent import DescentSettings, Run, train_to_final_steps
from clickstat.learning.design import prepare_training_examples
from clickstat.learning.results import CONFUSION_SCHEMA
from clickstat.operators.fitting import (
    KEEP_COUNT,
    fit_encoding,
    compute_training_statistics,
)
from clickstat.operators.split import assign_fold, is_training
from clickstat.roles import ColumnRoles
from clickstat.sources.tables import small_table


def compare_settings(
    df: DataFrame, roles: ColumnRoles, candidates: Sequence[DescentSettings]
) -> DataFrame:
    """Train each candidate from zero weights and flag the one with the lowest test loss.

    ``df`` must already have a train/test split. Ties go to the earlier candidate.
    """
    terms = fit_encoding(df.filter(is_training()), roles).terms()
    with prepare_training_examples(df, roles, terms).open() as design:
        final_steps = train_to_final_steps(
            design, [Run(settings, np.zeros(len(terms))) for settings in candidates]
        )
    best = min(final_steps, key=lambda step: step.test.total_loss)
    return small_table(
        df.sparkSession,
        [
            (
                s.penalty,
                s.strength,
                s.learning_rate,
                step.train.loss,
                step.test.loss,
                step is best,
            )
            for s, step in zip(candidates, final_steps)
        ],
        "penalty string, strength double, learning_rate double, "
        "train_loss double, test_loss double, is_best boolean",
    )


def compare_keep_counts(
    df: DataFrame,
    roles: ColumnRoles,
    keep_counts: Sequence[int],
    settings: DescentSettings,
) -> DataFrame:
    """Train a model from zero weights for each limit on the values kept per categorical column.

    ``df`` must already have a train/test split.
    """
    (statistics,) = compute_training_statistics(
        df.filter(is_training()), roles, max(keep_counts)
    )
    layouts = [statistics.encoding(count).terms() for count in keep_counts]
    runs = [
        Run(settings, np.zeros(len(terms)), layout)
        for layout, terms in enumerate(layouts)
    ]
    with prepare_training_examples(df, roles, *layouts).open() as design:
        final_steps = train_to_final_steps(design, runs)
    return small_table(
        df.sparkSession,
        [
            (n, len(step.weights), step.train.loss, step.test.loss)
            for n, step in zip(keep_counts, final_steps)
        ],
        "keep_count int, slots int, train_loss double, test_loss double",
    )


def cross_validate(
    df: DataFrame, roles: ColumnRoles, settings: DescentSettings, num_folds: int = 5
) -> DataFrame:
    """Return test metrics per fold, fitting the encoding and model on the other folds only."""
    df = df.withColumn("fold", assign_fold(roles.key, num_folds))
    training_filters = [col("fold") != fold for fold in range(num_folds)]
    statistics = compute_training_statistics(df, roles, KEEP_COUNT, training_filters)
    layouts = [fold_statistics.encoding().terms() for fold_statistics in statistics]
    runs = [
        Run(settings, np.zeros(len(terms)), layout=fold, held_out=fold)
        for fold, terms in enumerate(layouts)
    ]
    with prepare_training_examples(
        df, roles, *layouts, part=col("fold")
    ).open() as design:
        final_steps = train_to_final_steps(design, runs)
    return small_table(
        df.sparkSession,
        [
            (n, len(step.weights), step.test.loss, *step.test.confusion)
            for n, step in enumerate(final_steps)
        ],
        f"fold int, slots int, test_loss double, {CONFUSION_SCHEMA}",
    )
