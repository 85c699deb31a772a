"""Resume training from a stored model, using the same interface for any model size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickstat.learning.descent import (
    DescentSettings,
    Run,
    counter_damping,
    descend,
    guarded_step,
)
from clickstat.learning.design import (
    TRAIN_PART,
    SplitMetrics,
    prepare_training_examples,
)
from clickstat.learning.table_model import TableModel
from clickstat.operators.transforms import TRANSFORM
from clickstat.roles import ColumnRoles
from clickstat.sources.models import (
    fits_in_plan,
    load_models,
    select_model,
    model_to_dataframe,
)


class VectorModel:
    """A join-free alternative to :class:`TableModel` for terms that fit in the query plan."""

    def __init__(
        self, terms_df: DataFrame, rows: DataFrame, roles: ColumnRoles, **options
    ) -> None:
        (self._model,) = load_models(terms_df)
        self._rows, self._roles = rows, roles
        self._examples = prepare_training_examples(
            rows, roles, self._model.terms, **options
        )
        self.examples = self._examples.rows

    def descend(
        self, examples_df: DataFrame, settings: DescentSettings
    ) -> list[tuple[SplitMetrics, SplitMetrics]]:
        """Run gradient descent and return the initial and per-step (train, test) metrics."""
        with replace(self._examples, rows=examples_df).open() as design:
            steps = list(descend(design, Run(settings, self._model.weights)))
        self._model = replace(self._model, weights=steps[-1].weights)
        return [(step.train, step.test) for step in steps]

    def guarded_step(
        self, learning_rate: float
    ) -> tuple[SplitMetrics, SplitMetrics, float]:
        """Take one damped step, backtracking so that the loss does not increase.

        Returns the training metrics before and after the step, and the learning rate used.
        """
        damping = counter_damping(self._rows, self._model.terms, self._roles)
        with self._examples.open() as design:
            before, after, rate = guarded_step(
                design, self._model.weights, learning_rate, damping
            )
        self._model = replace(self._model, weights=after.weights)
        return before.train, after.train, rate

    def terms(self) -> DataFrame:
        """Return the model terms with their current weights."""
        return model_to_dataframe(self._rows.sparkSession, self._model).drop("slot")


@contextmanager
def continued(
    terms_df: DataFrame,
    model_name: str,
    rows: DataFrame,
    roles: ColumnRoles,
    keep: Sequence[str] = (),
) -> Iterator[VectorModel | TableModel]:
    """Load a stored model for unregularised training on all labelled rows of the raw input."""
    terms_df = select_model(terms_df, model_name)
    options = {"part": lit(TRAIN_PART), "keep": keep}
    if terms_df.isEmpty():
        raise ValueError(f"Unknown model: {model_name!r}")
    labelled_df = rows.filter(col(roles.label).isin(0, 1))
    if TRANSFORM not in terms_df.columns and fits_in_plan(terms_df):
        yield VectorModel(terms_df, labelled_df, roles, **options)
    else:
        with closing(TableModel(terms_df, labelled_df, roles, **options)) as model:
            yield model
