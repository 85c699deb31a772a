"""Checkpoint every training step so that an interrupted run can resume."""

from __future__ import annotations

from dataclasses import asdict, replace
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clickstat.learning.descent import DescentSettings, Run, descend
from clickstat.learning.design import prepare_training_examples
from clickstat.operators.encoding import Encoding
from clickstat.operators.fitting import KEEP_COUNT, fit_encoding
from clickstat.operators.split import is_training
from clickstat.roles import ColumnRoles
from clickstat.sources.models import load_start_weights
from clickstat.sources.tables import small_table
from clickstat.sources.versions import VersionedFolder


class ResumableTraining:
    """A training run checkpointed to a versioned directory.

    Version 0 stores the settings and encoding, and version ``k`` stores step ``k``.
    """

    def __init__(self, spark: SparkSession, path: str, roles: ColumnRoles) -> None:
        self._spark = spark
        self._store = VersionedFolder(spark, path)
        self._roles = roles

    def prepare(
        self,
        df: DataFrame,
        settings: DescentSettings,
        start_weights_df: DataFrame | None = None,
        keep_count: int = KEEP_COUNT,
    ) -> None:
        """Fit and save the feature encoding for a new run.

        If the run already exists, check that its settings and starting weights match instead.
        """
        requested_settings = asdict(settings) | {"keep_count": keep_count}
        if initial_version := self._store.get(0):
            weights = load_start_weights(
                start_weights_df, len(initial_version.notes["weights"])
            )
            if initial_version.notes["settings"] != requested_settings:
                raise ValueError(
                    f"The stored run has other settings: {initial_version.notes['settings']}"
                )
            if initial_version.notes["weights"] != weights.tolist():
                raise ValueError("The stored run has other starting weights")
            return
        encoding = fit_encoding(df.filter(is_training()), self._roles, keep_count)
        weights = load_start_weights(start_weights_df, len(encoding.terms()))
        with self._store.publish(0) as version:
            version.notes.update(
                settings=requested_settings,
                encoding=encoding.to_dict(),
                weights=weights.tolist(),
                attempt=0,
            )

    def run(self, df: DataFrame, stop_after: int | None = None) -> None:
        """Run the remaining training steps, optionally stopping after step ``stop_after``.

        ``df`` must have a ``split`` column. All other state is restored from the checkpoints.
        This is a no-op if the run has already finished.
        """
        initial_version = self._store.get(0)
        latest_version = self._store.current()
        settings = dict(initial_version.notes["settings"])
        del settings["keep_count"]
        settings = DescentSettings(**settings)
        if stop_after is not None:
            settings = replace(settings, steps=min(settings.steps, stop_after))
        if latest_version.number >= settings.steps:
            return

        terms = Encoding.from_dict(initial_version.notes["encoding"]).terms()
        run = Run(
            settings,
            np.array(latest_version.notes["weights"]),
            steps_done=latest_version.number,
        )
        with prepare_training_examples(df, self._roles, terms).open() as design_matrix:
            for step in islice(descend(design_matrix, run), 1, None):
                with self._store.publish(step.number) as version:
                    version.notes.update(
                        attempt=latest_version.notes["attempt"] + 1,
                        train_loss=step.train.loss,
                        test_loss=step.test.loss,
                        weights=step.weights.tolist(),
                    )

    def history(self) -> DataFrame:
        """Return the attempt number, train and test loss, and weights after each saved step."""
        fields = ("attempt", "train_loss", "test_loss", "weights")
        return small_table(
            self._spark,
            [
                (v.number, *(v.notes[name] for name in fields))
                for v in self._store.history()[1:]
            ],
            "step int, attempt int, train_loss double, test_loss double, weights array<double>",
        )
