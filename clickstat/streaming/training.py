"""Online learning with one gradient step per batch of labelled impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstat.learning.continuation import continued
from clickstat.learning.design import NoTrainingRowsError
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.tables import small_table
from clickstat.sources.versions import Version
from clickstat.streaming.job import VersionedJob


class OnlineTraining(VersionedJob):
    """Publishes the model's terms after every batch, and resumes from them after a restart.

    The weights are used without manual review, so each update has two safeguards. Numeric features
    outside their usual range are damped, and the step size is reduced if the update would increase
    the loss on the current batch.
    """

    output_mode = "append"
    table = "terms"

    def __init__(
        self,
        impressions: DataFrame,
        initial_terms_df: DataFrame,
        model_name: str,
        output: str,
        learning_rate: float = 0.1,
        roles: ColumnRoles = CLICK_LOG,
    ) -> None:
        super().__init__(impressions.select(*roles.columns), output)
        self._start = initial_terms_df
        self._model_name = model_name
        self._rate = learning_rate
        self._roles = roles

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        terms_df = (
            version.read(self.table) if self.table in version.tables else self._start
        )
        with continued(terms_df, self._model_name, batch_df, self._roles) as model:
            try:
                metrics_before, metrics_after, effective_rate = model.guarded_step(
                    self._rate
                )
            except NoTrainingRowsError:
                version.notes["row_count"] = 0
            else:
                version.notes.update(
                    row_count=metrics_before.rows,
                    learning_rate=effective_rate,
                    loss_before=metrics_before.loss,
                    loss_after=metrics_after.loss,
                )
            version.write(self.table, model.terms())

    def progress(self) -> DataFrame:
        """Return each batch's labelled row count, applied learning rate and pre/post-update loss.

        ``loss_before`` is measured on rows the model has not yet trained on, like a test loss.
        """
        fields = ("row_count", "learning_rate", "loss_before", "loss_after")
        return small_table(
            self._spark,
            [(v.number, *map(v.notes.get, fields)) for v in self.versions.history()],
            "batch int, row_count bigint, learning_rate double, "
            "loss_before double, loss_after double",
        )
