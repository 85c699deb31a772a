"""Apply a saved model of any size in a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickstat.operators.scoring import Scorer


@dataclass(frozen=True)
class ModelLookup:
    """Adds the ``result`` column using ``apply``, a ``model`` method, as early as possible.

    An inlined model is applied to the stream, so only its result passes through the stateful
    operator. For a larger model, the features pass through instead, and the model is joined to
    each micro-batch afterwards.
    """

    model: Scorer
    apply: Callable[[DataFrame], DataFrame]
    result: str

    def on_stream(self, stream_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns`` and the columns required by :meth:`on_batch`."""
        if self.model.is_inline:
            return self.apply(stream_df).select(*passthrough_columns, self.result)
        return stream_df.select(*passthrough_columns, *self.model.roles.features)

    @contextmanager
    def on_batch(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield a scored batch of :meth:`on_stream` output and release model resources on exit."""
        try:
            yield batch_df if self.model.is_inline else self.apply(batch_df)
        finally:
            self.model.release()
