"""Monitor model quality as impression labels arrive and are corrected."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    rint,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickstat.functions.timestamps import day_of, microseconds_of
from clickstat.operators.evaluation import OUTCOMES
from clickstat.operators.labels import is_valid_report
from clickstat.operators.scoring import Scorer, with_predictions
from clickstat.sources.versions import Version
from clickstat.streaming.inputs import deduplicate_within_batches
from clickstat.streaming.job import VersionedJob
from clickstat.streaming.lookups import ModelLookup
from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)

# Impressions whose IDs differ only in this many low-order bits share a state store entry.
GROUP_BITS = 7

_KEY = "impression_id"
_FIELDS = {
    "shown": "string",
    "reported_at": "bigint",
    "report_id": "bigint",
    "label": "int",
}
_STATE_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in {_KEY: "bigint", **_FIELDS}.items()
)
# Initial state of an impression; the sentinel values sort before any real report.
_EMPTY_STATE = "", -(2**63), -(2**63), -1


def _apply_events(
    _: tuple, events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update group state and emit a retraction (-1) and a new row (+1) per changed impression."""
    state_by_id = (
        {key: tuple(entry) for key, *entry in zip(*state.get)} if state.exists else {}
    )
    previous_by_id = {}
    for pdf in events:
        for key, payload, *report in pdf[[_KEY, *_FIELDS]].itertuples(index=False):
            entry = state_by_id.get(key, _EMPTY_STATE)
            previous_by_id.setdefault(key, entry)
            state_by_id[key] = payload or entry[0], *max(entry[1:], tuple(report))
    state.update((list(state_by_id), *map(list, zip(*state_by_id.values()))))
    changes = [
        (entry[0], entry[-1], sign)
        for key, previous in previous_by_id.items()
        if (previous[0], previous[-1]) != (state_by_id[key][0], state_by_id[key][-1])
        for entry, sign in ((previous, -1), (state_by_id[key], 1))
        if entry[0]
    ]
    if changes:
        yield pd.DataFrame(changes, columns=["shown", "label", "sign"])


class ModelMonitor(VersionedJob):
    """Maintains a model's confusion counts and loss per ``shown_at`` day as labels are updated.

    Keyed state holds each impression's score and latest report, so replays are idempotent. Each
    micro-batch emits only the delta between an impression's old and new contribution, which is
    added to the daily totals. Historical outcomes are never rescanned.
    """

    output_mode = "append"
    table = "days"

    def __init__(
        self, feed_df: DataFrame, reports_df: DataFrame, model: Scorer, output: str
    ) -> None:
        self._margins = ModelLookup(model, model.score, "margin")
        dated_df = feed_df.where("shown_at IS NOT NULL").withColumn(
            "shown_day", day_of("shown_at")
        )
        payload_df = self._margins.on_stream(dated_df, _KEY, "shown_day")
        self._carried_schema = payload_df.drop(_KEY).schema

        payload_json = to_json(struct(*self._carried_schema.names))
        impressions_df = payload_df.select(_KEY, payload_json.alias("shown"))
        valid_reports_df = reports_df.where(is_valid_report()).select(
            _KEY,
            microseconds_of("reported_at").alias("reported_at"),
            "report_id",
            "label",
        )
        events_df = impressions_df.unionByName(
            valid_reports_df, allowMissingColumns=True
        )
        events_df = events_df.fillna(dict(zip(_FIELDS, _EMPTY_STATE)))
        changes_df = (
            deduplicate_within_batches(
                events_df, [_KEY, "label"], ["reported_at", "report_id"]
            )
            .withColumn("group", shiftright(_KEY, GROUP_BITS))
            .groupBy("group")
            .applyInPandasWithState(
                _apply_events,
                "shown string, label int, sign int",
                _STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )
        super().__init__(changes_df, output)

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        def apply_sign(value: Column, name: str) -> Column:
            return (col("sign") * coalesce(value, lit(0))).alias(name)

        parsed_df = batch_df.withColumn(
            "shown", from_json("shown", self._carried_schema)
        )
        with self._margins.on_batch(
            parsed_df.select("shown.*", "label", "sign")
        ) as scored_df:
            # Integer parts sum exactly, so retracting a very large loss leaves no rounding error.
            deltas_df = with_predictions(scored_df, "label").select(
                "shown_day",
                apply_sign(col("outcome").isNull().cast("int"), "pending_rows"),
                *(
                    apply_sign((col("outcome") == name).cast("int"), name)
                    for name in OUTCOMES
                ),
                apply_sign(rint("loss"), "whole_loss"),
                apply_sign(col("loss") - rint("loss"), "remaining_loss"),
            )
            mean_loss = expr(
                "try_divide(whole_loss + remaining_loss, tp + fn + fp + tn)"
            )
            totals_df = self._added_up(deltas_df, version, "shown_day")
            version.write(self.table, totals_df.withColumn("mean_loss", mean_loss))

    def result(self) -> DataFrame:
        """Return the unlabelled impression count, confusion counts and mean loss per day."""
        return super().result().drop("whole_loss", "remaining_loss")
