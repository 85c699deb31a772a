"""Fit an :class:`Encoding` to training data, scanning each column once.

All statistics derive from the frequency table. Imputation assigns a known value to a known number
of rows, and an indicator's moments follow from its count, so no second pass over imputed or encoded
rows is needed. Only the top values are collected to the driver;
:mod:`~clickstat.operators.term_fitting` performs the same fit without collecting them.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
)

from clickstat.operators.encoding import CategorySlots, Encoding, NumericSlot
from clickstat.operators.frequency import cells, count_where, value_counts
from clickstat.operators.ordering import top_per_group
from clickstat.operators.profile import compute_numeric_statistics
from clickstat.operators.terms import RARE
from clickstat.roles import ColumnRoles
from clickstat.runtime import run_concurrently

# Default vocabulary size per categorical feature.
KEEP_COUNT = 3


def require_values(features: Sequence[str], non_empty_features: Container[str]) -> None:
    if empty_features := [name for name in features if name not in non_empty_features]:
        raise ValueError(
            f"Features without any training value: {', '.join(empty_features)}"
        )


@dataclass(frozen=True)
class TrainingStatistics:
    """Statistics needed to encode one training set with vocabularies of up to ``depth`` tokens.

    ``numbers`` holds a row of :func:`compute_numeric_statistics` per numeric feature. ``tokens``
    holds the counts of null and of the most frequent tokens per categorical feature.
    """

    roles: ColumnRoles
    depth: int
    row_count: int
    numbers: dict[str, Row]
    tokens: dict[str, dict[str | None, int]]

    def encoding(
        self, keep_count: int | None = None, rare_token: str = RARE
    ) -> Encoding:
        """Build an encoding with vocabularies of up to ``keep_count`` (default ``depth``) tokens."""
        keep_count = self.depth if keep_count is None else keep_count
        if not 0 <= keep_count <= self.depth:
            raise ValueError(
                f"keep_count must lie between 0 and {self.depth}, not {keep_count}"
            )
        non_empty = {name for name, row in self.numbers.items() if row.present}
        non_empty |= {
            name for name, counts in self.tokens.items() if counts.keys() - {None}
        }
        require_values(self.roles.features, non_empty)
        return Encoding(
            self.row_count,
            [self._numeric_slot(name) for name in self.roles.numeric],
            [
                self._category_slots(name, keep_count, rare_token)
                for name in self.roles.categorical
            ],
            rare_token,
        )

    def _numeric_slot(self, feature: str) -> NumericSlot:
        stats = self.numbers[feature]
        if stats.min_value == stats.max_value:
            return NumericSlot(
                feature, stats.p50, stats.missing, float(stats.p50), spread=0.0
            )
        delta = stats.p50 - stats.mean
        missing_rate = stats.missing / self.row_count
        mean = stats.mean + missing_rate * delta
        sum_of_squares = stats.squares + stats.present * missing_rate * delta**2
        stddev = math.sqrt(sum_of_squares / self.row_count)
        return NumericSlot(feature, stats.p50, stats.missing, mean, stddev)

    def _category_slots(
        self, feature: str, keep_count: int, rare_token: str
    ) -> CategorySlots:
        counts = self.tokens[feature]
        ranked_tokens = sorted(
            counts, key=lambda token: (-counts[token], token is None, token)
        )
        # Null can count towards keep_count, although it is imputed afterwards.
        vocab = [token for token in ranked_tokens[:keep_count] if token is not None]
        mode = next(token for token in ranked_tokens if token is not None)
        null_count = counts.get(None, 0)

        slot_counts = Counter({token: counts[token] for token in vocab})
        if mode in vocab:
            slot_counts[mode] += null_count
        slot_counts[rare_token] += self.row_count - slot_counts.total()
        return CategorySlots(
            feature, mode, null_count, vocab, dict(sorted((+slot_counts).items()))
        )


def _unpivot_set_counts(counts: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Unpivot one count column per training set into a frequency table per ``training_set``."""
    exploded_counts = posexplode(array(*count_cols)).alias("training_set", "row_count")
    return counts.select("feature", "value", exploded_counts).filter("row_count > 0")


def _collect_top_tokens(
    counts: DataFrame, group_cols: Sequence[str], depth: int
) -> list[Row]:
    """Collect each group's rows for null and for at least its ``depth`` most frequent tokens."""
    nulls_first_order = [col("value").isNotNull(), desc("row_count"), col("value")]
    return top_per_group(
        counts, group_cols, nulls_first_order, 1 + max(depth, 1)
    ).collect()


def _group_counts_by_feature(
    top_tokens: Iterable[Row],
) -> dict[str, dict[str | None, int]]:
    counts_by_feature = defaultdict(dict)
    for row in top_tokens:
        counts_by_feature[row.feature][row.value] = row.row_count
    return dict(counts_by_feature)


def compute_training_statistics(
    rows: DataFrame,
    roles: ColumnRoles,
    depth: int,
    set_filters: Sequence[Column] | None = None,
) -> list[TrainingStatistics]:
    """Compute statistics for all ``rows``, or for one training set per filter in ``set_filters``.

    The sets share one scan and may overlap, as they do in cross-validation.
    """
    filters = {
        f"in_{index}": condition
        for index, condition in enumerate(set_filters or [lit(True)])
    }
    group_cols = ["feature", "training_set"]

    def collect_numeric_stats() -> list[Row]:
        if not roles.numeric:
            return []
        counts = value_counts(rows, roles.numeric, **filters)
        return compute_numeric_statistics(
            _unpivot_set_counts(counts, list(filters)), by=group_cols
        ).collect()

    def rank_tokens() -> list[Row]:
        if not roles.categorical:
            return []
        counts = value_counts(rows, roles.categorical, **filters)
        if len(filters) > 1:
            # Among tokens with the same counts in all sets, only the lowest few can be top tokens.
            # Pruning the others avoids sorting the long tail once per set.
            counts = top_per_group(
                counts, ["feature", *filters], [col("value")], depth + 2
            )
        return _collect_top_tokens(
            _unpivot_set_counts(counts, list(filters)), group_cols, depth
        )

    def count_rows() -> Row | None:
        return (
            None
            if roles.numeric
            else rows.agg(*map(count_if, filters.values())).first()
        )

    summaries, top_tokens, set_sizes = run_concurrently(
        rows.sparkSession, collect_numeric_stats, rank_tokens, count_rows
    )

    def build_statistics(index: int) -> TrainingStatistics:
        numeric_stats = {
            row.feature: row for row in summaries if row.training_set == index
        }
        token_counts = _group_counts_by_feature(
            row for row in top_tokens if row.training_set == index
        )
        feature_row_counts = [
            row.present + row.missing for row in numeric_stats.values()
        ]
        row_count = (
            set_sizes[index] if set_sizes else max(feature_row_counts, default=0)
        )
        return TrainingStatistics(roles, depth, row_count, numeric_stats, token_counts)

    return [build_statistics(index) for index in range(len(filters))]


def fit_encoding(
    train_df: DataFrame,
    roles: ColumnRoles,
    keep_count: int = KEEP_COUNT,
    rare_token: str = RARE,
) -> Encoding:
    """Fit exact medians, modes, vocabularies, the slot layout and the scaling.

    Each categorical feature keeps its ``keep_count`` most frequent values, breaking ties by lowest
    token. A real token equal to ``rare_token`` merges into the rare bucket. An all-null feature
    cannot be imputed, and raises a :class:`ValueError` that names it.
    """
    (statistics,) = compute_training_statistics(train_df, roles, keep_count)
    return statistics.encoding(rare_token=rare_token)


def fit_buckets(
    counts: DataFrame, roles: ColumnRoles, keep_count: int = KEEP_COUNT
) -> Encoding:
    """Fit the categorical part of an encoding from a precomputed frequency table."""
    top_tokens, (row_count,) = run_concurrently(
        counts.sparkSession,
        lambda: _collect_top_tokens(counts, ["feature"], keep_count),
        lambda: counts.agg(count_where(col("feature") == roles.categorical[0])).first(),
    )
    categorical_roles = roles.only_categorical()
    return TrainingStatistics(
        categorical_roles,
        keep_count,
        row_count,
        {},
        _group_counts_by_feature(top_tokens),
    ).encoding()


def fit_scaling(rows: DataFrame, roles: ColumnRoles) -> Encoding:
    """Fit only the scaling of numeric features, with one aggregation and no frequency table.

    Intended for data that is already imputed and encoded; any missing value becomes the mean.
    """
    moments = (
        cells(rows, roles.numeric)
        .groupBy("ordinal")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(value IS NULL) AS missing"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS center"),
            expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS spread"),
        )
        .filter("center IS NOT NULL")
    )
    stats = {roles.numeric[row.ordinal]: row for row in sorted(moments.collect())}
    require_values(roles.numeric, stats)
    slots = [
        NumericSlot(c, m.center, m.missing, m.center, m.spread)
        for c, m in stats.items()
    ]
    return Encoding(max(m.row_count for m in stats.values()), slots, categorical=[])
