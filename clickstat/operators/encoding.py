"""A fitted feature encoding: impute nulls, bucket rare tokens, one-hot encode and standardise.

The state has a few entries per feature, regardless of the training set size. It is embedded in the
query plan as literals, so applying it is one projection without a join or a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, expr, when

from clickstat.functions.wide import (
    isolate_codegen,
    literal_column,
    literal_sql,
    double_sql,
    element_at_sql,
    missing_count,
    nan_as_null,
    quoted,
    string_sql,
    token_code_sql,
    sum_expressions,
)
from clickstat.operators.terms import BIAS_TERM, RARE, Term

# Features with at most this many indicators have all their one-hot vectors inlined in the plan.
MAX_LISTED_INDICATORS = 16


def _one_hot_sql(
    off_values: list[float], on_values: list[float], indices: list[int], code: str
) -> str:
    """Build SQL for ``off_values``, using ``on_values`` at ``indices[code]`` if it is in range."""
    if len(off_values) <= MAX_LISTED_INDICATORS:
        vectors = [
            off_values[:i] + on_values[i : i + 1] + off_values[i + 1 :] for i in indices
        ]
        return element_at_sql(vectors, "array<double>", code)
    index = element_at_sql(indices, "int", code)
    off_sql = literal_sql(off_values, "array<double>")
    on_sql = f"slice({literal_sql(on_values, 'array<double>')}, {index} + 1, 1)"
    return f"concat(slice({off_sql}, 1, {index}), {on_sql}, slice({off_sql}, {index} + 2, {len(off_values)}))"


@dataclass(frozen=True)
class NumericSlot:
    """A numeric feature's fill value, and its training mean and standard deviation once imputed."""

    feature: str
    fill: float
    train_missing: int
    center: float
    spread: float


@dataclass(frozen=True)
class CategorySlots:
    """A categorical feature's fill token, vocabulary and training row count per slot."""

    feature: str
    fill: str
    train_missing: int
    kept: list[str]
    train_rows: dict[str, int]


@dataclass(frozen=True)
class Encoding:
    """Transforms raw rows into feature vectors.

    Slot 0 is the bias. The numeric features follow, then one indicator per categorical feature
    and token seen in training after imputation and bucketing, ordered by the token's UTF-8
    bytes. The layout is fixed at fit time: a later value without a slot sets no indicator.
    """

    train_rows: int
    numeric: list[NumericSlot]
    categorical: list[CategorySlots]
    rare_token: str = RARE

    def to_dict(self) -> dict:
        """Return the state as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> Encoding:
        """Restore an encoding from the output of :meth:`to_dict`."""
        numeric = [NumericSlot(**slot) for slot in state["numeric"]]
        categorical = [CategorySlots(**slots) for slots in state["categorical"]]
        return cls(state["train_rows"], numeric, categorical, state["rare_token"])

    def terms(self) -> list[Term]:
        """Return one term per slot, starting with the bias."""
        numeric = [
            Term(s.feature, None, float(s.fill), s.center, s.spread)
            for s in self.numeric
        ]
        indicators = [
            term for slots in self.categorical for term in self._indicators(slots)
        ]
        return [BIAS_TERM, *numeric, *indicators]

    def impute(self, df: DataFrame) -> DataFrame:
        """Replace missing feature values with their fill values, leaving all others unchanged."""
        return df.fillna(
            {s.feature: s.fill for s in (*self.numeric, *self.categorical)}
        )

    def bucket(self, df: DataFrame) -> DataFrame:
        """Impute the categorical features, then map out-of-vocabulary tokens to the rare token."""
        bucket_exprs = {
            slots.feature: self._bucket_sql(slots) for slots in self.categorical
        }
        return df.selectExpr(
            *(
                f"{bucket_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            )
        )

    def bucket_of(self, ordinal: Column, token: Column) -> Column:
        """Bucket a long-format token like :meth:`bucket`; ``ordinal`` identifies its feature."""
        vocabs = literal_column(
            [slots.kept for slots in self.categorical], "array<array<string>>"
        )
        fill_tokens = literal_column(
            [slots.fill for slots in self.categorical], "array<string>"
        )
        imputed = coalesce(token, fill_tokens[ordinal])
        return when(array_contains(vocabs[ordinal], imputed), imputed).otherwise(
            self.rare_token
        )

    def encode(
        self, df: DataFrame, scaled: bool = True, bias: bool = False
    ) -> DataFrame:
        """Add the ``features`` array column, which includes slot 0 only if ``bias`` is set.

        Scaling standardises every slot, indicators included, by its training mean and population
        standard deviation. A slot that is constant in training becomes 0.
        """

        def numeric_sql(slot: NumericSlot, value_sql: str) -> str:
            x = f"coalesce({value_sql}, {double_sql(slot.fill)})"
            if not scaled:
                return x
            standardised = (
                f"({x} - {double_sql(slot.center)}) / {double_sql(slot.spread)}"
            )
            return standardised if slot.spread else "0D"

        def scale_indicator(term: Term, x: float) -> float:
            if not scaled:
                return x
            return (x - term.center) / term.spread if term.spread else 0.0

        value_exprs = nan_as_null(df, [slot.feature for slot in self.numeric])
        numeric_exprs = ["1D"] * bias + list(
            map(numeric_sql, self.numeric, value_exprs)
        )
        array_exprs = [f"CAST(array({', '.join(numeric_exprs)}) AS array<double>)"]
        code_cols = {
            f"_code_{index}": slots for index, slots in enumerate(self.categorical)
        }
        for code, slots in code_cols.items():
            terms = self._indicators(slots)
            index_by_token = {term.token: index for index, term in enumerate(terms)}
            indices = [
                index_by_token.get(token, len(terms)) for token in self._buckets(slots)
            ]
            off_values, on_values = (
                [scale_indicator(term, x) for term in terms] for x in (0.0, 1.0)
            )
            array_exprs.append(_one_hot_sql(off_values, on_values, indices, code))
        return (
            df.selectExpr(
                "*",
                *(f"{self._code_sql(s)} AS {code}" for code, s in code_cols.items()),
            )
            .withColumn(
                "features", expr(isolate_codegen(f"concat({', '.join(array_exprs)})"))
            )
            .drop(*code_cols)
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Add per-row counts of imputed values, rare tokens and values without a slot."""

        def is_rare_sql(slots: CategorySlots) -> str:
            vocab_codes = {token: 0 for token in slots.kept if token != self.rare_token}
            fill_is_rare = int(slots.fill not in vocab_codes)
            return token_code_sql(
                slots.feature, vocab_codes, other=1, null=fill_is_rare
            )

        features = [slot.feature for slot in (*self.numeric, *self.categorical)]
        without_rare_slot = [
            s for s in self.categorical if self.rare_token not in s.train_rows
        ]
        return df.withColumns(
            {
                "filled_cells": missing_count(df, features),
                "rare_cells": sum_expressions(
                    [is_rare_sql(s) for s in self.categorical]
                ),
                "slotless_cells": sum_expressions(
                    [is_rare_sql(s) for s in without_rare_slot]
                ),
            }
        )

    def _null_bucket(self, slots: CategorySlots) -> str:
        return slots.fill if slots.fill in slots.kept else self.rare_token

    def _indicators(self, slots: CategorySlots) -> list[Term]:
        total = self.train_rows
        return [
            Term(
                slots.feature,
                token,
                if_null=float(token == self._null_bucket(slots)),
                center=count / total,
                spread=math.sqrt(count * (total - count)) / total,
            )
            for token, count in sorted(slots.train_rows.items())
        ]

    def _buckets(self, slots: CategorySlots) -> list[str]:
        """Return all buckets of a feature; a bucket's code is its index in this list."""
        return sorted({*slots.kept, self.rare_token})

    def _bucket_sql(self, slots: CategorySlots) -> str:
        column = quoted(slots.feature)
        return isolate_codegen(
            f"CASE WHEN {column} IS NULL THEN {string_sql(self._null_bucket(slots))} "
            f"WHEN {column} IN ({', '.join(map(string_sql, self._buckets(slots)))}) THEN {column} "
            f"ELSE {string_sql(self.rare_token)} END"
        )

    def _code_sql(self, slots: CategorySlots) -> str:
        codes = {token: code for code, token in enumerate(self._buckets(slots))}
        null_code = codes[self._null_bucket(slots)]
        rare_code = codes.pop(self.rare_token)
        return token_code_sql(slots.feature, codes, rare_code, null_code)
