"""Model terms and a compact per-row basis for evaluating any number of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstat.functions.wide import (
    double_sql,
    element_at_sql,
    nan_as_null,
    token_code_sql,
)
from clickstat.roles import ColumnRoles

BIAS = "bias"
RARE = "rare"


class Term(NamedTuple):
    """One input of a linear model: ``(x - center) / spread``, or 0 if ``spread`` is 0.

    ``x`` is 1 for the bias and ``if_null`` when the feature is missing. Otherwise it is a numeric
    feature's value, or an indicator that a categorical feature equals ``token``. The 'rare' token
    matches any value not covered by another term of the same feature.
    """

    feature: str
    token: str | None
    if_null: float
    center: float
    spread: float


BIAS_TERM = Term(BIAS, None, if_null=1.0, center=0.0, spread=1.0)


@dataclass(frozen=True, eq=False)
class Model:
    """A logistic model that scores raw rows, with imputation and scaling stored in its terms."""

    name: str
    terms: Sequence[Term]
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class Projection:
    """A sparse matrix that maps a row's basis coordinates to term values.

    Entries are sorted by ascending slot.
    """

    slots: np.ndarray
    coordinates: np.ndarray
    factors: np.ndarray
    slot_count: int
    basis_width: int

    def coefficients(self, weights: np.ndarray) -> np.ndarray:
        """Convert term ``weights`` to basis coefficients that produce the same margins."""
        weighted_factors = self.factors * weights[self.slots]
        return np.bincount(self.coordinates, weighted_factors, self.basis_width).astype(
            float
        )

    def per_slot(self, sums: np.ndarray) -> np.ndarray:
        """Convert per-coordinate sums to per-term sums along the first axis."""
        slot_sums = np.zeros((self.slot_count, *sums.shape[1:]))
        slots, start_indices = np.unique(self.slots, return_index=True)
        slot_sums[slots] = np.add.reduceat(
            (sums[self.coordinates].T * self.factors).T, start_indices
        )
        return slot_sums


class _CategoryLevels(NamedTuple):
    """A categorical feature's coordinates. Each is the offset ``first`` plus a value's code."""

    first: int
    codes: dict[str, int]


_NULL_CODE = 0
_OTHER_CODE = 1
_FIRST_TOKEN_CODE = 2


class Basis:
    """A row representation in which every given term is a linear function of the coordinates.

    The coordinates are, in order: the constant 1; each numeric feature minus its fill value, or 0
    if missing; a missing indicator per numeric feature, only if terms use different fill values;
    and, per categorical feature, indicators for null, for unknown tokens and for each known token.

    Imputation, bucketing and scaling are applied by a :class:`Projection` rather than per row, so
    models with different encodings share one lookup per cell and one cached training table.
    """

    def __init__(
        self, terms: Iterable[Term], roles: ColumnRoles, rare_token: str | None = RARE
    ) -> None:
        self.roles = roles
        self._rare_token = rare_token
        fill_values = defaultdict(set)
        tokens = defaultdict(set)
        for term in terms:
            fill_values[term.feature].add(term.if_null)
            tokens[term.feature].add(term.token)

        self._origins = [
            float(min(fill_values[name], default=0)) for name in roles.numeric
        ]
        self._flags_missing = any(len(fill_values[name]) > 1 for name in roles.numeric)
        self.value_count = len(roles.numeric) * (2 if self._flags_missing else 1)

        self.width = 1 + self.value_count
        self._levels: dict[str, _CategoryLevels] = {}
        for name in roles.categorical:
            known_tokens = sorted(tokens[name] - {None, rare_token})
            codes = {
                token: code
                for code, token in enumerate(known_tokens, _FIRST_TOKEN_CODE)
            }
            self._levels[name] = _CategoryLevels(self.width, codes)
            self.width += _FIRST_TOKEN_CODE + len(known_tokens)
        self.code_columns = [f"_code_{index}" for index in range(len(self._levels))]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the ``code_columns`` used by :meth:`effects`, looking up each token once."""
        code_exprs = (
            f"{token_code_sql(name, levels.codes, _OTHER_CODE, _NULL_CODE)} AS {column}"
            for column, (name, levels) in zip(self.code_columns, self._levels.items())
        )
        return df.selectExpr("*", *code_exprs)

    def _offsets(self, df: DataFrame) -> list[str]:
        exprs = nan_as_null(df, self.roles.numeric)
        return [
            f"({expr} - {double_sql(origin)})"
            for expr, origin in zip(exprs, self._origins)
        ]

    def values(self, df: DataFrame) -> Column:
        """Return an array column of coordinates 1 to ``value_count``."""
        value_exprs = [f"coalesce({offset}, 0D)" for offset in self._offsets(df)]
        if self._flags_missing:
            value_exprs += [
                f"if({offset} IS NULL, 1D, 0D)" for offset in self._offsets(df)
            ]
        return F.expr(f"CAST(array({', '.join(value_exprs)}) AS array<double>)")

    def levels(self) -> Column:
        """Return an array column of each categorical feature's active one-hot coordinate."""
        coordinate_exprs = (
            token_code_sql(
                name,
                {token: start + code for token, code in codes.items()},
                other=start + _OTHER_CODE,
                null=start + _NULL_CODE,
            )
            for name, (start, codes) in self._levels.items()
        )
        return F.expr(f"CAST(array({', '.join(coordinate_exprs)}) AS array<int>)")

    def level_ranges(self) -> tuple[range, ...]:
        """Return the range of possible :meth:`levels` coordinates for each categorical feature."""
        return tuple(
            range(start, start + _FIRST_TOKEN_CODE + len(codes))
            for start, codes in self._levels.values()
        )

    def missing_effects(self, coefficients: np.ndarray) -> list[float]:
        """Return each feature's contribution to the margin when its value is missing."""
        num_numeric = len(self.roles.numeric)
        numeric = (
            coefficients[1 + num_numeric : 1 + 2 * num_numeric]
            if self._flags_missing
            else [0] * num_numeric
        )
        categorical = [
            coefficients[start + _NULL_CODE] for start, _ in self._levels.values()
        ]
        return [float(effect) for effect in (*numeric, *categorical)]

    def effects(self, df: DataFrame, coefficients: np.ndarray) -> list[str]:
        """Return SQL for each feature's margin contribution, excluding ``coefficients[0]``."""
        numeric = zip(
            self._offsets(df), coefficients[1:], self.missing_effects(coefficients)
        )
        effect_exprs = [
            f"coalesce({offset} * {double_sql(slope)}, {double_sql(missing_effect)})"
            for offset, slope, missing_effect in numeric
        ]
        for column, (start, codes) in zip(self.code_columns, self._levels.values()):
            level_coefficients = coefficients[
                start : start + _FIRST_TOKEN_CODE + len(codes)
            ]
            effect_exprs.append(
                element_at_sql(level_coefficients.tolist(), "double", column)
            )
        return effect_exprs

    def projection(self, terms: Sequence[Term]) -> Projection:
        """Build the projection for a model's terms, which must be among those of this basis."""
        tokens_by_feature = defaultdict(set)
        for term in terms:
            tokens_by_feature[term.feature].add(term.token)
        entries = [
            (slot, coordinate, coefficient / term.spread)
            for slot, term in enumerate(terms)
            if term.spread
            for coordinate, coefficient in self._centred(
                term, tokens_by_feature[term.feature]
            )
        ]
        slots, coordinates, factors = np.array(entries, float).reshape(-1, 3).T
        return Projection(
            slots.astype(int), coordinates.astype(int), factors, len(terms), self.width
        )

    def _centred(
        self, term: Term, model_tokens: set[str | None]
    ) -> Iterator[tuple[int, float]]:
        """Yield ``x - center`` as (coordinate, coefficient) pairs; none for an unknown feature."""
        if term.feature == BIAS:
            yield 0, 1 - term.center
        elif term.feature in self.roles.numeric:
            index = self.roles.numeric.index(term.feature)
            yield 0, self._origins[index] - term.center
            yield 1 + index, 1.0
            if self._flags_missing:
                yield 1 + len(self.roles.numeric) + index, term.if_null - self._origins[
                    index
                ]
        elif term.feature in self._levels:
            start, codes = self._levels[term.feature]
            yield 0, -term.center
            yield start + _NULL_CODE, term.if_null
            if term.token == self._rare_token:
                yield start + _OTHER_CODE, 1.0
                for token, code in codes.items():
                    if token not in model_tokens:
                        yield start + code, 1.0
            elif term.token is not None:
                yield start + codes[term.token], 1.0
