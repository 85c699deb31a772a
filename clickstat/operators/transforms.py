"""Feature transforms that are stored with model terms.

A terms table may have a ``transform`` column. If it is null, the term behaves as described in
:class:`~clickstat.operators.terms.Term`. Otherwise, for a non-missing feature, ``x`` is defined as
follows:

* ``log``: ``sign(v) * ln(1 + abs(v))`` for a numeric value ``v``;
* ``exact``: whether the value, cast to string, equals ``token``. There is no catch-all token (even
  'rare' is matched literally), and the feature may be numeric.

Each transformed feature becomes a derived column with ordinary terms, so scoring and training
need no special handling for transforms.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from clickstat.functions.wide import isolate_codegen, nan_as_null
from clickstat.roles import ColumnRoles

TRANSFORM = "transform"
LOG = "log"
EXACT = "exact"

_TRANSFORM_SQL = {
    LOG: isolate_codegen("signum({0}) * log1p(abs(double({0})))"),
    EXACT: "concat('=', string({0}))",
}


def log_transform_counters(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Apply the ``log`` transform to all numeric features before fitting terms that use it.

    The transform is monotonic, so median imputation can run before or after it.
    """
    column_exprs = zip(roles.numeric, nan_as_null(df, roles.numeric))
    return df.withColumns(
        {name: F.expr(_TRANSFORM_SQL[LOG].format(expr)) for name, expr in column_exprs}
    )


@dataclass(frozen=True)
class ModelInputs:
    """Input columns for a set of terms. ``derived`` maps a column to its feature and transform."""

    roles: ColumnRoles
    derived: dict[str, tuple[str, str]]

    @classmethod
    def of(cls, terms_df: DataFrame, roles: ColumnRoles) -> ModelInputs:
        """Resolve the inputs of a terms table, rejecting transforms a feature does not support."""
        if TRANSFORM not in terms_df.columns:
            return cls(roles, {})
        allowed_pairs = [(name, None) for name in roles.features]
        allowed_pairs += [(name, LOG) for name in roles.numeric] + [
            (c, EXACT) for c in roles.features
        ]
        transforms_df = terms_df.filter(col("feature").isin(*roles.features)).select(
            "feature", TRANSFORM
        )
        used_pairs = set(
            map(tuple, transforms_df.distinct().limit(len(allowed_pairs) + 1).collect())
        )
        if invalid_pairs := used_pairs.difference(allowed_pairs):
            raise ValueError(f"Unknown transform of a feature: {min(invalid_pairs)}")

        transformed = [
            (name, transform)
            for name, transform in allowed_pairs
            if transform and (name, transform) in used_pairs
        ]
        derived = {
            f"_{transform}_{name}": (name, transform) for name, transform in transformed
        }

        def get_input_columns(
            features: tuple[str, ...], target_transform: str
        ) -> tuple[str, ...]:
            raw_columns = [name for name in features if (name, None) in used_pairs]
            return (
                *raw_columns,
                *(
                    name
                    for name, (_, transform) in derived.items()
                    if transform == target_transform
                ),
            )

        numeric = get_input_columns(roles.numeric, LOG)
        categorical = get_input_columns(roles.categorical, EXACT)
        return cls(replace(roles, numeric=numeric, categorical=categorical), derived)

    def source_of(self, name: str) -> str:
        """Return the source feature of an input column."""
        return self.derived[name][0] if name in self.derived else name

    def extend(self, df: DataFrame) -> DataFrame:
        """Add the derived columns to raw rows."""
        derived_columns = {
            name: F.expr(_TRANSFORM_SQL[transform].format(*nan_as_null(df, [feature])))
            for name, (feature, transform) in self.derived.items()
        }
        return df.withColumns(derived_columns) if derived_columns else df

    def term_names(self) -> dict[str, Column]:
        """Return ``feature`` and ``token`` expressions that map stored terms to derived columns."""
        feature, token, transform = map(col, ("feature", "token", TRANSFORM))
        if self.derived:
            feature = coalesce(concat(lit("_"), transform, lit("_"), feature), feature)
            token = when(
                transform == EXACT, F.expr(_TRANSFORM_SQL[EXACT].format("token"))
            ).otherwise(token)
        return {"feature": feature, "token": token}
