"""Score raw rows with stored models to produce margins (log-odds)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from clickstat.functions import logistic
from clickstat.functions.wide import (
    isolate_codegen,
    double_sql,
    element_at_sql,
    name_at,
    quoted,
    token_code_sql,
    sum_expressions,
)
from clickstat.operators.frequency import value_counts
from clickstat.operators.sparse import (
    fits_broadcast,
    join_tokens,
    to_unit_frequency_table,
)
from clickstat.operators.terms import BIAS, RARE, Basis, Model
from clickstat.operators.transforms import TRANSFORM, ModelInputs
from clickstat.roles import ColumnRoles
from clickstat.sources.models import fits_in_plan, load_models, select_model
from clickstat.sources.workspace import ScratchSpace

_ROW_NUMBER_COLUMN = "_row_number"


def score_with(
    rows: DataFrame,
    models: Sequence[Model],
    roles: ColumnRoles,
    rare_token: str | None = RARE,
) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and ``margin`` added.

    This is a projection with no join or shuffle, so it also supports streaming DataFrames. Each
    token is looked up once, regardless of the number of models.
    """
    basis = Basis((term for model in models for term in model.terms), roles, rare_token)

    def build_margin(model: Model) -> Column:
        coefficients = basis.projection(model.terms).coefficients(model.weights)
        return sum_expressions(
            [double_sql(coefficients[0]), *basis.effects(rows, coefficients)]
        )

    margins = {
        f"_margin_{index}": build_margin(model) for index, model in enumerate(models)
    }
    exploded_margins = posexplode(array(*margins).cast("array<double>")).alias(
        "_model", "margin"
    )
    return (
        basis.with_codes(rows)
        .withColumns(margins)
        .select("*", exploded_margins)
        .withColumn("model_name", name_at([model.name for model in models], "_model"))
        .drop("_model", *margins, *basis.code_columns)
    )


def _split_core_and_token_terms(
    terms: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame]:
    """Split terms into a few core terms per model and feature, and a ``gain`` per known token.

    The core terms score every token as out-of-vocabulary. A token's gain is its contribution to the
    margin relative to that baseline.
    """
    feature = col("feature")
    is_rare = col("token").eqNullSafe(RARE)
    is_numeric = feature.isin(BIAS, *roles.numeric)
    indicators = terms.filter(~is_numeric).withColumns(
        {
            "feature": when(feature.isin(*roles.categorical), feature).otherwise(""),
            "slope": F.expr("if(spread = 0, 0D, weight / spread)"),
        }
    )
    feature_totals = indicators.groupBy("model_name", "feature").agg(
        F.expr("sum(slope * if_null) AS null_effect"),
        F.expr("sum(slope * center) AS centering"),
        F.sum(when(is_rare, col("slope")).otherwise(0.0)).alias("rare_slope"),
    )
    core_terms = feature_totals.selectExpr(
        "model_name",
        "feature",
        f"stack(2, NULL, null_effect, centering, 1D, 1D, '{RARE}', 0D, 0D, 1D, rare_slope) "
        "AS (token, if_null, center, spread, weight)",
    )
    gains = (
        indicators.filter(~is_rare)
        .join(broadcast(feature_totals), ["model_name", "feature"])
        .selectExpr(
            "model_name", "feature", "token AS value", "slope - rare_slope AS gain"
        )
    )
    return (
        core_terms.unionByName(terms.filter(is_numeric).select(*core_terms.columns)),
        gains,
    )


class Scorer:
    """Score raw rows with one model, or all models, from a terms table.

    Small models are inlined into the query plan (``is_inline``), so scoring is a projection and
    supports streaming. For larger models, only the core terms are inlined and token gains are
    joined. Both paths give the same results. The join uses a generated row ID, so the input needs
    no key and duplicate rows spread across tasks. An unknown model name raises :class:`ValueError`.
    """

    def __init__(
        self, terms: DataFrame, roles: ColumnRoles, model_name: str | None = None
    ) -> None:
        terms = select_model(terms, model_name)
        self.roles = roles
        self._inputs = ModelInputs.of(terms, roles)
        terms = terms.withColumns(self._inputs.term_names()).drop(TRANSFORM)
        self.is_inline = fits_in_plan(terms)
        if not self.is_inline:
            terms, self._gains = _split_core_and_token_terms(terms, self._inputs.roles)
            self._gains_fit = fits_broadcast(self._gains)
            self._scratch = ScratchSpace(terms.sparkSession, "scoring")
        self._models = load_models(terms)
        if model_name is not None and not self._models:
            raise ValueError(f"Unknown model: {model_name!r}")

    def _join_tokens(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with IDs, and ``feature`` and ``gain`` per row, model and known token."""
        indexed_df = self._scratch.keep(
            rows.withColumn(_ROW_NUMBER_COLUMN, monotonically_increasing_id())
        )
        indexed_df = self._inputs.extend(indexed_df)
        columns = self._inputs.roles.categorical
        if self._gains_fit:
            lookup_df = to_unit_frequency_table(self._gains, columns)
        else:
            # Keep out-of-vocabulary tokens in the lookup so frequent ones never reach the shuffle.
            counts = value_counts(indexed_df, columns).filter("value IS NOT NULL")
            lookup_df = counts.join(self._gains, ["feature", "value"], "left")
        lookup_df = self._scratch.keep(lookup_df)
        return indexed_df, join_tokens(
            indexed_df, columns, _ROW_NUMBER_COLUMN, lookup_df
        ).filter("gain IS NOT NULL")

    def release(self) -> None:
        """Release intermediate tables. Previously returned results must not be read afterwards."""
        if not self.is_inline:
            self._scratch.release_all()

    def score(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and model, with ``model_name`` and ``margin`` added."""
        roles = self._inputs.roles
        derived_cols = self._inputs.derived
        if self.is_inline:
            return score_with(self._inputs.extend(rows), self._models, roles).drop(
                *derived_cols
            )
        indexed_df, matches = self._join_tokens(rows)
        gains = matches.groupBy(_ROW_NUMBER_COLUMN, "model_name").agg(
            F.sum("gain").alias("_gain")
        )
        scored_df = score_with(indexed_df, self._models, roles)
        return (
            scored_df.join(gains, [_ROW_NUMBER_COLUMN, "model_name"], "left")
            .withColumn("margin", F.expr("margin + coalesce(_gain, 0D)"))
            .select(
                *map(quoted, scored_df.drop(_ROW_NUMBER_COLUMN, *derived_cols).columns)
            )
        )

    def _with_token_totals(
        self, rows: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        """Add derived inputs and aggregates over each row's joined tokens (0 if there are none)."""
        if self.is_inline:
            return self._inputs.extend(rows).withColumns(
                dict.fromkeys(aggregates, lit(0))
            )
        indexed_df, matches = self._join_tokens(rows)
        totals = matches.groupBy(_ROW_NUMBER_COLUMN).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return (
            indexed_df.join(totals, _ROW_NUMBER_COLUMN, "left")
            .fillna(0, list(aggregates))
            .drop(_ROW_NUMBER_COLUMN)
        )

    def count_unknown(self, rows: DataFrame) -> DataFrame:
        """Add ``unknown_cells``, each row's out-of-vocabulary token count. Requires one model."""
        (model,), categorical_cols = self._models, self.roles.categorical
        source_of = self._inputs.source_of
        input_cols = [
            name
            for name in self._inputs.roles.categorical
            if source_of(name) in categorical_cols
        ]
        vocabularies = {name: {} for name in input_cols}
        for term in model.terms:
            if term.feature in vocabularies and term.token not in (None, RARE):
                vocabularies[term.feature][term.token] = -1
        non_null_exprs = [
            f"if({quoted(name)} IS NULL, 0, 1)" for name in categorical_cols
        ]
        known_exprs = [
            token_code_sql(name, codes, other=0, null=0)
            for name, codes in vocabularies.items()
        ]
        match_count = count_if(col("feature").isin(input_cols))
        extended_df = self._with_token_totals(rows, {"_known": match_count})
        result_df = extended_df.withColumn(
            "unknown_cells", sum_expressions([*non_null_exprs, *known_exprs, "-_known"])
        )
        return result_df.drop("_known", *self._inputs.derived)

    def score_without_each_feature(self, rows: DataFrame) -> DataFrame:
        """Return the label, ``margin`` and ``withheld`` per row and feature ``ordinal``.

        ``withheld`` is the margin with that feature treated as missing. The margin is a sum over
        features, so each ablation replaces one summand instead of rescoring. Requires one model.
        """
        (model,), input_roles, features = (
            self._models,
            self._inputs.roles,
            self.roles.features,
        )
        gain_cols = {
            name: f"_gain_{index}" for index, name in enumerate(input_roles.categorical)
        }
        aggregates = {
            gain_cols[c]: F.sum(when(col("feature") == c, col("gain")))
            for c in gain_cols
        }
        rows = self._with_token_totals(rows, aggregates)

        basis = Basis(model.terms, input_roles)
        coefficients = basis.projection(model.terms).coefficients(model.weights)
        effect_exprs = {name: ["0D"] for name in features}
        missing_effects = dict.fromkeys(features, 0.0)
        input_effects = basis.effects(rows, coefficients), basis.missing_effects(
            coefficients
        )
        for name, effect, missing_effect in zip(input_roles.features, *input_effects):
            effect_exprs[self._inputs.source_of(name)] += effect, gain_cols.get(
                name, "0"
            )
            missing_effects[self._inputs.source_of(name)] += missing_effect

        effects = isolate_codegen(
            f"array({', '.join(map(' + '.join, effect_exprs.values()))})"
        )
        summands = [f"get(effects, {ordinal})" for ordinal in range(len(features))]
        margin_delta = f"{element_at_sql(list(missing_effects.values()), 'double', 'ordinal')} - effect"
        label_col = quoted(self.roles.label)
        return (
            basis.with_codes(rows)
            .selectExpr(label_col, f"{effects} AS effects")
            .withColumn(
                "margin", sum_expressions([double_sql(coefficients[0]), *summands])
            )
            .selectExpr(
                label_col, "margin", "posexplode_outer(effects) AS (ordinal, effect)"
            )
            .selectExpr(
                label_col, "ordinal", "margin", f"margin + ({margin_delta}) AS withheld"
            )
        )


def score(
    rows: DataFrame, terms: DataFrame, roles: ColumnRoles, model_name: str | None = None
) -> DataFrame:
    """Add ``model_name`` and ``margin`` for one model, or all models, in a terms table."""
    return Scorer(terms, roles, model_name).score(rows)


def with_predictions(
    scored_df: DataFrame,
    label_col: str | None = None,
    threshold: float = logistic.DECISION_THRESHOLD,
) -> DataFrame:
    """Add ``probability`` and ``prediction``, plus ``loss`` and ``outcome`` if a label is given."""
    margin = col("margin")
    scored_df = scored_df.withColumn("probability", logistic.probability(margin))
    scored_df = scored_df.withColumn(
        "prediction", logistic.prediction(col("probability"), threshold)
    )
    if label_col is None:
        return scored_df
    return scored_df.withColumns(
        {
            "loss": logistic.log_loss(margin, col(label_col)),
            "outcome": logistic.confusion_outcome(col("prediction"), col(label_col)),
        }
    )
