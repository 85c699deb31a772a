"""Train and predict on a pre-encoded table with -1/+1 labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, size, struct

from clickstat.functions import logistic
from clickstat.learning.descent import DescentSettings, Run, descend
from clickstat.learning.design import TRAIN_PART, prepare_training_examples
from clickstat.operators.encoding import Encoding
from clickstat.operators.fitting import fit_scaling
from clickstat.roles import SIGNED_EXAMPLES, ColumnRoles
from clickstat.sources.models import load_start_weights
from clickstat.sources.tables import small_table, write_reports

# The gradient is summed, not averaged. The first update is a warm-up and is not reported.
SIGNED_SETTINGS = DescentSettings(steps=6, learning_rate=0.1, reduction="sum")
WARM_UP_UPDATES = 1


def preview_standardised_row(
    df: DataFrame, encoding: Encoding, roles: ColumnRoles
) -> DataFrame:
    """Return the row with the lowest key as a standardised vector, with the vector's ``width``."""
    min_key_df = df.agg(
        min_by(struct(roles.key, *roles.columns), roles.key).alias("row")
    )
    encoded_df = encoding.encode(min_key_df.select("row.*"))
    return encoded_df.select(
        roles.key, roles.label, "features", size("features").alias("width")
    )


def train_signed(
    df: DataFrame,
    start_weights_df: DataFrame | None,
    output: str,
    settings: DescentSettings = SIGNED_SETTINGS,
    roles: ColumnRoles = SIGNED_EXAMPLES,
) -> DataFrame:
    """Standardise all rows, run gradient descent, and return each step's total loss and weights.

    The report is written to ``steps``, and one standardised row to ``preview``.
    """
    scaler = fit_scaling(df, roles)
    terms = scaler.terms()
    run = Run(settings, load_start_weights(start_weights_df, len(terms)))
    train_part = lit(TRAIN_PART)
    signed_label = col(roles.label)
    with prepare_training_examples(
        df, roles, terms, part=train_part, sign=signed_label
    ).open() as design_matrix:
        records = [
            (step.number - WARM_UP_UPDATES, step.train.total_loss, *step.weights)
            for step in descend(design_matrix, run)
            if step.number > WARM_UP_UPDATES
        ]
    weights_schema = ", ".join(f"`w_{term.feature}` double" for term in terms)
    steps_df = small_table(
        df.sparkSession, records, f"step int, loss double, {weights_schema}"
    )
    return write_reports(
        output, steps=steps_df, preview=preview_standardised_row(df, scaler, roles)
    )["steps"]


def predict_signed(
    df: DataFrame, weights_df: DataFrame, roles: ColumnRoles = SIGNED_EXAMPLES
) -> DataFrame:
    """Standardise ``df`` using its own statistics, and classify it with a (slot, weight) table."""
    slot_weights = load_start_weights(weights_df, 1 + len(roles.numeric))
    margin = col("margin")
    return (
        fit_scaling(df, roles)
        .encode(df)
        .withColumn("margin", logistic.linear_margin("features", slot_weights))
        .select(
            roles.key,
            *(
                col("features")[i].alias(f"x_{name}")
                for i, name in enumerate(roles.numeric)
            ),
            margin,
            logistic.signed_prediction(margin).alias("prediction"),
            logistic.signed_loss(margin, col(roles.label)).alias("loss"),
        )
    )
