"""Logistic regression expressions based on a row's margin, the weighted sum of its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, rint, when

from clickstat.functions.wide import double_sql, quoted, sum_expressions

DECISION_THRESHOLD = 0.5
MARGIN_DECIMALS = 9


def is_valid_label(label: Column) -> Column:
    """Check whether a label is 1 (click) or 0 (no click)."""
    return label.isin(0, 1)


def label_or_null(label: Column) -> Column:
    """Return the label if it is 0 or 1, else null. Averaging the result gives the click rate."""
    return when(is_valid_label(label), label)


def click_sign(label: Column) -> Column:
    """Map label 1 to +1, label 0 to -1, and any other label to null."""
    return when(label == 1, 1).when(label == 0, -1)


def linear_margin(vector_col: str, weights: Sequence[float]) -> Column:
    """Compute the margin of the array column ``vector_col``. ``weights[0]`` is the bias."""
    bias, *coefs = map(double_sql, weights)
    return sum_expressions(
        [bias, *(f"{quoted(vector_col)}[{i}] * {coef}" for i, coef in enumerate(coefs))]
    )


def probability(margin: Column) -> Column:
    """Compute the click probability (sigmoid). Extreme margins give 0 or 1, never NaN."""
    return 1 / (1 + exp(-margin))


def prediction(
    click_probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 (click) if the probability is at or above the threshold, else 0."""
    return (click_probability >= threshold).cast("int")


def signed_prediction(margin: Column) -> Column:
    """Return +1 for a positive margin and -1 otherwise, including for a zero margin."""
    return when(margin > 0, 1).otherwise(-1)


def signed_loss(margin: Column, sign: Column) -> Column:
    """Compute ``ln(1 + exp(-sign * margin))`` in a numerically stable form that avoids overflow."""
    exponent = -(sign * margin)
    return greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent)))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the cross-entropy loss for a 0/1 label. Other labels give null."""
    return signed_loss(margin, click_sign(label))


def confusion_outcome(predicted: Column, label: Column) -> Column:
    """Return the row's confusion matrix cell (tp, fn, fp or tn), or null for an invalid label."""
    is_predicted_click = predicted == 1
    return when(label == 1, when(is_predicted_click, "tp").otherwise("fn")).when(
        label == 0, when(is_predicted_click, "fp").otherwise("tn")
    )


def margin_sort_key(margin: Column) -> Column:
    """Return a sort key that compares margins rounded to nine decimal places.

    Rankings use this key so that floating-point noise does not break ties.
    """
    return rint(margin * 10.0**MARGIN_DECIMALS)
