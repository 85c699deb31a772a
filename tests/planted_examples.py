"""Synthetic examples from a known linear model, for checking that training recovers it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from clickstat.functions.hashing import DEFAULT_SEED, hash_normal, hash_uniform
from clickstat.functions.logistic import signed_prediction
from clickstat.roles import SIGNED_EXAMPLES, ColumnRoles

# Default model: weights for the bias, i0, i1, c0 and c1, and the noise added to the score.
TRUE_WEIGHTS = (8, -3, -1, 3, 8)
NOISE_MEAN = 5
NOISE_STDDEV = 1


def assign_synthetic_labels(
    df: DataFrame,
    roles: ColumnRoles = SIGNED_EXAMPLES,
    weights: Sequence[float] = TRUE_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set each row's label to the sign of a noisy linear score of its numeric features."""
    bias, *coefficients = map(float, weights)
    score = NOISE_STDDEV * hash_normal(col(roles.key), f"{seed}:noise") + (
        NOISE_MEAN + bias
    )
    for name, coefficient in zip(roles.numeric, coefficients, strict=True):
        score += col(name) * coefficient
    return df.withColumn(roles.label, signed_prediction(score).cast("bigint"))


def generate_synthetic_examples(
    keys: DataFrame, weights: Sequence[float] = TRUE_WEIGHTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one -1/+1 example per row of single-column ``keys``, such as ``spark.range(n)``.

    ``i0`` and ``i1`` are uniform on 0..9; ``c0`` and ``c1`` one-hot encode a Bernoulli(0.5) variable.
    The output is deterministic for each key, regardless of partitioning.
    """
    roles = SIGNED_EXAMPLES

    def sample_uniform_int(name: str, num_values: int) -> Column:
        return floor(hash_uniform(col(roles.key), f"{seed}:{name}") * num_values)

    features_df = (
        keys.toDF(roles.key)
        .withColumns(
            {
                "i0": sample_uniform_int("i0", 10),
                "i1": sample_uniform_int("i1", 10),
                "c0": sample_uniform_int("c0", 2),
            }
        )
        .withColumn("c1", 1 - col("c0"))
    )
    return assign_synthetic_labels(features_df, roles, weights, seed).select(
        roles.key, *roles.columns
    )
