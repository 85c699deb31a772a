"""Model persistence. A terms table has one row per model, feature and token, with its weight."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from clickstat.functions.hashing import hash_normal
from clickstat.operators.encoding import Encoding
from clickstat.operators.terms import BIAS, Model, Term
from clickstat.operators.transforms import TRANSFORM
from clickstat.sources.files import Folder
from clickstat.sources.tables import SCHEMAS, small_table
from clickstat.sources.versions import VersionedFolder

# Limits on term count and total token size for inlining a model in the query plan. Larger models
# are applied with a join, which gives the same results.
MAX_INLINE_TERMS = 20_000
MAX_INLINE_BYTES = 2 << 20

# A (slot, weight) DataFrame, a factory that builds one from a slot count, or None for zeros.
StartWeights = DataFrame | Callable[[int], DataFrame] | None

_ENCODING_FILE = "encoding.json"


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the terms of the latest export at ``path``, falling back to a plain Parquet table."""
    latest_version = VersionedFolder(spark, path).latest()
    return latest_version.read("terms") if latest_version else spark.read.parquet(path)


def select_model(terms_df: DataFrame, name: str | None) -> DataFrame:
    """Filter the terms to one model, or return all terms if ``name`` is None."""
    return terms_df if name is None else terms_df.filter(col("model_name") == name)


def fits_in_plan(terms_df: DataFrame) -> bool:
    """Return whether a terms table is small enough to collect and inline in a query plan."""
    num_terms, token_bytes = terms_df.agg(
        count("*"), F.sum(octet_length("token"))
    ).collect()[0]
    return num_terms <= MAX_INLINE_TERMS and (token_bytes or 0) <= MAX_INLINE_BYTES


def load_models(terms_df: DataFrame) -> list[Model]:
    """Collect a terms table known to be small into models, each with its bias term first."""
    rows = terms_df.collect()
    if TRANSFORM in terms_df.columns and any(row[TRANSFORM] for row in rows):
        raise ValueError(
            "Terms with a transform have to be resolved by ModelInputs first"
        )

    def build_model(model_name: str) -> Model:
        model_rows = [row for row in rows if row.model_name == model_name]
        model_rows.sort(
            key=lambda r: (r.feature != BIAS, r.feature, r.token is not None, r.token)
        )
        model_terms = [
            Term(*(row[field] for field in Term._fields)) for row in model_rows
        ]
        return Model(
            model_name, model_terms, np.array([row.weight for row in model_rows])
        )

    return [build_model(name) for name in sorted({row.model_name for row in rows})]


def model_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model to a terms DataFrame, appending each term's ``slot`` as the last column."""
    records = [
        (model.name, *term, weight, slot)
        for slot, (term, weight) in enumerate(
            zip(model.terms, model.weights, strict=True)
        )
    ]
    return small_table(spark, records, f"{SCHEMAS['model_terms']}, slot int")


def random_weights(spark: SparkSession, seed: int) -> StartWeights:
    """Return a factory for standard-normal weights that are deterministic per seed and slot."""
    weight = hash_normal(col("slot"), seed)
    return (
        lambda num_slots: spark.range(num_slots)
        .toDF("slot")
        .withColumn("weight", weight)
    )


def get_start_weights_table(start: StartWeights, num_slots: int) -> DataFrame:
    """Return the initial (slot, weight) rows in ``start`` for the first ``num_slots`` slots."""
    weights_df = start if isinstance(start, DataFrame) else start(num_slots)
    return weights_df.filter(col("slot").between(0, num_slots - 1))


def load_start_weights(start: StartWeights, num_slots: int) -> np.ndarray:
    """Collect the first ``num_slots`` initial weights, defaulting missing slots to 0."""
    weights = np.zeros(num_slots)
    if start is not None:
        for row in get_start_weights_table(start, num_slots).collect():
            weights[row.slot] = row.weight
    return weights


def save_encoding(spark: SparkSession, encoding: Encoding, directory: str) -> None:
    """Save retained tokens, fill values, vocabulary and scaling to a JSON file in ``directory``."""
    Folder(spark, directory).write_json(_ENCODING_FILE, encoding.to_dict())


def load_encoding(spark: SparkSession, directory: str) -> Encoding:
    """Load an encoding written by :func:`save_encoding`."""
    return Encoding.from_dict(Folder(spark, directory).read_json(_ENCODING_FILE))
