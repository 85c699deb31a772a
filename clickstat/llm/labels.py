"""Labelled training samples and cross-validation folds for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from clickstat.llm.columns import lowest_hash_prefilter, column, sanitize_text
from clickstat.runtime import repartition_small_input
from clickstat.sources.workspace import ScratchSpace


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, clipping to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(logits, -80)))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return (draw, text, label) for at most ``max_rows`` ids with a document and a 0/1 label.

    ``draw`` is a hash of the id, used to select the sample and order it deterministically.
    An id with conflicting labels gets label 1, and null ids are excluded. Only the sampled
    labels are broadcast, so the join does not shuffle any text.
    """
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    int_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    scratch = ScratchSpace(docs.sparkSession, "labels")
    valid_labels = scratch.keep(
        int_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
        .withColumn("draw", xxhash64("id"))
    )
    prefiltered = valid_labels.filter(
        lowest_hash_prefilter(col("draw"), max_rows, valid_labels.count())
    )
    sample = scratch.keep(prefiltered.orderBy("draw", "id").limit(max_rows))
    scratch.release(valid_labels)
    return repartition_small_input(
        texts.join(broadcast(sample), "id").select("draw", "text", "label")
    )
