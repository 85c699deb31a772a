"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates, so rare words are learnt from
few examples, and its L1 penalty leaves all but a few thousand weights at exactly zero. The labelled
sample is partitioned into shards of bounded size. One task trains on each shard, and the sparse
weights are averaged. Scoring broadcasts those weights and needs no shuffle.

A single insult makes a text toxic regardless of its length. Only the bias may therefore be negative,
so harmless words cannot offset an insult. Training also applies feature dropout, so that words
which tend to co-occur are each predictive on their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from clickstat.llm.arrays import RaggedArray
from clickstat.llm.columns import broadcast, apply_text_udf, unique_column_name
from clickstat.llm.labels import sample_labelled_docs, sigmoid
from clickstat.llm.words import hash_ngrams, tokenize_alphanumeric
from clickstat.runtime import repartition_small_input

# Bigrams, and skip-grams that skip one or two words.
PAIR_SHAPES = ((0, 1), (0, 2), (0, 3))
# A word's prefix is also hashed as a word, so that its inflections share a weight.
STEM_BYTES = 5
# Words use a separate hash range to avoid collisions with the far more numerous pairs.
WORD_SLOTS, PAIR_SLOTS = 1 << 22, 1 << 22
BIAS_SLOT = WORD_SLOTS + PAIR_SLOTS
# A word appears in six pairs, which together should not outweigh it.
PAIR_VALUE = 0.15


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL settings. A feature's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``max_rows`` limits the labelled sample, and ``shard_bytes`` limits the training text per task.
    """

    alpha: float = 3.0
    beta: float = 0.5
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 6
    dropout: float = 0.25
    max_rows: int = 200_000
    shard_bytes: int = 16 << 20


def hashed_features(texts: RaggedArray) -> RaggedArray:
    """Return the distinct feature indices (slots) of each text, including the bias."""
    spans = tokenize_alphanumeric(texts)
    words = spans.hashes()

    def to_slots(hashes: RaggedArray, offset: int, num_slots: int) -> RaggedArray:
        indices = (hashes.values & np.uint64(num_slots - 1)).astype(np.int32)
        return RaggedArray(indices + offset, hashes.offsets)

    parts = [
        *(
            to_slots(hashes, 0, WORD_SLOTS)
            for hashes in (words, spans.hashes(STEM_BYTES))
        ),
        *(
            to_slots(hash_ngrams(words, shape), WORD_SLOTS, PAIR_SLOTS)
            for shape in PAIR_SHAPES
        ),
        RaggedArray(
            np.full(len(texts), BIAS_SLOT, np.int32), np.arange(len(texts) + 1)
        ),
    ]
    text_order = (
        np.arange(len(parts) * len(texts)).reshape(len(parts), len(texts)).T.ravel()
    )
    merged = RaggedArray.concatenate(parts).take(text_order)
    return RaggedArray(merged.values, merged.offsets[:: len(parts)]).distinct()


def _feature_values(slots: np.ndarray) -> np.ndarray:
    """Return the feature value of each slot. ``slots`` must be in ascending order."""
    values = np.ones(len(slots), np.float32)
    pair_start, pair_end = slots.searchsorted(
        np.array([WORD_SLOTS, BIAS_SLOT], slots.dtype)
    )
    values[pair_start:pair_end] = PAIR_VALUE
    return values


class FtrlOptimizer:
    """Per-slot FTRL-proximal state: ``pull`` is the paper's -z and ``norm`` is its sqrt(n)."""

    def __init__(self, settings: FtrlSettings) -> None:
        self.settings = settings
        self.pull = np.zeros(BIAS_SLOT + 1, np.float32)
        self.norm = np.zeros(BIAS_SLOT + 1, np.float32)

    def _weights(self, neg_z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute weights with the proximal step. The last slot is the bias, which skips L1."""
        settings = self.settings
        thresholded = np.maximum(neg_z - settings.l1, 0)
        thresholded[-1] = neg_z[-1]
        return thresholded / ((settings.beta + norm) / settings.alpha + settings.l2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        """Update the state with one example. ``slots`` must be ascending, with the bias last."""
        values = _feature_values(slots)
        slots = slots.astype(np.intp)
        neg_z, norm = self.pull[slots], self.norm[slots]
        weights = self._weights(neg_z, norm)
        gradient = (float(sigmoid(weights @ values)) - label) * values
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        self.pull[slots] = (
            neg_z - gradient + (new_norm - norm) / self.settings.alpha * weights
        )
        self.norm[slots] = new_norm

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots with non-zero weights, plus the bias, and their log-odds contributions."""
        slots = np.append(np.flatnonzero(self.pull[:-1] > self.settings.l1), BIAS_SLOT)
        return slots, self._weights(
            self.pull[slots], self.norm[slots]
        ) * _feature_values(slots)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of at most 2**23 + 1 feature slots and their weights."""

    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        dense_weights = np.zeros(BIAS_SLOT + 1, np.float32)
        dense_weights[self.slots] = self.weights
        features = map(hashed_features, texts.blocks())
        return sigmoid(
            np.concatenate(
                [block.row_sums(dense_weights[block.values]) for block in features]
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: FtrlSettings = FtrlSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels``.

    The model does not depend on input partitioning. Null labels and ids are skipped, and a
    duplicate document contributes one example per row. With no examples, every text scores 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, settings.max_rows, id_col, text_col
    )
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / settings.shard_bytes)

    def train_shard(shard: pa.Table) -> pa.Table:
        texts = RaggedArray.from_arrow(shard["text"])
        examples = [row for block in texts.blocks() for row in hashed_features(block)]
        targets = shard["label"].to_pylist()
        order = np.lexsort([texts.sizes, shard["draw"].to_numpy()])
        optimizer = FtrlOptimizer(settings)
        rng = np.random.default_rng(0)
        for _ in range(settings.epochs):
            for row in rng.permutation(order):
                keep_mask = (
                    rng.random(len(examples[row]), np.float32) >= settings.dropout
                )
                keep_mask[-1] = True
                optimizer.learn(examples[row].compress(keep_mask), targets[row])
        slots, weights = optimizer.terms()
        return pa.table({"slot": slots, "weight": weights.astype(np.float64)})

    mean_weights = (
        sample.withColumn("shard", pmod(F.hash("draw", "text"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "slot bigint, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / num_shards).cast("float").alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityModel(
        mean_weights["slot"].to_numpy(), mean_weights["weight"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the probability that the full text is toxic.

    Null text or text without words is scored on the bias alone. Equal texts get equal scores, all
    rows and other columns are preserved, and an existing ``score_col`` is replaced.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    score = apply_text_udf(
        lambda texts: broadcast_model.value.probabilities(texts), text_col, "double"
    )
    return repartition_small_input(docs).withColumn(score_col, score)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows scoring above ``threshold``, keeping all columns. An empty model drops none by default."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, text_col, score_col)
        .filter(col(score_col) <= threshold)
        .drop(score_col)
    )
