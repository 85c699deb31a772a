"""An interpretable text quality classifier that scores by summing lookup table entries.

Each text is represented by a few dozen language-agnostic features covering character distribution,
word and line structure, and repetition. An additive model with pairwise interactions is fitted on
a bounded labelled sample. Scoring is a single scan with no shuffle: extract the features, bin
them, and sum their contributions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstat.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from clickstat.llm.arrays import RaggedArray, find_runs
from clickstat.llm.columns import broadcast, apply_text_udf
from clickstat.llm.labels import sample_labelled_docs
from clickstat.llm.words import hash_ngrams, hash_spans, is_whitespace, find_spans
from clickstat.runtime import repartition_small_input

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "sentence_ends": b".!?",
    "exclamations": b"!?",
    "pauses": b",;:",
    "symbols": b"#$%&*+/<=>@\\^_`|~[]{}",
}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return _safe_ratio(rows.sizes - rows.distinct().sizes, rows.sizes)


def _max_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.zeros(num_groups, np.int64)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def _byte_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    flat_indices = np.repeat(256 * np.arange(len(texts)), texts.sizes) + texts.values
    counts = np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)
    row_ids, byte_values = np.nonzero(counts)
    probabilities = counts[row_ids, byte_values] / texts.sizes[row_ids]
    return {
        "bytes": texts.sizes,
        "byte_entropy": np.bincount(
            row_ids, -probabilities * np.log2(probabilities), len(texts)
        ),
    } | {
        name: _safe_ratio(counts[:, list(members)].sum(axis=1), texts.sizes)
        for name, members in _BYTE_CLASSES.items()
    }


def _word_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    starts, sizes = find_spans(texts, ~is_whitespace(texts.values))
    words = RaggedArray(hash_spans(texts.values, starts.values, sizes), starts.offsets)
    first_bytes = texts.values[starts.values]
    last_bytes = texts.values[starts.values + sizes - 1]
    row_ids = words.owners()
    run_starts, counts = find_runs(row_ids, words.sorted().values)

    def mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.row_sums(values), words.sizes)

    def is_letter(codes: np.ndarray) -> np.ndarray:
        return (codes >= 128) | ((codes | np.uint8(32)) - np.uint8(97) < 26)

    num_runs = np.bincount(
        row_ids[find_runs(row_ids, words.values)[0]], minlength=len(texts)
    )
    return {
        "words": words.sizes,
        "word_length": mean(sizes),
        "word_length_variance": mean(sizes**2) - mean(sizes) ** 2,
        "longest_word": _max_per_group(row_ids, sizes, len(texts)),
        "short_words": mean((sizes <= 3) & is_letter(first_bytes)),
        "words_from_letter": mean(is_letter(first_bytes)),
        "words_to_letter": mean(is_letter(last_bytes)),
        "capitalised_words": mean(first_bytes - np.uint8(65) < 26),
        "commonest_word": _safe_ratio(
            _max_per_group(row_ids[run_starts], counts, len(texts)), words.sizes
        ),
        "doubled_words": _safe_ratio(words.sizes - num_runs, words.sizes),
        "repeated_words": _duplicate_ratio(words),
        "repeated_bigrams": _duplicate_ratio(hash_ngrams(words, (0, 1))),
        "repeated_phrases": _duplicate_ratio(hash_ngrams(words, (0, 1, 2, 3, 4))),
    }


def _line_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    starts, sizes = find_spans(texts, (texts.values != 10) & (texts.values != 13))
    lines = RaggedArray(hash_spans(texts.values, starts.values, sizes), starts.offsets)
    has_terminal_punctuation = np.isin(
        texts.values[starts.values + sizes - 1], list(b'.!?"')
    )
    return {
        "line_length": _safe_ratio(lines.row_sums(sizes), lines.sizes),
        "short_lines": _safe_ratio(lines.row_sums(sizes < 30), lines.sizes),
        "finished_lines": _safe_ratio(
            lines.row_sums(has_terminal_punctuation), lines.sizes
        ),
        "repeated_lines": _duplicate_ratio(lines),
    }


def text_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    """Compute the features by name, in the model's table order. All are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def feature_matrix(texts: RaggedArray) -> np.ndarray:
    """Build a matrix with one row of ``text_statistics`` features per text."""
    parts = [
        np.column_stack(list(text_statistics(block).values()))
        for block in texts.blocks()
    ]
    return np.concatenate(parts)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: BoostingSettings = BoostingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a quality model on at most ``settings.max_rows`` documents labelled 0 or 1.

    The model is independent of input partitioning. Null labels and ids are skipped, and duplicate
    rows count once. With no training examples, every text scores 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = feature_matrix(RaggedArray.from_arrow(batch["text"]))
            rows = RaggedArray(
                matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
            )
            yield batch.select(["draw", "label"]).append_column(
                "features", rows.to_binary()
            )

    sample = (
        sample_labelled_docs(
            docs, labels, label_col, settings.max_rows, id_col, text_col
        )
        .mapInArrow(extract_features, "draw long, label int, features binary")
        .groupBy("draw", "label")
        .agg({"features": "min"})
        .toArrow()
        .sort_by("draw")
    )
    num_features = len(text_statistics(RaggedArray.from_arrow(pa.array([""]))))
    features = RaggedArray.from_arrow(
        sample["min(features)"], np.float64
    ).values.reshape(-1, num_features)
    return fit_additive_model(features, sample["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the predicted probability that the full text is high quality.

    Null texts are scored as empty strings, and identical texts get identical scores. All rows and
    other columns are preserved; an existing ``score_col`` is overwritten.
    """
    model_broadcast = broadcast(docs.sparkSession, model)

    def score(texts: RaggedArray) -> np.ndarray:
        return model_broadcast.value.probabilities(feature_matrix(texts))

    return repartition_small_input(docs).withColumn(
        score_col, apply_text_udf(score, text_col, "double")
    )
