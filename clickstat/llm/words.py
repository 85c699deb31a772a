"""Tokenize UTF-8 texts and compute 64-bit hashes of words and n-grams, one block at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickstat.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    odd_constants,
    sizes_to_offsets,
    concat_ranges,
    sliding_view,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading eight bytes at a time."""
    chunks = sliding_view(data, "<u8", beyond=1)
    first = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    rest = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    rest = mix64(mix64(rest) - offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(rest, sizes_to_offsets(counts)[:-1])
    return hashes


def find_spans(texts: RaggedArray, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts, grouped by text, and sizes of the byte runs where ``mask`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    sizes = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), sizes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class WordSpans:
    """Word offsets and sizes within the normalised bytes of a batch of texts."""

    data: np.ndarray
    starts: RaggedArray
    sizes: np.ndarray

    def hashes(self, stem_bytes: int | None = None) -> RaggedArray:
        """Return word hashes per text, using only each word's first ``stem_bytes`` bytes if given."""
        sizes = self.sizes if stem_bytes is None else np.minimum(self.sizes, stem_bytes)
        return RaggedArray(
            hash_spans(self.data, self.starts.values, sizes), self.starts.offsets
        )


def tokenize_whitespace(texts: RaggedArray) -> WordSpans:
    """Split on ASCII whitespace and lowercase A-Z, keeping punctuation."""
    data = texts.values
    lowered = data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    return WordSpans(lowered, *find_spans(texts, ~is_whitespace(data)))


def tokenize_alphanumeric(texts: RaggedArray) -> WordSpans:
    """Extract lowercased runs of letters and digits in any script, ignoring punctuation."""
    lowered = pc.utf8_lower(texts.to_binary().view(pa.string()))
    normalised = RaggedArray.from_arrow(
        pc.replace_substring_regex(lowered, _NON_ASCII_SEPARATOR, " ")
    )
    is_word_byte = np.frombuffer(
        normalised.values.tobytes().translate(_ALPHANUMERIC), bool
    )
    return WordSpans(normalised.values, *find_spans(normalised, is_word_byte))


def hash_ngrams(words: RaggedArray, shape: tuple[int, ...]) -> RaggedArray:
    """Return n-gram hashes per text, combining the words at the relative offsets in ``shape``.

    ``(0, 1)`` gives bigrams, and ``(0, 2)`` gives skip-grams that skip one word.
    """
    num_words = len(words.values)
    padded = np.concatenate([words.values, np.zeros(shape[-1], np.uint64)])
    combined = np.zeros(num_words, np.uint64)
    for offset, multiplier in zip(shape, odd_constants(len(shape))):
        combined += padded[offset : offset + num_words] * multiplier
    counts = np.maximum(words.sizes - shape[-1], 0)
    return RaggedArray(
        mix64(combined[concat_ranges(words.offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. Shorter texts yield one, or none if they have no words."""
    sizes = words.sizes
    pad_sizes = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    if pad_sizes.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
        words = RaggedArray(padded, sizes_to_offsets(sizes + pad_sizes))
    return hash_ngrams(words, tuple(range(width)))
