"""Exact token counts for a byte-level BPE tokenizer, without generating token ids.

The tokenizer file is compiled into two chained deterministic transducers. ``split_transducer``
splits a batch into pre-tokens, and ``merge_transducer`` sums the counts on its transitions, once
for each distinct pre-token. Counting takes a single scan and needs no shuffle.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import DataFrame

from clickstat.llm.arrays import RaggedArray
from clickstat.llm.columns import broadcast, apply_text_udf
from clickstat.llm.merge_transducer import MergeTransducer
from clickstat.llm.split_transducer import ADDED_TOKEN, END_OF_TEXT, SplitTransducer
from clickstat.llm.vocabulary_files import read_tokenizer
from clickstat.runtime import repartition_small_input

BATCH_BYTES = 8 << 20


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 back to bytes. Visible Latin-1 bytes are stored unchanged."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Expected byte-level BPE with the standard split and no other options"
        )


class TokenCounter:
    """Counts tokens using transducers compiled from the contents of a tokenizer JSON file."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        _require_plain_byte_level(spec)
        alphabet = _byte_alphabet()
        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.merger = MergeTransducer(
            tuple(token.translate(alphabet).encode("latin-1") for token in pair)
            for pair in pairs
        )
        self.splitter = SplitTransducer()
        added_tokens = sorted(
            (token["content"].encode() for token in spec["added_tokens"]), key=len
        )
        self.added = re.compile(
            b"|".join(map(re.escape, reversed(added_tokens))) or b"(?!)"
        )

    def _pre_tokens(self, texts: RaggedArray) -> RaggedArray:
        content = self.added.sub(ADDED_TOKEN, END_OF_TEXT.join([*texts, b""]))
        return RaggedArray(
            np.frombuffer(content, np.uint8), self.splitter.split(content)
        )

    def _count_batch(self, texts: RaggedArray) -> np.ndarray:
        pre_tokens = RaggedArray.concatenate(
            [self._pre_tokens(block) for block in texts.blocks()]
        )
        distinct, codes = pre_tokens.dictionary()
        cumulative_counts = np.cumsum(self.merger.count(distinct)[codes])
        is_text_end = pre_tokens.values[pre_tokens.offsets[:-1]] == END_OF_TEXT[0]
        return np.diff(cumulative_counts[is_text_end], prepend=0) - 1

    def count(self, texts: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.concatenate(
            [self._count_batch(batch) for batch in texts.blocks(BATCH_BYTES)]
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add ``count_col`` with the token count of the full text, matching the tokenizers library.

    No special tokens are added; one that appears in a text counts as one token. Null or empty text
    has 0 tokens. All rows and other columns are preserved, and an existing ``count_col`` is replaced.
    """
    spark = docs.sparkSession
    broadcast_counter = broadcast(
        spark, TokenCounter(read_tokenizer(spark, tokenizer_path))
    )
    counts = apply_text_udf(
        lambda texts: broadcast_counter.value.count(texts), text_col, "bigint"
    )
    return repartition_small_input(docs).withColumn(count_col, counts)
