"""SentencePiece encoding and decoding of whole texts, without a shuffle.

Text is preprocessed with the model's own normaliser, then ``piece_lattice`` segments each distinct
word once per batch. BPE ids match the SentencePiece library exactly; unigram models return a
highest-scoring path. User-defined pieces are never split. No BOS or EOS tokens are added.

Nulls propagate in both directions, and an empty text encodes to an empty array. Rows are processed
independently, so duplicates are preserved and empty input produces empty output. Other columns
pass through; an existing column with the same name as an output column is overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from clickstat.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from clickstat.llm.columns import broadcast, column, unique_column_name
from clickstat.llm.piece_lattice import PieceLattice
from clickstat.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from clickstat.llm.vocabulary_files import read_tokenizer
from clickstat.runtime import repartition_small_input

BATCH_BYTES = 8 << 20
INDEX_BYTES = 1 << 18


def _split_before_spaces(texts: RaggedArray) -> RaggedArray:
    """Split normalised texts into words, keeping each word's leading space markers."""
    data, (first, second, third) = texts.values, SPACE.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-4) != 3]] = is_boundary[
        texts.offsets
    ] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


def _decode_utf8_lossy(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    return re.sub("[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape"))


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self.lattice = PieceLattice(model)
        self.normaliser = SentencePieceProcessor(model_proto=model.content)
        self.has_words = not any(SPACE in piece.lstrip(SPACE) for piece in model.pieces)
        self.byte_ids = np.array(
            sorted(model.ids_of(BYTE), key=model.pieces.__getitem__)
        )
        self.fixed_ids = {
            model.pieces[i].encode(): i for i in model.ids_of(USER_DEFINED)
        }
        longest_first = sorted(self.fixed_ids, key=len, reverse=True)
        self.fixed = re.compile(b"|".join(map(re.escape, longest_first)))

        def decode_piece(piece_id: int, piece: str) -> bytes:
            if model.kinds[piece_id] == BYTE:
                return bytes.fromhex(piece[3:5])
            if model.kinds[piece_id] in (CONTROL, UNKNOWN):
                return self.normaliser.decode([piece_id]).encode()
            return piece.replace(SPACE, " ").encode()

        self.surfaces = RaggedArray.from_arrow(
            pa.array(starmap(decode_piece, enumerate(model.pieces)))
        )
        adds_space = self.normaliser.normalize("a").startswith(SPACE)
        self.opens_text = np.array(
            [adds_space and piece[0] == SPACE for piece in model.pieces]
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        char_offsets = np.append(
            np.flatnonzero(words.values & 0xC0 != 0x80), len(words.values)
        )
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        bounds = np.searchsorted(char_offsets, words.offsets)
        pieces, starts = self.lattice.best_paths(RaggedArray(code_points, bounds))
        ids = RaggedArray(pieces.astype(np.int32), np.searchsorted(starts, bounds))
        if not len(self.byte_ids):
            return ids
        is_unknown = pieces == self.lattice.unknown
        counts = np.where(
            is_unknown, char_offsets[starts + 1] - char_offsets[starts], 1
        )
        fallback = RaggedArray.cut(
            words.values, char_offsets[starts[is_unknown]], counts[is_unknown]
        )
        offsets = sizes_to_offsets(counts)
        expanded = np.repeat(ids.values, counts)
        expanded[concat_ranges(offsets[:-1][is_unknown], fallback.sizes)] = (
            self.byte_ids[fallback.values]
        )
        return RaggedArray(expanded, offsets[ids.offsets])

    def _encode_around_fixed(self, words: RaggedArray) -> RaggedArray:
        """Match user-defined pieces (leftmost-longest) and encode the remaining segments."""
        content = words.values.tobytes()
        bounds = pairwise(words.offsets.tolist())
        matches = [
            match for word in bounds for match in self.fixed.finditer(content, *word)
        ]
        spans = np.array([match.span() for match in matches], np.int64).reshape(-1, 2)
        ids = np.array([self.fixed_ids[match[0]] for match in matches], np.int32)
        split_offsets = np.union1d(words.offsets, spans)
        parts = self._encode_words(RaggedArray(words.values, split_offsets))
        rows = np.arange(len(parts))
        rows[split_offsets.searchsorted(spans[:, 0])] = len(parts) + np.arange(len(ids))
        encoded = RaggedArray.concatenate(
            [parts, RaggedArray(ids, np.arange(len(ids) + 1))]
        ).take(rows)
        return RaggedArray(
            encoded.values, encoded.offsets[split_offsets.searchsorted(words.offsets)]
        )

    def _normalise(self, texts: RaggedArray) -> RaggedArray:
        strings = texts.to_binary().view(pa.string()).to_pylist()
        return RaggedArray.from_arrow(
            pa.array(map(self.normaliser.normalize, strings), pa.string())
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as token ids.

        Unknown characters use byte fallback if the model supports it. Otherwise, consecutive
        unknown characters collapse into a single unknown id.
        """
        normalised = RaggedArray.concatenate(
            [self._normalise(part) for part in texts.blocks()]
        )
        words = _split_before_spaces(normalised) if self.has_words else normalised
        distinct, codes = words.dictionary()
        encode_words = (
            self._encode_around_fixed if self.fixed_ids else self._encode_words
        )
        encoded = [encode_words(part) for part in distinct.blocks(INDEX_BYTES)]
        ids_by_word = RaggedArray.concatenate(encoded).take(codes)
        first_word_indices = words.offsets.searchsorted(normalised.offsets)
        ids = RaggedArray(ids_by_word.values, ids_by_word.offsets[first_word_indices])
        if len(self.byte_ids):
            return ids
        return ids.keep(
            (ids.values != self.lattice.unknown)
            | run_start_mask(ids.owners(), ids.values)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Out-of-range ids decode as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.surfaces))
        ids = RaggedArray(
            np.where(in_vocab, ids.values, self.lattice.unknown), ids.offsets
        )
        ids = ids.keep((self.surfaces.sizes > 0)[ids.values])
        starts = self.surfaces.offsets[ids.values]
        sizes = self.surfaces.sizes[ids.values]
        row_starts = ids.offsets[:-1][ids.sizes > 0]
        space_prefixed = row_starts[self.opens_text[ids.values[row_starts]]]
        starts[space_prefixed] += 1
        sizes[space_prefixed] -= 1
        content = RaggedArray.cut(self.surfaces.values, starts, sizes)
        texts = RaggedArray(content.values, content.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(_decode_utf8_lossy, texts.to_pylist()), pa.string())


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast:
    return broadcast(
        spark, PieceCodec(PieceModel.parse(read_tokenizer(spark, model_path)))
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    check_round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece token ids of each text.

    ``check_round_trip`` also adds ``lossless``: whether decoding the ids reproduces the text. It is
    false if normalisation changes the text, or if the text contains the space marker U+2581.
    """
    codec_broadcast = _broadcast_codec(docs.sparkSession, model_path)

    @arrow_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_broadcast.value
        for batch in batches:
            for texts in RaggedArray.from_arrow(batch).blocks(BATCH_BYTES):
                ids, lossless = codec.encode(texts), pa.nulls(len(texts), pa.bool_())
                if check_round_trip:
                    decoded = pa.concat_arrays(
                        [codec.decode(part) for part in ids.blocks(1 << 17)]
                    )
                    lossless = pc.equal(decoded, texts.to_binary().view(pa.string()))
                yield pa.StructArray.from_arrays(
                    [ids.to_list(), lossless], ["ids", "lossless"]
                )

    text = column(text_col)
    result_col = unique_column_name(docs, "encoded")
    output_cols = ("ids", "lossless") if check_round_trip else ("ids",)
    return (
        repartition_small_input(docs)
        .withColumn(result_col, encode(make_valid_utf8(text)))
        .withColumns(
            {
                name: when(text.isNotNull(), col(result_col)[name])
                for name in output_cols
            }
        )
        .drop(result_col)
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each array of token ids into ``text_col``.

    Control pieces are dropped, null or out-of-range ids decode as the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    codec_broadcast = _broadcast_codec(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            ids = RaggedArray(batch.flatten().fill_null(-1).to_numpy(), offsets)
            yield from map(codec_broadcast.value.decode, ids.blocks())

    ids = column(ids_col).cast("array<bigint>")
    return df.withColumn(text_col, when(ids.isNotNull(), decode(ids)))
