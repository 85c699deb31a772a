"""Test user-defined symbols against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from clickstat.llm.arrays import RaggedArray
from clickstat.llm.piece_model import USER_DEFINED, PieceModel
from clickstat.llm.pieces import PieceCodec
from clickstat.llm.queries import PIECE_MODEL
from tests.llm.corpora import make_edge_case_texts

# Synthetic symbols. Some overlap or have another symbol as a prefix.
USER_DEFINED_SYMBOLS = ("<sep>", "<sep><sep>", "p><t", "<turn>", "▁<pad>", "漢字")


def piece_entry(marker):
    marker_bytes = marker.encode()
    entry = bytes([0x0A, len(marker_bytes), *marker_bytes, 0x18, USER_DEFINED])
    return bytes([0x0A, len(entry), *entry])


def test_user_defined_symbols_are_not_split_and_round_trip(vocabulary):
    model_proto = Path(vocabulary(PIECE_MODEL)).read_bytes() + b"".join(
        map(piece_entry, USER_DEFINED_SYMBOLS)
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(PieceModel.parse(model_proto))
    rng = random.Random(0)
    fragments = [
        "<sep>",
        "<turn>",
        "<pad>",
        "<",
        "p>",
        "the",
        "ing",
        " ",
        "漢",
        "字",
        "😀",
    ]
    texts_with_symbols = ["".join(rng.choices(fragments, k=n % 15)) for n in range(600)]
    for texts in (
        texts_with_symbols,
        [text or "" for text in make_edge_case_texts()[:9]],
        ["no marker"],
        [""],
    ):
        ids = codec.encode(RaggedArray.from_arrow(pa.array(texts)))
        assert ids.to_list().to_pylist() == reference_tokenizer.encode(texts)
        assert codec.decode(ids).to_pylist() == texts
