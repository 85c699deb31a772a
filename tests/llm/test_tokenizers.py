"""Test both tokenizers against their reference libraries, Hugging Face Tokenizers and SentencePiece."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickstat.llm import merge_transducer
from clickstat.llm.arrays import RaggedArray
from clickstat.llm.piece_model import PieceModel
from clickstat.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from clickstat.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from clickstat.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import make_edge_case_texts, assign_doc_ids

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "l",
    "v",
    "e",
    "T",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "\u00a0",
    "\x85",
]
TEXT_FRAGMENTS += [
    "1",
    "23",
    "²",
    "!",
    "=",
    "é",
    "e\u0301",
    "漢",
    "😀",
    "\x00",
    "\x1c",
    "▁",
    "the",
    "aaaa",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "<s>", "<0x41>", "\U00031350"]


def tricky_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 20))) for _ in range(2000)
    ]
    return [
        *make_edge_case_texts(),
        *random_texts,
        " " * 3000,
        "".join(rng.choices("abcdefgh", k=140_000)),
    ]


def test_token_counts_match_reference_tokenizer(documents, vocabulary):
    path = vocabulary(BYTE_TOKENIZER)
    rows = [*assign_doc_ids(tricky_texts()), (None, "a"), (None, "a")]
    encode = Tokenizer.from_file(path).encode
    docs_df = documents(rows).withColumn("n_tokens", lit("replaced"))
    counts_df = count_tokens(docs_df, f"file://{path}")
    assert counts_df.columns == docs_df.columns
    expected = [
        (doc_id, len(encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert collect_tuples(count_tokens(documents([]), path)) == []


def test_token_counts_are_correct_when_cache_is_cleared_mid_word(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(merge_transducer, "MAX_TRANSITIONS", 10)
    monkeypatch.setattr(merge_transducer, "STEP_BYTES", 100)
    path = vocabulary(BYTE_TOKENIZER)
    texts = ["interoperability" * 60, "=" * 999, "a b" * 50]
    counts = TokenCounter(Path(path).read_bytes()).count(
        RaggedArray.from_arrow(pa.array(texts))
    )
    assert counts.tolist() == [
        len(Tokenizer.from_file(path).encode(text)) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(Path(vocabulary("word_bpe_49k.json")).read_bytes())


def test_token_ids_match_sentencepiece_and_round_trip(documents, vocabulary):
    path = vocabulary(PIECE_MODEL)
    rows = [*assign_doc_ids(tricky_texts()), (None, "a"), (None, "a")]
    encode = SentencePieceProcessor(model_file=path).encode
    docs_df = documents(rows).withColumns(
        {"ids": lit("replaced"), "encoded": lit("kept")}
    )
    encoded_df = encode_pieces(docs_df, path, check_round_trip=True)
    assert encoded_df.columns == [*docs_df.columns, "lossless"]
    expected = [
        (
            (doc_id, None, None)
            if text is None
            else (doc_id, encode(text), "▁" not in text)
        )
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "ids", "lossless"), expected)
    assert collect_tuples(encode_pieces(documents([]), path)) == []


def test_decoding_arbitrary_ids_matches_sentencepiece(table, vocabulary):
    path = vocabulary(PIECE_MODEL)
    rng = random.Random(0)
    decode = SentencePieceProcessor(model_file=path).decode
    candidate_ids = [0, 35, 198, 172, 243, 28705, 259, *rng.sample(range(32_000), 12)]
    id_sequences = [
        [],
        [1, 272, 2],
        *(rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(500)),
    ]
    ids_df = table(
        [(ids,) for ids in [*id_sequences, None, [None, 99_999]]], "ids array<int>"
    )
    texts = [
        text for (text,) in collect_tuples(decode_pieces(ids_df, path).select("text"))
    ]
    assert texts == [*(decode(ids) or "" for ids in id_sequences), None, decode([0, 0])]


def test_unigram_model_selects_highest_scoring_segmentation():
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    # Synthetic model. Pieces of equal length get different scores so that ties are rare.
    rng = random.Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "bca",
        "cc",
        "▁cab",
    ]
    model_proto = serialize_piece("<unk>", 0, piece_type=2)
    model_proto += b"".join(
        serialize_piece(piece, -rng.randrange(256, 1024) / 128) for piece in pieces
    )
    model_proto += encode_field(2, b"") + encode_field(3, encode_field(1, b"identity"))
    texts = [
        "".join(rng.choices("aabbcc  ?é", k=rng.randint(0, 30))) for _ in range(500)
    ]
    ids = PieceCodec(PieceModel.parse(model_proto)).encode(
        RaggedArray.from_arrow(pa.array(texts))
    )
    assert ids.to_list().to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
