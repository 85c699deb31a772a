"""Test the built-in corpus queries and the pipeline on generated Parquet tables."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickstat.llm import queries, queries_sql
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    make_edge_case_texts,
    apply_random_edits,
    insert_toxic_words,
    generate_text,
)

BENCHMARK_TEXT = generate_text(30, "item")
# The email address is synthetic.
PII_TEXT = f"Write to nobody@example.com. {generate_text(20, 'private')}"
TOXIC_IDS = set(range(0, 300, 6))
TEXTS = {
    n: (
        insert_toxic_words(generate_text(80, n), n)
        if n in TOXIC_IDS
        else generate_text(80, n)
    )
    for n in range(300)
}
TEXTS |= {300: TEXTS[1], 301: apply_random_edits(TEXTS[2], 1, 1)}
TEXTS |= {302: f"{generate_text(70, 'host')} {BENCHMARK_TEXT}", 303: PII_TEXT}
TEXTS |= dict(enumerate(make_edge_case_texts()[:9], 400))


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    lengths = [text and len(text) or 0 for text in TEXTS.values()]
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "n_chars": lengths,
        }
        | {
            name: ["extra"] * len(TEXTS)
            for name in ("score", "original", "unwanted", "spans")
        },
        "labels": {
            "doc_id": range(250),
            "toxic": [int(n in TOXIC_IDS) for n in range(250)],
        },
        "benchmark": {
            "item_id": [1, 2],
            "text": [BENCHMARK_TEXT, generate_text(30, "absent")],
        },
    }
    tables["labels"]["quality"] = [n % 2 for n in range(250)]
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=["near_duplicates", "benchmark_leaks"],
)
def test_queries_match_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, corpus_dir), conn.sql(statement))


@pytest.mark.parametrize(
    "query, fit, folds, held_out",
    [
        (queries.quality_scores, "fit_quality", 3, 1),
        (queries.toxicity_scores, "fit_toxicity", 5, 0),
    ],
)
def test_held_out_labels_are_excluded_from_training(
    spark, corpus_dir, monkeypatch, query, fit, folds, held_out
):
    train_ids = set()
    original_fit = getattr(queries, fit)

    def fit_spy(docs, labels):
        train_ids.update(
            doc_id for (doc_id,) in collect_tuples(labels.select("doc_id"))
        )
        return original_fit(docs, labels)

    monkeypatch.setattr(queries, fit, fit_spy)
    rows = collect_tuples(query(spark, corpus_dir))
    held_out_ids = {
        doc_id
        for doc_id in TEXTS
        if zlib.crc32(str(doc_id).encode()) % folds == held_out
    }
    assert train_ids == set(range(250)) - held_out_ids
    assert sorted(row[:2] for row in rows) == [
        (doc_id, doc_id in held_out_ids) for doc_id in TEXTS
    ]
    assert all(predicted == (score >= 0.5) for *_, score, predicted in rows)


def test_queries_return_expected_digests_and_sizes(spark, corpus_dir, vocabulary):
    def get_query_rows(query, *doc_ids):
        rows_by_id = {
            row[0]: row[1:] for row in collect_tuples(query(spark, corpus_dir))
        }
        assert rows_by_id.keys() == TEXTS.keys()
        return [rows_by_id[doc_id] for doc_id in doc_ids]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    num_bytes = len(TEXTS[1].encode())
    assert get_query_rows(queries.personal_data, 303, 400) == [
        (1, 0, 0, 0, digest("email:9:27"), "email:9:27"),
        (0, 0, 0, 0, digest(""), ""),
    ]
    assert get_query_rows(queries.repeated_passages, 1, 400, 403) == [
        (num_bytes, num_bytes, 1, digest("")),
        (0, 0, 0, digest("")),
        (1, 0, 0, digest("x")),
    ]
    assert get_query_rows(queries.token_counts, 400, 404) == [
        (0, 0, False),
        (9, 2, False),
    ]
    assert get_query_rows(queries.piece_ids, 400, 401) == [
        (None, None, None),
        (0, [], True),
    ]
    manifest = [row[:3] for row in get_query_rows(queries.shuffled_shards, 400, 403)]
    assert manifest == [(8, 0, "rows"), (9, zlib.crc32(b"x"), "rows")]


def test_pipeline_drops_only_known_bad_documents(spark, corpus_dir, vocabulary):
    encode = SentencePieceProcessor(model_file=vocabulary(queries.PIECE_MODEL)).encode
    expected_texts = {
        doc_id: text
        for doc_id, text in TEXTS.items()
        if doc_id not in TOXIC_IDS | {300, 301, 302, 405}
    }
    expected_texts[303] = PII_TEXT.replace("nobody@example.com", "[EMAIL]")
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        result_df.drop("lossless", "n_tokens"),
        [
            (
                doc_id,
                text,
                len(text or ""),
                *["extra"] * 4,
                None if text is None else encode(text),
            )
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_accepts_empty_input(spark, corpus_dir, vocabulary, name, stage):
    empty_df = queries.read_corpus_table(spark, corpus_dir, "documents").filter(
        "doc_id < 0"
    )
    result_df = stage(spark, empty_df, corpus_dir)
    assert (
        result_df.dtypes[: len(empty_df.columns)] == empty_df.dtypes
        and collect_tuples(result_df) == []
    )
