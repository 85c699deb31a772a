"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from clickstat.llm import pii
from clickstat.llm.decontamination import find_contamination
from clickstat.llm.jaccard import near_duplicate_groups
from clickstat.llm.labels import assign_fold
from clickstat.llm.neighbours import build_index, nearest_neighbours
from clickstat.llm.pieces import encode_pieces
from clickstat.llm.quality import fit_quality, score_quality
from clickstat.llm.repeats import remove_repeats
from clickstat.llm.sharding import shuffle_into_shards
from clickstat.llm.token_counts import count_tokens
from clickstat.llm.toxicity import fit_toxicity, score_toxicity
from clickstat.llm.vocabulary_files import tokenizer_file
from clickstat.runtime import repartition_small_input

SHARDS = 24
RECORD_HEADER_BYTES = 8
CONTEXT_TOKENS = 1024
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a third held out to test."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 3).eqNullSafe(1)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (5-word shingle Jaccard similarity >= 0.75)."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each with an id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a fifth held out to test."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(col("doc_id"), 5).eqNullSafe(0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``.

    High-confidence spans are also counted by kind, and hashed for comparison across runs.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_personal_data(
        repartition_small_input(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents, with the matching benchmark item and its containment score."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the round trip is lossless."""
    model_path = tokenizer_file(PIECE_MODEL)
    docs = encode_pieces(
        _read_documents(spark, data_dir), model_path, check_round_trip=True
    )
    return docs.select("doc_id", array_size("ids").alias("n_tokens"), "ids", "lossless")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context window."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of a uniform shuffle into 24 shards whose sizes differ by at most a row."""
    content = coalesce("text", lit("")).cast("binary")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = shuffle_into_shards(records, SHARDS, keys=("doc_id", "text_crc32"))
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return per-document removal counts and an output hash."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
