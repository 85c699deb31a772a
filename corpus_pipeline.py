"""Convert a raw corpus to token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs_df, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables. All but the last return the columns of ``docs_df``. Documents without text
pass every filter and get null token ids, and empty input produces empty output. Stages that drop by
id treat rows with the same id as one document. Extra columns are preserved regardless of name,
except that the last stage overwrites ``ids``, ``n_tokens`` and ``lossless``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from clickstat.llm.columns import unique_column_name
from clickstat.llm.decontamination import drop_contaminated
from clickstat.llm.jaccard import drop_near_duplicates
from clickstat.llm.pieces import encode_pieces
from clickstat.llm.pii import mask_personal_data
from clickstat.llm.queries import PIECE_MODEL, read_corpus_table
from clickstat.llm.toxicity import drop_toxic, fit_toxicity
from clickstat.llm.vocabulary_files import tokenizer_file
from clickstat.runtime import build_session
from clickstat.sources.workspace import ScratchSpace


def remove_toxic(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted to be toxic."""
    return drop_toxic(
        docs_df, fit_toxicity(docs_df, read_corpus_table(spark, data_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs_df)


def decontaminate(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least 75% of a benchmark item."""
    return drop_contaminated(docs_df, read_corpus_table(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` where the text changed."""
    original_col = unique_column_name(docs_df, "original")
    masked_df = mask_personal_data(docs_df.withColumn(original_col, col("text")))
    length = when(col("text") != col(original_col), F.length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", length).drop(original_col)


def tokenize(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ``ids``, the token count and a flag for a lossless round trip."""
    encoded_df = encode_pieces(
        docs_df, tokenizer_file(PIECE_MODEL), check_round_trip=True
    )
    return encoded_df.withColumn("n_tokens", array_size("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materialising each stage's output for the next to read."""
    scratch = ScratchSpace(spark, "corpus")
    previous_outputs = []
    docs_df = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs_df = scratch.keep(stage(spark, docs_df, data_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs_df]
    return docs_df


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token ids.")
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the new Parquet table to write")
    args = parser.parse_args()
    run(build_session("corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
