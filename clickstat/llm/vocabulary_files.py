"""Locate and read public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Spark-readable URL into the driver. Executors need no local copy."""
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
