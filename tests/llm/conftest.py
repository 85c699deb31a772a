"""Shared fixtures for the corpus tests."""

import os

import pytest
from pyspark.sql.functions import lit

from clickstat.llm.vocabulary_files import tokenizer_file
from tests.llm.corpora import DOCUMENT_SCHEMA

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "id",
    "label",
    "size",
    "count",
    "origin",
    "Place",
    "unwanted",
    "a.b",
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a (doc_id, text) DataFrame factory that adds columns to test for name collisions."""

    def make_documents(rows):
        return table(rows, DOCUMENT_SCHEMA).withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return make_documents


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves the path of a public tokenizer file."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return tokenizer_file
