"""Tests for token lookups against a table that may be too large to broadcast in full."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from clickstat.operators import sparse
from tests.helpers import get_physical_plan

COLUMNS = ["site", "user"]
VISITS = [
    (n, n % 2 or None, [None, "a", "a", ""][n % 4], f"u{n % 23}") for n in range(60)
]
TOKEN_COUNTS = {(0, "a"): 30, (0, ""): 15} | {(1, f"u{n}"): 2 for n in range(15)}


@pytest.fixture
def look_up(table):
    visits_df = table(VISITS, "id int, label int, site string, user string")
    token_rows = [(*token, count) for token, count in TOKEN_COUNTS.items()]
    tokens_df = table(token_rows, "ordinal int, value string, row_count bigint")
    entries_df = tokens_df.withColumn("entry", struct("row_count", "value"))
    return lambda broadcast_bytes: sparse.with_entries(
        visits_df, COLUMNS, "id", entries_df, broadcast_bytes
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 200, 1 << 20])
def test_rows_are_reassembled_across_arrow_batches_and_blocks(
    look_up, setting, monkeypatch, broadcast_bytes
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(sparse, "BLOCK_CELLS", 8)
    expected = [
        (
            key,
            label,
            [
                (TOKEN_COUNTS[token], token[1])
                for token in enumerate(values)
                if token in TOKEN_COUNTS
            ],
        )
        for key, label, *values in VISITS
    ]
    assert sorted(look_up(broadcast_bytes).collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [200, 1 << 20])
def test_rows_are_reassembled_without_aggregation(look_up, capsys, broadcast_bytes):
    assert "Aggregate" not in get_physical_plan(look_up(broadcast_bytes), capsys)


def test_non_broadcast_lookup_preserves_array_columns(table, capsys):
    examples = [(n, [n / 3, -1.0], [], f"u{n % 7}") for n in range(20)]
    examples_df = table(
        examples, "id int, values array<double>, levels array<int>, user string"
    )
    vocabulary, _ = sparse.build_indexed_vocabulary(
        examples_df, ["user"], commonest_first=True
    )
    result_df = sparse.with_positions(
        examples_df, ["user"], "id", vocabulary, broadcast_bytes=0
    )
    assert "collect_list" not in get_physical_plan(result_df, capsys)
    assert sorted(result_df.collect()) == [(*row[:3], [row[0] % 7]) for row in examples]


def test_broadcast_vocabulary_avoids_shuffling_large_table(spark, table, capsys):
    tokens_df = table([("0", "0"), ("1", "0")], "site string, user string")
    vocabulary, _ = sparse.build_indexed_vocabulary(tokens_df, COLUMNS)
    large_df = spark.range(10**10).selectExpr(
        "id", "string(id % 2) AS site", "string(id) AS user"
    )
    result_df = sparse.with_positions(large_df, COLUMNS, "id", vocabulary)
    assert "hashpartitioning" not in get_physical_plan(result_df, capsys)


def test_shuffle_payload_is_about_one_byte_per_matched_entry(monkeypatch):
    monkeypatch.setattr(sparse, "TaskContext", Mock())
    rng = np.random.default_rng(0)
    num_rows = 10_000
    num_cols = 26
    positions = rng.integers(1 << 24, size=(num_cols, 1000))
    entries = positions[
        np.arange(num_cols), np.minimum(rng.zipf(1.8, (num_rows, num_cols)), 999)
    ]
    indices = np.arange(entries.size)
    keys = pa.array(indices // num_cols, mask=indices % num_cols > 0)
    misses = pa.nulls(entries.size, "str")
    batch = pa.record_batch({"_row": keys, "entry": entries.ravel(), "miss": misses})
    (payload,) = sparse._split_unmatched_tokens([batch], num_cols)
    assert payload.nbytes < 1.2 * entries.size
    filled = sparse._fill_unmatched_entries(
        pa.table(payload).append_column("entry", pa.nulls(1, "int64"))
    )
    assert filled.to_pydict() == {
        "_row": list(range(num_rows)),
        "entries": entries.tolist(),
    }
