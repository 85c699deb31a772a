"""Hot key salting: identical rows are spread across tasks, even if they are a third of the data."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, xxhash64

from clickstat.llm import sharding
from clickstat.llm.blocks import TextBlocks
from clickstat.llm.hot_keys import salt_hot_keys
from clickstat.llm.jaccard import near_duplicate_groups
from clickstat.llm.repeats import remove_repeats
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.corpora import generate_text

BLOCK_BYTES = 10_000
HOT_KEY_TEXT = generate_text(60, "storm")
DISTINCT_DOCUMENTS = [(n, generate_text(60, n)) for n in range(400)]


def test_salts_only_hot_keys_with_multiple_rows(table):
    df = table(
        [(1, 6), (1, 6), (2, 5), (2, 5), (3, 99), *[(None, 4)] * 3],
        "key int, weight int",
    )
    salted_df, total_weight = salt_hot_keys(
        df, xxhash64("key"), col("weight"), 10, "salt"
    )
    assert total_weight == 133
    assert_same_rows(salted_df.drop("salt"), df)
    salt_counts_df = salted_df.groupBy("key").agg(count_distinct("salt"))
    assert_same_rows(salt_counts_df, [(1, 2), (2, 1), (3, 1), (None, 3)])


def test_duplicate_rows_do_not_skew_block_sizes(documents):
    rows = [*DISTINCT_DOCUMENTS, *[(None, HOT_KEY_TEXT)] * 200]
    blocks = TextBlocks.deal(documents(rows), "doc_id", "text", BLOCK_BYTES)
    assert_same_rows(blocks.rows.select("doc_id", col("text").cast("string")), rows)
    block_sizes = dict(
        collect_tuples(blocks.rows.groupBy("block").agg(F.sum(length("text"))))
    )
    assert max(block_sizes.values()) < 2 * BLOCK_BYTES


def test_salting_does_not_affect_deduplication(documents):
    docs_df = documents(
        [*DISTINCT_DOCUMENTS, (500, HOT_KEY_TEXT), *[(501, HOT_KEY_TEXT)] * 200]
    )
    groups_df = near_duplicate_groups(docs_df, block_bytes=BLOCK_BYTES).drop(
        "n_shingles"
    )
    assert_same_rows(
        groups_df,
        [*((n, n) for n, _ in DISTINCT_DOCUMENTS), (500, 500), *[(501, 500)] * 200],
    )
    deduplicated_df = remove_repeats(docs_df, block_bytes=BLOCK_BYTES).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_same_rows(
        deduplicated_df, [*DISTINCT_DOCUMENTS, (500, ""), *[(501, "")] * 200]
    )


def test_null_keys_do_not_skew_initial_shuffle_partitions(
    documents, monkeypatch, capsys
):
    partition_sizes = []
    original_communication_matrix = sharding.communication_matrix

    def communication_matrix_spy(counts, *args):
        partition_sizes.extend(counts)
        return original_communication_matrix(counts, *args)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    docs_df = documents([(n if n % 3 else None, "text") for n in range(900)])
    docs_df = docs_df.withColumn("Salt", lit("extra"))
    sharded_df = sharding.shuffle_into_shards(docs_df, 4, rows_per_task=20)
    rows = collect_tuples(sharded_df)
    assert max(partition_sizes) <= 20
    assert_same_rows([row[:-2] for row in rows], docs_df)
    assert sorted(row[-2:] for row in rows) == sorted(
        (n % 4, n // 4) for n in range(900)
    )
    assert not re.search("Python|Arrow", get_physical_plan(sharded_df, capsys))
