"""Partition documents into blocks of a few megabytes and run corpus-wide key lookups.

Deduplication needs the corpus-wide frequency of each of a text's many keys. A join would shuffle
one row per key and document. Instead, a block sends each of its keys once, packed into a few bytes
without a document id, and receives a one-byte result. A key is shuffled only once per block,
regardless of how many documents share it.

Keys are batched into one request per block and key bucket. With very many blocks, a request would
hold a single key, so requests are then routed through relays that merge those of many blocks. This
adds a second hop but keeps about a hundred keys per request at 100 TB, with identical results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, expr, length, lit, pmod, xxhash64

from clickstat.llm.arrays import RaggedArray, sizes_to_offsets, find_runs
from clickstat.llm.columns import column
from clickstat.llm.hot_keys import salt_hot_keys

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 6
# A shuffle tracks every pair of tasks. At this cap, each task processes more blocks sequentially.
MAX_TASKS = 32_768
# Above this many blocks, a request's routing columns would be larger than its keys.
MAX_DIRECT_BLOCKS = 65_536
# A lookup entry is a 48-bit key followed by a tag of this many bits.
TAG_BITS = np.uint64(16)

# Entries are shuffled as three columns, of which "note" (the tag) and "high" compress well.
_ENTRY_DTYPE = np.dtype([("note", "<u2"), ("low", "<u4"), ("high", "<u2")])
_REQUEST_SCHEMA = "block bigint, bucket bigint, note binary, low binary, high binary"
_REPLY_SCHEMA = "block bigint, bucket bigint, verdicts binary"


@dataclass(frozen=True)
class Block:
    """The documents of a block, in the same order in every pass and every task attempt."""

    number: int
    ids: pa.ChunkedArray
    texts: RaggedArray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Block:
        """Build a block from its rows, sorted by id and text."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"],
            RaggedArray.from_arrow(rows["text"]),
        )


def _pack_requests(
    entries: np.ndarray, sender_id: int, buckets: int, span: int = 1
) -> pa.Table:
    """Pack sorted entries into one request per ``span`` consecutive buckets."""
    bucket = (entries >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    destination = bucket.astype(np.int64) // span
    starts, sizes = find_runs(destination)
    fields = entries.view(_ENTRY_DTYPE)
    offsets = sizes_to_offsets(sizes)
    packed = {
        name: RaggedArray(fields[name], offsets).to_binary()
        for name in _ENTRY_DTYPE.names
    }
    routing = {"block": np.full(len(starts), sender_id), "bucket": destination[starts]}
    return pa.table(routing | packed)


def _unpack_requests(requests: pa.Table) -> RaggedArray:
    offsets = RaggedArray.from_arrow(requests["note"], np.uint16).offsets
    fields = np.empty(offsets[-1], _ENTRY_DTYPE)
    for name in _ENTRY_DTYPE.names:
        fields[name] = RaggedArray.from_arrow(
            requests[name], _ENTRY_DTYPE[name].type
        ).values
    return RaggedArray(fields.view(np.uint64), offsets)


def _build_replies(
    requests: pa.Table, resolve: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Apply ``resolve`` to all entries in sorted order and return each request's result bytes."""
    entries = _unpack_requests(requests)
    order = np.argsort(entries.values)
    results = np.empty(len(order), np.uint8)
    results[order] = resolve(entries.values[order])
    packed = RaggedArray(results, entries.offsets).to_binary()
    return requests.select(["block", "bucket"]).append_column("verdicts", packed)


@dataclass(frozen=True)
class TextBlocks:
    """A corpus as (doc_id, text, block) rows. All passes of one query reuse the same shuffle."""

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def deal(
        cls, docs: DataFrame, id_col: str, text_col: str, block_bytes: int
    ) -> TextBlocks:
        """Hash-partition documents by id and text to spread duplicates and sources evenly.

        Rows with the same id and text are salted if they would fill a block. No document is split.
        """
        content = coalesce(column(text_col).cast("binary"), lit(b""))
        texts = docs.select(
            column(id_col).cast("long").alias("doc_id"), content.alias("text")
        )
        row_hash = xxhash64("doc_id", "text")
        salted, total_bytes = salt_hot_keys(
            texts, row_hash, length("text") + 16, block_bytes, "salt"
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / block_bytes), 3 * cores)
        num_tasks = max(min(math.ceil(num_blocks / BLOCKS_PER_TASK), MAX_TASKS), cores)
        block = pmod(xxhash64(row_hash, "salt"), lit(num_blocks)).alias("block")
        return cls(
            salted.select("doc_id", "text", block).repartition(num_tasks, "block"),
            num_blocks,
            num_tasks,
        )

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group ``rows`` by ``key``, using the same number of partitions as the blocks."""
        return rows.repartition(self.tasks, key).groupBy(key)

    def census(
        self,
        extract_entries: Callable[[RaggedArray], np.ndarray],
        resolve: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Group equal keys across all blocks and route each entry's result back to its block.

        ``extract_entries`` returns a block's sorted entries. ``resolve`` receives the sorted
        entries of all blocks for a key range, about one block's worth, and returns one byte per
        entry. Use ``verdicts`` to decode a block's replies.
        """
        buckets = self.count
        span = 1 if buckets <= MAX_DIRECT_BLOCKS else math.isqrt(buckets)

        def build_requests(rows: pa.Table) -> pa.Table:
            block = Block.from_rows(rows)
            return _pack_requests(
                extract_entries(block.texts), block.number, buckets, span
            )

        def resolve_requests(requests: DataFrame) -> DataFrame:
            by_bucket = self.grouped(requests, "bucket")
            return by_bucket.applyInArrow(
                lambda group: _build_replies(group, resolve), _REPLY_SCHEMA
            )

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            return _pack_requests(
                np.sort(_unpack_requests(relay_requests).values),
                relay_requests["relay"][0].as_py(),
                buckets,
            )

        def route_replies(relay_requests: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(relay_requests, lambda _: verdicts(replies))

        requests = self.rows.groupBy("block").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        if span == 1:
            return resolve_requests(requests)

        # A relay merges one key range from ``span`` blocks and sends requests as a block would.
        relayed = requests.withColumn(
            "relay", expr(f"block DIV {span} * {buckets} + bucket")
        )
        replies = resolve_requests(
            self.grouped(relayed, "relay").applyInArrow(
                forward_requests, _REQUEST_SCHEMA
            )
        )
        by_relay = self.grouped(relayed.toDF(*relayed.columns), "relay")
        return by_relay.cogroup(self.grouped(replies, "block")).applyInArrow(
            route_replies, _REPLY_SCHEMA
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` by block number and apply ``func`` to each group."""

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(Block.from_rows(rows), block_messages)

        by_block = self.rows.toDF(*self.rows.columns).groupBy("block")
        return by_block.cogroup(self.grouped(messages, "block")).applyInArrow(
            process_block, schema
        )


def verdicts(replies: pa.Table) -> np.ndarray:
    """Return a block's ``TextBlocks.census`` results, in the order of the entries it sent."""
    return RaggedArray.from_arrow(replies.sort_by("bucket")["verdicts"]).values
