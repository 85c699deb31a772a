"""Sparse one-hot encoding. The vocabulary stays distributed, as it may have billions of tokens."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    broadcast,
    col,
    desc,
    expr,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from clickstat.functions.wide import literal_column, quoted
from clickstat.operators.frequency import cells, value_counts
from clickstat.operators.ordering import with_row_index
from clickstat.runtime import has_small_input, repartition_small_input
from clickstat.tasks import (
    compress_batch,
    decompress_batch,
    rebatch,
    register_module_by_value,
)

register_module_by_value(__name__)

BROADCAST_BYTES = 32 << 20
ENTRY_OVERHEAD_BYTES = 48
# Approximate number of cells per block when reassembling unpivoted cells into rows.
BLOCK_CELLS = 1 << 18

_TOKEN_JOIN_KEYS = ["ordinal", "value"]


def build_indexed_vocabulary(
    rows: DataFrame, columns: Sequence[str], commonest_first: bool = False
) -> tuple[DataFrame, int]:
    """Return the frequency table of non-null tokens, indexed by ``position``, and its row count.

    Positions are zero-based and ordered by column and token, or by descending count if
    ``commonest_first`` is set.
    """
    counts_df = value_counts(rows, columns).where(col("value").isNotNull())
    return with_row_index(
        counts_df,
        [desc("row_count"), *_TOKEN_JOIN_KEYS] if commonest_first else _TOKEN_JOIN_KEYS,
    )


def _find_min_broadcast_count(frequency_df: DataFrame, budget_bytes: int) -> int:
    """Return the smallest power of two such that tokens with at least that count fit the budget."""
    count_bit_length = length(F.bin("row_count"))
    size_bytes = F.sum(octet_length("value") + ENTRY_OVERHEAD_BYTES)
    # A count has at most 63 bits, so this collects at most 63 rows.
    for bit_length, bucket_bytes in sorted(
        frequency_df.groupBy(count_bit_length).agg(size_bytes).collect(), reverse=True
    ):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return 1 << bit_length
    return 1


def fits_broadcast(tokens: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, estimated from its ``value`` column."""
    (size_bytes,) = tokens.agg(
        F.sum(octet_length("value") + ENTRY_OVERHEAD_BYTES)
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def to_unit_frequency_table(
    tokens: DataFrame, columns: Sequence[str], feature: str = "feature"
) -> DataFrame:
    """Return the tokens that belong to ``columns`` as a frequency table with all counts set to 1.

    Counts only determine which tokens are broadcast, so real counts are unnecessary if all fit.
    """
    column_position = array_position(
        literal_column(list(columns), "array<string>"), col(feature)
    )
    frequency_df = tokens.withColumns(
        {"ordinal": (column_position - 1).cast("int"), "row_count": lit(1)}
    )
    return frequency_df.where("ordinal >= 0 AND value IS NOT NULL")


def join_tokens(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    frequency_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Unpivot ``columns``, keeping each row's ``key``, and join the cells to a frequency table.

    The most frequent tokens are broadcast, up to ``broadcast_bytes``. They cover most cells and
    include every hot key that could skew a task. Only the remaining cells, which all hold
    infrequent tokens, are shuffled. ``frequency_df`` is read more than once.
    """
    tokens_df = cells(rows, columns, [key]).where(col("value").isNotNull())
    min_count = _find_min_broadcast_count(frequency_df, broadcast_bytes)
    is_frequent = col("row_count") >= min_count
    frequent_df = broadcast(frequency_df.where(is_frequent))
    matched_df = tokens_df.join(frequent_df, _TOKEN_JOIN_KEYS)
    if min_count == 1:
        return matched_df
    infrequent_df = frequency_df.where(~is_frequent).hint("merge")
    return matched_df.unionByName(
        tokens_df.join(frequent_df, _TOKEN_JOIN_KEYS, "left_anti").join(
            infrequent_df, _TOKEN_JOIN_KEYS
        )
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Rebatch cells on row boundaries and yield each block's rows and cells.

    Each row spans ``width`` cells, and only the first carries the ``_row`` struct.
    """
    for block in rebatch(batches, width * max(BLOCK_CELLS // width, 1)):
        rows = block["_row"].take(np.arange(0, block.num_rows, width))
        if rows.null_count or block["_row"].null_count != len(rows) * (width - 1):
            raise ValueError("A token has more than one entry")
        yield rows, block


def _assemble_rows(rows: pa.Array, entries: pa.Array) -> pa.RecordBatch:
    """Pair each row with a list of its non-null entries, given one nullable entry per cell."""
    entry_counts = np.asarray(entries.is_valid()).reshape(len(rows), -1).sum(axis=1)
    offsets = np.append(0, entry_counts.cumsum()).astype(np.int32)
    entry_lists = pa.ListArray.from_arrays(offsets, entries.drop_null())
    return pa.record_batch({"_row": rows, "entries": entry_lists})


def _reassemble_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    return (
        _assemble_rows(rows, block["entry"]) for rows, block in _blocks(batches, width)
    )


def _serialise_block(rows: pa.Array, entries: pa.Array) -> bytes:
    """Serialise rows and their entries by column, since entries repeat within a column."""
    columns = map(entries.take, np.arange(len(entries)).reshape(len(rows), -1).T)
    if pa.types.is_integer(entries.type):
        columns = (column.dictionary_encode("encode") for column in columns)
    entry_columns = {str(ordinal): column for ordinal, column in enumerate(columns)}
    return compress_batch(pa.record_batch({"rows": rows} | entry_columns))


def _deserialise_block(packed: bytes) -> tuple[pa.Array, pa.Array]:
    """Restore the rows and entries serialised by :func:`_serialise_block`."""
    rows, *columns = decompress_batch(packed).columns
    if pa.types.is_dictionary(columns[0].type):
        columns = [column.dictionary_decode() for column in columns]
    row_major_indices = (
        np.arange(len(columns) * len(rows)).reshape(len(columns), -1).T.ravel()
    )
    return rows, pa.concat_arrays(columns).take(row_major_indices)


def _split_unmatched_tokens(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split each block into one record per unmatched token and a ``packed`` record of the rest."""
    for block_index, (rows, block) in enumerate(_blocks(batches, width)):
        unmatched_indices = np.flatnonzero(block["miss"].is_valid())
        payload = _serialise_block(rows, block["entry"])
        # The block ID is a content hash, so a block can never receive entries for other rows.
        hash_prefix = f"{TaskContext.get().partitionId()}:{block_index}:".encode()
        block_id = int.from_bytes(
            hashlib.sha256(hash_prefix + payload).digest()[:8], signed=True
        )
        # Give the payload record a join key that never matches, salted to avoid skew.
        ordinals = np.append(unmatched_indices % width, -1 - block_id % (1 << 30))
        unmatched_tokens = block["miss"].drop_null()
        yield pa.record_batch(
            {
                "block": np.full(len(ordinals), block_id, np.int64),
                "place": np.append(unmatched_indices, len(unmatched_indices)).astype(
                    np.int32
                ),
                "ordinal": ordinals.astype(np.int32),
                "value": pa.concat_arrays(
                    [unmatched_tokens, pa.nulls(1, unmatched_tokens.type)]
                ),
                "packed": pa.array([None] * len(unmatched_indices) + [payload]),
            }
        )


def _fill_unmatched_entries(records: pa.Table) -> pa.Table:
    """Rebuild a block's rows, filling in the entries that the broadcast join did not match.

    On the payload record, ``place`` holds the expected number of unmatched tokens.
    """
    payload_records = records.filter(records["packed"].is_valid()).to_pylist()
    unmatched = records.filter(records["packed"].is_null())
    if [record["place"] for record in payload_records] != [unmatched.num_rows]:
        raise RuntimeError(
            "The rows changed between two attempts of a task; store them first"
        )
    rows, broadcast_entries = _deserialise_block(payload_records[0]["packed"])
    source_indices = np.arange(len(broadcast_entries))
    source_indices[unmatched["place"].to_numpy()] = len(broadcast_entries) + np.arange(
        unmatched.num_rows
    )
    entries = pa.concat_arrays(
        [broadcast_entries, *unmatched["entry"].cast(broadcast_entries.type).chunks]
    ).take(source_indices)
    return pa.Table.from_batches([_assemble_rows(rows, entries)])


def with_entries(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    lookup_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``columns`` with ``entries``, the ``entry`` of each known token in column order.

    ``lookup_df`` is a frequency table with an ``entry`` column, and ``key`` must be unique. The
    input is read once. Its cells are broadcast-joined to the most frequent tokens and reassembled
    in arrival order, without a sort. If there are infrequent tokens, only the unmatched cells are
    looked up in a shuffle join. The remaining row data is shuffled in compressed blocks and merged
    with the results.
    """
    min_count = _find_min_broadcast_count(lookup_df, broadcast_bytes)
    is_frequent = col("row_count") >= min_count
    passthrough_columns = [name for name in rows.columns if name not in (key, *columns)]
    if has_small_input(rows):
        # Shuffle order is nondeterministic, but a retried task must produce the same blocks.
        rows = repartition_small_input(rows, key).sortWithinPartitions(key)

    joined_df = (
        cells(
            rows.withColumn("_row", struct(key, *passthrough_columns)),
            columns,
            ["_row"],
        )
        .join(
            broadcast(lookup_df.where(is_frequent).select(*_TOKEN_JOIN_KEYS, "entry")),
            _TOKEN_JOIN_KEYS,
            "left",
        )
        .select(
            when(col("ordinal") == 0, col("_row")).alias("_row"),
            *_TOKEN_JOIN_KEYS,
            "entry",
        )
    )
    data_types = {field.name: field.dataType for field in joined_df.schema}
    output_schema = (
        StructType()
        .add("_row", data_types["_row"])
        .add("entries", ArrayType(data_types["entry"]))
    )
    if min_count == 1:
        reassemble = partial(_reassemble_batches, width=len(columns))
        return (
            joined_df.select("_row", "entry")
            .mapInArrow(reassemble, output_schema)
            .select("_row.*", "entries")
        )

    record_schema = StructType.fromDDL("block bigint, place int, ordinal int")
    record_schema = record_schema.add("value", data_types["value"]).add(
        "packed", "binary"
    )
    arrow_schema = to_arrow_schema(output_schema)
    return (
        joined_df.select(
            "_row", "entry", expr("if(entry IS NULL, value, NULL) AS miss")
        )
        .mapInArrow(partial(_split_unmatched_tokens, width=len(columns)), record_schema)
        .join(
            lookup_df.where(~is_frequent)
            .select(*_TOKEN_JOIN_KEYS, "entry")
            .hint("merge"),
            _TOKEN_JOIN_KEYS,
            "left",
        )
        .select("block", "place", "entry", "packed")
        .groupBy("block")
        .applyInArrow(
            lambda block: _fill_unmatched_entries(block).cast(arrow_schema),
            output_schema,
        )
        .select("_row.*", "entries")
    )


def with_broadcast_entries(
    rows: DataFrame,
    columns: Sequence[str],
    lookup_df: DataFrame,
    default_entries: Sequence[int],
) -> DataFrame:
    """Look up entries like :func:`with_entries`, without unpivoting the rows.

    ``lookup_df`` must satisfy :func:`fits_broadcast`. All columns reuse the same broadcast.
    Out-of-vocabulary tokens get their column's value from ``default_entries``.
    """
    broadcast_df = broadcast(
        lookup_df.selectExpr("concat(ordinal, ':', value) AS _token", "entry AS _hit")
    )
    entry_columns = [f"_entry_{ordinal}" for ordinal in range(len(columns))]
    for ordinal, (column, entry_column) in enumerate(zip(columns, entry_columns)):
        quoted_column = quoted(column)
        entry = expr(
            f"if({quoted_column} IS NULL, NULL, coalesce(_hit, {default_entries[ordinal]}))"
        )
        rows = rows.join(
            broadcast_df,
            expr(f"_token = concat('{ordinal}:', {quoted_column})"),
            "left",
        )
        rows = rows.withColumn(entry_column, entry).drop(column, "_token", "_hit")
    return rows.withColumn("entries", array_compact(array(*entry_columns))).drop(
        *entry_columns
    )


def with_positions(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    vocabulary_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``columns`` with ``positions``, the sorted vocabulary indices of known tokens."""
    lookup_df = vocabulary_df.withColumnRenamed("position", "entry")
    encoded_df = with_entries(rows, columns, key, lookup_df, broadcast_bytes)
    return encoded_df.withColumn("positions", sort_array("entries")).drop("entries")


def indicator_entries(positions_column: str = "positions") -> Column:
    """Return the values of a sparse indicator vector: 1.0 for each position."""
    return array_repeat(lit(1.0), size(positions_column))
