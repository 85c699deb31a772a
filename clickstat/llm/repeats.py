"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A window is a substring of ``length`` bytes within one text. Equal windows are adjacent in a suffix
array, but a corpus-wide array would shuffle many bytes per byte of text. The array is therefore
built in shards, partitioned so that equal windows land in the same shard:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings. Equal windows
   have equal anchors. A segment is a run of consecutive windows that share an anchor.
2. A global anchor count filters out segments with a unique anchor, which is most of a corpus.
3. The remaining segments are deduplicated per block and partitioned by anchor. A hot anchor has
   too many distinct segments for one task (e.g. boilerplate in varying contexts), so its windows
   are partitioned individually.
4. Each shard sorts its suffixes bucket by bucket (``suffix_sort``), compares adjacent suffixes byte
   by byte, and sends the positions of repeated windows back to their source blocks.

Hashes are only used for partitioning, never to establish equality, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    pmod,
    substring,
    when,
)

from clickstat.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    batches_by_weight,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from clickstat.llm.blocks import BLOCK_BYTES, TAG_BITS, Block, TextBlocks, verdicts
from clickstat.llm.suffix_sort import find_adjacent_matches
from clickstat.llm.words import find_spans

SHARDS_PER_BLOCK = 4
HOT_ANCHOR_THRESHOLD = 8192
_ALONE, _SHARED, _CROWDED = range(3)
_SLICE_WINDOWS = 1 << 15
_CUT_BYTES = 8 << 20
_MARK_COLUMNS = ["block", "start", "windows"]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each run of ``width`` values by doubling, with ``combine(left, right, right_size)``."""
    if width == 1:
        return values
    half = width // 2
    halves = _sliding_reduce(values, half, combine)
    even = combine(halves[:-half], halves[half:], half)
    return combine(even[:-1], values[width - 1 :], 1) if width % 2 else even


def _combine_hashes(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    combined = left * np.uint64(pow(int(GOLDEN_GAMMA), size, 1 << 64))
    combined += right
    return combined


def split_into_segments(
    texts: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, window count, and anchor tagged with a content fingerprint."""
    grams_per_window = length // 2 + 1
    gram_size = length - grams_per_window + 1
    window_counts = np.maximum(texts.sizes - length + 1, 0)
    run_lengths = np.column_stack([window_counts, texts.sizes - window_counts]).ravel()
    is_window = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    segments = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(texts.values) - length + 1, _SLICE_WINDOWS):
        data = texts.values[offset : offset + _SLICE_WINDOWS + length - 1]
        hashes = _sliding_reduce(byte_hashes.take(data), gram_size, _combine_hashes)
        # Pack the position into the low bits so each occurrence of an anchor starts a new segment.
        packed = hashes >> TAG_BITS << TAG_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_reduce(
            packed, grams_per_window, lambda left, right, _: np.minimum(left, right)
        )
        starts, sizes = find_runs(minima, is_window[offset : offset + len(minima)])
        is_valid = is_window[offset + starts]
        starts, sizes = starts[is_valid], sizes[is_valid]
        tags = mix64(
            mix64(hashes[starts]) + hashes[starts + sizes + grams_per_window - 2]
        ) >> np.uint64(48)
        segments.append(
            (
                offset + starts,
                sizes,
                mix64(minima[starts] >> TAG_BITS) << TAG_BITS | tags,
            )
        )
    return tuple(np.concatenate(part) for part in zip(*segments))


def _classify_anchors(tagged_anchors: np.ndarray, crowd_pieces: int) -> np.ndarray:
    starts, sizes = find_runs(tagged_anchors >> TAG_BITS)
    distinct_counts = np.add.reduceat(
        run_start_mask(tagged_anchors), starts, dtype=np.int64
    )
    anchor_classes = np.select(
        [sizes == 1, distinct_counts > crowd_pieces], [_ALONE, _CROWDED], _SHARED
    )
    return np.repeat(anchor_classes, sizes)


def _keep_at_most_two_copies(entries: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(entries, return_counts=True)
    return np.repeat(distinct, np.minimum(counts, 2))


def _deduplicate_segments(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct segment texts and each segment's index into them.

    Periodic text starts a segment at every period, so segments are copied in batches to limit memory.
    """
    distinct = RaggedArray.cut(data, starts[:0], sizes[:0])
    codes = np.empty(len(starts), np.int32)
    for batch in batches_by_weight(sizes, _CUT_BYTES):
        num_seen = len(distinct)
        segments = RaggedArray.cut(data, starts[batch], sizes[batch])
        distinct, indices = RaggedArray.concatenate([distinct, segments]).dictionary()
        codes[batch] = indices[num_seen:]
    return distinct, codes


def _deduplicate_windows(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return deduplicated window offsets by segment, and a mask of repeated windows in ``data``."""
    offsets = RaggedArray(
        concat_ranges(0, window_counts), sizes_to_offsets(window_counts)
    )
    positions = concat_ranges(starts, window_counts)
    is_repeated, is_copy = np.zeros((2, len(data)), bool)
    for left, right in find_adjacent_matches(data, positions, length):
        is_repeated[left] = is_repeated[right] = is_copy[right] = True
    return offsets.keep(~is_copy[positions]), is_repeated


def _find_candidate_segments(block: Block, replies: pa.Table, length: int) -> pa.Table:
    """Return distinct segments that may repeat elsewhere, plus null-text rows for local repeats.

    ``singles`` lists the window offsets of a hot-anchor segment that must be shuffled individually.
    """
    data = block.texts.values
    starts, window_counts, anchors = split_into_segments(block.texts, length)
    anchor_classes = verdicts(replies)[
        np.searchsorted(_keep_at_most_two_copies(anchors), anchors)
    ]
    shared = np.flatnonzero(anchor_classes != _ALONE)
    content, codes = _deduplicate_segments(
        data, starts[shared], window_counts[shared] + length - 1
    )
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    distinct = shared[first_indices]
    duplicates = shared[counts[codes] > 1]

    is_hot = anchor_classes[distinct] == _CROWDED
    hot_offsets, is_repeated = _deduplicate_windows(
        data, starts[distinct], window_counts[distinct] * is_hot, length
    )
    is_repeated[concat_ranges(starts[duplicates], window_counts[duplicates])] = True
    repeat_starts, repeat_sizes = find_spans(block.texts, is_repeated)

    candidates = pa.table(
        {
            "start": starts[distinct],
            "windows": window_counts[distinct],
            "anchor": (anchors[distinct] >> np.uint64(32)).astype(np.int32),
            "text": content.to_binary(),
            "singles": hot_offsets.to_list(),
        }
    ).filter(~is_hot | (hot_offsets.sizes > 0))
    local_repeats = pa.table({"start": repeat_starts.values, "windows": repeat_sizes})
    segments = pa.concat_tables([candidates, local_repeats], promote_options="default")
    return segments.append_column("block", pa.repeat(block.number, len(segments)))


def _assign_shards(segments: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Explode hot-anchor segments into individual windows and assign each row to a shard."""
    offset = col("offset")
    window = substring("text", (offset + 1).cast("int"), lit(length))
    anchor = when(offset.isNull(), col("anchor")).otherwise(F.hash(window))
    return segments.withColumn("offset", explode_outer("singles")).select(
        "block",
        (col("start") + coalesce(offset, lit(0))).alias("start"),
        when(offset.isNull(), col("windows")).otherwise(1).alias("windows"),
        coalesce(window, "text").alias("text"),
        anchor.alias("anchor"),
        pmod(coalesce(anchor, F.hash("block", "start")), lit(num_shards)).alias(
            "shard"
        ),
    )


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in a shard, deduplicating segments batch by batch."""
    buffered = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_MARK_COLUMNS)
        segments = pa.concat_batches(
            [*buffered, batch.filter(batch["text"].is_valid())]
        )
        codes = segments["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        yield segments.select(_MARK_COLUMNS).filter(counts[codes] > 1)
        buffered = [segments.take(first_indices)]

    _, anchor_codes, anchor_counts = np.unique(
        buffered[0]["anchor"], return_inverse=True, return_counts=True
    )
    segments = buffered[0].filter(anchor_counts[anchor_codes] > 1)
    content = RaggedArray.from_arrow(segments["text"])
    suffixes = concat_ranges(content.offsets[:-1], segments["windows"].to_numpy())
    is_repeated = np.zeros(len(content.values), bool)
    for left, right in find_adjacent_matches(content.values, suffixes, length):
        is_repeated[left] = is_repeated[right] = True
    starts, sizes = find_spans(content, is_repeated)
    segment_ids = starts.owners()
    block_offsets = (
        segments["start"].to_numpy()[segment_ids]
        + starts.values
        - content.offsets[segment_ids]
    )
    yield pa.record_batch(
        [segments["block"].take(segment_ids), block_offsets, sizes], names=_MARK_COLUMNS
    )


def _remove_repeated_spans(block: Block, repeats: pa.Table, length: int) -> pa.Table:
    starts = repeats["start"].to_numpy()
    texts = block.texts
    deltas = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, starts + repeats["windows"].to_numpy() + length - 1, -1)
    is_covered = np.cumsum(deltas[:-1], dtype=np.int32) > 0
    spans, sizes = find_spans(texts, is_covered)
    span_starts = spans.values - texts.offsets[spans.owners()]
    bounds = pa.StructArray.from_arrays(
        [span_starts, span_starts + sizes], ["start", "end"]
    )
    cleaned = RaggedArray(
        texts.values[~is_covered], sizes_to_offsets(texts.sizes - spans.row_sums(sizes))
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": texts.sizes,
            "spans": pa.ListArray.from_arrays(
                pa.array(spans.offsets, pa.int32()), bounds
            ),
            "kept": cleaned.to_binary(),
        }
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    block_bytes: int = BLOCK_BYTES,
    crowd_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including those that overlap or lie within one text. Repeats are
    detected on the original input. Each output row has the integer ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` as (start, end) in UTF-8 bytes, and the ``kept`` bytes, which may
    contain partial characters.

    Null text is treated as empty. Ids are only passed through, so they may be null or duplicated;
    a duplicate row counts as repeated text. Other columns are ignored, and empty input returns no
    rows. ``block_bytes`` and ``crowd_pieces`` control task size and do not affect the result.
    """
    if not 1 <= length <= _SLICE_WINDOWS:
        raise ValueError(f"The length must be from 1 to {_SLICE_WINDOWS}")

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeated_windows(batches, length)

    blocks = TextBlocks.deal(docs, id_col, text_col, block_bytes)
    anchor_classes = blocks.census(
        lambda texts: _keep_at_most_two_copies(split_into_segments(texts, length)[2]),
        lambda tagged_anchors: _classify_anchors(tagged_anchors, crowd_pieces),
    )
    segments = blocks.receive(
        anchor_classes,
        lambda block, replies: _find_candidate_segments(block, replies, length),
        "start long, windows long, anchor int, text binary, singles array<long>, block long",
    )
    shards = blocks.grouped(
        _assign_shards(segments, length, SHARDS_PER_BLOCK * blocks.count), "shard"
    )
    return blocks.receive(
        shards.applyInArrow(find_shard_repeats, "block long, start long, windows long"),
        lambda block, repeats: _remove_repeated_spans(block, repeats, length),
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )
