"""Detect benchmark items in documents by size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that
occur anywhere in the document. Jaccard similarity, which MinHash estimates, tends to zero when the
document is much longer than the item. So, as in LSH Ensemble (Zhu et al., 2016), sets are compared
by size class: items are partitioned by powers of two, and for each partition a document is sketched
in windows of that size. An item is a candidate if it shares a MinHash value with a window, and
every candidate is verified against the shingles of the whole document.

An item's minimum-hash shingle occurs in a contaminated document with probability at least t, the
threshold, and is then its window's minimum with probability at least 1/3. The false negative rate
is thus at most (1 - t/3) ** permutations for any document length. There are no false positives.

Documents are never shuffled. The benchmark is measured and broadcast in slices of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from clickstat.llm.arrays import (
    RaggedArray,
    batches_by_weight,
    find_sorted,
    odd_constants,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from clickstat.llm.columns import broadcast, column, sanitize_text, exclude_ids
from clickstat.llm.words import tokenize_alphanumeric, hash_shingles
from clickstat.runtime import repartition_small_input
from clickstat.sources.workspace import ScratchSpace

FALSE_NEGATIVE_RATE = 1e-6
SLICE_BYTES = 64 << 20
_FILTER_MASK = np.uint32((1 << 22) - 1)


def _window_minima(
    hashes: RaggedArray, width: int, permutations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash values by permutation and window, and each window's source row index."""
    window_counts = -(-hashes.sizes // width)
    row_indices = np.repeat(np.arange(len(hashes)), window_counts)
    starts = hashes.offsets[row_indices] + width * concat_ranges(0, window_counts)
    positions = np.minimum(
        starts + np.arange(width)[:, None], hashes.offsets[row_indices + 1] - 1
    )
    windows = hashes.values[positions]
    low = windows.astype(np.uint32)
    high = (windows >> np.uint64(32)).astype(np.uint32)
    minhashes = np.empty((permutations, len(starts)), np.uint32)
    permuted = np.empty_like(low)
    for row, multiplier in zip(
        minhashes, odd_constants(permutations).astype(np.uint32)
    ):
        np.multiply(low, multiplier, out=permuted)
        permuted += high
        permuted.min(axis=0, out=row)
    return minhashes, row_indices


@dataclass(frozen=True)
class _SizeClassIndex:
    """An inverted index from MinHash values to items with a shingle count in (width / 2, width]."""

    width: int
    permutations: int
    present: np.ndarray
    keys: np.ndarray
    items: RaggedArray

    @classmethod
    def build(
        cls,
        shingle_sets: RaggedArray,
        item_indices: np.ndarray,
        width: int,
        permutations: int,
    ) -> _SizeClassIndex:
        minhashes, _ = _window_minima(
            shingle_sets.take(item_indices), width, permutations
        )
        present = np.zeros(int(_FILTER_MASK) + 1, bool)
        present[minhashes & _FILTER_MASK] = True
        keys = (minhashes + (np.arange(permutations) << 32)[:, None]).ravel()
        order = np.argsort(keys)
        starts, sizes = find_runs(keys[order])
        items = RaggedArray(
            item_indices[order % len(item_indices)].astype(np.int32),
            sizes_to_offsets(sizes),
        )
        return cls(width, permutations, present, keys[order[starts]], items)

    def candidates(self, hashes: RaggedArray) -> np.ndarray:
        """Return distinct pairs that share a MinHash value, packed as ``document << 32 | item``."""
        minhashes, doc_indices = _window_minima(hashes, self.width, self.permutations)
        hits = np.flatnonzero(self.present.take(minhashes.ravel() & _FILTER_MASK))
        permutation, window = np.divmod(hits, max(len(doc_indices), 1))
        key = find_sorted(self.keys, minhashes.ravel()[hits] + (permutation << 32))
        doc, key = np.divmod(
            np.unique((doc_indices[window] << 32 | key)[key >= 0]), 1 << 32
        )
        pairs = np.zeros(0, np.int64)
        for batch in batches_by_weight(self.items.sizes[key], 1 << 20):
            postings = self.items.take(key[batch])
            pairs = np.union1d(
                pairs, doc[batch][postings.owners()] << 32 | postings.values
            )
        return pairs


class BenchmarkIndex:
    """The shingle sets of benchmark items and their MinHash sketches, by size class."""

    def __init__(
        self, texts: RaggedArray, shingle_words: int, threshold: float
    ) -> None:
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.sets = RaggedArray.concatenate(
            [self._shingles(block).distinct() for block in texts.blocks()]
        )
        nonempty_items = np.flatnonzero(self.sets.sizes)
        widths = 1 << np.ceil(np.log2(self.sets.sizes[nonempty_items])).astype(int)
        self.classes = [
            _SizeClassIndex.build(
                self.sets,
                nonempty_items[widths == width],
                width,
                _required_permutations(threshold),
            )
            for width in np.unique(widths).tolist()
        ]

    def _shingles(self, texts: RaggedArray) -> RaggedArray:
        return hash_shingles(tokenize_alphanumeric(texts).hashes(), self.shingle_words)

    def matches(self, texts: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, shared shingle count) where containment reaches the threshold."""
        hashes = self._shingles(texts)
        for size_class in self.classes:
            docs, items = np.divmod(size_class.candidates(hashes), 1 << 32)
            for start, count in zip(*find_runs(docs)):
                doc = docs[start]
                candidates = items[start : start + count]
                doc_shingles = np.sort(
                    hashes.values[hashes.offsets[doc] : hashes.offsets[doc + 1]]
                )
                item_shingles = self.sets.take(candidates)
                overlap = item_shingles.row_sums(
                    find_sorted(doc_shingles, item_shingles.values) >= 0
                )
                for hit in np.flatnonzero(
                    overlap / item_shingles.sizes >= self.threshold
                ):
                    yield doc, candidates[hit], overlap[hit]


def _required_permutations(threshold: float) -> int:
    return math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold / 3))


def _search_index(texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for batch in batches:
            matches, row_offset = [], 0
            for block in RaggedArray.from_arrow(batch["text"]).blocks():
                matches += [
                    (row_offset + doc, item, n) for doc, item, n in index.matches(block)
                ]
                row_offset += len(block)
            doc, item, overlap = np.array(matches, np.int64).reshape(-1, 3).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "item_id": item_ids.take(item),
                    "containment": overlap / index.sets.sizes[item],
                }
            )

    return texts.mapInArrow(search, "doc_id bigint, item_id bigint, containment double")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.75,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each ``benchmark`` item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Case and punctuation are ignored. An
    item shorter than a shingle matches only a document of exactly those words, and null texts or
    texts without words match nothing. Ids are integers and are passed through, including nulls;
    duplicate rows produce duplicate matches. Other columns are ignored. Empty input yields no rows.

    If the index would exceed ``slice_bytes``, it is sliced, with one document scan per slice.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    spark = docs.sparkSession
    texts = docs.select(column(id_col).cast("long"), sanitize_text(text_col)).toDF(
        "doc_id", "text"
    )
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    index_bytes = 4 * octet_length("text").cast("long") + 20 * _required_permutations(
        threshold
    )
    num_slices = math.ceil(
        (items.agg(F.sum(index_bytes)).first()[0] or 1) / slice_bytes
    )

    scratch = ScratchSpace(spark, "contamination")
    match_dfs = []
    for slice_id in range(num_slices):
        slice_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_slices)) == slice_id
        ).toArrow()
        index = BenchmarkIndex(
            RaggedArray.from_arrow(slice_items["text"]), shingle_words, threshold
        )
        broadcast_index = broadcast(
            spark, (slice_items["item_id"].combine_chunks(), index)
        )
        match_dfs.append(
            scratch.keep(_search_index(repartition_small_input(texts), broadcast_index))
        )
        broadcast_index.destroy()
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of ``docs`` whose id ``find_contamination`` reports, preserving all columns.

    Rows with the same id, including null, are kept or dropped together.
    """
    matches = find_contamination(docs, benchmark, id_col, **options)
    return exclude_ids(docs, id_col, matches.select("doc_id"))
