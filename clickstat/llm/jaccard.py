"""Exact Jaccard self-join on word n-grams using prefix filtering (PPJoin+, Xiao et al., 2008).

1. Count shingles across the corpus and sort each document's set by ascending frequency. Two sets
   can reach the threshold only if their short prefixes share a shingle. This prunes most
   documents, since their prefixes contain only shingles unique to them.
2. Deduplicate identical sets, keeping one representative of each.
3. Self-join the representatives on prefix shingles, applying the length and positional filters.
4. Apply the suffix filter to each distinct pair, then verify it once by exact intersection.

Grouping avoids enumerating the pairs within a group. Each document is first compared with its most
central candidate, and pairs that are already connected are never generated. The final round checks
all remaining cross-component pairs, so no connection is missed.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width has
one shingle; a null or blank text has none and matches nothing. Shingles are compared by 56-bit
hashes. Ids are integers. A row with a null id matches nothing, and rows that share an id are
treated as connected. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
)

from clickstat.llm.arrays import RaggedArray, mix64, find_runs
from clickstat.llm.blocks import BLOCK_BYTES, TAG_BITS, Block, TextBlocks, verdicts
from clickstat.llm.columns import exclude_ids
from clickstat.llm.components import connected_components
from clickstat.llm.words import hash_shingles, tokenize_whitespace
from clickstat.sources.workspace import ScratchSpace

SUFFIX_FILTER_DEPTH = 2
# After this many rounds with one candidate per document, all remaining pairs are verified.
MAX_CENTRAL_ROUNDS = 8
_OUTSIDE_LEADING_COMPONENT = "component != leading"
_TAG_MASK = (1 << int(TAG_BITS)) - 1


def _frequency_levels(entries: np.ndarray) -> np.ndarray:
    """Bucket document frequencies at three levels per doubling; a frequency of 1 is level 0."""
    starts, sizes = find_runs(entries >> TAG_BITS)
    doc_freqs = np.add.reduceat(entries & np.uint64(_TAG_MASK), starts)
    return np.repeat(np.minimum(np.rint(3 * np.log2(doc_freqs)), 127), sizes)


def _build_ordered_shingle_sets(
    blocks: TextBlocks, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's set size and, if it could have a match, its shared shingles.

    A token packs a shingle's frequency level above its hash, so numeric order is rarest first.
    ``tokens`` and ``prefix`` omit shingles unique to one document, which would sort first.
    """

    def build_shingle_sets(texts: RaggedArray) -> RaggedArray:
        parts = [
            hash_shingles(tokenize_whitespace(part).hashes(), width)
            for part in texts.blocks()
        ]
        return RaggedArray.concatenate([part.distinct() for part in parts])

    def count_shingles(texts: RaggedArray) -> np.ndarray:
        keys = np.sort(build_shingle_sets(texts).values >> TAG_BITS)
        starts, counts = find_runs(keys)
        return keys[starts] << TAG_BITS | np.minimum(counts, _TAG_MASK).astype(
            np.uint64
        )

    def sort_by_frequency(block: Block, replies: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block.texts)
        levels = verdicts(replies)[
            np.unique(sets.values >> TAG_BITS, return_inverse=True)[1]
        ]
        min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
        is_candidate = sets.row_sums(levels > 0) >= np.maximum(min_overlap, 1)
        is_candidate &= block.ids.is_valid().to_numpy()
        sort_keys = levels.astype(np.int64) << 56 | (
            sets.values >> np.uint64(8)
        ).astype(np.int64)
        is_shared = (levels > 0) & np.repeat(is_candidate, sets.sizes)
        tokens = RaggedArray(sort_keys, sets.offsets).keep(is_shared).sorted()
        prefix_sizes = np.where(is_candidate, tokens.sizes - min_overlap + 1, 0)
        sums = [
            sets.row_sums(hashes.view(np.int64))
            for hashes in (sets.values, mix64(sets.values))
        ]
        digests = RaggedArray(
            np.column_stack(sums).ravel(), 2 * np.arange(len(sets) + 1)
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "size": sets.sizes,
                "shared": tokens.sizes,
                "digest": digests.to_binary(),
                "prefix": RaggedArray.cut(
                    tokens.values, tokens.offsets[:-1], prefix_sizes
                ).to_list(),
                "tokens": tokens.to_binary(),
            }
        )

    return blocks.receive(
        blocks.census(count_shingles, _frequency_levels),
        sort_by_frequency,
        "doc_id long, size long, shared long, digest binary, prefix array<long>, tokens binary",
    )


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter)."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    pos = int(left.searchsorted(right[middle]))
    found = int(pos < len(left) and left[pos] == right[middle])
    below = hamming_lower_bound(left[:pos], right[:middle], depth - 1)
    above = hamming_lower_bound(left[pos + found :], right[middle + 1 :], depth - 1)
    return below + above + 1 - found


class _PrefixJoin:
    """Intermediate tables and join steps shared by grouping and pair enumeration.

    A posting pairs a prefix token with a ``doc`` struct: how early the token occurs in the set, the
    document id, the set size, and ``rest``, the suffix length starting at that token.
    """

    def __init__(self, blocks: TextBlocks, width: int, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie in (0, 1]")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.scratch = ScratchSpace(blocks.rows.sparkSession, "jaccard")
        self.sets = self.scratch.keep(
            _build_ordered_shingle_sets(blocks, width, self.threshold)
        )
        self.hopeful = self.sets.filter("shared > 0")
        self.copies = self._copies()

    def _copies(self) -> DataFrame:
        """Materialize (doc_id, copy_of, digest) for documents with the same set as a smaller id."""
        digest_groups = self.hopeful.groupBy("digest").agg(
            F.min("doc_id").alias("copy_of"), count("*").alias("members")
        )
        digest_groups = self.scratch.keep(digest_groups.filter("members > 1"))
        duplicates = self.hopeful.join(digest_groups, "digest").filter(
            "doc_id != copy_of"
        )
        return self.scratch.keep(duplicates.select("doc_id", "copy_of", "digest"))

    def postings(self) -> DataFrame:
        """Return a (token, doc) posting for each prefix token of each representative."""
        exploded = self.hopeful.join(self.copies, ["doc_id", "digest"], "anti").select(
            "doc_id", "size", "shared", posexplode("prefix").alias("place", "token")
        )
        suffix_size = col("shared") - col("place")
        doc = struct(
            (suffix_size / col("size")).alias("early"),
            "doc_id",
            "size",
            suffix_size.alias("rest"),
        )
        return exploded.select("token", doc.alias("doc"))

    def may_link(self) -> Column:
        """Build the length and positional filters. A match passes at its first shared token."""
        doc, partner = col("doc"), col("partner")
        sizes = doc["size"], partner["size"]
        numerator, denominator = self.threshold.as_integer_ratio()
        similar_length = least(*sizes) * denominator >= greatest(*sizes) * numerator
        return similar_length & self.suffices(
            least(doc["rest"], partner["rest"]), *sizes
        )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets of the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def verify(
        self, candidates: DataFrame, seen_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Materialize (low, high, similarity) for (doc, partner) pairs not in ``seen_pairs``.

        The similarity is null for pairs below the threshold.
        """
        numerator, denominator = self.threshold.as_integer_ratio()

        def compute_jaccard(
            left: np.ndarray, right: np.ndarray, total_size: int
        ) -> float | None:
            min_overlap = -(-total_size * numerator // (numerator + denominator))
            max_hamming = len(left) + len(right) - 2 * min_overlap
            if hamming_lower_bound(left, right, SUFFIX_FILTER_DEPTH) > max_hamming:
                return None
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            return overlap / (total_size - overlap) if overlap >= min_overlap else None

        def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = [
                    RaggedArray.from_arrow(batch[name], np.int64)
                    for name in ("left", "right")
                ]
                scores = pa.array(
                    map(compute_jaccard, *sides, batch["total"].to_pylist()),
                    pa.float64(),
                )
                yield batch.select(["low", "high"]).append_column("similarity", scores)

        id_cols = "doc.doc_id", "partner.doc_id"
        pairs = (
            candidates.select(least(*id_cols), greatest(*id_cols))
            .toDF("low", "high")
            .distinct()
        )
        if seen_pairs is not None:
            pairs = pairs.join(seen_pairs, ["low", "high"], "anti")
        sets = self.hopeful.select("doc_id", "size", "tokens")
        pairs_with_tokens = (
            pairs.join(sets.toDF("low", "low_size", "left"), "low")
            .join(sets.toDF("high", "high_size", "right"), "high")
            .selectExpr("low", "high", "left", "right", "low_size + high_size AS total")
        )
        scored = pairs_with_tokens.mapInArrow(
            score_pairs, "low long, high long, similarity double"
        )
        return self.scratch.keep(scored)

    def open_lists(self, postings: DataFrame) -> DataFrame:
        """Materialize the postings whose token still spans multiple components.

        Each posting gains its token's posting count (``members``), the component with the most of
        those postings (``leading``), and that component's most central document (``partner``).
        """
        by_component = postings.groupBy("token", "component").agg(
            count("*").alias("members"),
            F.max("doc").alias("doc"),
            F.min("doc.size").alias("size"),
        )
        token_stats = by_component.groupBy("token").agg(
            F.max(struct("members", "doc", "component")).alias("top"),
            F.sum("members").alias("members"),
            F.min("size").alias("smallest"),
        )
        token_stats = self.scratch.keep(
            token_stats.filter("members > top.members").selectExpr(
                "token",
                "members",
                "smallest",
                "top.component AS leading",
                "top.doc AS partner",
            )
        )
        can_match = self.suffices(col("doc.rest"), col("doc.size"), col("smallest"))
        open_postings = self.scratch.keep(
            postings.join(token_stats, "token").filter(can_match).drop("smallest")
        )
        self.scratch.release(token_stats)
        return open_postings

    def central_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each document outside a leading component with its most central candidate."""
        candidates = postings.filter(_OUTSIDE_LEADING_COMPONENT).filter(self.may_link())
        by_document = candidates.groupBy(struct("doc.doc_id").alias("doc"))
        return by_document.agg(F.max("partner").alias("partner"))

    def remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component pairs that share a prefix token and pass the filters."""
        partners = postings.selectExpr("token", "doc AS partner", "component AS other")
        candidates = (
            postings.filter(_OUTSIDE_LEADING_COMPONENT)
            .drop("partner")
            .join(partners, "token")
        )
        return candidates.filter("other = leading OR other < component").filter(
            self.may_link()
        )

    def components(self) -> DataFrame:
        """Return (node, root) for every document that is not the root of its component.

        Central-pair rounds continue while they merge components and verifying the remaining pairs
        would cost more than one scan of the postings.
        """
        roots = self.scratch.keep(
            self.copies.selectExpr("doc_id AS node", "copy_of AS root")
        )
        postings = self.open_lists(
            self.postings().withColumn("component", col("doc.doc_id"))
        )
        pair_budget, seen_pairs = postings.count(), None
        for _ in range(MAX_CENTRAL_ROUNDS):
            (estimated_pairs,) = (
                postings.filter(_OUTSIDE_LEADING_COMPONENT)
                .agg(F.sum("members"))
                .first()
            )
            logging.getLogger(__name__).info(
                "Open postings could meet %s times", estimated_pairs
            )
            if (estimated_pairs or 0) <= pair_budget:
                break
            verified = self.verify(self.central_pairs(postings), seen_pairs)
            seen_pairs = verified if seen_pairs is None else seen_pairs.union(verified)
            if _filter_similar_pairs(verified).isEmpty():
                break
            roots = self._merged(roots, verified)
            component = coalesce("root", "doc.doc_id").alias("component")
            relabelled = postings.join(roots, col("doc.doc_id") == col("node"), "left")
            old_postings = postings
            postings = self.open_lists(relabelled.select("token", "doc", component))
            self.scratch.release(old_postings)
        return self._merged(
            roots, self.verify(self.remaining_pairs(postings), seen_pairs)
        )

    def _merged(self, roots: DataFrame, verified: DataFrame) -> DataFrame:
        edges = roots.union(_filter_similar_pairs(verified).select("low", "high"))
        merged = connected_components(edges, self.scratch)
        self.scratch.release(roots)
        return merged


def _filter_similar_pairs(verified: DataFrame) -> DataFrame:
    return verified.filter("similarity IS NOT NULL")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id) per row."""
    blocks = TextBlocks.deal(docs, id_col, text_col, block_bytes)
    join = _PrefixJoin(blocks, shingle_words, threshold)
    labelled = join.sets.join(join.components(), col("doc_id") == col("node"), "left")
    groups = labelled.select("doc_id", "size", coalesce("root", "doc_id"))
    output_scratch = ScratchSpace(docs.sparkSession, "groups")
    groups = output_scratch.keep(groups.toDF("doc_id", "n_shingles", "component_id"))
    join.scratch.release_all()
    return groups


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    The first DataFrame is (low, high, similarity), using the smallest id for each set. The second
    is (doc_id, copy_of). A group of n near-duplicates produces O(n^2) pairs; if only the groups are
    needed, ``near_duplicate_groups`` is far cheaper.
    """
    blocks = TextBlocks.deal(docs, id_col, text_col, block_bytes)
    join = _PrefixJoin(blocks, shingle_words, threshold)
    candidates = join.postings().join(join.postings().toDF("token", "partner"), "token")
    verified = join.verify(
        candidates.filter("doc.doc_id < partner.doc_id").filter(join.may_link())
    )
    return _filter_similar_pairs(verified), join.copies.drop("digest")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep rows with the smallest id in their group or a null id, preserving all columns."""
    duplicates = near_duplicate_groups(docs, id_col, **options).filter(
        "doc_id != component_id"
    )
    return exclude_ids(docs, id_col, duplicates.select("doc_id"))
