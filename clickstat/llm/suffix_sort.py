"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The sample suffixes, which start at a cover residue (9 in every 64), are ranked first. Any two
positions reach sample suffixes after a common shift of less than 64, so two suffixes are ordered by
their first 64 bytes and one rank comparison, however long their common prefix is. The suffix array
is produced one bucket at a time and is never fully materialised. Bytes past the end read as zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clickstat.llm.arrays import sizes_to_offsets, run_start_mask, sliding_view

PERIOD = 64
# A difference cover: every residue modulo PERIOD is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 15

_RESIDUES = np.arange(PERIOD)
_REACHES_SAMPLE = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COMMON_SHIFT = (_REACHES_SAMPLE[:, None] & _REACHES_SAMPLE).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


class SuffixSorter:
    """Sorts an arbitrary subset of the suffixes of a byte array."""

    def __init__(self, data: np.ndarray) -> None:
        self._lanes = sliding_view(data, ">u8", beyond=2 * PERIOD)
        self._heads = sliding_view(data, f"S{PERIOD}", beyond=2 * PERIOD)
        self._random = np.random.default_rng(0)
        periods = np.arange(len(data) // PERIOD + 2)
        self._ranks = self._rank_sample(
            (PERIOD * periods[:, None] + DIFFERENCE_COVER).ravel()
        )

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by PERIOD-byte prefix, and a mask of where the prefix changes."""
        coarse_order = np.argsort(self._lanes[suffixes].astype(np.uint64))
        prefixes = self._heads[suffixes[coarse_order]]
        fine_order = np.argsort(prefixes, kind="stable")
        return coarse_order[fine_order], run_start_mask(prefixes[fine_order])

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank by prefix doubling, which works because sample positions repeat every PERIOD bytes."""
        order, is_group_start = self._by_head(sample)
        ranks = np.empty(len(sample), np.int64)
        ranks[order] = np.cumsum(is_group_start) - 1
        step = len(DIFFERENCE_COVER)
        while ranks.max() < len(sample) - 1:
            next_ranks = np.concatenate([ranks[step:] + step, np.arange(step)[::-1]])
            ranks = np.unique(
                ranks * (len(sample) + step) + next_ranks, return_inverse=True
            )[1]
            step = min(2 * step, len(sample))
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _PLACE_IN_COVER[positions % PERIOD]
        ]

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first PERIOD bytes are equal, returning -1, 0 or 1."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _precede(self, suffixes: np.ndarray, pivot: np.int64) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, PERIOD, 8):
            keys = self._lanes[suffixes[tied] + depth]
            pivot_key = self._lanes[pivot + depth]
            is_before[tied] = keys < pivot_key
            tied = tied[keys == pivot_key]
        is_before[tied] = self._compare_tied(suffixes[tied], pivot) < 0
        return is_before

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by prefix, then quicksort all tied groups at once by sample rank."""
        order, is_group_start = self._by_head(suffixes)
        suffixes, indices = suffixes[order], np.arange(len(suffixes))
        while not is_group_start.all():
            sizes = np.diff(np.flatnonzero(is_group_start), append=len(is_group_start))
            indices = indices[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            tied = suffixes[indices]
            pivots = tied[sizes_to_offsets(sizes)[:-1] + self._random.integers(sizes)]
            group_ids = np.repeat(np.arange(len(sizes)), sizes)
            sort_keys = 3 * group_ids + self._compare_tied(tied, pivots[group_ids])
            order = np.argsort(sort_keys, kind="stable")
            suffixes[indices], is_group_start = tied[order], run_start_mask(
                sort_keys[order]
            )
        return suffixes

    def buckets(
        self, suffixes: np.ndarray, limit: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield ``suffixes``, which must be distinct, in suffix order, at most ``limit`` at a time."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= limit:
                yield self._sort(bucket)
                continue
            pivot_candidates = self._sort(np.unique(self._random.choice(bucket, 31)))
            is_before = self._precede(
                bucket, pivot_candidates[len(pivot_candidates) // 2]
            )
            stack += [bucket[~is_before], bucket[is_before]]


def find_adjacent_matches(
    data: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of ``starts`` that are adjacent in suffix order and share a ``length``-byte prefix."""
    if len(starts) < 2:
        return
    prefixes = sliding_view(data, f"S{min(length, 8)}")
    windows = sliding_view(data, f"S{length}")
    previous = starts[:0]
    for bucket in SuffixSorter(data).buckets(starts):
        ordered = np.concatenate([previous, bucket])
        candidates = np.flatnonzero(prefixes[ordered[:-1]] == prefixes[ordered[1:]])
        matches = candidates[
            windows[ordered[candidates]] == windows[ordered[candidates + 1]]
        ]
        yield ordered[matches], ordered[matches + 1]
        previous = ordered[-1:]
