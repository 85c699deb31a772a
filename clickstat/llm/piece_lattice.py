"""Segment a batch of words into subword pieces using suffix-array matching.

The concatenated words are indexed by a suffix array, sorted up to the length of the longest piece.
Two binary searches per piece find all its occurrences, each of which becomes a lattice edge. Edges
are sorted by position and relaxed from left to right (Viterbi), vectorized across all words.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from clickstat.llm.arrays import (
    RaggedArray,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    sliding_view,
)
from clickstat.llm.piece_model import BPE, UNKNOWN, MergeRule, PieceModel, UnigramRule

# With at most this many segments left, a plain loop is faster than array operations.
FEW_SEGMENTS_THRESHOLD = 4


class PieceLattice:
    """Finds the highest-scoring segmentation of words given as code points."""

    def __init__(self, model: PieceModel) -> None:
        self.rule = MergeRule(model) if model.algorithm == BPE else UnigramRule(model)
        (self.unknown,) = model.ids_of(UNKNOWN)
        self.ids = np.array(sorted(self.rule.usable, key=model.pieces.__getitem__))
        pieces = [model.pieces[n] for n in self.ids]
        self.lengths = np.ones(len(model.pieces), np.int64)
        self.lengths[self.ids] = [len(piece) for piece in pieces]

        # Use two-byte big-endian character codes starting at 1, so keys sort like their strings.
        characters = sorted(set().union(*pieces))
        self.alphabet = np.array(
            [ord(character) for character in characters], np.uint32
        )
        codes = {character: n.to_bytes(2) for n, character in enumerate(characters, 1)}
        keys = [b"".join(map(codes.get, piece)) for piece in pieces]
        self.lowest = np.array(keys)
        self.highest = np.array(
            [key.ljust(self.lowest.itemsize, b"\xff") for key in keys]
        )

    def edges(self, words: RaggedArray) -> RaggedArray:
        """Return the pieces that start at each position and end within the same word."""
        size = len(words.values)
        symbols = (find_sorted(self.alphabet, words.values) + 1).astype(">u2")
        suffix_keys = sliding_view(symbols, self.lowest.dtype.str)
        suffixes = np.argsort(sliding_view(symbols, ">u8").astype(np.uint64))
        suffixes = suffixes[np.argsort(suffix_keys[suffixes], kind="stable")]
        sorted_keys = suffix_keys[suffixes]
        first_match = sorted_keys.searchsorted(self.lowest)
        counts = sorted_keys.searchsorted(self.highest, "right") - first_match

        starts = suffixes[concat_ranges(first_match, counts)]
        pieces = np.repeat(self.ids, counts)
        lengths = self.lengths[pieces]
        within_word = (
            starts + lengths <= np.repeat(words.offsets[1:], words.sizes)[starts]
        )
        unknown_positions = np.flatnonzero(
            np.bincount(starts[lengths == 1], minlength=size) == 0
        )
        edges = np.concatenate(
            [
                (starts << 32 | pieces)[within_word],
                unknown_positions << 32 | self.unknown,
            ]
        )
        edges.sort()
        return RaggedArray(
            edges & 0xFFFFFFFF,
            sizes_to_offsets(np.bincount(edges >> 32, minlength=size)),
        )

    def _relax(
        self, edges: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last piece on the best path to each position from the start of its segment."""
        degrees, sources = edges.sizes, edges.owners()
        lattice = sources, edges.values, sources + self.lengths[edges.values]
        scores = np.full(len(edges) + 1, -np.inf)
        last_piece = np.full(len(edges) + 1, self.unknown)
        positions, is_first = starts, True
        while is_first or len(positions) > FEW_SEGMENTS_THRESHOLD:
            out_edges = concat_ranges(edges.offsets[positions], degrees[positions])
            source, piece, target = (field[out_edges] for field in lattice)
            if is_first:
                new_scores = self.rule.weights(np.full(len(piece), self.unknown), piece)
            else:
                new_scores = scores[source] + self.rule.weights(
                    last_piece[source], piece
                )
            improved = new_scores > scores[target]
            scores[target[improved]], last_piece[target[improved]] = (
                new_scores[improved],
                piece[improved],
            )
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            is_first = False

        get_weight = cache(
            lambda *pair: self.rule.weights(*np.array(pair)[:, None]).item()
        )
        scores_view = memoryview(scores)
        last_piece_view = memoryview(last_piece)
        for remaining in map(slice, edges.offsets[positions], edges.offsets[ends]):
            for source, piece, target in zip(
                *(memoryview(field[remaining]) for field in lattice)
            ):
                new_score = scores_view[source] + get_weight(
                    last_piece_view[source], piece
                )
                if new_score > scores_view[target]:
                    scores_view[target], last_piece_view[target] = new_score, piece
        return last_piece

    def best_paths(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-path piece ids for all words, in order, and their start positions."""
        edges = self.edges(words)
        positions = np.arange(len(words.values))

        # Every path visits the positions that no edge spans, so split words into segments there.
        max_lengths = np.maximum.reduceat(
            self.lengths[edges.values], edges.offsets[:-1]
        )
        ends = (
            np.flatnonzero(
                np.maximum.accumulate(positions + max_lengths) == positions + 1
            )
            + 1
        )
        starts = ends - np.diff(ends, prepend=0)
        last_piece = self._relax(edges, starts, ends)

        on_path = np.zeros(len(last_piece), bool)
        while len(ends):
            on_path[ends] = True
            ends = ends - self.lengths[last_piece[ends]]
            active = ends > starts
            starts, ends = starts[active], ends[active]
        pieces = last_piece[on_path]
        return pieces, np.flatnonzero(on_path) - self.lengths[pieces]
