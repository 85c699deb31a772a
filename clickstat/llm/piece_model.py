"""SentencePiece model parsing, and the unigram and BPE rules for scoring segmentations."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickstat.llm.arrays import GOLDEN_GAMMA, find_sorted, sizes_to_offsets
from clickstat.llm.merges import NO_MERGE_RANK, merge_steps

# The marker SentencePiece uses to represent a space.
SPACE = "▁"
# Piece type and model type enum values from the model file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Subtracted from a unigram model's lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0
# Size in bytes of each fixed-width protobuf wire type.
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 128:
        value = value | (message[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size = _WIRE_TYPE_SIZES.get(tag & 7)
            if size is None:
                size, pos = _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model, with pieces, scores and piece types indexed by id."""

    content: bytes
    algorithm: int
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raise ValueError if any piece is marked as unused."""
        fields = list(_fields(content))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        algorithm = dict(
            _fields(b"".join(value for number, value in fields if number == 2))
        ).get(3)
        kinds = np.array([entry.get(3, NORMAL) for entry in entries])
        if algorithm not in (None, UNIGRAM, BPE) or UNUSED in kinds:
            raise ValueError("Expected unigram or BPE, without unused pieces")
        scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        pieces = [entry[1].decode() for entry in entries]
        return cls(content, algorithm or UNIGRAM, pieces, scores, kinds)

    def ids_of(self, kind: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return np.flatnonzero(self.kinds == kind).tolist()


class UnigramRule:
    """Unigram scoring: a piece's weight is its score, independent of the previous piece."""

    def __init__(self, model: PieceModel) -> None:
        self.usable = model.ids_of(NORMAL)
        unknown_score = model.scores[self.usable].min() - UNKNOWN_PENALTY
        self._scores = np.where(model.kinds == UNKNOWN, unknown_score, model.scores)

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return each piece's contribution to the path score."""
        return self._scores[piece_ids]


class MergeRule:
    """BPE scoring: two pieces may be adjacent only if no merge would cross their boundary.

    Exactly one path through a word then has a finite weight, and it is the byte-pair encoding.
    """

    _CACHE_BITS = 21

    def __init__(self, model: PieceModel) -> None:
        ids = {model.pieces[i]: i for i in model.ids_of(NORMAL)}
        piece_ranks = np.unique(-model.scores, return_inverse=True)[1].tolist()
        ranks = {
            (piece[:split], piece[split:]): piece_ranks[i]
            for piece, i in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merges = sorted((ids[a] << 32 | ids[b], rank) for (a, b), rank in ranks.items())
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._pair_ranks = np.array([*(rank for _, rank in merges), NO_MERGE_RANK])

        # Merge history per piece: (next merge rank, first symbol, last symbol) at each step.
        histories = [[(NO_MERGE_RANK, i, i)] for i in range(len(model.pieces))]
        for piece, i in ids.items():
            steps = merge_steps(list(piece), ranks)
            histories[i] = [
                (rank, ids.get(s[0], -1), ids.get(s[-1], -1)) for rank, s in steps
            ]
        self.usable = [i for i in ids.values() if histories[i][-1][1] == i]
        self._history = sizes_to_offsets(
            np.array([len(history) for history in histories])
        )
        steps = np.array([step for history in histories for step in history])
        self._next_rank, self._first, self._last = steps.T.copy()
        self._cache = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories in rank order; return True where no merge spans the pair."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._history[left]
        right = self._history[right]
        while len(pending):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_pair = self._last[left] << 32 | self._first[right]
            boundary_rank = self._pair_ranks[find_sorted(self._pairs, boundary_pair)]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            advance_left = left_rank <= right_rank
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
            pending = pending[is_active]
        return is_compatible

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return 0 where a piece may follow the previous one, and -inf otherwise."""
        if self._cache is None:
            self._cache = np.full(1 << self._CACHE_BITS, -1)
        pairs = prev_ids << 32 | piece_ids
        slots = (
            pairs.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._CACHE_BITS)
        ).view(np.int64)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                *np.divmod(new_pairs, 1 << 32)
            )
            self._cache[slots[misses]] = entries[misses] = new_entries[inverse]
        return np.where(entries & 1, 0.0, -np.inf)
