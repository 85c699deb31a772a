"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A state lists the partially matched tokens. For each, it stores the bytes read so far, the preceding
token, and the relative token count at its start. Reading a byte completes some of them, exactly one
of which is compatible with its predecessor (see ``merges``). The transition emits the change in
token count, which is zero or negative when the byte triggers merges.

The full automaton for a large vocabulary has many millions of states, so transitions are compiled
on first use and stored in a bounded cache, as in a lazy DFA regex engine.

Words are split into fixed-size chunks that are processed together. Each chunk gets a map from its
possible entry states to its exit state and count, and a pointer-doubling scan composes the maps
along each word. One very long word therefore costs no more than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from clickstat.llm.arrays import (
    RaggedArray,
    batches_by_weight,
    concat_ranges,
    run_start_mask,
)
from clickstat.llm.merges import merge_steps

CHUNK_BYTES = 32
STEP_BYTES = 1 << 17
MAX_TRANSITIONS = 400_000

# A flat tuple with three items per partial token: its bytes, previous token and relative count.
_MergeState = tuple[bytes | int, ...]
_INITIAL_STATE: _MergeState = (b"", b"", 0)


class MergeTransducer:
    """Counts the BPE tokens in each pre-token, given a list of merges in rank order."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {bytes([byte]) for byte in range(256)} | {
            a + b for a, b in self._ranks
        }
        prefixes = {
            token[:size] for token in self._tokens for size in range(1, len(token))
        }
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._forget()

    def _forget(self) -> None:
        self._states: list[_MergeState] = [_INITIAL_STATE]
        self._numbers: dict[_MergeState, int] = {_INITIAL_STATE: 0}
        self._transitions: dict[int, int] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def _number(self, state: _MergeState) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _follows(self, prev_token: bytes, token: bytes) -> bool:
        if (prev_token, token) not in self._fits:
            *_, (_, merged) = merge_steps(
                [bytes([byte]) for byte in prev_token + token], self._ranks
            )
            self._fits[prev_token, token] = merged == (
                [prev_token, token] if prev_token else [token]
            )
        return self._fits[prev_token, token]

    def _compile(self, key: int) -> int:
        """Compile and cache the transition for ``state << 8 | byte`` as ``delta << 32 | next``."""
        state = self._states[key >> 8]
        byte = bytes([key & 255])
        extended = list(
            zip([prefix + byte for prefix in state[::3]], state[1::3], state[2::3])
        )
        token, delta = next(
            (prefix, count + 1)
            for prefix, prev_token, count in extended
            if prefix in self._tokens and self._follows(prev_token, prefix)
        )
        next_state = []
        for prefix, prev_token, count in extended:
            if prefix in self._prefixes:
                next_state += self._prefixes[prefix], prev_token, count - delta
        self._transitions[key] = delta << 32 | self._number(
            (*next_state, b"", token, 0)
        )
        return self._transitions[key]

    def _run(
        self, chunks: RaggedArray, rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the selected chunks from ``states`` and return their exit states and token counts."""
        states = states.copy()
        counts = np.zeros(len(rows), np.int64)
        positions = chunks.offsets[rows]
        ends = chunks.offsets[rows + 1]
        active = np.arange(len(rows))
        while len(active):
            keys, inverse = np.unique(
                states[active] << 8 | chunks.values[positions], return_inverse=True
            )
            get_cached = self._transitions.get
            transitions = np.array(
                [get_cached(key) or self._compile(key) for key in keys.tolist()]
            )[inverse]
            states[active] = transitions & 0xFFFFFFFF
            counts[active] += transitions >> 32
            unfinished = positions + 1 < ends[active]
            positions = positions[unfinished] + 1
            active = active[unfinished]
        return states, counts

    def _scan(
        self, chunks: RaggedArray, is_first: np.ndarray, entry: int
    ) -> tuple[np.ndarray, int]:
        """Return each word's token count and the final state, starting from state ``entry``.

        Chunk maps are keyed by ``chunk << 32 | state``. Each chunk is run from the initial state,
        then from every possible exit state of the previous chunk, until no new states appear.
        """
        is_last = np.append(is_first[1:], True)
        initial_keys = np.arange(len(chunks)) << 32
        initial_keys[0] = entry
        keys, exit_states, counts = (np.zeros(0, np.int64),) * 3
        frontier = initial_keys
        while len(frontier):
            rows = frontier >> 32
            states, deltas = self._run(chunks, rows, frontier & 0xFFFFFFFF)
            keys, exit_states, counts = map(
                np.append, (keys, exit_states, counts), (frontier, states, deltas)
            )
            frontier = np.setdiff1d((rows + 1 << 32 | states)[~is_last[rows]], keys)

        order = np.argsort(keys)
        keys = keys[order]
        exit_states = exit_states[order]
        counts = counts[order]
        rows = keys >> 32
        successors = np.where(
            is_last[rows], -1, np.searchsorted(keys, rows + 1 << 32 | exit_states)
        )
        while len(active := np.flatnonzero(successors >= 0)):
            next_idx = successors[active]
            counts[active] += counts[next_idx]
            exit_states[active], successors[active] = (
                exit_states[next_idx],
                successors[next_idx],
            )
        heads = np.searchsorted(keys, initial_keys[is_first])
        return counts[heads], int(exit_states[heads[-1]])

    def count(self, words: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each word."""
        chunk_counts = -(-words.sizes // CHUNK_BYTES)
        word_idx = np.repeat(np.arange(len(words)), chunk_counts)
        starts = words.offsets[word_idx] + CHUNK_BYTES * concat_ranges(0, chunk_counts)
        offsets = np.append(starts, len(words.values))
        is_word_start = run_start_mask(word_idx)
        totals = np.zeros(len(words), np.int64)
        carry_state = _INITIAL_STATE
        for batch in batches_by_weight(np.diff(offsets), STEP_BYTES):
            if len(self._transitions) > MAX_TRANSITIONS:
                self._forget()
            entry = self._number(
                _INITIAL_STATE if is_word_start[batch.start] else carry_state
            )
            chunks = RaggedArray(words.values, offsets[batch.start : batch.stop + 1])
            is_first = run_start_mask(word_idx[batch])
            counts, last_state = self._scan(chunks, is_first, entry)
            totals[word_idx[batch][is_first]] += counts
            carry_state = self._states[last_state]
        return totals
