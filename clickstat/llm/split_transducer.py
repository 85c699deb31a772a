r"""The byte-level BPE pre-tokenizer as a deterministic transducer, evaluated with a prefix scan.

Splits text like the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|
\s+(?!\S)|\s+``. Where the pattern needs lookahead, the boundary is emitted one character late.

Each chunk of text maps a start state to an end state. There are few such maps, so they are
enumerated and composed by table lookup. An up-sweep composes the maps of progressively longer
chunks, and a down-sweep computes each chunk's start state (Blelloch, 1990). This avoids stepping
through characters sequentially, so a whole batch is split in a few dozen array operations.
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# SUFFIX is s, t, m or d, which complete a contraction. BARRIER ends a text or is an added token.
CharClass = IntEnum(
    "Kind", "LETTER SUFFIX R_OR_V E L NUMBER OTHER QUOTE SPACE WHITE BARRIER", start=0
)
State = IntEnum(
    "State", "FRESH LETTERS NUMBERS OTHERS SPACE WHITE QUOTE AWAIT_E AWAIT_L", start=0
)
CUT_HERE, CUT_BEFORE = 1, 2
# Sentinel bytes that never occur in valid UTF-8.
END_OF_TEXT, ADDED_TOKEN = b"\xff", b"\xfe"

_SPECIAL_CHAR_CLASSES = {
    "stmd": CharClass.SUFFIX,
    "rv": CharClass.R_OR_V,
    "e": CharClass.E,
    "l": CharClass.L,
    "'": CharClass.QUOTE,
    " ": CharClass.SPACE,
    (END_OF_TEXT + ADDED_TOKEN).decode(errors="surrogateescape"): CharClass.BARRIER,
}
_START_STATES = {
    CharClass.NUMBER: State.NUMBERS,
    CharClass.OTHER: State.OTHERS,
    CharClass.QUOTE: State.QUOTE,
    CharClass.SPACE: State.SPACE,
    CharClass.WHITE: State.WHITE,
    CharClass.BARRIER: State.FRESH,
}
_CONTRACTIONS = {
    (State.QUOTE, CharClass.SUFFIX): State.FRESH,
    (State.QUOTE, CharClass.R_OR_V): State.AWAIT_E,
    (State.QUOTE, CharClass.L): State.AWAIT_L,
    (State.AWAIT_E, CharClass.E): State.FRESH,
    (State.AWAIT_L, CharClass.L): State.FRESH,
}
_UNCLASSIFIED = 255


def _transition(state: State, char_class: CharClass) -> tuple[State, int]:
    """Return the next state and flags for splitting before the current and previous characters."""
    start_state = _START_STATES.get(char_class, State.LETTERS)
    run_state = State.OTHERS if char_class == CharClass.QUOTE else start_state
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (State.AWAIT_E, State.AWAIT_L):
        next_state, split_flags = _transition(State.LETTERS, char_class)
        return next_state, split_flags | CUT_BEFORE
    if char_class == CharClass.BARRIER:
        return State.FRESH, CUT_HERE
    if state in (State.SPACE, State.WHITE):
        if char_class in (CharClass.SPACE, CharClass.WHITE):
            return start_state, 0
        return (
            (run_state, CUT_BEFORE)
            if state == State.SPACE
            else (start_state, CUT_BEFORE | CUT_HERE)
        )
    if run_state == (State.OTHERS if state == State.QUOTE else state):
        return run_state, 0
    return start_state, CUT_HERE


def _compose_state_maps(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _classify_character(character: str) -> int:
    """Classify a character using the Unicode version of the installed tokenizers library."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for prefix, char_class in (
        ("a", CharClass.LETTER),
        ("1", CharClass.NUMBER),
        ("!", CharClass.OTHER),
    ):
        if len(split(prefix + character)) == 1:
            return char_class
    return CharClass.WHITE


class SplitTransducer:
    """Compiled pre-tokenizer tables. State map k is the transition for one character of class k."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_transition(state, char_class) for state in State]
                for char_class in CharClass
            ],
            np.uint8,
        )
        self.cuts = transitions[..., 1].copy()
        maps = [*map(tuple, transitions[..., 0].tolist()), tuple(range(len(State)))]
        self.identity = len(CharClass)
        for state_map in maps:
            extended = {
                _compose_state_maps(state_map, char_map)
                for char_map in maps[: len(CharClass)]
            }
            maps += sorted(extended.difference(maps))
        self.maps = np.array(maps, np.uint8)
        composed = [
            [maps.index(_compose_state_maps(first, second)) for second in maps]
            for first in maps
        ]
        self.composed = np.array(composed, np.uint8)
        self.kinds = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        for characters, char_class in _SPECIAL_CHAR_CLASSES.items():
            self.kinds[list(map(ord, characters))] = char_class

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self.kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNCLASSIFIED])
        self.kinds[unseen] = [
            _classify_character(chr(code_point)) for code_point in unseen
        ]
        return self.kinds.take(code_points) if len(unseen) else char_classes

    def _states_before(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Return each chunk's start state, given the state map ids of consecutive chunks."""
        if len(chunk_maps) <= 1:
            return np.full(len(chunk_maps), State.FRESH, np.uint8)
        padded = np.append(
            chunk_maps, np.full(len(chunk_maps) % 2, self.identity, np.uint8)
        )
        left, right = padded[0::2], padded[1::2]
        states = np.empty_like(padded)
        states[0::2] = self._states_before(_look_up(self.composed, left, right))
        states[1::2] = _look_up(self.maps, left, states[0::2])
        return states[: len(chunk_maps)]

    def split(self, content: bytes) -> np.ndarray:
        """Return the byte offsets of all pre-tokens. Each text must end with ``END_OF_TEXT``."""
        utf32 = content.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        char_classes = self._classify(np.frombuffer(utf32, np.uint32))
        split_flags = _look_up(
            self.cuts, char_classes, self._states_before(char_classes)
        )
        is_start = split_flags & CUT_HERE > 0
        is_start[:-1] |= split_flags[1:] & CUT_BEFORE > 0
        char_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
        return np.append(char_offsets.compress(is_start), len(content))


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows * np.uint16(table.shape[1]) + columns)
