"""Regex-free pre-tokenization for byte-level BPE: split texts into the pieces within which merges are applied.

A piece is an English contraction; a run of letters, numbers or other symbols, with an optional leading space; or a run
of whitespace, excluding its last character if more text follows.

Boundaries come from a small finite automaton over character classes. Each character maps to a state transition
function. Composition is associative, so a vectorised prefix scan computes all states in a few doubling steps.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trustmart.llm.arrays import code_points, to_binary_array

# Suffixes that may follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# The last four kinds need lookahead: whitespace before non-whitespace, and apostrophes that start a contraction.
Kind = IntEnum(
    "Kind",
    "LETTER NUMBER SIGN BLANK LAST_SPACE LAST_BLANK SHORT_QUOTE LONG_QUOTE",
    start=0,
)
State = IntEnum(
    "State",
    "CLOSED LETTERS NUMBERS SIGNS BLANKS AFTER_SPACE ONE_MORE TWO_MORE",
    start=0,
)

_START_STATE_BY_KIND = {
    Kind.LETTER: State.LETTERS,
    Kind.NUMBER: State.NUMBERS,
    Kind.SIGN: State.SIGNS,
    Kind.BLANK: State.BLANKS,
    Kind.LAST_SPACE: State.AFTER_SPACE,
    Kind.LAST_BLANK: State.CLOSED,
    Kind.SHORT_QUOTE: State.ONE_MORE,
    Kind.LONG_QUOTE: State.TWO_MORE,
}


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (State.ONE_MORE, State.TWO_MORE) and kind == Kind.LETTER:
        return State.CLOSED if state == State.ONE_MORE else State.ONE_MORE, False
    if state in (State.SIGNS, State.AFTER_SPACE) and kind in (
        Kind.SHORT_QUOTE,
        Kind.LONG_QUOTE,
    ):
        return State.SIGNS, False
    return _START_STATE_BY_KIND[kind], not (
        kind <= Kind.BLANK and state in (_START_STATE_BY_KIND[kind], State.AFTER_SPACE)
    )


class _Automaton:
    """Assigns an id to every reachable transition function and precomputes their composition table."""

    def __init__(self):
        char_transitions = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        # List the constant functions first, so that each one's id equals its target state.
        functions = list(
            dict.fromkeys(
                [*[(state,) * len(State) for state in State], *char_transitions]
            )
        )
        for prefix in functions:
            extended = dict.fromkeys(
                tuple(transition[state] for state in prefix)
                for transition in char_transitions
            )
            functions += [
                function for function in extended if function not in functions
            ]
        function_ids = {function: index for index, function in enumerate(functions)}
        self.of_kind = np.array(
            [function_ids[function] for function in char_transitions], np.uint16
        )
        self.composed = np.array(
            [
                [function_ids[tuple(b[s] for s in a)] for b in functions]
                for a in functions
            ],
            np.uint16,
        )
        self.opened = np.array([_START_STATE_BY_KIND[kind] for kind in Kind], np.uint16)
        self.starts_piece = np.array(
            [[_transition(state, kind)[1] for kind in Kind] for state in State]
        )

    def piece_starts(self, kinds: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the character indices where pieces start. The scan stops once every prefix is a constant function."""
        prefixes = self.of_kind.take(kinds)
        prefixes[text_starts] = self.opened[kinds[text_starts]]
        stride = 1
        while prefixes.max(initial=0) >= len(State):
            prefixes[stride:] = self.composed.take(
                prefixes[:-stride] * len(self.composed) + prefixes[stride:]
            )
            stride *= 2
        previous_states = np.roll(prefixes, 1)
        previous_states[text_starts] = State.CLOSED
        return np.flatnonzero(
            self.starts_piece.take(previous_states * len(Kind) + kinds)
        )


_get_automaton = cache(_Automaton)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table that classifies each code point as a letter, number, whitespace or other symbol."""
    codepoints = np.arange(0x110000, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    data = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, code_points(data)[1]).cast(pa.string())
    kinds = np.full(len(codepoints), Kind.SIGN, np.uint8)
    kinds[np.asarray(pc.utf8_is_alpha(characters))] = Kind.LETTER
    kinds[np.asarray(pc.utf8_is_numeric(characters))] = Kind.NUMBER
    kinds[list(WHITE_SPACE)] = Kind.BLANK
    return kinds


def _classify_chars(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ``Kind`` of each character. Lookahead never crosses a text boundary."""
    kinds = character_kinds().take(codepoints)
    is_whitespace = kinds == np.uint8(Kind.BLANK)
    ends_whitespace_run = np.append(~is_whitespace, False)
    ends_whitespace_run[offsets] = False
    last_whitespace = np.flatnonzero(is_whitespace & ends_whitespace_run[1:])
    kinds[last_whitespace] = np.where(
        codepoints[last_whitespace] == ord(" "), Kind.LAST_SPACE, Kind.LAST_BLANK
    )
    apostrophes = np.flatnonzero(codepoints == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for distance, letter in enumerate(suffix, 1):
            matches = matches[codepoints[matches + distance] == ord(letter)]
        kinds[matches] = Kind.SHORT_QUOTE if len(suffix) == 1 else Kind.LONG_QUOTE
    return kinds


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pieces in concatenated UTF-8 texts. No piece spans two texts."""
    codepoints, byte_offsets = code_points(data)
    offsets = np.searchsorted(byte_offsets, text_offsets)
    starts = _get_automaton().piece_starts(
        _classify_chars(codepoints, offsets), offsets[offsets < len(codepoints)]
    )
    return np.append(byte_offsets[starts], len(data))
