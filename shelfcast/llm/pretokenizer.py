r"""Split texts into pre-tokens for byte-pair encoding (BPE) without a regular expression.

The pre-tokens are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, which also resolves the pattern's lookahead. Each class defines
a transition function of a small finite automaton. Function composition is associative, so a prefix
scan computes the state at every character in a few doubling passes over the array.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import flatten_bytes
from shelfcast.llm.texts import SPACE, TextUnits, build_char_lookup_table, decode_utf8

# Character classes. Whitespace directly before non-whitespace is LEADING_SPACE if it is U+0020,
# otherwise LAST_BLANK. An apostrophe that may start a contraction is SHORT_SUFFIX (e.g. 's) or
# LONG_SUFFIX (e.g. 're).
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, SHORT_SUFFIX, LONG_SUFFIX = (
    range(8)
)

# Automaton states. States 0-3 mean the automaton is inside a run of the corresponding class.
AFTER_SPACE, CLOSED, ONE_TO_GO, TWO_TO_GO = range(4, 8)

_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_COUNT = 8


def _transition(char_class: int, state: int) -> tuple[int, bool]:
    """Return the next state and whether a character of ``char_class`` starts a new pre-token."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return CLOSED if state == ONE_TO_GO else ONE_TO_GO, False
    if char_class in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return ONE_TO_GO if char_class == SHORT_SUFFIX else TWO_TO_GO, True
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return AFTER_SPACE if char_class == LEADING_SPACE else CLOSED, True
    return char_class, state not in (char_class, AFTER_SPACE)


class Pretokenizer(NamedTuple):
    """Lookup tables for the automaton. Transition functions have integer IDs, and each ID ``s``
    below 8 is the constant function that returns state ``s``."""

    class_of_point: np.ndarray
    function_of_class: np.ndarray
    composition: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> "Pretokenizer":
        class_masks = (
            build_char_lookup_table("utf8_is_alpha"),
            build_char_lookup_table("utf8_is_numeric"),
            build_char_lookup_table(
                "match_substring_regex", pattern=r"[\t-\r\x85\p{Z}]"
            ),
        )
        classes = np.select(class_masks, [LETTER, NUMBER, BLANK], OTHER).astype(
            np.uint8
        )
        class_ids = states = range(_COUNT)
        transitions = np.array(
            [
                [_transition(char_class, state) for state in states]
                for char_class in class_ids
            ]
        )
        class_functions = [tuple(row) for row in transitions[:, :, 0].tolist()]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = list(
            dict.fromkeys([(state,) * _COUNT for state in states] + class_functions)
        )
        for function in functions:
            functions += sorted(
                {compose(function, other) for other in class_functions} - set(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        composition = [
            [function_ids[compose(a, b)] for b in functions] for a in functions
        ]
        return cls(
            classes,
            np.array(
                [function_ids[function] for function in class_functions], np.uint8
            ),
            np.array(composition, np.uint8),
            transitions[:, :, 1].astype(bool),
        )

    def split(self, texts: pa.Array) -> TextUnits:
        """Split valid UTF-8 texts into pre-tokens that together cover every input byte."""
        data, text_offsets = flatten_bytes(texts)
        code_points, char_offsets = decode_utf8(data)
        text_boundaries = np.searchsorted(char_offsets, text_offsets)
        is_text_start = np.zeros(len(code_points) + 3, bool)
        is_text_start[text_boundaries] = True

        classes = self._classes(code_points, is_text_start)
        states = self._scan(
            classes, text_boundaries[text_boundaries < len(code_points)]
        )
        is_token_start = is_text_start[: len(code_points) + 1]
        is_token_start[1:-1] |= _look_up(self.starts_piece, classes[1:], states[:-1])
        token_offsets = char_offsets[is_token_start]
        return TextUnits(
            data, token_offsets, np.searchsorted(token_offsets, text_offsets)
        )

    def _classes(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self.class_of_point[code_points]
        is_whitespace = classes == BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_start[1 : len(code_points)]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == SPACE, LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = SHORT_SUFFIX if len(suffix) == 1 else LONG_SUFFIX
        return classes

    def _scan(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a prefix scan. Each pass doubles the number
        of characters covered by each position's function, until all functions are constant.
        """
        functions = self.function_of_class[classes]
        functions[text_starts] = self.composition[CLOSED, functions[text_starts]]
        stride = 1
        while functions.max(initial=0) >= _COUNT:
            left = functions[:-stride]
            right = functions[stride:]
            functions[stride:] = _look_up(self.composition, left, right)
            stride *= 2
        return functions


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
