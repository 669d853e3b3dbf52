"""Text deobfuscation transducers that track character offsets back to the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Mapping
from functools import cache
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

ENGLISH_DIGITS = {
    "zero": 0,
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
}

# Homoglyphs that Unicode normalization does not map to ASCII, paired with their ASCII equivalents:
# Cyrillic, Greek, and dashes and periods.
_CONFUSABLES = (
    ("АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ", "ABEKMHOPCTYXSIJaeopcyxsijhdqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"),
    ("‐‑‒–−。｡", "-----.."),
)

# The soft hyphen, zero-width and directional marks, and the byte order mark.
_INVISIBLE_CHAR_PATTERN = "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"

# HTML character references and the URL-encoded forms of "@", "+" and ".".
_ESCAPE_PATTERN = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);|%(?:40|2b|2e)"

_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}+"


class Edit(NamedTuple):
    """The output and source spans of a replacement that changed the text length."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern``. Equal-length replacements map offsets one to one.

    ``cue`` is a simple case-insensitive regex that matches every text that ``pattern`` matches. It
    is used to prefilter a whole batch at once.
    """

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cue: str

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace(match: re.Match) -> str:
            output = self.rewrite(match)
            if len(output) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


def map_to_source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map the output span ``[start, end)`` back to its span in the source text."""

    def get_source_span(offset: int) -> tuple[int, int]:
        if num_prior_edits := bisect_right(edits, offset, key=attrgetter("start")):
            edit = edits[num_prior_edits - 1]
            if offset < edit.end:
                return edit.source_start, edit.source_end
            offset += edit.source_end - edit.end
        return offset, offset + 1

    return get_source_span(start)[0], get_source_span(end - 1)[1]


@cache
def _build_homoglyph_map() -> dict[int, str]:
    """Map full-width, styled and circled forms, non-ASCII digits and homoglyphs to ASCII."""
    table = {}
    for code_point in range(0x80, 0x20000):
        normalized = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code_point] = normalized
    for confusables, normalized in _CONFUSABLES:
        table.update(zip(map(ord, confusables), normalized, strict=True))
    return table


def _build_bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}"


def _compile_transducer(
    pattern: str, rewrite: str | Callable[[re.Match], str], prefilter: str
) -> Transducer:
    rewrite_fn = rewrite if callable(rewrite) else lambda _: rewrite
    return Transducer(re.compile(pattern, re.IGNORECASE), rewrite_fn, prefilter)


def build_deobfuscators(
    digit_words: Mapping[str, int] = ENGLISH_DIGITS,
) -> list[Transducer]:
    """Return the deobfuscation transducers in the order they are applied."""
    homoglyphs = _build_homoglyph_map()
    non_latin_pattern = "[\u00a0-\u00bf\u0180-\U0001ffff]"
    at_pattern = _build_bracketed_pattern("at|@") + "| @ "
    dot_pattern = _build_bracketed_pattern(r"dot|\.") + "| dot |_dot_"
    obfuscated_domain_pattern = rf"{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN}){{0,8}}(?:{dot_pattern})[a-z]"
    digit_by_word = {word.casefold(): str(digit) for word, digit in digit_words.items()}
    digit_word_pattern = "|".join(map(re.escape, digit_words))
    return [
        _compile_transducer(
            _ESCAPE_PATTERN,
            lambda match: unquote(html.unescape(match[0])),
            _ESCAPE_PATTERN,
        ),
        _compile_transducer(f"{_INVISIBLE_CHAR_PATTERN}+", "", _INVISIBLE_CHAR_PATTERN),
        Transducer(
            re.compile(f"{non_latin_pattern}+"),
            lambda match: match[0].translate(homoglyphs),
            f"(?-i:{non_latin_pattern})",
        ),
        _compile_transducer(at_pattern, "@", at_pattern),
        # Treat a bare "at" as ordinary prose unless the domain after it is also obfuscated, or it
        # is uppercase within lowercase text.
        _compile_transducer(
            f"(?: at |_at_)(?={obfuscated_domain_pattern})", "@", dot_pattern
        ),
        _compile_transducer("(?-i:(?<=[a-z0-9]) AT (?=[a-z]))", "@", "(?-i: AT [a-z])"),
        _compile_transducer(dot_pattern, ".", dot_pattern),
        # Convert spelled-out digits, dropping the separator when another digit follows.
        _compile_transducer(
            rf"(?<![^\W\d])({digit_word_pattern})(?![^\W\d])(?:[ ,-]{{1,2}}(?=[0-9]|(?:{digit_word_pattern})\b))?",
            lambda match: digit_by_word.get(match[1].casefold(), match[0]),
            rf"(?:^|[^a-z])(?:{digit_word_pattern})(?:$|[^a-z])",
        ),
        _compile_transducer(r"\bplus ?(?=[0-9])", "+", r"\bplus"),
    ]
