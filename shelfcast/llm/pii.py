"""Detect and mask plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the raw text and again after the transducers normalise it. Spans found in the
normalised text are mapped back to source offsets using the transducers' edits. Requires no shuffle.
"""

import re
import string
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_struct_array
from shelfcast.llm.frames import make_chunked_udf, sanitized_text, with_struct_fields
from shelfcast.llm.transducers import (
    ENGLISH_DIGITS,
    Transducer,
    build_deobfuscators,
    map_to_source_span,
)

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,63}$")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
_RESULT_SCHEMA = "pii array<struct<kind string, start int, end int, disguised boolean>>, masked string"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(
    docs: DataFrame, digit_words: Mapping[str, int] = ENGLISH_DIGITS
) -> DataFrame:
    """Add the detected ``pii`` spans and a ``masked`` copy of the text with tags like ``<EMAIL>``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. It is
    flagged as ``disguised`` if it is detected only after normalising escapes, homoglyphs, invisible
    characters, ``digit_words`` and spelled-out symbols. Spans are sorted by kind and start.
    Overlapping spans are allowed and are masked with a single tag. Null text has no spans and
    remains null. Runs in time linear in the text length.
    """
    scan_udf = make_chunked_udf(
        partial(_scan, transducers=build_deobfuscators(digit_words)), _RESULT_SCHEMA
    )
    scanned_docs = with_struct_fields(docs, scan_udf(sanitized_text()))
    return scanned_docs.withColumn("masked", F.coalesce("masked", "text"))


def _scan(texts: pa.Array, transducers: list[Transducer]) -> pa.Array:
    """Return spans and masked texts, converting only prefiltered candidates to Python strings."""

    def matches_pattern(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=True))

    maybe_obfuscated = matches_pattern(
        "|".join(transducer.cue for transducer in transducers)
    )
    spans = [[]] * len(texts)
    masked = [None] * len(texts)
    for row in np.flatnonzero(maybe_obfuscated | matches_pattern("[0-9@]")):
        text = texts[row].as_py()
        if row_spans := _find_all_spans(
            text, transducers if maybe_obfuscated[row] else []
        ):
            spans[row], masked[row] = row_spans, _mask_spans(text, row_spans)
    return to_struct_array(
        pii=pa.array(spans, pa.list_(_SPAN_TYPE)), masked=pa.array(masked, pa.string())
    )


def _find_all_spans(text: str, transducers: list[Transducer]) -> list[Span]:
    spans = set(_detect_spans(text))
    normalised, edit_history = text, []
    for transducer in transducers:
        normalised, edits = transducer.apply(normalised)
        edit_history.append(edits)
    for kind, start, end, _ in _detect_spans(normalised) if normalised != text else ():
        # Require an alphabetic TLD to avoid false positives on prices such as "3 @ 4.50".
        if kind == "email" and not _TLD_PATTERN.search(normalised[start:end]):
            continue
        for edits in reversed(edit_history):
            start, end = map_to_source_span(edits, start, end)
        if Span(kind, start, end) not in spans:
            spans.add(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_PATTERN, _is_valid_ipv4),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    for kind, pattern, is_valid in detectors:
        matches = pattern.finditer(text)
        yield from (
            Span(kind, *match.span()) for match in matches if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Scan backwards from each domain, since a forward search is quadratic on long runs of letters."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_valid_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += text[position:start], f"<{kind.upper()}>"
        position = max(position, end)
    return "".join(parts) + text[position:]
