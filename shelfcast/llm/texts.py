"""Vectorized helpers for processing batches of text as arrays of bytes, characters and words."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)

SPACE = ord(" ")


class TextUnits(NamedTuple):
    """A batch of texts tokenized into units (bytes or words).

    Unit ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` contains the units from
    ``first[t]`` up to but excluding ``first[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def values(self) -> pa.Array:
        return to_binary_array(self.data, self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start unit of every ``length``-unit sliding window in each text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return segment_ids(lengths_to_offsets(counts)), concat_ranges(
            self.first[:-1], counts
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each unit range ``[start, stop)``."""
        lengths = self.bounds[stops] - self.bounds[starts]
        return to_binary_array(
            self.data[concat_ranges(self.bounds[starts], lengths)],
            lengths_to_offsets(lengths),
        )


def split_bytes(texts: pa.Array) -> TextUnits:
    data, offsets = flatten_bytes(texts)
    return TextUnits(data, np.arange(len(data) + 1), offsets)


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts on ASCII whitespace. Each word includes one trailing space."""
    data, offsets = flatten_bytes(texts)
    return split_words_by_mask(
        (data != SPACE) & ((data < ord("\t")) | (data > ord("\r"))), data, offsets
    )


def split_words_by_mask(
    word_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> TextUnits:
    """Return each run of bytes selected by ``word_mask`` as a word with one trailing space."""
    masked_texts = to_binary_array(np.where(word_mask, data, np.uint8(SPACE)), offsets)
    data, offsets = flatten_bytes(pc.binary_join_element_wise(masked_texts, b"", b" "))
    keep_mask = data != SPACE
    last_byte_indices = np.flatnonzero(keep_mask[:-1] > keep_mask[1:])
    keep_mask[last_byte_indices + 1] = True
    data = data[keep_mask]
    word_offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
    return TextUnits(data, word_offsets, np.searchsorted(last_byte_indices, offsets))


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and their byte offsets."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def build_code_point_array() -> pa.Array:
    """Return one string per code point for building lookup tables. Surrogates map to NUL."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return to_binary_array(data, decode_utf8(data)[1]).cast(pa.string())


def build_char_lookup_table(predicate_name: str, **options) -> np.ndarray:
    """Return a lookup table of whether each code point satisfies the named Arrow string predicate."""
    return getattr(pc, predicate_name)(build_code_point_array(), **options).to_numpy(
        zero_copy_only=False
    )
