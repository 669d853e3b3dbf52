"""Deduplicate repeated word passages using recompression (Jeż, 2016).

Each round replaces runs of one symbol, or pairs of a left and a right symbol, with new symbols. A
symbol's ID and left/right side come from a hash of its content, so they are consistent across the
corpus without shuffling a dictionary, and all rounds run in one stage. Identical passages therefore
get identical symbols, except near their boundaries. Each window is anchored at the longest symbol
fully determined by its own words. Duplicate anchors identify candidate repeats, which are then
verified word by word (see :mod:`shelfcast.llm.repeats`).
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    run_offsets,
    mix64,
    hash_segments,
)
from shelfcast.llm.repeats import SHARD_BYTES, MatchStrategy, remove_repeats
from shelfcast.llm.texts import TextUnits, split_words

WINDOW_WORDS = 35

# Run compression loses one symbol at each end of a window, so several pair rounds follow each time.
_PAIR_ROUNDS = 3
_OUT_OF_BOUNDS = 2**40


class Symbols(NamedTuple):
    """One level of the parse. Each symbol depends only on its context, the words ``first_seen`` to
    ``last_seen``, so it appears wherever those words occur. ``size`` is its own length in bytes.
    """

    name: np.ndarray
    size: np.ndarray
    first_seen: np.ndarray
    last_seen: np.ndarray

    def take(self, positions: np.ndarray) -> "Symbols":
        return Symbols(*(column[positions] for column in self))

    def seeing(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range that determines symbols ``first`` to ``last``. Either index may be
        out of bounds by one."""
        return (
            np.append(self.first_seen, -_OUT_OF_BOUNDS)[first],
            np.append(self.last_seen, _OUT_OF_BOUNDS)[last],
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_first: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere in the corpus.

    Words are delimited by ASCII whitespace and compared exactly. Adds ``n_units`` (the word count),
    ``n_removed``, ``removed`` (the maximal removed word spans) and ``kept_text`` (the remaining words
    joined by single spaces). Windows never cross document boundaries and are matched against the
    original input, so repeats within a single document are also removed. Null text has no words, and
    text shorter than the window is retained. With ``keep_first``, the document with the smallest ID
    keeps its passages.
    """
    strategy = MatchStrategy(
        window, split_words, _longest_interior_symbols, _assign_window_ids
    )
    deduplicated = remove_repeats(docs, strategy, keep_first, shard_bytes)
    kept_text = F.rtrim(F.col("kept_bytes").cast("string"))
    return deduplicated.withColumn("kept_text", kept_text).drop("kept_bytes")


def recompress(words: TextUnits, window: int) -> Iterator[Symbols]:
    """Yield the word symbols, then each round's new symbols whose context fits in ``window`` words."""
    positions = np.arange(len(words.bounds) - 1)
    hashes = hash_segments(words.data, words.bounds)
    level = Symbols(hashes, np.diff(words.bounds), positions, positions)
    yield level
    for round_no in count():
        if not (level.last_seen - level.first_seen < window).any():
            return
        is_pair_round = round_no % (_PAIR_ROUNDS + 1)
        level, new_indices = (
            _compress_pairs(level, round_no) if is_pair_round else _compress_runs(level)
        )
        yield level.take(
            new_indices[
                level.last_seen[new_indices] - level.first_seen[new_indices] < window
            ]
        )


def _compress_runs(level: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols and return the next level with the indices of its new symbols.
    A run's boundaries depend on both of its neighbours."""
    offsets = run_offsets(level.name)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = level.name[starts]
    new_indices = np.flatnonzero(lengths > 1)
    hashes[new_indices] = mix64(
        hashes[new_indices] + mix64(lengths[new_indices].astype(np.uint64))
    )
    return (
        Symbols(
            hashes, level.size[starts] * lengths, *level.seeing(starts - 1, offsets[1:])
        ),
        new_indices,
    )


def _compress_pairs(level: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs and return the next level with the indices of its new symbols.
    A left symbol depends on its successor, and a right symbol on its predecessor."""
    is_left = level.name & np.uint64(1 << round_no % 64) != 0
    is_pair_start = np.append(is_left[:-1] > is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    new_indices = np.flatnonzero(is_pair_start[starts])
    right_indices = starts[new_indices] + 1
    hashes = level.name[starts]
    sizes = level.size[starts]
    hashes[new_indices] = mix64(
        hashes[new_indices] * GOLDEN_RATIO_64 + level.name[right_indices]
    )
    sizes[new_indices] += level.size[right_indices]
    context_ends = starts + is_left[starts]
    return (
        Symbols(hashes, sizes, *level.seeing(context_ends - 1, context_ends)),
        new_indices,
    )


def _longest_interior_symbols(
    words: TextUnits, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of where the previous window's anchor occurs again.

    An anchor packs the size and hash of the longest symbol that the window fully determines. Each
    symbol is a candidate for a range of windows, stored as two overlapping power-of-two blocks in a
    sparse table. The maxima are then pushed down from the largest blocks to individual windows.
    """
    width = len(words.bounds) - 1 + window
    sparse_table = np.zeros((window.bit_length(), width), np.uint64)
    floor_log2 = np.array(
        [max(length.bit_length() - 1, 0) for length in range(window + 1)]
    )
    candidates = []
    for symbols in recompress(words, window):
        keys = np.minimum(symbols.size, 255).astype(np.uint64) << 56 | symbols.name >> 8
        # Windows are indexed by their last word here.
        start = symbols.last_seen
        stop = symbols.first_seen + window
        level = floor_log2[stop - start]
        np.maximum.at(sparse_table.ravel(), level * width + start, keys)
        np.maximum.at(sparse_table.ravel(), level * width + stop - (1 << level), keys)
        candidates.append((start, keys))
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        upper = sparse_table[level]
        lower = sparse_table[level - 1]
        np.maximum(lower, upper, out=lower)
        np.maximum(lower[half:], upper[:-half], out=lower[half:])
    anchor_recurs = np.zeros(width, bool)
    for start, keys in candidates:
        anchor_recurs[start[sparse_table[0][start - 1] == keys]] = True
    return sparse_table[0, window - 1 : -1], anchor_recurs[window - 1 : -1]


def _assign_window_ids(words: TextUnits, starts: np.ndarray, window: int) -> np.ndarray:
    """Assign exact window IDs by prefix doubling, so hash collisions cannot cause false matches."""
    ngram_ids, _ = factorize(words.values)
    radix, ngram_length = len(ngram_ids), 1
    while step := min(ngram_length, window - ngram_length):
        ngram_ids, _ = pd.factorize(ngram_ids[:-step] * radix + ngram_ids[step:])
        ngram_length += step
    return pd.factorize(ngram_ids[starts])[0]
