"""Remove repeated byte strings using suffix arrays built by the difference-cover (DC3) algorithm.

Only suffixes with the same first ``window`` bytes need to be colocated, and those share a minimizer.
Spark therefore shards the suffixes by minimizer (see :mod:`shelfcast.llm.repeats`). Each shard's
suffix array is built following Kärkkäinen and Sanders (2003): sort the triples at two of
every three positions, recurse on their ranks, and merge in the remaining suffixes. Equal windows
are then adjacent.
"""

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64,
    stable_argsort,
)
from shelfcast.llm.repeats import SHARD_BYTES, MatchStrategy, remove_repeats
from shelfcast.llm.texts import TextUnits, split_bytes

WINDOW_BYTES = 50

# Long enough to be rare in prose, and short enough for many windows to share a minimizer.
_MINIMIZER_BYTES = 20


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    keep_first: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ID.

    Adds ``n_units`` (the UTF-8 byte length), ``n_removed``, the maximal ``removed`` spans, and
    ``kept_bytes``, which can end mid-character. Matches never span documents and are computed on the
    original input, so overlaps count. Null text is treated as empty, and text shorter than the window
    is unchanged. Without ``keep_first``, all occurrences are removed, including within a document.
    """
    method = MatchStrategy(window, split_bytes, _minimizers, _assign_window_ids)
    return remove_repeats(docs, method, keep_first, shard_bytes)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. All ``symbols`` must be positive."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    # The first half must end in a padded triple so that comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])

    triples = [text[offset:][sample] for offset in range(3)]
    order = stable_argsort(*triples)
    ranks = np.cumsum(
        run_start_mask((triples[0] << 31 | triples[1])[order], triples[2][order])
    )
    if ranks[-1] < len(sample):
        reduced_text = np.empty_like(ranks)
        reduced_text[order] = ranks
        order = suffix_array(reduced_text)
    return _merge_remaining(text, sample[order], size)


def _merge_remaining(text: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Merge the suffixes starting at multiples of three into the sorted ``sample``.

    After skipping one or two symbols, both suffixes in a comparison are in the sample and ranked.
    """
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)
    is_mod1 = sample % 3 == 1
    mod0 = sample[is_mod1] - 1
    mod0 = mod0[stable_argsort(text[mod0])]
    mod1 = sample[is_mod1 & (sample < size)]
    mod2 = sample[~is_mod1]

    symbol_rank_keys = text[:-1] << 31 | rank[1:]
    num_smaller = np.searchsorted(symbol_rank_keys[mod1], symbol_rank_keys[mod0])

    pairs = text[:-1] << 31 | text[1:]
    sample_pairs = pairs[mod2]
    sample_pairs = sample_pairs[run_start_mask(sample_pairs)]

    def build_pair_rank_keys(starts: np.ndarray) -> np.ndarray:
        # Compress each symbol pair to its position among the sample pairs so it fits beside a rank.
        leading_pairs = pairs[starts]
        positions = np.searchsorted(sample_pairs, leading_pairs)
        positions = 2 * positions + (
            np.append(sample_pairs, 0)[positions] == leading_pairs
        )
        return positions << 31 | rank[2:][starts]

    num_smaller += np.searchsorted(
        build_pair_rank_keys(mod2), build_pair_rank_keys(mod0)
    )
    merged = np.full(size, -1)
    merged[num_smaller + np.arange(len(mod0))] = mod0
    merged[merged < 0] = sample[sample < size]
    return merged


def _prefix_words(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Return 64-bit words that together cover exactly ``length`` bytes from each position."""
    words = sliding_uint64(np.concatenate([data, np.zeros(length, np.uint8)])).copy()
    if length < 8:
        return [words[: len(data)] << 8 * (8 - length)]
    return [
        words[offset : offset + len(data)]
        for offset in (*range(0, length - 8, 8), length - 8)
    ]


def _minimizers(units: TextUnits, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash, and whether it ends in the previous minimizer."""
    covered = min(_MINIMIZER_BYTES, window)
    hashes = np.zeros(len(units.data), np.uint64)
    for words in _prefix_words(units.data, covered):
        hashes = ((hashes ^ hashes >> 32) + words) * GOLDEN_RATIO_64
    min_hashes, num_substrings = hashes.copy(), 1
    while step := min(num_substrings, window - covered):
        np.minimum(min_hashes[:-step], min_hashes[step:], out=min_hashes[:-step])
        num_substrings = num_substrings + step
        covered = covered + step
    return min_hashes, np.roll(min_hashes, 1) == np.roll(hashes, 1 - num_substrings)


def _assign_window_ids(units: TextUnits, starts: np.ndarray, window: int) -> np.ndarray:
    """Assign the same ID to equal windows at ``starts`` by comparing adjacent suffix array entries."""
    window_ids = np.full(len(units.data), -1)
    window_ids[starts] = 0
    suffixes = suffix_array(units.data.astype(np.int64) + 1)
    suffixes = suffixes[window_ids[suffixes] == 0]
    prefixes = (words[suffixes] for words in _prefix_words(units.data, window))
    window_ids[suffixes] = np.cumsum(run_start_mask(*prefixes)) - 1
    return window_ids[starts]
