"""Heuristic quality rules, recorded as per-document metrics and a bitmask of failed rules.

The text is scanned once, by :func:`evaluate_rules`. A policy is a mask over the failure bits, so
applying a different policy or running a rule ablation does not rescan the text.
"""

import string
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import total
from shelfcast.llm import arrays
from shelfcast.llm.blocklist import BLOCKED_WORDS
from shelfcast.llm.frames import make_chunked_udf, sanitized_text, with_struct_fields
from shelfcast.llm.texts import (
    SPACE,
    TextUnits,
    build_char_lookup_table,
    decode_utf8,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_broken_chars",
    "n_lettered_words",
    "n_blocked_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Failure condition for each rule. A rule's bit index is its position, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 70 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_blocked_words >= 3 AND 1000 * n_blocked_words >= n_words",
    "too_many_words": "n_words > 100000",
    "dense_abuse": "n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words",
}

SYMBOLS = "#*$%&|<>"


class QualityPolicy(NamedTuple):
    """The set of rules a document must pass. Published versions are immutable."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        if unknown := sorted(set(self.rules) - RULES.keys()):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    def rejects(self) -> Column:
        return F.col("failed_rules").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
_STRUCTURAL_RULES = (
    *BASE_POLICY.rules,
    "odd_word_length",
    "many_symbols",
    "few_lettered_words",
    "repeated_lines",
    "one_word_dominates",
    "shouting",
    "broken_encoding",
)
# Version 3 rejects short abusive texts but allows long texts with occasional blocked words.
POLICIES = (
    BASE_POLICY,
    QualityPolicy(2, (*_STRUCTURAL_RULES, "abusive")),
    QualityPolicy(3, (*_STRUCTURAL_RULES, "dense_abuse")),
)
CURRENT_POLICY = POLICIES[-1]


def evaluate_rules(
    docs: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Add the :data:`METRIC_COLUMNS` and a ``failed_rules`` bitmask with one bit per rule.

    Words are delimited by ASCII whitespace, and lengths are in code points. Blank lines are ignored,
    and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered
    by any trigram that occurs more than once in the text. Null or empty text gets 0 for every metric
    and fails ``too_few_words``. Requires no shuffle.
    """
    kernel = partial(
        _compute_text_metrics,
        classes=_build_char_class_table(),
        blocked=list(blocked_words),
    )
    metrics_udf = make_chunked_udf(
        kernel, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    failures = (F.expr(condition).cast("bigint") for condition in RULES.values())
    bits = (F.shiftleft(failed, bit) for bit, failed in enumerate(failures))
    doc_metrics = with_struct_fields(docs, metrics_udf(sanitized_text()))
    return doc_metrics.withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for whether each document passes ``policy``, plus the ``policy_version``."""
    return rule_results.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the documents and words ``policy`` keeps with and without it.

    The input is pre-aggregated by failure bitmask. Empty input produces no rows.
    """
    bitmask_counts = rule_results.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    by_rule = bitmask_counts.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )
    rule_mask = F.expr("shiftleft(1L, bit)")
    policy_mask = F.lit(policy.mask).cast("bigint")

    def sum_passing(mask: Column, count_column: str) -> Column:
        return total(
            F.when(F.col("failed_rules").bitwiseAND(mask) == 0, F.col(count_column))
        )

    without_rule = policy_mask.bitwiseAND(F.bitwise_not(rule_mask))
    with_rule = policy_mask.bitwiseOR(rule_mask)
    return by_rule.groupBy(
        "bit", "rule", (policy_mask.bitwiseAND(rule_mask) != 0).alias("in_policy")
    ).agg(
        (F.sum("documents") - sum_passing(rule_mask, "documents")).alias("failed"),
        sum_passing(without_rule, "documents").alias("kept_without"),
        sum_passing(with_rule, "documents").alias("kept_with"),
        sum_passing(without_rule, "words").alias("words_without"),
        sum_passing(with_rule, "words").alias("words_with"),
    )


_CHAR_CLASS_METRICS = ("n_symbols", "n_letters", "n_capitals", "n_broken_chars")


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to a bitmask of the counted character classes."""
    tables = (
        build_char_lookup_table("is_in", value_set=pa.array(list(SYMBOLS))),
        build_char_lookup_table("utf8_is_alpha"),
        build_char_lookup_table("utf8_is_upper"),
        build_char_lookup_table("match_substring_regex", pattern=r"[\p{Cc}\x{FFFD}]"),
    )
    return np.packbits(tables, axis=0, bitorder="little")[0]


def _compute_text_metrics(
    texts: pa.Array, classes: np.ndarray, blocked: list[str]
) -> pa.Array:
    words = split_words(texts)
    word_ids, vocabulary = arrays.factorize(words.values)
    word_metrics = _compute_word_metrics(vocabulary, classes, blocked)
    metrics = {
        name: arrays.reduce_segments(counts[word_ids], words.first)
        for name, counts in word_metrics.items()
    }
    metrics |= {
        "n_words": words.counts,
        **_compute_repetition_metrics(words, word_ids),
        **_compute_line_metrics(texts),
    }
    return arrays.to_struct_array(**{name: metrics[name] for name in METRIC_COLUMNS})


def _compute_word_metrics(
    words: pa.Array, classes: np.ndarray, blocked: list[str]
) -> dict[str, np.ndarray]:
    code_points, _ = decode_utf8(arrays.flatten_bytes(words)[0])
    offsets = np.append(0, np.flatnonzero(code_points == SPACE) + 1)
    flags = classes[code_points]
    counts = {
        name: arrays.reduce_segments((flags >> bit) & 1, offsets)
        for bit, name in enumerate(_CHAR_CLASS_METRICS)
    }
    normalised = pc.utf8_lower(
        pc.ascii_trim(words.cast(pa.string()), string.punctuation + " ")
    )
    is_blocked = pc.is_in(normalised, pc.utf8_lower(pa.array(blocked, pa.string())))
    return counts | {
        "word_chars": np.diff(offsets) - 1,
        "n_lettered_words": counts["n_letters"] > 0,
        "n_blocked_words": np.asarray(is_blocked),
    }


def _compute_repetition_metrics(
    words: TextUnits, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Measure word and trigram repetition using exact per-text n-gram IDs, built word by word."""

    def extend_ngrams(prefix_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        return pd.factorize(prefix_ids * len(word_ids) + next_word_ids)[0]

    unigram_ids = extend_ngrams(arrays.segment_ids(words.first), word_ids)
    _, starts = words.windows(3)
    trigram_ids = extend_ngrams(
        extend_ngrams(unigram_ids[starts], word_ids[starts + 1]), word_ids[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_top_word": arrays.reduce_segments(
            np.bincount(unigram_ids)[unigram_ids], words.first, np.maximum
        ),
        "n_repeat_words": arrays.reduce_segments(in_repeat, words.first),
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_ids = arrays.segment_ids(
        arrays.lengths_to_offsets(arrays.row_lengths(lines_by_text))
    )[np.asarray(has_word)]
    line_ids, _ = arrays.factorize(lines.filter(has_word))
    is_duplicate = pd.Index(text_ids * len(lines) + line_ids).duplicated()
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_ids[is_duplicate], minlength=len(texts)),
    }
