"""Perplexity-based quality filtering with a trigram model trained on a reference corpus.

Smoothing is interpolated modified Kneser-Ney (Chen and Goodman, 1998). Unigrams, bigrams and
trigrams are keyed by 64-bit hashes, so no dictionary is needed, and stay sharded across the
cluster. With ``backoff(h)`` as the backoff weight of context ``h``,

    P(c | b)   = P(c)     * backoff(b)   * (1 + weight(b c) / P(c))
    P(c | a b) = P(c | b) * backoff(a b) * (1 + weight(a b c) / P(c | b))

Each factor depends on one n-gram. A text's log probability is therefore a sum with one ``term`` per
unigram, bigram and trigram, and each shard computes a partial sum over its own terms.

A bigram is co-located with its context statistics and the trigrams that end in it. N-grams are
shuffled in packets, and the only intermediate results materialized are the statistics of words and
of repeated contexts.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import deterministic_uniform
from shelfcast.llm import arrays, packets
from shelfcast.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    materialize,
    total_text_bytes,
    sanitized_text,
    count_words,
)
from shelfcast.llm.texts import TextUnits, split_words
from shelfcast.operators.ranking import group_sum, running_sum, with_rank

KEEP_QUANTILE = 0.9

# Approximate limits per scoring task: the number of n-grams in its shard, and the amount of text
# whose n-grams it looks up.
NGRAMS_PER_SHARD = 2**20
MIN_SHARDS = 16
TEXT_BYTES_PER_TASK = 12 * 2**20
SCORING_PASSES = 6
# Maximum number of passes used to build the shards. Each pass frees its shuffle storage.
PACKING_PASSES = 4

# Conservative estimate of the bytes of text per distinct n-gram.
_BYTES_PER_NGRAM = 4
# Approximate number of trigrams a task buffers before partitioning them by shard.
_BUNDLE_SIZE = 2**20
# N-grams are bucketed into count classes: 1, 2, 3, 4 and 5+.
_NUM_COUNT_CLASSES = 5
_SUMMARY_SCHEMA = f"{packets.PACKET_SCHEMA}, figures array<bigint>"
_UNKNOWN, _BOUNDARY = arrays.mix64(np.array([1, 2], np.uint64)).view(np.int64).tolist()
# Fallback discounts for counts 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Number of bits an n-gram key is rotated by before it is combined with the next word's hash.
_HASH_ROTATION = 21
# Log probabilities are summed as fixed-point integers so results do not depend on shard order.
_FIXED_POINT_SCALE = 2**24


class ShardPass(NamedTuple):
    """The shards processed in one pass: those where ``shard % of == number``."""

    number: int = 0
    of: int = 1

    def has(self, shards):
        return shards % self.of == self.number


class _SmoothingParams(NamedTuple):
    """Discounts for each n-gram order, indexed by count from 0, and global unigram statistics."""

    trigrams: np.ndarray
    pairs: np.ndarray
    words: np.ndarray
    min_trigram_count: int
    total: int
    even_share: float
    left_out: int


@dataclass(frozen=True)
class TrigramModel:
    """A sharded Kneser-Ney trigram model.

    ``parts`` returns the rows of the shards in a pass, and ``entries`` converts one shard's rows to
    keys and terms. ``opening`` is the log backoff weight of the start-of-text context, and
    ``unseen`` is the log probability of a word with no entry. ``vocabulary`` holds the word keys
    only if the vocabulary was restricted. If the model is materialized, ``shards`` has one row of
    serialized ``entries`` per ``shard``.
    """

    parts: Callable[[ShardPass], DataFrame]
    entries: Callable[[pa.Table], list[np.ndarray]]
    shard_count: int
    opening: float
    unseen: float
    vocabulary: np.ndarray | None
    shards: DataFrame | None = None


def train_trigram_model(
    reference_docs: DataFrame,
    max_documents: int | None = None,
    vocabulary_size: int | None = None,
    min_trigram_count: int = 1,
    shard_count: int | None = None,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
    store: bool = True,
) -> TrigramModel:
    """Train a trigram model on the ``text`` column, sampling about ``max_documents`` rows if set.

    Text is lowercased and split on whitespace. ``vocabulary_size`` optionally restricts the
    vocabulary to the most frequent words. Trigrams seen fewer than ``min_trigram_count`` times are
    pruned, and their whole count goes to the lower orders. An empty corpus gives a uniform
    distribution. Unless ``shard_count`` is given, the number of shards scales with the corpus so
    that a task holds about ``ngrams_per_shard`` n-grams regardless of model size.

    With ``store=False``, shards are built on demand rather than materialized, which suits a model
    that scores only once. ``reference_docs`` is scanned several times and must not change between
    scans.
    """
    if max_documents is not None:
        reference_docs = reference_docs.where(
            deterministic_uniform(0, "text")
            < max_documents / max(reference_docs.count(), 1)
        )
    texts = reference_docs.select(sanitized_text())
    vocabulary, num_oov_words = None, 0
    if vocabulary_size is not None:
        vocabulary, num_oov_words = _select_vocabulary(texts, vocabulary_size)

    required_shards = math.ceil(
        total_text_bytes(reference_docs) / _BYTES_PER_NGRAM / ngrams_per_shard
    )
    shard_count = shard_count or max(MIN_SHARDS, required_shards)

    def build_trigram_packets(shard_pass: ShardPass, by_context: bool) -> DataFrame:
        return texts.mapInArrow(
            lambda batches: _count_trigrams(
                batches, vocabulary, shard_count, shard_pass, by_context
            ),
            packets.PACKET_SCHEMA,
        )

    context_stats = materialize(
        _apply_by_shard(
            build_trigram_packets(ShardPass(), True),
            _SUMMARY_SCHEMA,
            _aggregate_context_stats,
            min_trigram_count,
        )
    )
    partial_stats = _apply_by_shard(
        build_trigram_packets(ShardPass(), False),
        packets.PACKET_SCHEMA,
        _partial_word_stats,
        shard_count,
    )
    word_stats = materialize(
        _apply_by_shard(partial_stats, _SUMMARY_SCHEMA, _merge_word_stats)
    )
    smoothing, start_log_backoff = _estimate_smoothing(
        context_stats, word_stats, min_trigram_count, num_oov_words
    )
    context_stats, word_stats = context_stats.drop("figures"), word_stats.drop(
        "figures"
    )

    def build_shard_rows(shard_pass: ShardPass) -> DataFrame:
        trigrams_with_contexts = build_trigram_packets(shard_pass, True).union(
            context_stats
        )
        weighted_trigrams = _apply_by_shard(
            trigrams_with_contexts,
            packets.PACKET_SCHEMA,
            _compute_trigram_weights,
            smoothing,
            shard_count,
        )
        word_packets = word_stats.mapInArrow(
            lambda batches: _build_word_packets(
                batches, smoothing, shard_count, shard_pass
            ),
            packets.PACKET_SCHEMA,
        )
        return weighted_trigrams.union(word_packets).union(
            context_stats.where(shard_pass.has(F.col("shard")))
        )

    unseen_log_prob = math.log(smoothing.even_share / smoothing.total)
    build_entries = partial(_build_shard_entries, smoothing=smoothing)
    model = TrigramModel(
        build_shard_rows,
        build_entries,
        shard_count,
        start_log_backoff,
        unseen_log_prob,
        vocabulary,
    )
    return (
        _materialize_model(model, max(1, min(PACKING_PASSES, required_shards)))
        if store
        else model
    )


def compute_perplexities(
    docs: DataFrame,
    model: TrigramModel,
    passes: int = SCORING_PASSES,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Return the key and ``perplexity`` of each document with at least one word.

    The end of a document counts as a token. Documents are split into slices and each task joins one
    slice with one shard, which avoids skew from frequent phrases. Shards are processed in
    ``passes`` passes, reducing peak shuffle storage by that factor. Each pass scans all texts.
    """
    num_tasks = max(1, math.ceil(total_text_bytes(docs) / text_bytes_per_task))
    passes, num_slices = min(passes, num_tasks, model.shard_count), max(
        1, num_tasks // model.shard_count
    )
    # Partial scores identify documents by position in a bundle, so task retries need the same order.
    texts = select_with_key(docs, sanitized_text()).sortWithinPartitions(DOC_KEY)
    vocabulary = model.vocabulary
    shard_count = model.shard_count
    get_entries = model.entries

    def score_pass(shard_pass: ShardPass) -> DataFrame:
        requests = texts.mapInArrow(
            lambda batches: _build_lookup_requests(
                batches, vocabulary, shard_count, shard_pass
            ),
            f"{packets.PACKET_SCHEMA}, bundle bigint",
        )
        requests = requests.withColumn(
            "slice", F.pmod(F.hash("bundle"), F.lit(num_slices))
        )
        all_slices = F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
        replicated_shards = model.parts(shard_pass).withColumn("slice", all_slices)
        cogrouped = requests.groupBy("slice", "shard").cogroup(
            replicated_shards.groupBy("slice", "shard")
        )
        partial_scores = cogrouped.applyInArrow(
            lambda shard_requests, shard: _score_requests(
                shard_requests, *get_entries(shard)
            ),
            "bundle bigint, kind string, data binary",
        )
        output_schema = f"{DOC_KEY_SCHEMA}, trigrams bigint, terms bigint"
        return materialize(
            partial_scores.groupBy("bundle").applyInArrow(
                _sum_partial_scores, output_schema
            )
        )

    pass_scores = reduce(
        DataFrame.union,
        (score_pass(ShardPass(pass_index, passes)) for pass_index in range(passes)),
    )
    log_score = F.sum("terms") / _FIXED_POINT_SCALE + model.opening
    perplexity = F.exp(-model.unseen - log_score * passes / F.sum("trigrams"))
    return pass_scores.groupBy(DOC_KEY).agg(perplexity.alias("perplexity"))


def classify_by_perplexity(
    docs: DataFrame, model: TrigramModel, quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``lang``, ``perplexity``, ``percentile`` and ``kept``.

    ``percentile`` is the exact fraction of rows in the same language with a lower perplexity. A row
    is kept if that is below ``quantile``, so ties are kept or dropped together. Null languages form
    their own group. A text that is null or has no words gets null scores and is not kept.
    """
    scores = compute_perplexities(docs, model).hint("shuffle_hash")
    scored = materialize(
        select_with_key(docs, "doc_id", "lang").join(scores, DOC_KEY, "left")
    )
    has_score = F.col("perplexity").isNotNull()
    # Duplicate documents share a perplexity, so rank the distinct values instead of the rows.
    value_counts = materialize(
        scored.where(has_score).groupBy("lang", "perplexity").count()
    )
    count = F.col("count")
    window_aggs = {"up_to": running_sum(count), "in_all": group_sum(count)}
    join_key = F.struct("lang", "perplexity")
    percentiles = with_rank(
        value_counts, ["lang"], ["perplexity"], **window_aggs
    ).select(
        join_key.alias("level"),
        ((F.col("up_to") - count) / F.col("in_all")).alias("percentile"),
    )
    ranked_docs = scored.join(
        percentiles.hint("shuffle_hash"), join_key == F.col("level"), "left"
    ).drop("level")
    return ranked_docs.withColumn("kept", has_score & (F.col("percentile") < quantile))


def _split_lowercase_words(texts: pa.Array) -> TextUnits:
    return split_words(pc.utf8_lower(texts))


def _hash_words(words: pa.Array) -> np.ndarray:
    return arrays.hash_segments(*arrays.flatten_bytes(words)).view(np.int64)


def _extend_ngram_keys(
    prefix_keys: np.ndarray, suffix_keys: np.ndarray, suffix_length: int = 1
) -> np.ndarray:
    """Return the keys of the n-grams formed by appending suffixes of ``suffix_length`` words."""
    bits = prefix_keys.view(np.uint64)
    rotation = suffix_length * _HASH_ROTATION
    return (bits << rotation | bits >> (64 - rotation)).view(np.int64) ^ suffix_keys


def _assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return keys.astype(np.uint32) % np.uint32(shard_count)


def _apply_by_shard(
    df: DataFrame, schema: str, func: Callable[..., pa.Table], *args
) -> DataFrame:
    return df.groupBy("shard").applyInArrow(lambda shard: func(shard, *args), schema)


def _select_vocabulary(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Return the keys of the top ``size`` words and the number of out-of-vocabulary (OOV) words."""
    word_counts = materialize(count_words(texts, F.lit(""), _split_lowercase_words))
    top_words = word_counts.orderBy(F.desc("count"), "word").limit(size).select("word")
    keys = _hash_words(top_words.toArrow()["word"].combine_chunks())
    return keys, word_counts.count() - len(keys)


def _extract_trigrams(
    texts: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the text index and three word keys of each trigram.

    Each text is padded with two leading boundary tokens and one trailing boundary token.
    """
    words = _split_lowercase_words(texts)
    keys = _hash_words(words.values)
    if vocabulary is not None:
        keys = np.where(np.isin(keys, vocabulary), keys, _UNKNOWN)
    starts = words.first[:-1] + 2 * np.arange(len(texts))
    tokens = np.full(len(keys) + 2 * len(texts) + 2, _BOUNDARY)
    tokens[arrays.concat_ranges(starts + 2, words.counts)] = keys
    counts = words.counts + (words.counts > 0)
    indices = arrays.concat_ranges(starts, counts)
    return (
        arrays.segment_ids(arrays.lengths_to_offsets(counts)),
        tokens[indices],
        tokens[1:][indices],
        tokens[2:][indices],
    )


def _batch_parts(
    parts: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Group consecutive ``parts`` into bundles of about ``_BUNDLE_SIZE`` rows."""
    bundle, size = [], 0
    for part in parts:
        bundle.append(part)
        size += max(map(len, part))
        if size >= _BUNDLE_SIZE:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and the index of one representative row per distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_rows = np.empty(len(unique_keys), np.int64)
    unique_rows[group_ids] = np.arange(len(group_ids))
    return group_ids, unique_rows


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _classes(
    group_ids: np.ndarray | int, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the counts-of-counts matrix, with a row per count class and a column per group."""
    flat_indices = np.minimum(counts, _NUM_COUNT_CLASSES) * num_groups + group_ids
    return np.bincount(
        flat_indices, minlength=(_NUM_COUNT_CLASSES + 1) * num_groups
    ).reshape(_NUM_COUNT_CLASSES + 1, num_groups)[1:]


def _merge_trigram_counts(columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the three word keys and the total count of each distinct trigram."""
    first, previous, word, count = columns
    group_ids, unique_rows = _factorize_keys(
        _extend_ngram_keys(_extend_ngram_keys(first, previous), word)
    )
    return (
        first[unique_rows],
        previous[unique_rows],
        word[unique_rows],
        _sum_by_group(group_ids, count, len(unique_rows)),
    )


def _count_bigrams(
    previous: np.ndarray, word: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct trigram's suffix bigram ID, and each bigram's words and count.

    Counts are continuation counts (the number of distinct preceding words), except that
    start-of-text bigrams keep their raw counts.
    """
    bigram_ids, unique_rows = _factorize_keys(_extend_ngram_keys(previous, word))
    counts = _sum_by_group(
        bigram_ids, np.where(previous == _BOUNDARY, count, 1), len(unique_rows)
    )
    return bigram_ids, previous[unique_rows], word[unique_rows], counts


def _count_trigrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: np.ndarray | None,
    shard_count: int,
    shard_pass: ShardPass,
    by_context: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the trigrams that belong to the shards in ``shard_pass``.

    Output is partitioned by context if ``by_context`` is set, and by suffix bigram otherwise.
    """

    def extract_pass_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
        _, first, previous, word = _extract_trigrams(texts, vocabulary)
        indices = np.flatnonzero(
            shard_pass.has(
                _assign_shards(_extend_ngram_keys(previous, word), shard_count)
            )
        )
        return first[indices], previous[indices], word[indices], np.ones_like(indices)

    for bundle in _batch_parts(
        extract_pass_trigrams(batch["text"])
        for batch in arrays.split_batches(batches, "text")
    ):
        first, previous, word, count = _merge_trigram_counts(
            packets.concat_columns(bundle, 4)
        )
        partition_key = (
            _extend_ngram_keys(first, previous)
            if by_context
            else _extend_ngram_keys(previous, word)
        )
        partitioned = packets.partition_by_shard(
            _assign_shards(partition_key, shard_count),
            "trigrams",
            first,
            previous,
            word,
            count,
        )
        yield from partitioned.to_batches()


def _build_summary_packet(
    shard: pa.Table, kind: str, columns: list[np.ndarray], *stats
) -> pa.Table:
    """Build a packet for the same shard, attaching ``stats`` to be summed across all shards."""
    order = np.argsort(columns[0])
    payload = packets.compress_columns(*(column[order] for column in columns))
    packet = packets.to_table([(shard["shard"][0].as_py(), kind, payload)])
    return packet.append_column("figures", pa.array([np.concatenate(stats, axis=None)]))


def _aggregate_context_stats(shard: pa.Table, min_trigram_count: int) -> pa.Table:
    """Compute the total count, pruned count and counts-of-counts of retained trigrams for each
    context seen more than once."""
    first, previous, _, count = _merge_trigram_counts(
        packets.collect_columns(shard, "trigrams", 4)
    )
    context_ids, unique_rows = _factorize_keys(_extend_ngram_keys(first, previous))
    first = first[unique_rows]
    previous = previous[unique_rows]
    retained_count = count * (count >= min_trigram_count)
    totals = (
        _sum_by_group(context_ids, values, len(unique_rows))
        for values in (count, count - retained_count)
    )
    stats = np.vstack(
        [*totals, _classes(context_ids, retained_count, len(unique_rows))]
    )
    is_repeated = stats[0] > 1
    columns = [_extend_ngram_keys(first, previous)[is_repeated], *stats[:, is_repeated]]
    start_stats = stats[:, previous == _BOUNDARY].sum(axis=1)
    return _build_summary_packet(
        shard, "contexts", columns, _classes(0, count, 1), start_stats
    )


def _partial_word_stats(shard: pa.Table, shard_count: int) -> pa.Table:
    """Compute partial statistics for each word in a shard's bigrams.

    Each row has the source shard, the number of bigrams that end in the word, and the total count
    and counts-of-counts of the bigrams that start with it.
    """
    _, previous, word, count = _count_bigrams(
        *_merge_trigram_counts(packets.collect_columns(shard, "trigrams", 4))[1:]
    )
    word_ids, words = pd.factorize(np.concatenate([previous, word]))
    (prefix_ids, suffix_ids), num_words = np.split(word_ids, 2), len(words)
    source_shard = np.full(num_words, shard["shard"][0].as_py())
    stats = (
        _sum_by_group(suffix_ids, 1, num_words),
        _sum_by_group(prefix_ids, count, num_words),
        *_classes(prefix_ids, count, num_words),
    )
    return packets.partition_by_shard(
        _assign_shards(words, shard_count), "uses", words, source_shard, *stats
    )


def _merge_word_stats(shard: pa.Table) -> pa.Table:
    """Sum partial statistics by word and attach the totals to each (word, source shard) row."""
    word, source_shard, *stats = packets.collect_columns(
        shard, "uses", 4 + _NUM_COUNT_CLASSES
    )
    word_ids, words = pd.factorize(word)
    stats = np.array([_sum_by_group(word_ids, stat, len(words)) for stat in stats])
    num_regular_words = np.count_nonzero(~np.isin(words, [_UNKNOWN, _BOUNDARY]))
    shard_totals = stats[2:].sum(axis=1), _classes(0, stats[0], 1), num_regular_words
    return _build_summary_packet(
        shard, "uses", [word, source_shard, *stats[:, word_ids]], *shard_totals
    )


def _estimate_discounts(classes: np.ndarray) -> np.ndarray:
    """Return the discounts for count 0 and each count class, estimated from counts-of-counts."""
    counts_of_counts = classes[:4].tolist()
    discounts = _DEFAULT_DISCOUNTS
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimated = [
            k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimated) > 0:
            discounts = estimated
    return np.pad([0.0, *discounts], (0, _NUM_COUNT_CLASSES - len(discounts)), "edge")


def _estimate_smoothing(
    context_stats: DataFrame,
    word_stats: DataFrame,
    min_trigram_count: int,
    num_oov_words: int,
) -> tuple[_SmoothingParams, float]:
    """Return the global smoothing parameters and the start-of-text log backoff weight."""

    def sum_stats(summaries: DataFrame, num_stats: int) -> list[np.ndarray]:
        sums = summaries.agg(
            *(F.zeroifnull(F.sum(F.col("figures")[i])) for i in range(num_stats))
        )
        return np.split(np.array(sums.first()), [_NUM_COUNT_CLASSES])

    trigram_classes, (num_texts, pruned_count, *start_classes) = sum_stats(
        context_stats, 2 * _NUM_COUNT_CLASSES + 2
    )
    bigram_classes, (*unigram_classes, vocabulary_size) = sum_stats(
        word_stats, 2 * _NUM_COUNT_CLASSES + 1
    )
    discounts = [
        _estimate_discounts(np.array(classes))
        for classes in (trigram_classes, bigram_classes, unigram_classes)
    ]
    total = int(bigram_classes.sum()) or 1
    uniform_mass = (discounts[2][1:] @ unigram_classes or 1) / (vocabulary_size + 2)
    start_log_backoff = (
        math.log((pruned_count + discounts[0][1:] @ start_classes) / num_texts)
        if num_texts
        else 0.0
    )
    return (
        _SmoothingParams(
            *discounts, min_trigram_count, total, uniform_mass, num_oov_words
        ),
        start_log_backoff,
    )


def _discounted_counts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, _NUM_COUNT_CLASSES)]


def _backoff_mass(classes: list[np.ndarray], discounts: np.ndarray) -> np.ndarray:
    return sum(
        discount * num_ngrams for discount, num_ngrams in zip(discounts[1:], classes)
    )


def _lookup_context_stats(
    context_keys: np.ndarray, shard: pa.Table, smoothing: _SmoothingParams
) -> tuple[np.ndarray, ...]:
    """Return the total trigram count and the backoff mass of each context."""
    keys, total, pruned_count, *classes = packets.collect_columns(
        shard, "contexts", 3 + _NUM_COUNT_CLASSES
    )
    indices = pd.Index(keys).get_indexer(context_keys)
    singleton_mass = 1.0 if smoothing.min_trigram_count > 1 else smoothing.trigrams[1]
    backoff_mass = pruned_count + _backoff_mass(classes, smoothing.trigrams)
    return (
        np.append(total, 1)[indices],
        np.append(backoff_mass, singleton_mass)[indices],
    )


def _compute_trigram_weights(
    shard: pa.Table, smoothing: _SmoothingParams, shard_count: int
) -> pa.Table:
    """Compute weights for trigrams partitioned by context, then repartition by suffix bigram."""
    first, previous, word, count = _merge_trigram_counts(
        packets.collect_columns(shard, "trigrams", 4)
    )
    _, backoff_mass = _lookup_context_stats(
        _extend_ngram_keys(first, previous), shard, smoothing
    )
    weight = (_discounted_counts(count, smoothing.trigrams) / backoff_mass).view(
        np.int64
    )
    target_shards = _assign_shards(_extend_ngram_keys(previous, word), shard_count)
    return packets.partition_by_shard(
        target_shards, "trigrams", first, previous, word, count, weight
    )


def _build_word_packets(
    batches: Iterator[pa.RecordBatch],
    smoothing: _SmoothingParams,
    shard_count: int,
    shard_pass: ShardPass,
) -> Iterator[pa.RecordBatch]:
    """Yield the word statistics each shard in ``shard_pass`` needs and the unigram terms it owns.

    Out-of-vocabulary words share the probability of the unknown token.
    """
    payloads = (
        columns for batch in batches for columns in packets.iter_payloads(batch, "uses")
    )
    for word, source_shard, count, total, *classes in payloads:
        backoff_mass = _backoff_mass(classes, smoothing.pairs)
        indices = np.flatnonzero(shard_pass.has(source_shard))
        stats = (
            word[indices],
            count[indices],
            total[indices],
            backoff_mass[indices].view(np.int64),
        )
        yield from packets.partition_by_shard(
            source_shard[indices], "words", *stats
        ).to_batches()

        indices = np.flatnonzero(
            arrays.run_start_mask(word)
            & shard_pass.has(_assign_shards(word, shard_count))
        )
        word, total = word[indices], total[indices]
        backoff_weight = np.divide(
            backoff_mass[indices], total, out=np.ones(len(indices)), where=total > 0
        )
        log_terms = np.log1p(
            _discounted_counts(count[indices], smoothing.words) / smoothing.even_share
        ) + np.log(backoff_weight)
        log_terms -= (word == _UNKNOWN) * math.log1p(smoothing.left_out)
        term_packets = packets.partition_by_shard(
            _assign_shards(word, shard_count), "terms", word, _to_fixed_point(log_terms)
        )
        yield from term_packets.to_batches()


def _to_fixed_point(log_terms: np.ndarray) -> np.ndarray:
    return np.rint(log_terms * _FIXED_POINT_SCALE).astype(np.int64)


def _build_shard_entries(
    shard: pa.Table, smoothing: _SmoothingParams
) -> list[np.ndarray]:
    """Return the keys and terms of a shard's unigrams, bigrams and trigrams, sorted by key."""
    first, previous, word, count, weight = packets.collect_columns(shard, "trigrams", 5)
    suffix_ids, previous, word, bigram_count = _count_bigrams(previous, word, count)
    bigram = _extend_ngram_keys(previous, word)

    words, word_count, total, backoff_mass = packets.collect_columns(shard, "words", 4)
    previous_indices, word_indices = map(pd.Index(words).get_indexer, (previous, word))
    unigram_prob = (
        _discounted_counts(word_count, smoothing.words) + smoothing.even_share
    ) / smoothing.total
    discounted_count = _discounted_counts(bigram_count, smoothing.pairs)
    lower_order_mass = (
        backoff_mass.view(float)[previous_indices] * unigram_prob[word_indices]
    )
    context_total, context_backoff_mass = _lookup_context_stats(
        bigram, shard, smoothing
    )
    bigram_terms = np.log1p(discounted_count / lower_order_mass) + (
        word != _BOUNDARY
    ) * np.log(context_backoff_mass / context_total)

    is_retained = count >= smoothing.min_trigram_count
    suffix_ids = suffix_ids[is_retained]
    bigram_prob = (discounted_count + lower_order_mass) / total[previous_indices]
    trigram_terms = np.log1p(weight.view(float)[is_retained] / bigram_prob[suffix_ids])
    trigram_entries = _extend_ngram_keys(
        first[is_retained], bigram[suffix_ids], 2
    ), _to_fixed_point(trigram_terms)
    all_entries = (
        *packets.iter_payloads(shard, "terms"),
        (bigram, _to_fixed_point(bigram_terms)),
        trigram_entries,
    )
    keys, terms = packets.concat_columns(all_entries, 2)
    order = np.argsort(keys)
    # Keys must be unique for the lookup, even if two hashes collide.
    offsets = arrays.run_offsets(keys := keys[order])
    return [keys[offsets[:-1]], arrays.reduce_segments(terms[order], offsets)]


def _materialize_model(model: TrigramModel, passes: int) -> TrigramModel:
    def materialize_pass(pass_index: int) -> DataFrame:
        shard_rows = model.parts(ShardPass(pass_index, passes))
        return materialize(
            _apply_by_shard(
                shard_rows,
                "shard bigint, entries binary",
                _serialize_shard,
                model.entries,
            )
        )

    def get_shard_rows(shard_pass: ShardPass) -> DataFrame:
        return shards.where(shard_pass.has(F.col("shard")))

    shards = reduce(DataFrame.union, map(materialize_pass, range(passes)))
    return replace(
        model, parts=get_shard_rows, entries=_deserialize_shard, shards=shards
    )


def _serialize_shard(
    shard: pa.Table, entries: Callable[[pa.Table], list[np.ndarray]]
) -> pa.Table:
    """Serialize a shard to one compressed Parquet blob, which is cheap to replicate per slice."""
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(entries(shard), ["ngram", "term"]),
        buffer,
        compression="zstd",
        use_dictionary=False,
        column_encoding={"ngram": "DELTA_BINARY_PACKED"},
    )
    return pa.table({"shard": shard["shard"][:1], "entries": [buffer.getvalue()]})


def _deserialize_shard(shard: pa.Table) -> list[np.ndarray]:
    tables = (
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read()
        for blob in shard["entries"]
    )
    return packets.concat_columns(
        ([column.to_numpy() for column in table.columns] for table in tables), 2
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    vocabulary: np.ndarray | None,
    shard_count: int,
    shard_pass: ShardPass,
) -> Iterator[pa.RecordBatch]:
    """Yield each ``bundle``'s document manifest and its lookup requests for this pass's shards."""

    def extract_pass_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        text_ids, first, previous, word = _extract_trigrams(batch["text"], vocabulary)
        bigram = _extend_ngram_keys(previous, word)
        word_indices, bigram_indices = (
            np.flatnonzero(shard_pass.has(_assign_shards(keys, shard_count)))
            for keys in (word, bigram)
        )
        counts = (
            np.bincount(ids, minlength=len(batch))
            for ids in (text_ids[word_indices], text_ids[bigram_indices], text_ids)
        )
        return (
            word[word_indices],
            bigram[bigram_indices],
            first[bigram_indices],
            *counts,
            *(batch[name].to_numpy() for name in DOC_KEY),
        )

    shards = range(shard_pass.number, shard_count, shard_pass.of)
    for bundle in _batch_parts(
        map(extract_pass_ngrams, arrays.split_batches(batches, "text"))
    ):
        (
            word,
            bigram,
            first,
            word_counts,
            bigram_counts,
            trigram_counts,
            doc_keys,
            content_keys,
        ) = packets.concat_columns(bundle, 8)
        doc_positions = np.arange(len(doc_keys))
        position_hashes = arrays.mix64(
            arrays.mix64(doc_keys.view(np.uint64)) + doc_positions.view(np.uint64)
        )
        bundle_id = int(
            arrays.mix64(position_hashes ^ content_keys.view(np.uint64))
            .view(np.int64)
            .sum()
        )
        manifest = (
            shards[bundle_id % len(shards)],
            "documents",
            packets.compress_columns(doc_keys, content_keys, trigram_counts),
        )
        requests = [
            packets.to_table([manifest]),
            packets.partition_by_shard(
                _assign_shards(word, shard_count),
                "words",
                word,
                doc_positions.repeat(word_counts),
            ),
            packets.partition_by_shard(
                _assign_shards(bigram, shard_count),
                "pairs",
                bigram,
                doc_positions.repeat(bigram_counts),
                first,
            ),
        ]
        for table in requests:
            yield from table.append_column(
                "bundle", pa.repeat(bundle_id, len(table))
            ).to_batches()


def _score_requests(
    requests: pa.Table, keys: np.ndarray, terms: np.ndarray
) -> pa.Table:
    """Compute one shard's partial log probability per document, passing manifests through."""
    # Append a zero so that missing n-grams (index -1) contribute nothing.
    index, terms = pd.Index(keys), np.append(terms, 0)

    def sum_terms(
        lookup_keys: np.ndarray,
        doc_positions: np.ndarray,
        first: np.ndarray | None = None,
    ) -> bytes:
        indices = index.get_indexer(lookup_keys)
        scores = terms[indices]
        if first is not None:
            matched = np.flatnonzero(indices >= 0)
            scores[matched] += terms[
                index.get_indexer(
                    _extend_ngram_keys(first[matched], lookup_keys[matched], 2)
                )
            ]
        sums = _sum_by_group(doc_positions, scores, doc_positions.max() + 1)
        return packets.compress_columns(np.flatnonzero(sums), sums[sums != 0])

    manifest_mask = pc.equal(requests["kind"], "documents")
    payloads = [
        (
            payload.as_py()
            if is_manifest
            else sum_terms(*packets.decompress_columns(payload.as_py()))
        )
        for payload, is_manifest in zip(requests["data"], manifest_mask.to_pylist())
    ]
    result_columns = {
        "kind": pc.if_else(manifest_mask, "documents", "sums"),
        "data": pa.array(payloads, pa.binary()),
    }
    return pa.table({"bundle": requests["bundle"]} | result_columns)


def _sum_partial_scores(bundle: pa.Table) -> pa.Table:
    """Return the ``trigrams`` count and summed ``terms`` of each document with at least one word."""
    (doc_keys, content_keys, trigram_counts), *duplicate_manifests = (
        packets.iter_payloads(bundle, "documents")
    )
    term_sums = np.zeros_like(doc_keys)
    for doc_positions, partial_sums in packets.iter_payloads(bundle, "sums"):
        term_sums[doc_positions] += partial_sums
    columns = [
        doc_keys,
        content_keys,
        trigram_counts * (1 + len(duplicate_manifests)),
        term_sums,
    ]
    return pa.table(columns, [*DOC_KEY, "trigrams", "terms"]).filter(trigram_counts > 0)
