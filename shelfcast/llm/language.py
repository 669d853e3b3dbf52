"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each. An unseen word is scored by the
mean over its longest n-grams that were seen in some language (Jauhiainen et al., 2016).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.statistics import total
from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    document_key,
    select_with_key,
    aggregate_for_skew_join,
    make_chunked_udf,
    temp_column_name,
    materialize,
    sanitized_text,
    with_struct_fields,
    count_words,
)
from shelfcast.llm.texts import (
    SPACE,
    TextUnits,
    build_char_lookup_table,
    decode_utf8,
    split_words,
    split_words_by_mask,
)
from shelfcast.operators.joins import broadcast_if_small

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_FEATURES = 2_000_000

# Frequency assumed for a feature that was not seen in a language. In a large corpus, the frequency
# of half an occurrence is used instead, so that a feature seen once still has a positive gain.
UNSEEN_FREQUENCY = 1e-7

# Approximate number of rare-word entries held, and of words looked up, per task.
ENTRIES_PER_SHARD = 2**19
WORDS_PER_TASK = 2**20

_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with entries sorted by ``feature``, a word or n-gram hash.

    ``language`` is an index into ``languages``, and ``gain`` is the feature's log frequency in that
    language minus that of an unseen feature.

    If the model is too large to broadcast, the in-memory arrays hold the most frequent words and,
    if ``holds_ngrams`` is set, all n-grams. ``table`` holds the remaining entries.
    """

    languages: list[str]
    longest_ngram: int
    feature: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    table: DataFrame | None = None
    holds_ngrams: bool = True

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        offsets = arrays.run_offsets(self.feature)
        return pd.Index(self.feature[offsets[:-1]]), offsets

    def holds(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that have entries in the in-memory arrays."""
        return self._index[0].get_indexer(_features(words, None)[1]) >= 0

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with a row per language and a column per word."""
        index, offsets = self._index
        scores = np.zeros(len(self.languages) * len(words))
        pending = np.arange(len(words))
        for length in (None, *range(self.longest_ngram, 0, -1)):
            word_ids, features = _features(words.take(pending), length)
            feature_ids = index.get_indexer(features)
            word_ids = pending[word_ids[feature_ids >= 0]]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_ids, minlength=len(words))
            entry_counts = offsets[feature_ids + 1] - offsets[feature_ids]
            word_ids = np.repeat(word_ids, entry_counts)
            entry_indices = arrays.concat_ranges(offsets[feature_ids], entry_counts)
            flat_indices = (
                self.language[entry_indices].astype(np.int64) * len(words) + word_ids
            )
            np.add.at(
                scores, flat_indices, self.gain[entry_indices] / match_counts[word_ids]
            )
            pending = pending[match_counts[pending] == 0]
        return scores.reshape(len(self.languages), len(words))


def train_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = MAX_NGRAM_LENGTH,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Train a model on the ``text`` of every row whose ``lang`` is not null.

    Counting is distributed, and no word or n-gram is pruned. At most ``max_features`` entries are
    broadcast to the tasks. The rest are looked up through joins, with the same results.
    """
    tokenize = partial(_split_letter_words, in_word=_word_character_mask())
    word_counts = materialize(count_words(labelled_docs, F.col("lang"), tokenize))
    partial_counts = word_counts.mapInArrow(
        partial(_count_features, longest_ngram=longest_ngram),
        "label string, length int, feature bigint, count bigint",
    )
    group_keys = ["label", "length"]
    feature_counts = materialize(
        partial_counts.groupBy(*group_keys, "feature").agg(
            F.sum("count").alias("count")
        )
    )
    group_totals = feature_counts.groupBy(group_keys).agg(F.sum("count").alias("total"))
    max_total = F.max("total").over(Window.partitionBy("length"))
    group_totals = materialize(
        group_totals.withColumn(
            "unseen", F.least(F.lit(UNSEEN_FREQUENCY), 0.5 / max_total)
        )
    )
    languages_by_size = group_totals.where(F.col("length") == 0).orderBy(
        F.desc("total"), "label"
    )
    languages = [row.label for row in languages_by_size.collect()]

    gain = (F.log(F.col("count") / F.col("total")) - F.log("unseen")).cast("float")
    all_entries = feature_counts.join(
        broadcast_if_small(group_totals), group_keys
    ).withColumn("gain", gain)
    is_word = F.col("length") == 0
    num_entries, num_ngram_entries = feature_counts.agg(
        F.count("*"), F.count_if(~is_word)
    ).first()
    broadcast_entries = all_entries
    overflow_entries = None
    holds_ngrams = True
    if num_entries > max_features:
        holds_ngrams = 2 * num_ngram_entries <= max_features
        ngram_entries = all_entries.where(~is_word)
        max_word_entries = max_features - num_ngram_entries * holds_ngrams
        broadcast_entries, overflow_entries = _split_by_frequency(
            all_entries.where(is_word), max_word_entries
        )
        if holds_ngrams:
            broadcast_entries = broadcast_entries.union(ngram_entries)
            overflow_entries = materialize(overflow_entries)
        else:
            overflow_entries = materialize(overflow_entries).union(ngram_entries)
    columns = _entries_to_arrays(
        broadcast_entries.select("feature", "label", "gain").toArrow(), languages
    )
    return LanguageModel(
        languages, longest_ngram, *columns, overflow_entries, holds_ngrams
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language with the most training words. No shuffle is needed if the
    whole model is broadcast.
    """
    if model.table is not None:
        return _identify_by_joins(docs, model)
    return with_struct_fields(
        docs, _apply_text_kernel(_predict_languages, _PREDICTION_SCHEMA, model)
    )


def _split_by_frequency(
    word_entries: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Split word entries into frequent ones (at most ``max_entries``) and the rest.

    Words are ranked by their maximum count in any language. A word's entries are never split.
    """

    def build_top_n_filter(df: DataFrame, column_name: str) -> Column:
        histogram = (
            df.groupBy(column_name)
            .agg(F.count("*"))
            .toArrow()
            .sort_by([(column_name, "descending")])
        )
        values, counts = (column.to_numpy() for column in histogram.columns)
        return F.col(column_name) > int(
            values[counts.cumsum() > max_entries].max(initial=0)
        )

    top_entries = (
        word_entries.where(build_top_n_filter(word_entries, "count"))
        .select("feature", "count")
        .toArrow()
    )
    max_counts = top_entries.to_pandas().groupby("feature")["count"].max()

    def lookup_max_count(features):
        return pa.array(
            max_counts.reindex(features.to_numpy(), fill_value=0).to_numpy()
        )

    word_entries = word_entries.withColumn(
        "peak", F.arrow_udf(lookup_max_count, "bigint")("feature")
    )
    is_frequent = build_top_n_filter(word_entries, "peak")
    return word_entries.where(is_frequent).drop("peak"), word_entries.where(
        ~is_frequent
    ).drop("peak")


def _apply_text_kernel(
    kernel: Callable, result_type: str, model: LanguageModel
) -> Column:
    lookup_tables = {
        "in_word": _word_character_mask(),
        "letter": build_char_lookup_table("utf8_is_alpha"),
    }
    kernel = partial(kernel, model=replace(model, table=None), **lookup_tables)
    # The score matrix has a row per language, so use smaller chunks when there are many languages.
    chunk_size = arrays.LARGE_CHUNK_SIZE // (1 + len(model.languages) // 64)
    return make_chunked_udf(kernel, result_type, chunk_size)(sanitized_text())


def _identify_by_joins(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score frequent words map-side and join only the remaining words with the model's table."""
    partial_schema = "scores array<double>, letters bigint, rest array<binary>"
    frequent_word_scores = _apply_text_kernel(
        _score_frequent_words, partial_schema, model
    )
    texts = with_struct_fields(
        select_with_key(docs, "text"), frequent_word_scores
    ).drop("text")
    partial_scores = (
        _partial_scores_by_shard if model.holds_ngrams else _partial_scores_by_word
    )(texts, model)
    agg_exprs = _aggregate_by_language(F.sum, model), F.sum("letters").alias("letters")
    total_scores = partial_scores.groupBy(DOC_KEY).agg(*agg_exprs)

    languages = model.languages

    def predict(scores: pa.Array, letter_counts: pa.Array) -> pa.Array:
        text_scores = scores.flatten().to_numpy().reshape(-1, len(languages)).T
        return _scores_to_predictions(text_scores, letter_counts.to_numpy(), languages)

    # Precompute the join key as a column so that text is only shuffled if it is read downstream.
    key_col = temp_column_name()
    prediction_col = temp_column_name()
    prediction = make_chunked_udf(predict, _PREDICTION_SCHEMA)("scores", "letters")
    predictions = total_scores.select(
        F.struct(*DOC_KEY).alias(key_col), prediction.alias(prediction_col)
    )
    join_key = F.struct(*(expr.alias(name) for name, expr in document_key().items()))
    joined = docs.withColumn(key_col, join_key).join(
        predictions.hint("shuffle_hash"), key_col, "left"
    )
    return with_struct_fields(joined, F.col(prediction_col)).drop(
        key_col, prediction_col
    )


def _partial_scores_by_shard(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's existing ``scores`` plus one row of partial scores per rare-word shard.

    A word missing from its shard backs off to n-grams in the same task. Texts are split into slices
    and the shards are replicated per slice, which avoids skew from words that are rare in the
    training data but common in the input.
    """
    texts = materialize(texts)
    broadcast_model = replace(model, table=None)
    num_shards = max(1, math.ceil(model.table.count() / ENTRIES_PER_SHARD))
    (num_words,) = texts.agg(total(F.array_size("rest"))).first()
    num_slices = max(1, math.ceil(num_words / (num_shards * WORDS_PER_TASK)))
    requests = texts.select(*DOC_KEY, "rest").mapInArrow(
        partial(_partition_words, shards=num_shards),
        f"{DOC_KEY_SCHEMA}, shard bigint, words binary",
    )
    requests = requests.withColumn("slice", F.pmod(F.hash(*DOC_KEY), F.lit(num_slices)))
    entries = model.table.select(
        "feature",
        "label",
        "gain",
        F.pmod("feature", F.lit(num_shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1))).alias("slice"),
    )
    cogrouped = requests.groupBy("slice", "shard").cogroup(
        entries.groupBy("slice", "shard")
    )
    rare_word_scores = cogrouped.applyInArrow(
        lambda shard_requests, shard: _score_rare_words(
            shard_requests, shard, broadcast_model
        ),
        f"{DOC_KEY_SCHEMA}, scores array<double>, letters bigint, shard bigint",
    )
    partial_scores = (
        texts.drop("rest").withColumn("shard", F.lit(-1)).union(rare_word_scores)
    )
    return partial_scores.repartition(*DOC_KEY).distinct()


def _partial_scores_by_word(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's existing ``scores`` plus one row of partial scores per remaining word."""
    texts = materialize(texts.dropDuplicates(DOC_KEY))
    remaining_words = texts.select(
        *DOC_KEY, F.explode("rest").alias("word")
    ).withColumn("id", F.xxhash64("word"))
    word_scores = _score_words_by_join(
        remaining_words.select("id", "word").distinct(), model
    )
    partial_scores = remaining_words.join(
        word_scores.hint("shuffle_hash"), "id"
    ).select(*DOC_KEY, "scores", F.lit(0))
    return texts.drop("rest").union(partial_scores)


def _partition_words(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the words in ``rest``, concatenating them into one row per text and shard."""
    for batch in arrays.split_batches(batches, "rest"):
        words = batch["rest"].flatten()
        text_ids = arrays.segment_ids(
            arrays.lengths_to_offsets(arrays.row_lengths(batch["rest"]))
        )
        shard_ids = _features(words, None)[1] % shards
        order = arrays.stable_argsort(shard_ids)
        group_offsets = arrays.run_offsets(shard_ids[order], text_ids[order])
        group_starts, (data, byte_offsets) = order[
            group_offsets[:-1]
        ], arrays.flatten_bytes(words.take(order))
        key_columns = {
            name: batch[name].take(text_ids[group_starts]) for name in DOC_KEY
        }
        request_columns = {
            "shard": shard_ids[group_starts],
            "words": arrays.to_binary_array(data, byte_offsets[group_offsets]),
        }
        yield pa.record_batch(key_columns | request_columns)


def _score_rare_words(
    requests: pa.Table, entries: pa.Table, broadcast_model: LanguageModel
) -> pa.Table:
    shard_model = LanguageModel(
        broadcast_model.languages,
        0,
        *_entries_to_arrays(entries, broadcast_model.languages),
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids, unique_words = arrays.factorize(words.values)
        word_scores = shard_model.word_scores(unique_words)
        is_unseen = ~shard_model.holds(unique_words)
        word_scores[:, is_unseen] = broadcast_model.word_scores(
            unique_words.filter(is_unseen)
        )
        return _sum_scores_by_text(word_scores, word_ids, words.first)

    requested_words = requests["words"].combine_chunks()
    score_chunks = [
        score_chunk(requested_words[chunk])
        for chunk in arrays.chunk_slices(requested_words)
    ]
    result_columns = {
        "scores": pa.chunked_array(score_chunks, pa.list_(pa.float64())),
        "letters": np.zeros(len(requested_words), np.int64),
        "shard": requests["shard"],
    }
    return pa.table({name: requests[name] for name in DOC_KEY} | result_columns)


def _entries_to_arrays(entries: pa.Table, languages: list[str]) -> list[np.ndarray]:
    entries = entries.sort_by("feature")
    language_ids = pc.index_in(entries["label"], pa.array(languages, pa.string()))
    return [
        column.to_numpy()
        for column in (entries["feature"], language_ids, entries["gain"])
    ]


def _sum_scores_by_text(
    word_scores: np.ndarray, word_ids: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    text_scores = np.column_stack(
        [arrays.reduce_segments(row[word_ids], text_offsets) for row in word_scores]
    )
    return arrays.to_list_array(
        text_scores.ravel(), np.arange(len(text_offsets)) * len(word_scores)
    )


def _aggregate_by_language(
    agg_func: Callable[[Column], Column], model: LanguageModel
) -> Column:
    scores = (
        F.col("scores")[language_id] for language_id in range(len(model.languages))
    )
    return F.array(*map(agg_func, scores)).alias("scores")


def _score_words_by_join(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``id`` and ``scores`` of each ``word`` with any feature in the model's table."""
    gain_exprs = (
        F.when(F.col("label") == language, F.col("gain")).otherwise(0.0)
        for language in model.languages
    )
    gains = F.array(*map(F.sum, gain_exprs))
    pending, scored = materialize(words), []
    for length in (0, *range(model.longest_ngram, 0, -1)):
        entries = model.table.where(F.col("length") == length)
        extract_features = partial(_explode_features, length=length)
        features = pending.mapInArrow(extract_features, "id bigint, feature bigint")
        matched = features.join(
            aggregate_for_skew_join(entries, "feature", gains.alias("scores")),
            "feature",
        )
        scored.append(
            materialize(matched.groupBy("id").agg(_aggregate_by_language(F.avg, model)))
        )
        pending = materialize(
            pending.join(scored[-1].hint("shuffle_hash"), "id", "left_anti")
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, scored)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, in_word: np.ndarray, letter: np.ndarray
) -> pa.Array:
    if not model.languages:
        return _scores_to_predictions(
            np.zeros((1, len(texts))), np.zeros(len(texts)), []
        )
    unique_words, word_ids, text_offsets, letter_counts = _factorize_words(
        texts, in_word, letter
    )
    text_scores = np.array(
        [
            arrays.reduce_segments(row[word_ids], text_offsets)
            for row in model.word_scores(unique_words)
        ]
    )
    return _scores_to_predictions(text_scores, letter_counts, model.languages)


def _score_frequent_words(
    texts: pa.Array, model: LanguageModel, in_word: np.ndarray, letter: np.ndarray
) -> pa.Array:
    """Return each text's ``scores`` from the in-memory entries, with unmatched words in ``rest``."""
    unique_words, word_ids, text_offsets, letter_counts = _factorize_words(
        texts, in_word, letter
    )
    is_frequent = model.holds(unique_words)
    word_scores = np.zeros((len(model.languages), len(unique_words)))
    word_scores[:, is_frequent] = model.word_scores(unique_words.filter(is_frequent))
    scores = _sum_scores_by_text(word_scores, word_ids, text_offsets)
    unmatched_indices = np.flatnonzero(~is_frequent[word_ids])
    remaining_words = arrays.to_list_array(
        unique_words.take(word_ids[unmatched_indices]),
        np.searchsorted(unmatched_indices, text_offsets),
    )
    return arrays.to_struct_array(
        scores=scores, letters=letter_counts, rest=remaining_words
    )


def _factorize_words(
    texts: pa.Array, in_word: np.ndarray, letter: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique words, each token's word ID, and each text's offset and letter count."""
    words = _split_letter_words(texts, in_word)
    word_ids, unique_words = arrays.factorize(words.values)
    code_points, offsets = _to_code_points(unique_words)
    letter_counts = arrays.reduce_segments(
        arrays.reduce_segments(letter[code_points], offsets)[word_ids], words.first
    )
    return unique_words, word_ids, words.first, letter_counts


def _scores_to_predictions(
    text_scores: np.ndarray, letter_counts: np.ndarray, languages: list[str]
) -> pa.Array:
    predicted_ids = np.where(letter_counts, text_scores.argmax(axis=0), len(languages))
    score = np.where(
        letter_counts, 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0), 0
    )
    return arrays.to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(predicted_ids), score=score
    )


def _word_character_mask() -> np.ndarray:
    is_mark = build_char_lookup_table("match_substring_regex", pattern=r"\p{M}")
    return build_char_lookup_table("utf8_is_alpha") | is_mark


def _split_letter_words(texts: pa.Array, in_word: np.ndarray) -> TextUnits:
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    code_points, code_point_offsets = decode_utf8(data)
    return split_words_by_mask(
        np.repeat(in_word[code_points], np.diff(code_point_offsets)), data, offsets
    )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, _ = decode_utf8(arrays.flatten_bytes(words)[0])
    return code_points, np.append(0, np.flatnonzero(code_points == SPACE) + 1)


def _features(words: pa.Array, length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram of the given ``length``.

    If ``length`` is None, whole words are hashed instead. N-grams of two or more characters include
    the spaces around a word.
    """
    if length is None:
        hashes = arrays.hash_segments(*arrays.flatten_bytes(words))
        return np.arange(len(words)), hashes.view(np.int64)
    code_points, word_offsets = _to_code_points(words)
    code_points = np.append(SPACE, code_points).astype(np.uint64)
    trim_width = int(length == 1)
    counts = np.maximum(np.diff(word_offsets) + 2 - length - 2 * trim_width, 0)
    starts = arrays.concat_ranges(word_offsets[:-1] + trim_width, counts)
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + code_points[offset:][starts]
    return arrays.segment_ids(arrays.lengths_to_offsets(counts)), hashes.view(np.int64)


def _explode_features(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "word"):
        word_ids, features = _features(batch["word"], length or None)
        yield pa.record_batch({"id": batch["id"].take(word_ids), "feature": features})


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Expand word counts into per-label counts of words (length 0) and their character n-grams."""
    for batch in batches:
        label_ids, labels = arrays.factorize(batch["label"])
        for label_id, label in enumerate(labels):
            label_rows = batch.filter(label_ids == label_id)
            for length in range(longest_ngram + 1):
                word_ids, features = _features(label_rows["word"], length or None)
                feature_ids, unique_features = pd.factorize(features)
                counts = np.zeros(len(unique_features), np.int64)
                np.add.at(counts, feature_ids, label_rows["count"].to_numpy()[word_ids])
                group_columns = pa.repeat(label, len(counts)), np.full(
                    len(counts), length, np.int32
                )
                yield pa.record_batch(
                    [*group_columns, unique_features, counts],
                    ["label", "length", "feature", "count"],
                )
