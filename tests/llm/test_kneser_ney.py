import io
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from shelfcast.llm.frames import DOC_KEY, select_with_key, materialize
from shelfcast.llm.jobs import document_perplexities
from shelfcast.llm.kneser_ney import (
    classify_by_perplexity,
    compute_perplexities,
    train_trigram_model,
)
from tests.llm.documents import (
    make_document,
    make_documents,
    make_edge_case_documents,
    table,
    words_of,
)
from tests.usage import measure_resource_usage

EDGE, UNKNOWN = "<edge>", "<unknown>"


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], vocabulary_size: int, min_trigram_count: int):
        word_counts = Counter(word for text in texts for word in words_of(text.lower()))
        self.known = set(
            sorted(word_counts, key=lambda word: (-word_counts[word], word))[
                :vocabulary_size
            ]
        )
        self.unknown_words = len(word_counts) - len(self.known)
        trigrams = Counter(ngram for text in texts for ngram in self.trigrams(text))
        bigrams = Counter()
        for ngram, count in trigrams.items():
            bigrams[ngram[1:]] += count if ngram[1] == EDGE else 1
        self.after = defaultdict(dict)
        for counts in (trigrams, bigrams, Counter(bigram[1:] for bigram in bigrams)):
            discounts = self.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                is_pruned = len(ngram) == 3 and count < min_trigram_count
                discount = count if is_pruned else discounts[min(count, 3)]
                self.after[ngram[:-1]][ngram[-1]] = count, discount

    @staticmethod
    def discounts(n: Counter) -> dict[int, float]:
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = {
                1: 1 - 2 * y * n[2] / n[1],
                2: 2 - 3 * y * n[3] / n[2],
                3: 3 - 4 * y * n[4] / n[3],
            }
            if min(estimates.values()) > 0:
                return estimates
        return {1: 0.5, 2: 1.0, 3: 1.5}

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            word if word in self.known else UNKNOWN for word in words_of(text.lower())
        ]
        tokens = [EDGE, EDGE, *words, EDGE]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        lower_order_prob = self.probability(ngram[1:])
        if not (successors := self.after.get(ngram[:-1])):
            return lower_order_prob
        count, discount = successors.get(ngram[-1], (0, 0))
        total_count, total_discount = map(sum, zip(*successors.values()))
        return (count - discount + total_discount * lower_order_prob) / total_count

    def perplexity(self, text: str) -> float:
        ngrams = self.trigrams(text)
        log_prob = sum(math.log(self.probability(ngram)) for ngram in ngrams)
        log_prob -= sum(ngram[2] == UNKNOWN for ngram in ngrams) * math.log(
            self.unknown_words + 1
        )
        return math.exp(-log_prob / len(ngrams))


def make_zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    words, weights = zip(*((f"W{rank}", rank**-1.2) for rank in range(1, 400)))
    return [" ".join(rng.choices(words, weights, k=1 + i % 90)) for i in range(n_texts)]


@pytest.mark.parametrize(("vocabulary_size", "min_trigram_count"), [(1000, 1), (60, 2)])
def test_sharded_scores_match_reference(spark, vocabulary_size, min_trigram_count):
    train_texts = make_zipf_texts(0, 120)
    reference = ReferenceKneserNey(train_texts, vocabulary_size, min_trigram_count)
    vocabulary = [*reference.known, EDGE, UNKNOWN]
    assert sum(
        reference.probability(("w1", "w2", word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train_trigram_model(
        table(spark, make_documents(train_texts)),
        1000,
        vocabulary_size,
        min_trigram_count,
        shard_count=5,
    )
    assert model.shards.count() == 5
    texts = [*make_zipf_texts(1, 60), *train_texts[:20], "never seen before"]
    docs = table(spark, make_documents(texts))
    scores = compute_perplexities(docs, model, passes=2, text_bytes_per_task=300)
    actual = dict(
        select_with_key(docs, "doc_id")
        .join(scores, DOC_KEY)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-6
    )


def collect_perplexities(spark, texts: list[str], model) -> list[float]:
    docs = table(spark, make_documents(texts))
    scores = select_with_key(docs, "doc_id").join(
        compute_perplexities(docs, model), DOC_KEY
    )
    return [row.perplexity for row in scores.orderBy("doc_id").collect()]


def test_large_vocabulary_preserves_rare_word_ngrams(spark):
    train_texts = [
        " ".join(f"w{100 * i + k:05}" for k in range(100)) for i in range(700)
    ]
    texts = [
        train_texts[0],
        train_texts[-1],
        " ".join(reversed(train_texts[-1].split())),
        "w69999 unseen",
    ]
    model = train_trigram_model(
        table(spark, make_documents(train_texts)), min_trigram_count=1
    )
    expected = map(ReferenceKneserNey(train_texts, 70_000, 1).perplexity, texts)
    assert collect_perplexities(spark, texts, model) == pytest.approx(
        list(expected), rel=1e-6
    )


def test_singleton_trigrams_are_not_pruned(spark):
    train_texts = ["a b c", "d b e"]
    texts = ["a b c", "a b e"]
    model = train_trigram_model(table(spark, make_documents(train_texts)))
    seen_perplexity, unseen_perplexity = collect_perplexities(spark, texts, model)
    expected = map(ReferenceKneserNey(train_texts, 1000, 1).perplexity, texts)
    assert [seen_perplexity, unseen_perplexity] == pytest.approx(
        list(expected), rel=1e-6
    )
    assert seen_perplexity < unseen_perplexity


def test_shard_count_scales_with_data_and_shard_size_is_bounded(spark):
    def train_and_get_shard_sizes(train_texts: list[str]) -> list[int]:
        docs = table(spark, make_documents(train_texts))
        model = train_trigram_model(docs, ngrams_per_shard=100)
        scores = select_with_key(docs, "doc_id").join(
            compute_perplexities(docs, model), DOC_KEY
        )
        actual = dict(scores.select("doc_id", "perplexity").collect())
        expected = map(
            ReferenceKneserNey(train_texts, 1000, 1).perplexity, train_texts[:40]
        )
        assert [actual[doc_id] for doc_id in range(40)] == pytest.approx(
            list(expected), rel=1e-6
        )
        shards = model.shards.collect()
        return [pq.read_metadata(io.BytesIO(row.entries)).num_rows for row in shards]

    small_run_sizes, large_run_sizes = (
        train_and_get_shard_sizes(make_zipf_texts(3, n_texts)) for n_texts in (100, 600)
    )
    assert len(large_run_sizes) > 3 * len(small_run_sizes)
    assert max(small_run_sizes + large_run_sizes) < 500


def test_classification_uses_per_language_thresholds_and_handles_edge_cases(spark):
    rows = make_edge_case_documents() + [
        make_document(100 + i, text, lang="zz")
        for i, text in enumerate(make_zipf_texts(2, 40) * 2)
    ]
    docs = table(spark, rows)
    classified = classify_by_perplexity(
        docs, train_trigram_model(docs), quantile=0.5
    ).collect()
    assert Counter(row.doc_id for row in classified) == Counter(
        row["doc_id"] for row in rows
    )
    unscored = {row.doc_id: row.kept for row in classified if row.perplexity is None}
    assert unscored == {1: False, 2: False, 3: False}
    scored = [row for row in classified if row.perplexity is not None]
    for row in scored:
        lang_scores = [other.perplexity for other in scored if other.lang == row.lang]
        percentile = sum(score < row.perplexity for score in lang_scores) / len(
            lang_scores
        )
        assert (row.percentile, row.kept) == (
            pytest.approx(percentile),
            percentile < 0.5,
        )


def test_empty_training_set_gives_uniform_model(spark):
    model = train_trigram_model(table(spark, []))
    classified = classify_by_perplexity(
        table(spark, make_documents(["a", "b c d"])), model
    ).collect()
    assert [row.perplexity for row in classified] == pytest.approx([2, 2])
    assert classify_by_perplexity(table(spark, []), model).collect() == []


def test_low_quality_text_has_higher_perplexity_than_unlabelled_text(spark, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows_by_label = defaultdict(list)
    for row in document_perplexities(spark, medium_dir).collect():
        rows_by_label[quality_by_id.get(row.doc_id)].append(row)
    low_quality_median, unlabelled_median = (
        median(row.perplexity for row in rows_by_label[label]) for label in (0, None)
    )
    assert low_quality_median > 2 * unlabelled_median
    assert sum(row.kept for row in rows_by_label[1]) >= 0.98 * len(rows_by_label[1])


def test_training_does_not_shuffle_one_row_per_ngram(spark):
    docs = materialize(
        table(spark, make_documents(make_zipf_texts(4, 600))).select("text")
    ).coalesce(2)
    assert (
        measure_resource_usage(
            spark, lambda: train_trigram_model(docs, shard_count=4)
        ).shuffled_rows
        < 200
    )


def test_unmaterialized_model_matches_reference(spark):
    train_texts = make_zipf_texts(0, 120)
    texts = make_zipf_texts(1, 60)
    model = train_trigram_model(
        table(spark, make_documents(train_texts)), shard_count=5, store=False
    )
    assert model.shards is None
    docs = table(spark, make_documents(texts))
    scores = compute_perplexities(docs, model, passes=3, text_bytes_per_task=500)
    actual = dict(
        select_with_key(docs, "doc_id")
        .join(scores, DOC_KEY)
        .select("doc_id", "perplexity")
        .collect()
    )
    expected = map(ReferenceKneserNey(train_texts, 1000, 1).perplexity, texts)
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-6)
