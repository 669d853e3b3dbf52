import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex

from shelfcast.llm.jobs import document_languages
from shelfcast.llm.language import (
    UNSEEN_FREQUENCY,
    identify_language,
    train_language_model,
)
from tests.llm.documents import (
    make_document,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.usage import measure_resource_usage

TRAINING_TEXTS = {
    "en": "The cat sat on the mat, thinking of nothing and everything there.",
    "de": "Die Katze saß auf der Matte und dachte nichts.",
    "ru": "Кошка сидела на коврике.",
}


def labelled(spark):
    rows = [make_document(0, text, lang=lang) for lang, text in TRAINING_TEXTS.items()]
    return table(
        spark,
        [
            *rows,
            make_document(1, "zzz zzz", lang=None),
            make_document(2, None, lang="xx"),
        ],
    )


def extract_char_ngrams(word: str, length: int) -> list[str]:
    if length < 2:
        return list(word) if length else [word]
    return [
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    ]


def reference_backoff_scores(text: str) -> dict[str, float]:
    def tokenize(raw_text: str) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}]+", raw_text.lower())

    counts = defaultdict(Counter)
    for lang, sample in TRAINING_TEXTS.items():
        for length in range(6):
            counts[lang, length].update(
                f
                for word in tokenize(sample)
                for f in extract_char_ngrams(word, length)
            )
    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in tokenize(text):
        for length in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_char_ngrams(word, length)
                if any(counts[language, length][f] for language in scores)
            ]
            if known_features:
                for lang in scores:
                    lang_counts = counts[lang, length]
                    frequencies = (
                        lang_counts[feature] / lang_counts.total() or UNSEEN_FREQUENCY
                        for feature in known_features
                    )
                    scores[lang] += fmean(map(math.log, frequencies))
                break
    return scores


def test_scores_back_off_from_words_to_shorter_ngrams(spark):
    texts = [
        "THE Katze",
        "thing",
        "nichtig 12",
        "кот",
        "tam",
        "e",
        "qa",
        "zzz",
        "ta ät cat und",
    ]
    model = train_language_model(labelled(spark))
    rows = (
        identify_language(table(spark, make_documents(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        scores = reference_backoff_scores(text)
        best_lang = max(scores, key=scores.get)
        confidence = 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(confidence, abs=1e-5),
        ), text


@pytest.mark.parametrize("max_features", [3, 400])
def test_max_features_does_not_change_predictions(spark, max_features):
    texts = [
        "THE Katze",
        "thing",
        "nichtig 12",
        "кот",
        "tam tam",
        "qa",
        "ta ät cat und",
        "saß e",
    ]
    model = train_language_model(labelled(spark), max_features=max_features)
    assert 0 < len(model.feature) <= max_features
    expected = {
        None: ("und", 0),
        "12": ("und", 0),
        "日本語": ("en", pytest.approx(1 / 3)),
    }
    for text in texts:
        scores = reference_backoff_scores(text)
        best_lang = max(scores, key=scores.get)
        confidence = 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )
        expected[text] = best_lang, pytest.approx(confidence, abs=1e-5)
    docs = table(spark, make_documents(list(expected)) * 2)
    predictions = identify_language(docs, model)
    assert sorted(predictions.columns) == sorted({*docs.columns, "lang_pred", "score"})
    rows = predictions.collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.lang_pred, row.score) == expected[row.text], row.text


def test_singleton_word_in_large_corpus_predicts_its_language(spark):
    common_docs = spark.range(110).selectExpr(
        "repeat('the ', 100000) AS text", "'en' AS lang"
    )
    rare_docs = spark.createDataFrame(
        [("katzen", "en"), ("katze", "de")], common_docs.columns
    )
    model = train_language_model(common_docs.union(rare_docs))
    assert (
        identify_language(table(spark, make_documents(["katzen"])), model)
        .first()
        .lang_pred
        == "en"
    )


def test_non_alphabetic_text_is_undetermined_and_ties_resolve_to_most_frequent_language(
    spark,
):
    model = train_language_model(labelled(spark))
    docs = table(spark, make_documents([None, "", "12 + 3!", "\u0301", "日本語"]))
    rows = (
        identify_language(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert rows == [("und", 0.0)] * 4 + [("en", pytest.approx(1 / 3))]


def test_model_respects_max_features_on_edge_cases(spark):
    docs = table(spark, make_edge_case_documents())
    model = train_language_model(docs, max_features=600)
    assert model.languages == ["en"] and 0 < len(model.feature) <= 600
    prediction_counts = Counter(
        row.lang_pred for row in identify_language(docs, model).collect()
    )
    assert prediction_counts == {"und": 3, "en": len(make_edge_case_documents()) - 3}


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(table(spark, []))
    assert (
        identify_language(table(spark, make_documents(["word"])), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(table(spark, []), model).collect() == []


def test_identifies_language_of_held_out_documents(spark, small_dir, corpus):
    predictions = {
        row.doc_id: row for row in document_languages(spark, small_dir).collect()
    }
    held_out = [
        doc for doc in corpus if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in predictions.items() if row.held_out
    }
    assert (
        fmean(predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out)
        >= 0.95
    )
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_rare_words_need_one_lookup_pass_when_ngrams_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.language.ENTRIES_PER_SHARD", 5000, raising=False)
    monkeypatch.setattr("shelfcast.llm.language.WORDS_PER_TASK", 8000, raising=False)
    rng = random.Random(0)
    rows = []
    for doc_id in range(60):
        lang, letters = [("xx", "abcd"), ("yy", "bcde")][doc_id % 2]
        words = ("".join(rng.choices(letters, k=2 + i % 8)) for i in range(300))
        rows.append(make_document(doc_id, " ".join(words), lang=lang))
    train_docs = table(spark, rows[:50])
    short_rows = [
        make_document(100 + i, " ".join(row["text"].split()[4:8]))
        for i, row in enumerate(rows)
    ]
    edge_case_rows = [
        *short_rows[:5],
        make_document(200, None),
        make_document(201, "bcdbcdbcdb"),
    ]
    docs = table(spark, [*rows, *short_rows, *edge_case_rows])

    def collect_predictions(model) -> list:
        predictions = identify_language(docs, model)
        return sorted(predictions.select("doc_id", "lang_pred", "score").collect())

    model = train_language_model(train_docs, 3, max_features=1500)
    actual = []
    shuffled_rows = measure_resource_usage(
        spark, lambda: actual.extend(collect_predictions(model))
    ).shuffled_rows
    full_model = train_language_model(train_docs, 3)
    assert len(model.feature) <= 1500 < len(full_model.feature) / 4
    assert actual == [
        (*row[:2], pytest.approx(row.score, abs=1e-9))
        for row in collect_predictions(full_model)
    ]
    assert shuffled_rows < 2 * len(full_model.feature)
