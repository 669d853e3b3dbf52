"""Abusive-word blocklist for the quality rules: a seed list plus words learned from labels."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import deterministic_uniform
from shelfcast.llm.frames import materialize, sanitized_text
from shelfcast.operators.joins import broadcast_if_small

# Common English insults, used as the seed for a corpus-specific blocklist.
BLOCKED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)

MAX_LABELLED_DOCUMENTS = 20_000
MAX_LEARNED_WORDS = 5_000

# A word is learned if it appears in at least MIN_TOXIC_TEXTS toxic texts, at least MIN_TOXIC_SHARE
# of the texts containing it are toxic, and it appears in at most MAX_CLEAN_SHARE of clean texts.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.8
MAX_CLEAN_SHARE = 0.001


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
    max_words: int = MAX_LEARNED_WORDS,
) -> list[str]:
    """Learn words, in any language, that are indicative of documents labelled ``toxic``.

    Uses all labelled documents, sampled down to about ``max_documents`` if there are more. Returns
    the top ``max_words`` by toxic document frequency, with ties broken in code point order. Words
    are lowercased and stripped of surrounding punctuation. Texts are deduplicated and count as
    toxic if any copy is. Near duplicates cannot get a common word blocked, since it must also be
    rare in clean texts. Rows with a null id, label or text are ignored, and the result is empty if
    the sample has no clean texts.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = valid_labels.filter(
        deterministic_uniform(0, "doc_id")
        < max_documents / max(valid_labels.count(), 1)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(sampled_labels), "doc_id")
    )
    distinct_texts = materialize(
        labelled_docs.groupBy(sanitized_text()).agg(F.max("toxic").alias("toxic"))
    )
    n_clean_texts = distinct_texts.filter("NOT toxic").count()
    if not n_clean_texts:
        return []

    raw_words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    words = F.transform(
        raw_words, lambda word: F.btrim(word, F.lit(string.punctuation))
    )
    exploded_words = distinct_texts.select(
        "toxic", F.explode_outer(F.array_distinct(words)).alias("word")
    )
    doc_frequencies = exploded_words.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    toxic_words = doc_frequencies.filter(
        (F.col("word") != "")
        & (toxic_count >= MIN_TOXIC_TEXTS)
        & (toxic_count >= MIN_TOXIC_SHARE * (toxic_count + clean_count))
        & (clean_count <= MAX_CLEAN_SHARE * n_clean_texts)
    )
    return [
        row.word
        for row in toxic_words.orderBy(toxic_count.desc(), "word")
        .limit(max_words)
        .collect()
    ]
