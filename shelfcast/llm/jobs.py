"""Jobs that each run a corpus operator on a table in a data directory and report per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, kneser_ney, language, mixing, pii, quality_rules
from shelfcast.llm.blocklist import BLOCKED_WORDS, learn_blocked_words
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.frames import materialize
from shelfcast.llm.recompression import remove_repeated_passages
from shelfcast.llm.simhash import find_near_duplicate_groups
from shelfcast.llm.suffix_array import remove_repeated_bytes
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources import files

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless the session already sets a size. At Spark's default of
    64 MiB, in-flight batches use most of a small executor's off-heap memory."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Read the multilingual vocabulary from ``tokenizer_dir`` (default: local ``$TOKENIZER_DIR``)."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.Vocabulary.read(spark, f"{tokenizer_dir}/{RANK_FILE}")


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_blocked_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the static blocklist plus words learned from the ``labels`` table, if it exists."""
    if not files.exists(spark, f"{data_dir}/labels.parquet"):
        return list(BLOCKED_WORDS)
    learned_words = learn_blocked_words(
        _read(spark, data_dir), _read(spark, data_dir, "labels")
    )
    return [*BLOCKED_WORDS, *learned_words]


def _array_length(values: Column | str) -> Column:
    return F.array_size(values).cast("bigint")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all of its PII spans."""
    annotated = pii.find_pii(_read(spark, data_dir))
    unobfuscated = F.filter("pii", lambda span: ~span["disguised"])

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return _array_length(
            F.filter(unobfuscated, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return annotated.select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        (_array_length("pii") - _array_length(unobfuscated)).alias("n_disguised"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read(spark, data_dir).withColumn("held_out", held_out.eqNullSafe(True))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized source mix and report the number of words sampled from each document."""
    plan = mixing.plan_mix(_read(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result."""
    return remove_repeated_bytes(_read(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
        _array_length("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents labelled high-quality and not toxic, then classify all by perplexity."""
    docs = _read(spark, data_dir)
    clean_labels = _read(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    training_docs = docs.join(
        broadcast_if_small(clean_labels.select("doc_id")), "doc_id", "left_semi"
    )
    model = kneser_ney.train_trigram_model(training_docs, store=False)
    classified = kneser_ney.classify_by_perplexity(docs, model)
    return classified.select("doc_id", "lang", "perplexity", "percentile", "kept")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with cosine similarity >= 0.95 and mark the first of each group as kept."""
    return find_near_duplicate_vectors(_read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that are repeated anywhere in the corpus and summarize the result."""
    return remove_repeated_passages(_read(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 3."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = find_near_duplicate_groups(_read(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return bpe.encode_and_decode(
        _read(spark, data_dir), read_vocabulary(spark, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _read(spark, data_dir).select("doc_id", "text")
    return materialize(
        quality_rules.evaluate_rules(docs, load_blocked_words(spark, data_dir)).drop(
            "text"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    results = quality_rules.apply_policy(_materialize_quality_metrics(spark, data_dir))
    base_metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = quality_rules.BASE_POLICY.rejects().alias("base_failed")
    return results.select(
        "doc_id", *base_metrics, base_failed, "kept", "failed_rules", "policy_version"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words each quality rule removes under the current policy."""
    return quality_rules.compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir)
    )
