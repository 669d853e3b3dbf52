"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage reads the full output of the previous one. All stages but the last return documents.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, mixing, pii, quality_rules, simhash
from shelfcast.llm.jobs import (
    SOURCE_WEIGHTS,
    load_blocked_words,
    read_vocabulary,
    use_small_batches,
)
from shelfcast.session import build_session
from shelfcast.sources import files
from shelfcast.sources.workspace import Workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the current quality policy, including null and empty texts.

    If the data directory has a ``labels`` table, it is used to extend the word blocklist.
    """
    use_small_batches(spark)
    rule_results = quality_rules.evaluate_rules(docs, load_blocked_words(spark, sf_dir))
    return (
        quality_rules.apply_policy(rule_results).filter("kept").select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Rows without PII are unchanged."""
    use_small_batches(spark)
    n_chars = F.when(F.array_size("pii") > 0, F.length("masked")).otherwise(
        F.col("n_chars")
    )
    masked = pii.find_pii(docs).withColumns(
        {"text": F.col("masked"), "n_chars": n_chars}
    )
    return masked.select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each one up to three times.

    Documents without words are dropped. A null source is treated as a separate source, and
    duplicate rows count as one document.
    """
    use_small_batches(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token ids, including duplicates. Null or empty text yields no tokens."""
    use_small_batches(spark)
    n_tokens = F.array_size("token_ids").cast("bigint").alias("n_tokens")
    encoded = bpe.encode(docs, read_vocabulary(spark))
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. Resuming fails
    if the documents, their labels or the quality policy have changed.
    """
    documents_path = f"{sf_dir}/documents.parquet"
    input_paths = [documents_path, *files.glob_paths(spark, sf_dir, "labels.parquet")]
    policy_version = quality_rules.CURRENT_POLICY.version
    workspace = Workspace.for_job(
        spark, output_dir, input_paths, "corpus", policy_version
    )
    docs = spark.read.parquet(documents_path)
    for name, stage in STAGES:
        docs = workspace.stage_table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the output row count of each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="give the same folder again to resume"
    )
    arguments = parser.parse_args(argv)
    workspace = Workspace(build_session(), arguments.output)
    run(workspace.spark, arguments.data, workspace.folder)
    for name, _ in STAGES:
        print(f"{name:20} {workspace.read(name).count()}")


if __name__ == "__main__":
    main()
