"""Spark helpers shared by the operators: document keys, Arrow UDFs and materialization."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import total
from shelfcast.llm.arrays import CHUNK_SIZE, chunk_slices
from shelfcast.llm.texts import TextUnits
from shelfcast.sources.workspace import get_shared_dir

DOC_KEY = ["doc", "content"]
DOC_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in DOC_KEY)
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sortable_id(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name).cast("bigint"), F.lit(NULL_ID_SENTINEL))


def document_key() -> dict[str, Column]:
    """Return a two-integer shuffle key for a document, usable even with null or duplicate ids."""
    return dict(zip(DOC_KEY, [sortable_id(), F.xxhash64("text")]))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key followed by ``columns``."""
    return docs.select(
        *(key_col.alias(name) for name, key_col in document_key().items()), *columns
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(total(F.octet_length("text"))).first()[0]


def make_chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on row chunks sized by the first input column."""

    def apply(*columns):
        chunks = chunk_slices(columns[0], chunk_size)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic so the optimizer does not copy the call into each downstream filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns."""
    name = temp_column_name()
    return _flatten_struct(df.withColumn(name, struct), name)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must have at most one row per document key."""
    name = temp_column_name()
    result_structs = results.select(F.struct("*").alias(name)).hint("shuffle_hash")
    join_conditions = [
        key_col == F.col(name)[field] for field, key_col in document_key().items()
    ]
    return _flatten_struct(
        docs.join(result_structs, join_conditions, "left"), name, *DOC_KEY
    )


def _flatten_struct(df: DataFrame, name: str, *excluded: str) -> DataFrame:
    fields = [
        field for field in df.schema[name].dataType.names if field not in excluded
    ]
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document by the ``copies`` for its key in ``copy_counts``, in one shuffle.

    If rows share a key but differ in other columns, the one that sorts first as a string is used.
    """
    min_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    deduplicated = (
        select_with_key(docs, F.struct("*").alias("row")).groupBy(DOC_KEY).agg(min_row)
    )
    counts = (
        copy_counts.filter(F.col("copies") > 0)
        .groupBy(DOC_KEY)
        .agg(F.max("copies").alias("copies"))
    )
    selected = deduplicated.join(counts.hint("shuffle_hash"), DOC_KEY)
    return selected.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for joining back to a DataFrame that may be skewed on that key.

    Spark splits a skewed join only if both sides come straight from a shuffle. Grouping by the
    struct-wrapped key keeps the aggregate out of the join's stage.
    """
    grouped = df.groupBy(F.struct(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, F.col(key)[key]).hint("shuffle_hash")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory as Parquet and return a scan of it.

    The data survives executor loss, and the step's shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/step-{uuid4().hex}"
    options = {"compression": "zstd", "parquet.writer.version": "v2"}
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def count_words(
    docs: DataFrame, label: Column, tokenize: Callable[[pa.Array], TextUnits]
) -> DataFrame:
    """Return the ``count`` of each ``word`` per ``label``. Each batch is pre-aggregated map-side,
    so a frequent word adds no more shuffle data than a rare one."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            for label_index, name in enumerate(labels.dictionary):
                texts = batch["text"].filter(np.asarray(labels.indices) == label_index)
                words = pa.chunked_array(
                    tokenize(texts[chunk]).values for chunk in chunk_slices(texts)
                )
                unique_words, counts = words.value_counts().flatten()
                columns = {
                    "label": pa.repeat(name, len(unique_words)),
                    "word": unique_words,
                    "count": counts,
                }
                yield pa.record_batch(columns)

    labelled = docs.select(
        label.cast("string").alias("label"), sanitized_text()
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_batches, "label string, word binary, count bigint"
    )
    return partial_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
