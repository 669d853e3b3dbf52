"""Mix sources to target weights using full epochs, then a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponential sort key divided
by its quality, and documents are selected in key order until their source's budget is reached.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import deterministic_uniform
from shelfcast.llm.arrays import to_struct_array, reduce_segments
from shelfcast.llm.frames import (
    DOC_KEY,
    select_with_key,
    make_chunked_udf,
    materialize,
    replicate_documents,
)
from shelfcast.llm.texts import split_words
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import group_sum, running_sum, with_rank

MAX_EPOCHS = 3
SEED = 42

# Replaces null, NaN, zero or negative quality scores, so those documents are sampled last.
_MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in a mix of ``budget`` words.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to the sources in code point order. Null is treated as a separate source
    and sorts last. The budget defaults to the corpus size. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the other sources by weight. ``quality`` defaults
    to the fraction of a document's word bytes that are letters.

    Returns one row per document, with duplicates collapsed under their minimum source: its key,
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. Documents are never split, so a source can miss its target by up to half a document.
    Documents with no words get zero copies. The result is deterministic for a given seed.
    """
    doc_stats = materialize(_compute_size_and_quality(docs, quality))
    targets = materialize(
        _allocate_source_budgets(doc_stats, weights, budget, max_epochs)
    )
    sampling_key = -F.log1p(-deterministic_uniform(seed, *DOC_KEY)) / F.col("quality")
    ranked = with_rank(
        doc_stats.withColumn("draw", sampling_key),
        ["source"],
        ["draw", *DOC_KEY],
        spent=running_sum(F.col("size")),
    )
    targets = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    ranked = ranked.join(targets, F.col("source").eqNullSafe(F.col("of")))

    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("spent") - F.col("size") / 2 < remainder
    copies = (
        F.when(F.col("size") > 0, epochs + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    output_columns = "doc_id", "source", "size", "source_size", "target"
    return ranked.select(*DOC_KEY, *output_columns, copies.alias("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, preserving its columns."""
    return replicate_documents(docs, plan)


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    offsets = words.bounds[words.first]
    lowercased = words.data | 0x20
    letter_counts = reduce_segments(
        ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (lowercased >= 0x80),
        offsets,
    )
    word_bytes = np.diff(offsets) - words.counts
    return to_struct_array(
        size=words.counts, letter_share=letter_counts / np.maximum(word_bytes, 1)
    )


def _compute_size_and_quality(docs: DataFrame, quality: Column | None) -> DataFrame:
    stats_udf = make_chunked_udf(
        _compute_text_stats, "size bigint, letter_share double"
    )
    custom_quality = F.lit(None) if quality is None else quality
    doc_stats = select_with_key(
        docs,
        "doc_id",
        "source",
        stats_udf("text").alias("text"),
        custom_quality.alias("given"),
    )
    weight = F.col("text.letter_share" if quality is None else "given").cast("double")
    return doc_stats.groupBy(*DOC_KEY, "doc_id", F.col("text.size").alias("size")).agg(
        F.min("source").alias("source"),
        F.max(F.greatest(F.nanvl(weight, F.lit(0)), F.lit(_MIN_QUALITY))).alias(
            "quality"
        ),
    )


def _allocate_source_budgets(
    doc_stats: DataFrame,
    weights: Mapping[str, float] | Sequence[float],
    budget: int | None,
    max_epochs: int,
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Each source gets the same ``level`` of words per unit of weight, up to its capacity. Sources are
    sorted by capacity per unit of weight, and each yields a candidate level that assumes all earlier
    sources are saturated. The maximum candidate is the true level, so no iteration is needed.
    """
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        sources = sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source"))
        )
    else:
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        sources = with_rank(sources, [], [F.asc_nulls_last("source")])
        sources = sources.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("rank")

    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    ranked_sources = with_rank(
        sources,
        [],
        [F.try_divide(capacity, weight).asc_nulls_last(), "source"],
        given=running_sum(capacity),
        spent_weight=running_sum(weight),
        all_weight=group_sum(weight),
        corpus_size=group_sum(F.col("source_size")),
    )
    remaining_words = (F.col("corpus_size") if budget is None else budget) - (
        F.col("given") - capacity
    )
    remaining_weight = F.col("all_weight") - (F.col("spent_weight") - weight)
    (level,) = (
        ranked_sources.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_words, remaining_weight)))
        .first()
    )
    target = F.least(capacity.cast("double"), weight * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))
