"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance ``d`` match in at least one of any ``d + 1`` disjoint bit blocks.
Spark partitions the distinct fingerprints into cells by each block and splits oversized cells on
the remaining bits. Each task then finds the near pairs in its cells with a Gray-order index.
"""

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.components import union_pairs, connected_components
from shelfcast.llm.frames import (
    DOC_KEY,
    select_with_key,
    make_chunked_udf,
    materialize,
    replicate_documents,
)
from shelfcast.llm.gray_index import find_near_pairs
from shelfcast.llm.texts import split_words
from shelfcast.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum fingerprints per cell, and the approximate number a task indexes at once.
MAX_CELL_SIZE = 10_000
INDEX_SIZE = 100_000

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Shingles are ``shingle_words`` ASCII-lowercased words, or all words of a shorter text. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give
    0, and a null text or one with no words has fingerprint 0. Documents are linked if their Hamming
    distance is at most ``max_distance``. Each group is identified by its smallest document ID, and
    that document is kept.
    """
    fingerprint_udf = make_chunked_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        select_with_key(docs, "doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(doc_struct).alias("node"))
    )
    roots = connected_components(find_hamming_links(nodes, max_distance, cell_size))
    groups = nodes.join(roots.hint("shuffle_hash"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("first")
    )
    return fingerprinted.join(groups.hint("shuffle_hash"), "fingerprint").select(
        *fingerprinted.columns,
        F.col("first.doc_id").alias("component_id"),
        (doc_struct == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per group from :func:`find_near_duplicate_groups`, with its original columns."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("kept")
    return replicate_documents(docs, representatives.withColumn("copies", F.lit(1)))


def find_hamming_links(
    nodes: DataFrame, max_distance: int, cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as all pairs of distinct
    ``fingerprint`` values within ``max_distance``. Each task emits a spanning forest.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(
            "blocks of bits set fingerprints apart only at distances from 0 to 15"
        )

    def build_spanning_forest(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("node")
        fingerprints = entries["fingerprint"].to_numpy()
        cells = entries["cell"].to_numpy()
        # A node can appear in several cells within the same task.
        offsets = arrays.run_offsets(fingerprints)
        unique_nodes = entries["node"].take(offsets[:-1])
        node_ids = arrays.segment_ids(offsets)
        roots = np.arange(len(unique_nodes))
        for left, right in find_near_pairs(
            fingerprints.view(np.uint64), cells, max_distance
        ):
            union_pairs(roots, node_ids[left], node_ids[right])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "node": unique_nodes.take(non_roots),
                "other": unique_nodes.take(roots[non_roots]),
            }
        )

    entries = _assign_cells(nodes, max_distance + 1, cell_size)
    num_indexes = max(1, math.ceil(entries.count() / INDEX_SIZE))
    node_type = nodes.schema["node"].dataType.simpleString()
    by_index = entries.groupBy(F.pmod("cell", F.lit(num_indexes)))
    return by_index.applyInArrow(
        build_spanning_forest, f"node {node_type}, other {node_type}"
    )


def _assign_cells(nodes: DataFrame, num_blocks: int, cell_size: int) -> DataFrame:
    """Assign each node to several cells so that every near pair shares at least one cell."""
    # Any cell larger than this has at least one unmasked bit per block, so it can be split.
    cell_size = max(cell_size, 2 ** (num_blocks - 1))
    refine_udf = F.arrow_udf(
        lambda masks: _refine_masks(masks, num_blocks), "array<bigint>"
    )
    cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    masks = F.lit(_split_mask(0, num_blocks)).cast("array<bigint>")
    entries = nodes.withColumn("mask", F.explode(masks))
    assigned_dfs = []
    while True:
        entries = entries.withColumn("cell", cell)
        oversized = materialize(
            entries.groupBy("cell", "mask").count().filter(F.col("count") > cell_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, entries).drop("mask")
        refined_masks = broadcast_if_small(
            oversized.select("cell", refine_udf("mask").alias("finer"))
        )
        assigned_dfs.append(entries.join(refined_masks, "cell", "left_anti"))
        entries_to_split = entries.join(refined_masks, "cell")
        entries = materialize(
            entries_to_split.select(*nodes.columns, F.explode("finer").alias("mask"))
        )


def _split_mask(mask: int, num_blocks: int) -> list[int]:
    """Return ``mask`` extended with each block of its unset bits, as signed integers."""
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _refine_masks(masks: pa.Array, num_blocks: int) -> pa.Array:
    return pa.array(
        [_split_mask(mask, num_blocks) for mask in masks.to_pylist()],
        pa.list_(pa.int64()),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    width = np.minimum(words.counts, shingle_words)
    counts = words.counts - width + (width > 0)
    text_ids = arrays.segment_ids(arrays.lengths_to_offsets(counts))
    starts = arrays.concat_ranges(words.first[:-1], counts)
    ends = words.bounds[starts + width[text_ids]] - 1
    data = words.data.tobytes()
    shingles = [
        data[start:end]
        for start, end in zip(words.bounds[starts].tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(ends)
    )

    # A histogram of byte values takes one eighth as many steps as counting each bit separately.
    bin_offsets = text_ids << 8
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
