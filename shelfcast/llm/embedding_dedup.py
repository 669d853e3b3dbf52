"""Embedding deduplication: an exact cosine similarity join using dual cover tree traversal.

The tree's upper levels are DataFrames. Spark partitions the vectors into cells around sampled
centres until each cell fits in a task, pruning cell pairs whose covering radii rule out a match.
For each remaining pair, a task continues the traversal on the two cells' local trees. Pruning is
data-dependent: if the vectors are spread uniformly over many dimensions, no cell pair is pruned.
The work is then quadratic, though evenly distributed; space usage stays linear.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import total
from shelfcast.llm import arrays
from shelfcast.llm.components import union_pairs, connected_components
from shelfcast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from shelfcast.llm.frames import make_chunked_udf, sortable_id, materialize
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.sources.workspace import checkpoint

COSINE_THRESHOLD = 0.95
# Maximum vector components per cell, and maximum child cells per split.
MAX_VALUES_PER_CELL = 2**19
FAN_OUT = 16
# Vector components per block of trees. A task buffers one block while streaming another.
VALUES_PER_BLOCK = 2**22

_NODE_SCHEMA = "struct<position bigint, content bigint, vec_id bigint>"
_TREE_SCHEMA = (
    f"nodes array<{_NODE_SCHEMA}>, weights array<bigint>, points array<double>, first array<bigint>, "
    "size array<bigint>, radius array<double>, child_bounds array<bigint>"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    cell_values: int = MAX_VALUES_PER_CELL,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    Each component is identified by its smallest id (nulls last), and that vector is kept. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors
    of different lengths are never linked. Rows with the same id and direction count as one vector.
    Links are counted without being enumerated, so a dense component costs no more rows than it has
    members.
    """
    unit_vector = make_chunked_udf(_normalize_vectors, "array<double>")(
        F.col("embedding").cast("array<double>")
    )
    node = F.struct(sortable_id("vec_id"), F.xxhash64("unit"), "vec_id").cast(
        _NODE_SCHEMA
    )
    normalized = materialize(
        vectors.select("vec_id", unit_vector.alias("unit")).withColumn("own", node)
    )
    # Collapse vectors with the same direction into one point, weighted by their count.
    points = (
        normalized.dropna(subset="unit")
        .select("unit", "own")
        .distinct()
        .groupBy("unit")
    )
    points = materialize(
        points.agg(F.min("own").alias("node"), F.count("*").alias("weight"))
    )

    edges = materialize(
        _traverse_cell_pairs(
            *_partition_into_cells(
                points, float(cosine_to_distance(threshold)), cell_values
            ),
            threshold,
        )
    )
    link_counts = (
        edges.groupBy("node").agg(F.sum("links").alias("links")).hint("shuffle_hash")
    )
    roots = connected_components(edges).hint("shuffle_hash")
    points = points.join(link_counts, "node", "left").join(roots, "node", "left")
    representative = F.coalesce("root", "node", "own")
    return normalized.join(points.hint("shuffle_hash"), "unit", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        representative["vec_id"].alias("component_id"),
        (representative == F.col("own")).alias("kept"),
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    values, offsets = arrays.flatten_lists(vectors)
    row_ids = arrays.segment_ids(offsets)
    with np.errstate(all="ignore"):
        # Dividing by the largest component first keeps the squares from overflowing.
        max_abs = arrays.reduce_segments(np.abs(values), offsets, np.maximum)
        values = values / max_abs[row_ids]
        values /= np.sqrt(arrays.reduce_segments(values * values, offsets))[row_ids]
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    return arrays.to_list_array(values, offsets).take(
        pa.array(np.arange(len(vectors)), mask=~is_valid)
    )


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cell``, and the candidate (``left``, ``right``) cell pairs.

    A cell's id is its path from the root. There is one root per vector length.
    """
    points = points.withColumns(
        {"cell": F.size("unit").cast("string"), "offset": F.lit(2.0)}
    )
    size_aggs = F.sum(F.size("unit")).alias("values"), F.count("*").alias("members")
    cells = materialize(points.groupBy("cell").agg(*size_aggs))
    pairs = cells.selectExpr("cell AS left", "cell AS right")
    while not (
        oversized := cells.filter(f"values > {cell_values} AND members > 1")
    ).isEmpty():
        split_counts = oversized.select(
            "cell", F.ceil(2 * F.col("values") / cell_values).alias("parts")
        )
        points = materialize(_assign_to_nearest_centre(points, split_counts))
        ball_aggs = F.min_by("unit", "offset").alias("centre"), F.max("offset").alias(
            "radius"
        )
        cells = materialize(
            points.groupBy("parent", "cell").agg(*size_aggs, *ball_aggs)
        )
        pairs = materialize(_candidate_child_pairs(pairs, cells, max_distance))
    return points, pairs


def _assign_to_nearest_centre(points: DataFrame, split_counts: DataFrame) -> DataFrame:
    """Split the cells in ``split_counts``. ``offset`` is a point's distance from its centre."""
    points_to_split = points.join(broadcast_if_small(split_counts), "cell")
    sampled = top_n_per_group(
        points_to_split, ["cell"], [F.xxhash64("node")], FAN_OUT
    ).filter("position <= parts")
    centre_list = F.collect_list(F.struct("position", "unit"))
    centres = materialize(sampled.groupBy("cell").agg(centre_list.alias("centres")))

    def sort_key(centre: Column) -> Column:
        # Break ties by hash so that even numerically indistinguishable points are split.
        return F.struct(
            (centre["unit"] != F.col("unit")).alias("other"),
            _euclidean_distance(centre["unit"], "unit").alias("offset"),
            F.xxhash64("node", centre["position"]).alias("lot"),
            centre["position"].alias("position"),
        )

    with_centres = points.join(broadcast_if_small(centres), "cell", "left")
    return with_centres.withColumn(
        "nearest", F.array_min(F.transform("centres", sort_key))
    ).select(
        "node",
        "unit",
        "weight",
        F.col("cell").alias("parent"),
        F.concat_ws("/", "cell", "nearest.position").alias("cell"),
        F.coalesce("nearest.offset", "offset").alias("offset"),
    )


def _candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    for side, child_alias in (("left", "a"), ("right", "b")):
        children = cells.select(
            F.col("parent").alias(side), F.struct("*").alias(child_alias)
        )
        pairs = pairs.join(children.hint("shuffle_hash"), side)
    lower_bound = (
        _euclidean_distance("a.centre", "b.centre")
        - F.col("a.radius")
        - F.col("b.radius")
    )
    candidates = pairs.filter("left != right OR a.cell <= b.cell").filter(
        lower_bound <= max_distance + DISTANCE_TOLERANCE
    )
    return candidates.selectExpr("a.cell AS left", "b.cell AS right")


def _traverse_cell_pairs(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked ``node`` per cell pair, with its ``links`` count and local root ``other``.

    Each tree is stored once, and a task reads two blocks of trees. Joining the trees to the pairs
    would shuffle each tree once for every pair it belongs to.
    """
    (total_values,) = points.agg(total(F.size("unit"))).first()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(total_values / VALUES_PER_BLOCK, math.sqrt(2 * parallelism))
    )
    members = points.select("cell", "node", "unit", "weight").groupBy("cell")
    trees = members.applyInArrow(
        _build_cell_tree, f"cell string, tree struct<{_TREE_SCHEMA}>"
    )
    neighbours = pairs.groupBy("left").agg(F.sort_array(F.collect_list("right")))
    neighbours = neighbours.toDF("cell", "partners").hint("shuffle_hash")
    trees = checkpoint(trees.join(neighbours, "cell", "left").repartition(n_blocks))
    left = trees.toDF("left", "left_tree", "partners")
    right = (
        trees.drop("partners").toDF("right", "right_tree").hint("shuffle_replicate_nl")
    )
    joined = left.join(right, F.array_contains("partners", F.col("right")))
    tree_pairs = joined.selectExpr("left = right AS same", "left_tree", "right_tree")
    return tree_pairs.mapInArrow(
        partial(_link_cells, threshold=threshold),
        f"node {_NODE_SCHEMA}, other {_NODE_SCHEMA}, links bigint",
    )


def _build_cell_tree(members: pa.Table) -> pa.Table:
    members = members.sort_by("node").combine_chunks()
    vectors, _ = arrays.flatten_lists(members["unit"].chunk(0))
    tree, order = build_tree(vectors.reshape(len(members), -1))
    fields = {
        f"{name}s": members[name].chunk(0).take(order) for name in ("node", "weight")
    }
    fields |= {name: values.ravel() for name, values in tree._asdict().items()}
    serialized = {
        name: arrays.to_list_array(values, [0, len(values)])
        for name, values in fields.items()
    }
    return pa.table(
        {"cell": members["cell"][:1], "tree": arrays.to_struct_array(**serialized)}
    )


def _deserialize_tree(serialized: pa.StructScalar) -> CoverTree:
    tree = CoverTree(
        *(serialized[name].values.to_numpy() for name in CoverTree._fields)
    )
    return tree._replace(points=tree.points.reshape(tree.size[0], -1))


def _link_cells(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for same_cell, *trees in zip(*batch.columns):
            trees = trees[:1] if same_cell.as_py() else trees
            nodes = pa.concat_arrays([tree["nodes"].values for tree in trees])
            weights = np.concatenate(
                [tree["weights"].values.to_numpy() for tree in trees]
            )
            link_counts, roots = _count_links(
                [_deserialize_tree(tree) for tree in trees], weights, threshold
            )
            linked = np.flatnonzero(link_counts)
            endpoints = {"node": nodes.take(linked), "other": nodes.take(roots[linked])}
            yield pa.record_batch({**endpoints, "links": link_counts[linked]})


def _count_links(
    trees: list[CoverTree], weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's link count and component root, within one tree or between two.

    Points are indexed consecutively across the trees. A node covers a contiguous range of points,
    so updates are recorded only at the range boundaries, in difference arrays.
    """
    left, right = trees[0], trees[-1]
    n_points = len(weights)
    cumulative_weights = arrays.lengths_to_offsets(weights)
    link_deltas, union_deltas = np.zeros((2, n_points + 1), np.int64)
    roots = np.arange(n_points)
    for a, b in find_similar_node_pairs(left, right, threshold):
        left_ranges = left.first[a] + np.outer([0, 1], left.size[a])
        right_ranges = (
            right.first[b]
            + np.outer([0, 1], right.size[b])
            + (n_points - right.size[0])
        )
        # A self-join already visits each point pair in both orders, so it updates only one side.
        for (start, stop), other_ranges in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(trees)]:
            added_links = (
                cumulative_weights[other_ranges[1]]
                - cumulative_weights[other_ranges[0]]
            )
            np.add.at(link_deltas, np.r_[start, stop], np.r_[added_links, -added_links])
        overlap_start = np.maximum(left_ranges[0], right_ranges[0])
        stop = np.minimum(left_ranges[1], right_ranges[1])
        self_matches = arrays.concat_ranges(
            overlap_start, np.maximum(stop - overlap_start, 0)
        )
        link_deltas[self_matches] -= weights[self_matches]
        link_deltas[self_matches + 1] += weights[self_matches]
        np.add.at(union_deltas, np.r_[left_ranges[0], right_ranges[0]], 1)
        np.add.at(union_deltas, np.r_[left_ranges[1], right_ranges[1]] - 1, -1)
        union_pairs(roots, left_ranges[0], right_ranges[0])
    connected_to_next = np.flatnonzero(np.cumsum(union_deltas))
    union_pairs(roots, connected_to_next, connected_to_next + 1)
    return np.cumsum(link_deltas[:-1]), roots
