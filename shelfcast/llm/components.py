"""Connected components: union-find within each task, then star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import aggregate_for_skew_join, materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs, updating ``roots`` in place to the smallest node of each component.

    A task emits only these roots, so a component of ``n`` nodes costs ``n`` rows at any density.
    """
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` has the columns ``node`` and ``other``, of any orderable type. Alternating large-star
    and small-star steps (Kiveris et al., 2014) converges in about log n rounds even on a chain.
    Neighbours are reduced to their minimum before each shuffle, never collected into lists.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = materialize(
        pairs.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("uses")
    )
    return not degrees.filter("has_root = 1 AND uses > 1").count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()
