from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    build_tree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from shelfcast.llm.jobs import similar_embeddings
from shelfcast.sources.records import create_dataframe
from tests.llm.graphs import reference_connected_components
from tests.usage import measure_resource_usage

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(n_vectors: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors, ranging from near-duplicates to widely spread points.

    Cluster sizes are skewed: one cluster contains about a third of the rows.
    """
    rng = np.random.default_rng(dimensions)
    cluster_ids = np.maximum(rng.integers(-15, 30, n_vectors), 0)
    noise_scale = rng.choice([1e-9, 0.01, 0.15, 0.6], (n_vectors, 1))
    centres = rng.normal(size=(30, dimensions))
    return centres[cluster_ids] + noise_scale * rng.normal(size=(n_vectors, dimensions))


def compute_expected_rows(
    ids: list[int], vectors: np.ndarray, threshold: float
) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold
    roots = reference_connected_components(
        len(ids), np.argwhere(np.triu(adjacency)).tolist()
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, degree, ids[root], i == ids[root])
        for i, degree, root in zip(ids, degrees, roots)
    ]


def test_cover_tree_satisfies_invariants():
    tree, order = build_tree(l2_normalize(make_clustered_vectors(400, 5)))
    assert sorted(order) == list(range(400))
    for node in np.flatnonzero(tree.radius > DISTANCE_TOLERANCE):
        children = tree.children(node)
        assert tree.first[children[0]] == tree.first[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() <= tree.radius[node] / 2 + DISTANCE_TOLERANCE
        centres = tree.points[tree.first[children]]
        distances = cosine_to_distance(centres @ centres.T)[
            np.triu_indices(len(children), 1)
        ]
        assert distances.min() >= tree.radius[node] / 2 - DISTANCE_TOLERANCE


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.99), (8, 0.95), (48, 0.95), (8, -0.2)]
)
def test_traversal_returns_each_similar_pair_once(dimensions, threshold):
    vectors = l2_normalize(make_clustered_vectors(500, dimensions))
    (left, _), (right, _) = build_tree(vectors[:300]), build_tree(vectors[300:])
    match_counts = np.zeros((300, 200), int)
    n_node_pairs = 0
    for batch in find_similar_node_pairs(left, right, threshold):
        for a, b in zip(*batch):
            match_counts[left.first[a] :, right.first[b] :][
                : left.size[a], : right.size[b]
            ] += 1
            n_node_pairs += 1
    assert (match_counts == (left.points @ right.points.T >= threshold)).all()
    assert n_node_pairs < match_counts.sum()


@pytest.mark.parametrize(("dimensions", "threshold"), [(4, 0.99), (24, 0.95)])
def test_near_duplicates_across_cells_match_brute_force(spark, dimensions, threshold):
    vectors = make_clustered_vectors(500, dimensions)
    vectors = np.vstack([vectors, vectors[:60], 4 * vectors[:20]])
    df = create_dataframe(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    ).repartition(3)
    actual = find_near_duplicate_vectors(
        df, threshold, cell_values=50 * dimensions
    ).collect()
    assert sorted(actual) == compute_expected_rows(
        list(range(len(vectors))), vectors, threshold
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 0.0]),
        (11, [1e-300, -0.0]),
        (11, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
        (12, [1.0, 0.0, 0.0]),
        (13, [0.0, 1.0]),
        (13, [-1.0, 0.0]),
    ]
    extra_columns = dict.fromkeys(
        ["unit", "node", "cell", "kept", "n_links", "weight"], F.lit("extra")
    )
    actual = find_near_duplicate_vectors(
        create_dataframe(spark, rows, EMBEDDING_SCHEMA).withColumns(extra_columns)
    ).collect()
    singletons = [(i, 0, i, True) for i in (*range(len(invalid_vectors)), 12, 13, 13)]
    assert Counter(actual) == Counter(
        singletons + [(i, 2, 10, i == 10) for i in (10, 11, 11, None)]
    )
    assert (
        find_near_duplicate_vectors(
            create_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )


def test_similar_embeddings_job_matches_brute_force(spark, medium_dir):
    embeddings = (
        pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    expected = compute_expected_rows(
        embeddings["vec_id"], np.array(embeddings["embedding"]), 0.95
    )
    assert sorted(similar_embeddings(spark, medium_dir).collect()) == expected


def test_trees_are_not_shuffled_per_cell_pair(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 64))
    df = create_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    usage = measure_resource_usage(
        spark, lambda: find_near_duplicate_vectors(df, cell_values=64 * 64).collect()
    )
    assert usage.shuffled_bytes < 20 * vectors.nbytes
