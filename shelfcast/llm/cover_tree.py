"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer et al., 2006).

For unit vectors, Euclidean distance ``d`` is equivalent to cosine similarity ``1 - d^2 / 2``, and
the distance satisfies the triangle inequality required for pruning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import run_offsets

# Maximum error of a distance computed from a dot product. Bounds are relaxed by this amount.
DISTANCE_TOLERANCE = 1e-6

_BOUNDS_PER_BATCH = 2**19


class CoverTree(NamedTuple):
    """Array-backed cover tree.

    Node ``i`` covers ``size[i]`` points starting at ``first[i]``, all within ``radius[i]`` of the
    first point, which is its centre. Its children are the nodes from ``child_bounds[i]`` up to
    ``child_bounds[i + 1]`` (exclusive). Node 0 is the root, and single-point nodes are leaves.
    """

    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child_bounds: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.first[nodes]]

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.child_bounds[node], self.child_bounds[node + 1])


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the index of each of its points in ``vectors``.

    Requires at least one unit vector. A node's children cover it with balls of half its radius.
    Their centres are separated by more than that, and the first child shares its parent's centre,
    so each level's centres include those of the level above.
    """
    order = np.arange(len(vectors))
    nodes = [(0, len(vectors))]
    radii = []
    child_bounds = [1]
    for first, size in nodes:
        radius = 0.0
        if size > 1:
            members = order[first : first + size]
            block = vectors[members]
            radius = float(cosine_to_distance((block @ block[0]).min()))
            centres = (
                _assign_centres(block, radius / 2)
                if radius > DISTANCE_TOLERANCE
                else np.arange(size)
            )
            members[:] = members[np.argsort(centres, kind="stable")]
            offsets = run_offsets(np.sort(centres))
            nodes += zip((first + offsets[:-1]).tolist(), np.diff(offsets).tolist())
        radii.append(radius)
        child_bounds.append(len(nodes))
    columns = *np.array(nodes).T, np.array(radii), np.array(child_bounds)
    return CoverTree(vectors[order], *columns), order


def _assign_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Return each vector's centre index. A vector that no earlier centre covers becomes a centre."""
    centres = np.full(len(vectors), -1)
    for candidate in range(len(vectors)):
        if centres[candidate] < 0:
            remaining = centres[candidate:]
            within_radius = (
                vectors[candidate:] @ vectors[candidate] >= 1 - radius**2 / 2
            )
            remaining[within_radius & (remaining < 0)] = remaining[0] = candidate
    return centres


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Each matching point pair is covered by exactly one node pair. Nodes whose balls are too far
    apart are pruned, and those entirely within the threshold are emitted without descending.
    """
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        for a, b, cosine in _find_candidate_pairs(
            left, left_nodes, right, right_nodes, cosine_to_distance(threshold)
        ):
            both_leaves = (left.size[a] == 1) & (right.size[b] == 1)
            upper_bound = (
                cosine_to_distance(cosine)
                + left.radius[a]
                + right.radius[b]
                + DISTANCE_TOLERANCE
            )
            matched = upper_bound <= cosine_to_distance(threshold)
            borderline = np.flatnonzero(both_leaves & ~matched)
            points = left.centres(a[borderline]), right.centres(b[borderline])
            matched[borderline] = np.vecdot(*points) >= threshold
            yield a[matched], b[matched]

            a, b = a[~matched & ~both_leaves], b[~matched & ~both_leaves]
            split_left = (right.size[b] == 1) | (left.radius[a] > right.radius[b])
            stack += (
                (left.children(node), others)
                for node, others in _group_by_node(a[split_left], b[split_left])
            )
            stack += (
                (others, right.children(node))
                for node, others in _group_by_node(b[~split_left], a[~split_left])
            )


def _find_candidate_pairs(
    left: CoverTree,
    left_nodes: np.ndarray,
    right: CoverTree,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs whose balls are within ``max_distance``, with the cosine of their centres.

    With ``r`` as one radius plus ``max_distance`` and ``s`` as the other radius, ``d <= r + s``
    becomes ``cosine + rs + r^2/2 + s^2/2 >= 1``. Appending three columns turns this test into a
    single matrix product.
    """
    r = left.radius[left_nodes] + max_distance + DISTANCE_TOLERANCE
    s = right.radius[right_nodes]
    left_matrix = np.column_stack(
        [left.centres(left_nodes), r, r * r / 2, np.ones_like(r)]
    )
    right_matrix = np.column_stack(
        [right.centres(right_nodes), s, np.ones_like(s), s * s / 2]
    )
    batch_size = max(1, _BOUNDS_PER_BATCH // len(right_nodes))
    for start in range(0, len(left_nodes), batch_size):
        scores = (left_matrix[start : start + batch_size] @ right_matrix.T).ravel()
        if len(candidates := np.flatnonzero(scores >= 1)):
            row, column = np.divmod(
                candidates + start * len(right_nodes), len(right_nodes)
            )
            yield left_nodes[row], right_nodes[column], scores[candidates] - (
                r[row] + s[column]
            ) ** 2 / 2


def _group_by_node(
    nodes: np.ndarray, paired_nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nodes)
    offsets = run_offsets(nodes[order])
    return zip(nodes[order[offsets[:-1]]], np.split(paired_nodes[order], offsets[1:-1]))
