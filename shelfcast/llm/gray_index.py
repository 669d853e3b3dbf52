"""A hierarchical index of 64-bit fingerprints for Hamming-distance joins (Tang et al., 2015).

Neighbours in Gray code order differ in few bits, so consecutive fingerprints share many. Each node
stores the bits common to its subtree as a mask and a pattern, excluding those already stored by its
ancestors. The traversal accumulates the Hamming distance between two nodes, and prunes the pair and
its subtrees once the distance exceeds the limit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Node pairs per batch. Traversing depth-first in batches bounds memory usage.
_PAIRS_PER_BATCH = 2**15


class IndexLevel(NamedTuple):
    """One index level. The children of node ``i`` are ``2i`` and ``2i + 1`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray


class _Side(NamedTuple):
    """One side of a batch of node pairs, with the bits accumulated along each path from the root."""

    node: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Side":
        return _Side(*(column[indices] for column in self))

    def enter(
        self, level: IndexLevel, parents: np.ndarray, nodes: np.ndarray
    ) -> "_Side":
        mask = self.mask[parents]
        pattern = self.pattern[parents]
        return _Side(nodes, mask | level.mask[nodes], pattern | level.pattern[nodes])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def find_near_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all same-cell fingerprints within ``max_distance`` bits."""
    order = np.lexsort([gray_rank(fingerprints), cells])
    levels = _build_levels(fingerprints[order], cells[order])
    root = _Side(np.arange(len(levels[-1].mask)), levels[-1].mask, levels[-1].pattern)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            distinct = left.node != right.node
            yield order[left.node[distinct]], order[right.node[distinct]]
            continue
        left, right = _expand_child_pairs(levels[height - 1], left, right, max_distance)
        for start in range(0, len(left.node), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((height - 1, left.take(batch), right.take(batch)))


def _build_levels(fingerprints: np.ndarray, cells: np.ndarray) -> list[IndexLevel]:
    """Build the index levels from sorted fingerprints, leaves first."""
    levels = [IndexLevel(~np.zeros_like(fingerprints), fingerprints, cells, cells)]
    while (n_nodes := len(levels[-1].mask)) > 1:
        mask, pattern, first_cell, last_cell = levels.pop()
        left = np.arange(0, n_nodes, 2)
        right = np.minimum(left + 1, n_nodes - 1)
        shared_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        child_mask = mask & ~np.repeat(shared_mask, 2)[:n_nodes]
        levels.append(
            IndexLevel(child_mask, pattern & child_mask, first_cell, last_cell)
        )
        levels.append(
            IndexLevel(
                shared_mask,
                pattern[left] & shared_mask,
                first_cell[left],
                last_cell[right],
            )
        )
    return levels


def _expand_child_pairs(
    level: IndexLevel, left: _Side, right: _Side, max_distance: int
) -> tuple[_Side, _Side]:
    """Return the unique child pairs that share a cell and may still be within ``max_distance``."""
    left_children = (2 * left.node[:, None] + [0, 0, 1, 1]).ravel()
    right_children = (2 * right.node[:, None] + [0, 1, 0, 1]).ravel()
    pairs = np.flatnonzero(
        (left_children <= right_children) & (right_children < len(level.mask))
    )
    pairs = pairs[
        level.last_cell[left_children[pairs]] >= level.first_cell[right_children[pairs]]
    ]
    left = left.enter(level, pairs >> 2, left_children[pairs])
    right = right.enter(level, pairs >> 2, right_children[pairs])
    distances = np.bitwise_count(
        (left.pattern ^ right.pattern) & left.mask & right.mask
    )
    candidates = np.flatnonzero(distances <= max_distance)
    return left.take(candidates), right.take(candidates)
