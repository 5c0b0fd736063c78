"""A cover tree over a bounded set of unit vectors, with dual-tree traversal.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). For unit vectors,
cosine similarity ``c`` corresponds to Euclidean distance ``sqrt(2 - 2c)``, so applying a similarity
threshold is a range search.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Error tolerance for distances derived from cosines. Every bound is widened by this amount.
DISTANCE_TOLERANCE = 1e-6
# Rounding tolerance for pairs whose cosine similarity is exactly at the threshold.
_COSINE_ROUNDING = 1e-14

_BLOCK_ROWS = 128
_PAIRS_PER_BATCH = 8192
# Node pairs with more child pairs than this are compared using matrix multiplication.
_WIDE_THRESHOLD = 256

Pairs = tuple[np.ndarray, np.ndarray]


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover(vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group vector indices so that each vector is within ``radius`` of its group's centre.

    The first index in each group is its centre. Centres are more than ``radius`` apart.
    """
    groups = []
    unassigned = np.ones(len(vectors), bool)
    for start in range(0, len(vectors), _BLOCK_ROWS):
        rows = start + np.flatnonzero(unassigned[start : start + _BLOCK_ROWS])
        for row, covered in zip(
            rows, vectors[rows] @ vectors[start:].T >= 1 - radius**2 / 2
        ):
            if unassigned[row]:
                covered[row - start] = True
                groups.append(start + np.flatnonzero(covered & unassigned[start:]))
                unassigned[groups[-1]] = False
    return groups


def next_level_radius(radius: float) -> float:
    """Return the next level's radius: the largest power of two less than ``radius``."""
    return 2.0 ** (math.ceil(math.log2(radius)) - 1)


class CoverTree(NamedTuple):
    """A cover tree stored as parallel arrays, with node 0 as the root.

    A node's children cover its points at half its level's radius, and the first child inherits its
    centre. Levels that would produce no split are skipped. ``radius`` is the measured distance to
    the node's farthest point. A leaf holds a single point and has itself as its only child.
    """

    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        """Build a tree from one or more unit vectors."""
        nodes = []
        queue = [(np.arange(len(vectors)), 4.0)]
        for node, (members, level_radius) in enumerate(queue):
            if len(members) == 1:
                nodes.append((members[0], 0.0, node, 1))
                continue
            points = vectors[members]
            radius = float(cosine_to_distance((points @ points[0]).min()))
            child_radius = (
                next_level_radius(min(radius, level_radius))
                if radius > DISTANCE_TOLERANCE
                else 0.0
            )
            groups = (
                build_cover(points, child_radius)
                if child_radius > DISTANCE_TOLERANCE
                else np.arange(len(members))[:, None]
            )
            nodes.append((members[0], radius, len(queue), len(groups)))
            queue.extend((members[group], child_radius) for group in groups)
        return cls(vectors, *map(np.array, zip(*nodes)))

    def is_point(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the leaf (single-point) nodes."""
        return self.first_child[nodes] == nodes

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return self.first_child[node] + np.arange(self.child_count[node])


def find_pairs_above_threshold(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[Pairs]:
    """Yield the indices of all (left, right) vector pairs with cosine similarity >= ``threshold``.

    Traverses both trees together, depth first and in bounded batches. A node pair and its
    descendants are pruned if the distance between the centres exceeds the sum of both radii and
    the threshold distance.
    """
    max_distance = float(cosine_to_distance(threshold)) + DISTANCE_TOLERANCE
    root = np.zeros(1, np.int64)
    stack = [_candidate_child_pairs(left, right, root, root, max_distance)]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        left_nodes, right_nodes, cosines = batch
        is_leaf_pair = left.is_point(left_nodes) & right.is_point(right_nodes)
        is_match = is_leaf_pair & (cosines >= threshold - _COSINE_ROUNDING)
        if is_match.any():
            yield left.centre[left_nodes[is_match]], right.centre[right_nodes[is_match]]
        if not is_leaf_pair.all():
            stack.append(
                _candidate_child_pairs(
                    left,
                    right,
                    left_nodes[~is_leaf_pair],
                    right_nodes[~is_leaf_pair],
                    max_distance,
                )
            )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by ``serialize_arrays``."""
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays


def _candidate_child_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield child pairs that cannot be pruned by radius, with their centres' cosine similarity."""

    def prune_pairs(a: np.ndarray, b: np.ndarray, cosines: np.ndarray):
        in_range = (
            cosine_to_distance(cosines)
            <= left.radius[a] + right.radius[b] + max_distance
        )
        return a[in_range], b[in_range], cosines[in_range]

    is_wide = (
        left.child_count[left_nodes] * right.child_count[right_nodes] > _WIDE_THRESHOLD
    )
    for left_node, right_node in zip(left_nodes[is_wide], right_nodes[is_wide]):
        rows = left.children(left_node)
        columns = right.children(right_node)
        rows = rows[np.argsort(left.radius[rows])]
        centres = right.vectors[right.centre[columns]].T
        for block in np.split(rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS)):
            cosines = left.vectors[left.centre[block]] @ centres
            distance_bound = (
                left.radius[block[-1]] + right.radius[columns] + max_distance
            )
            i, j = np.divmod(
                np.flatnonzero(cosines >= 1 - distance_bound**2 / 2), len(columns)
            )
            yield prune_pairs(block[i], columns[j], cosines[i, j])

    for a, b in _all_child_pairs(
        left, right, left_nodes[~is_wide], right_nodes[~is_wide]
    ):
        centres = left.vectors[left.centre[a]], right.vectors[right.centre[b]]
        yield prune_pairs(a, b, np.einsum("ij,ij->i", *centres))


def _all_child_pairs(
    left: CoverTree, right: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> Iterator[Pairs]:
    sizes = left.child_count[left_nodes] * right.child_count[right_nodes]
    ends = np.cumsum(sizes)
    for start in range(0, sizes.sum(), _PAIRS_PER_BATCH):
        indices = np.arange(start, min(start + _PAIRS_PER_BATCH, ends[-1]))
        pair = np.searchsorted(ends, indices, side="right")
        i, j = np.divmod(
            indices - ends[pair] + sizes[pair], right.child_count[right_nodes[pair]]
        )
        yield left.first_child[left_nodes[pair]] + i, right.first_child[
            right_nodes[pair]
        ] + j
