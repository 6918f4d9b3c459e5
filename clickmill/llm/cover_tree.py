"""Cover trees (Beygelzimer et al., 2006) over a block of vectors, with dual-tree traversal.

Vectors are compared on the unit sphere, where a cosine threshold maps to a Euclidean distance. A
node's children cover its points at half its scale and are separated by more than that distance.
The first child shares its parent's centre. Points are stored in depth-first order, so each node is
a contiguous range starting at its centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("size", "<i4"),
        ("child", "<i4"),
        ("children", "<i4"),
        ("radius", "<f4"),
    ]
)
# Below this radius, a node is not subdivided further and all its points become direct leaves.
MIN_RADIUS = 2.0**-16
# Number of node pairs per tile when computing distance bounds.
TILE_PAIRS = 1 << 19
_CANDIDATE_BATCH_SIZE = 256


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision."""
    vectors = rescale_vectors(vectors.astype(np.float64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first vector order and the nodes, root first. A leaf is its own child."""
    points = normalize_vectors(vectors)
    order = np.arange(len(vectors))
    ranges, nodes = [(0, len(points))], []
    for start, size in ranges:
        if size == 1:
            nodes.append((start, 1, len(nodes), 1, 0.0))
            continue
        members = order[start : start + size]
        radius = np.linalg.norm(points[members] - points[members[0]], axis=1).max()
        if radius < MIN_RADIUS:
            labels = np.arange(size)
        else:
            # Skip levels at which the node would be its own only child.
            labels = _greedy_cover(
                points[members], 2.0 ** math.floor(math.log2(0.999 * radius))
            )
        members[:] = members[np.argsort(labels, kind="stable")]
        sizes = np.unique(labels, return_counts=True)[1]
        nodes.append((start, size, len(ranges), len(sizes), radius))
        ranges.extend(zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist()))
    return order, np.array(nodes, NODE_DTYPE)


class CoverTree:
    """An array-backed cover tree. Expects the vector order and nodes from :func:`build_tree`."""

    def __init__(self, vectors: np.ndarray, nodes: np.ndarray) -> None:
        self.vectors = rescale_vectors(vectors.astype(np.float64))
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        self.start, self.size, self.child, self.children, self.radius = (
            np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names
        )
        self.centres = (self.vectors / self.norms[:, None]).astype(np.float32)[
            self.start
        ]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child indices of ``nodes`` as a flat array, grouped by parent."""
        counts = self.children[nodes]
        offsets = self.child[nodes] - (np.cumsum(counts) - counts)
        return np.repeat(offsets, counts) + np.arange(counts.sum())

    def totals(self, point_values: np.ndarray) -> np.ndarray:
        """Sum the values of the points in each node."""
        prefix_sums = np.concatenate([[0], np.cumsum(point_values)])
        return prefix_sums[self.start + self.size] - prefix_sums[self.start]

    def spread(self, node_values: np.ndarray) -> np.ndarray:
        """For each point, sum the values of all nodes that contain it."""
        deltas = np.zeros(len(self.vectors) + 1, node_values.dtype)
        np.add.at(deltas, self.start, node_values)
        np.subtract.at(deltas, self.start + self.size, node_values)
        return np.cumsum(deltas[:-1])


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs covering each point pair with cosine >= threshold exactly once.

    A node pair is pruned if the distance between its centres exceeds the distance threshold plus
    both radii, and accepted in full if even its furthest points are within the threshold. These
    bounds use single precision with a margin for rounding error. Points within that margin are
    compared in double precision.
    """
    max_distance = float(chord_distance(threshold))
    margin = math.sqrt((left.vectors.shape[1] + 8) * 2.0**-22)
    min_leaf_cosine = 1 - (max_distance + margin) ** 2 / 2

    def visit_children(
        left_nodes: np.ndarray, right_nodes: np.ndarray, pending: np.ndarray
    ) -> Iterator[tuple]:
        """Expand the pending node pairs into child pairs and evaluate them in tiles."""
        rows = np.repeat(np.arange(len(left_nodes)), left.children[left_nodes])
        columns = np.repeat(np.arange(len(right_nodes)), right.children[right_nodes])
        left_nodes = left.below(left_nodes)
        right_nodes = right.below(right_nodes)
        for right_idx in _split_by_node_type(right, right_nodes):
            pending_subset = pending[:, columns[right_idx]]
            for left_idx in _split_by_node_type(left, left_nodes):
                n_tiles = min(
                    math.ceil(len(left_idx) * len(right_idx) / TILE_PAIRS),
                    len(left_idx),
                )
                for tile in np.array_split(left_idx, n_tiles):
                    yield from evaluate_pairs(
                        left_nodes[tile],
                        right_nodes[right_idx],
                        pending_subset[rows[tile]],
                    )

    def evaluate_pairs(
        left_nodes: np.ndarray, right_nodes: np.ndarray, pending: np.ndarray
    ) -> Iterator[tuple]:
        left_nodes, right_nodes, pending = _filter_matched_nodes(
            left_nodes, right_nodes, pending
        )
        cosines = left.centres[left_nodes] @ right.centres[right_nodes].T
        if (left.size[left_nodes] == 1).all() and (right.size[right_nodes] == 1).all():
            left_nodes, right_nodes = _mask_to_pairs(
                left_nodes, right_nodes, pending & (cosines >= min_leaf_cosine)
            )
            left_points = left.start[left_nodes]
            right_points = right.start[right_nodes]
            is_match = (
                _cosine_similarities(left, left_points, right, right_points)
                >= threshold
            )
            yield left_nodes[is_match], right_nodes[is_match]
            return
        excess = chord_distance(cosines) - max_distance
        radius_bound = left.radius[left_nodes, None] + (
            right.radius[right_nodes] + margin
        )
        yield _mask_to_pairs(
            left_nodes, right_nodes, pending & (excess < -radius_bound)
        )
        yield from visit_children(
            *_filter_matched_nodes(
                left_nodes, right_nodes, pending & (np.abs(excess) <= radius_bound)
            )
        )

    root = np.zeros(1, np.intp)
    return (
        pairs
        for pairs in evaluate_pairs(root, root, np.ones((1, 1), bool))
        if len(pairs[0])
    )


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre, greedily choosing centres more than ``radius`` apart."""
    labels = np.arange(len(points))
    uncovered = np.arange(len(points))
    min_cosine = 1 - radius**2 / 2
    while len(uncovered):
        candidates = uncovered[:_CANDIDATE_BATCH_SIZE]
        is_unassigned = np.ones(len(uncovered), bool)
        for i, in_radius in enumerate(
            points[candidates] @ points[uncovered].T >= min_cosine
        ):
            if is_unassigned[i]:
                in_radius[i] = True
                assigned = np.flatnonzero(in_radius & is_unassigned)
                labels[uncovered[assigned]], is_unassigned[assigned] = (
                    candidates[i],
                    False,
                )
        uncovered = uncovered[is_unassigned]
    return labels


def _split_by_node_type(tree: CoverTree, nodes: np.ndarray) -> list[np.ndarray]:
    is_leaf = tree.size[nodes] == 1
    return [np.flatnonzero(mask) for mask in (is_leaf, ~is_leaf) if mask.any()]


def _filter_matched_nodes(
    left_nodes: np.ndarray, right_nodes: np.ndarray, marks: np.ndarray
) -> tuple:
    rows = marks.any(axis=1)
    columns = marks.any(axis=0)
    marks = marks[rows] if columns.all() else marks[rows].compress(columns, axis=1)
    return left_nodes[rows], right_nodes[columns], marks


def _mask_to_pairs(
    left_nodes: np.ndarray, right_nodes: np.ndarray, marks: np.ndarray
) -> tuple:
    rows, columns = np.divmod(np.flatnonzero(marks), max(len(right_nodes), 1))
    return left_nodes[rows], right_nodes[columns]


def _cosine_similarities(
    left: CoverTree, points: np.ndarray, right: CoverTree, other: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(points))
    batch_size = max(TILE_PAIRS // left.vectors.shape[1], 1)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", left.vectors[points[batch]], right.vectors[other[batch]]
        )
    return dot_products / (left.norms[points] * right.norms[other])
