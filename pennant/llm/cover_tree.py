"""Maximum inner product search within a pair of blocks, using dual-tree traversal of cover trees.

The node-pair bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from typing import NamedTuple

import numpy as np

# Factor by which the covering radius shrinks at each tree level.
BASE = 1.3
# Relative tolerance added to bounds so that rounding errors in the radii never prune a tie.
EPSILON = 1e-9
_NO_ID = np.iinfo(np.int64).max


class Node(NamedTuple):
    """A ball centred on a data point. `rows` is the slice of tree-ordered points that it covers."""

    centre: np.ndarray
    radius: float
    rows: slice
    children: list["Node"]


class Matches(NamedTuple):
    """Matched pairs as parallel arrays, plus the number of pairs scored during the search."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


def score_upper_bound(
    centre: np.ndarray, radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one ball and points in each candidate ball."""
    norm = np.linalg.norm(centre)
    norms = np.linalg.norm(centres, axis=1)
    return (
        centres @ centre
        + radius * norms
        + radii * (norm + radius)
        + EPSILON * (norm + radius) * (norms + radii)
    )


def build_tree(points: np.ndarray, leaf_rows: int) -> tuple[Node, np.ndarray]:
    """Build a cover tree and return its root and a permutation that makes each node's points contiguous.

    A node shares its centre with its first child (nesting). Other centres are selected farthest first, each
    more than `radius / BASE` from the rest (separation), and every point is assigned to its nearest centre
    (covering). In high dimensions nearly every point would immediately become a centre, so fan-out is capped
    at the number of leaves needed for the node's points. Radii use actual distances, which keeps pruning exact.
    """
    order = np.arange(len(points))
    distances = np.linalg.norm(points - points[0], axis=1)
    root = Node(points[0], distances.max(), slice(0, len(points)), [])
    stack = [root]
    while stack:
        node = stack.pop()
        indices = order[node.rows]
        centre_distances = distances[node.rows]
        if len(indices) <= leaf_rows:
            continue
        centres, assignments = _select_child_centres(
            points[indices], node, centre_distances, leaf_rows
        )
        child_order = np.argsort(assignments, kind="stable")
        indices[:], centre_distances[:] = (
            indices[child_order],
            centre_distances[child_order],
        )
        ends = node.rows.start + np.cumsum(np.bincount(assignments))
        for centre, start, end in zip(centres, [node.rows.start, *ends], ends):
            node.children.append(
                Node(centre, distances[start:end].max(), slice(start, end), [])
            )
        stack += node.children
    return root, order


def _select_child_centres(
    points: np.ndarray, node: Node, centre_distances: np.ndarray, leaf_rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return child centres and each point's assigned child, updating `centre_distances` in place to match."""
    n_leaves = -(-len(points) // leaf_rows)
    if node.radius == 0:
        return [node.centre] * n_leaves, np.arange(len(points)) // leaf_rows
    centres = [node.centre]
    assignments = np.zeros(len(points), np.int64)
    while (
        len(centres) < min(n_leaves, 16) and centre_distances.max() > node.radius / BASE
    ):
        centres.append(points[centre_distances.argmax()].copy())
        distances = np.linalg.norm(points - centres[-1], axis=1)
        assignments[distances < centre_distances] = len(centres) - 1
        np.minimum(centre_distances, distances, out=centre_distances)
    return centres, assignments


def dual_tree_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    *,
    skip_own_id: bool = True,
    leaf_rows: int = 256,
) -> Matches:
    """Find each query's top `k` inner products at or above its minimum score, breaking ties by smaller ID.

    A node pair is pruned if its upper bound is below the lowest `k`th-best score among the node's queries.
    """
    (query_root, query_order), (ref_root, ref_order) = build_tree(
        queries, leaf_rows
    ), build_tree(points, leaf_rows)
    queries, query_ids, min_scores = (
        queries[query_order],
        query_ids[query_order],
        min_scores[query_order].astype(float),
    )
    points, ids = points[ref_order], ids[ref_order]
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), _NO_ID)

    def score_leaves(query_rows: slice, ref_rows: slice) -> int:
        scores = queries[query_rows] @ points[ref_rows].T
        if skip_own_id:
            scores[query_ids[query_rows, None] == ids[ref_rows]] = -np.inf
        meets_threshold = scores >= min_scores[query_rows, None]
        rows = np.flatnonzero(meets_threshold.any(axis=1))
        columns = np.flatnonzero(meets_threshold.any(axis=0))
        rows_to_update = query_rows.start + rows
        all_scores = np.hstack(
            [best_scores[rows_to_update], scores[np.ix_(rows, columns)]]
        )
        all_ids = np.hstack(
            [best_ids[rows_to_update], np.tile(ids[ref_rows][columns], (len(rows), 1))]
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        best_scores[rows_to_update] = np.take_along_axis(all_scores, top_k, axis=1)
        best_ids[rows_to_update] = np.take_along_axis(all_ids, top_k, axis=1)
        min_scores[rows_to_update] = np.maximum(
            min_scores[rows_to_update], best_scores[rows_to_update, -1]
        )
        return scores.size

    n_scored = 0
    stack = [(np.inf, query_root, ref_root)]
    while stack:
        upper_bound, query_node, ref_node = stack.pop()
        if upper_bound < min_scores[query_node.rows].min():
            continue
        if not query_node.children and not ref_node.children:
            n_scored += score_leaves(query_node.rows, ref_node.rows)
            continue
        candidates = ref_node.children or [ref_node]
        centres, radii = np.array([node.centre for node in candidates]), np.array(
            [node.radius for node in candidates]
        )
        for query_child in query_node.children or [query_node]:
            upper_bounds = score_upper_bound(
                query_child.centre, query_child.radius, centres, radii
            )
            # Visit the most promising pair first to raise the pruning thresholds for the remaining pairs.
            stack += [
                (upper_bounds[i], query_child, candidates[i])
                for i in np.argsort(centres @ query_child.centre)
            ]

    is_match = best_scores > -np.inf
    return Matches(
        np.repeat(query_ids, is_match.sum(axis=1)),
        best_ids[is_match],
        best_scores[is_match],
        n_scored,
    )
