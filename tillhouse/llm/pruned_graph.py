"""Batched construction and search of one shard's robust-pruned graph (Subramanya et al., 2019).

Points are inserted in batches of doubling size (Manohar et al., 2024). A greedy search finds
candidate neighbours for each new point. Pruning keeps the nearest candidate, drops those that are
``alpha`` times closer to it than to the point, and repeats on the rest to diversify edge
directions. A graph is a matrix with one adjacency list per row, padded with ``NO_NODE``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import concat_ranges

NO_NODE = -1
ENTRY_NODES = 16
BATCH_ROWS = 128
EXPANDED_PER_STEP = 4
# Each beam entry is packed into one integer so that a plain sort merges beams: the cost in the
# upper 32 bits, then the node id, and an "expanded" flag in the lowest bit.
EMPTY_SLOT = np.iinfo(np.int64).max


class GraphSettings(NamedTuple):
    """Maximum degree after pruning, beam width during construction, and pruning slack factor."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a Euclidean graph of distinct float32 points. The first points are the entry nodes.

    In addition to its pruned edges, each node links to the next node so that all are reachable.
    """
    degree = settings.degree
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    # Allocate 50% extra edge capacity so that nodes only need occasional pruning.
    graph = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + BATCH_ROWS, len(points))
        )
        candidates = beam_search(
            graph, points, half_sq_norms, points[new_nodes], settings.build_beam
        )
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(graph, points, new_nodes, settings)
        n_inserted += len(new_nodes)
    overfull = np.flatnonzero((graph[:, degree:] != NO_NODE).any(axis=1))
    graph[overfull, :degree] = robust_prune(points, overfull, graph[overfull], settings)
    return np.column_stack(
        [graph[:, :degree], np.roll(np.arange(len(points), dtype=np.int32), -1)]
    )


def beam_search(
    graph: np.ndarray,
    points: np.ndarray,
    biases: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the best ``beam_width`` nodes found for each query, in ascending order of cost.

    A node's cost is its bias minus its inner product with the query. Using half the squared norms
    as biases ranks nodes by Euclidean distance.
    """
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    beam = np.full((len(queries), beam_width), EMPTY_SLOT)
    nodes = np.tile(np.arange(min(ENTRY_NODES, len(points))), (len(queries), 1))
    while True:
        nodes.sort()
        is_new = ~visited[rows, nodes]
        is_new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
        visited[rows, nodes] = True
        costs = (
            biases[nodes] - (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        )
        entries = np.where(
            is_new, _to_sortable_ints(costs) << 32 | nodes << 1, EMPTY_SLOT
        )
        beam = np.sort(np.hstack([beam, entries]))[:, :beam_width]

        unexpanded = beam & 1 == 0
        if not unexpanded.any():
            return np.where(beam == EMPTY_SLOT, NO_NODE, _unpack_node_ids(beam))
        ranks = np.cumsum(unexpanded, axis=1)
        query_idx, slot_idx = np.nonzero(unexpanded & (ranks <= EXPANDED_PER_STEP))
        beam[query_idx, slot_idx] |= 1
        nodes = np.full((len(queries), EXPANDED_PER_STEP, graph.shape[1]), NO_NODE)
        nodes[query_idx, ranks[query_idx, slot_idx] - 1] = graph[
            _unpack_node_ids(beam[query_idx, slot_idx])
        ]
        nodes = nodes.reshape(len(queries), -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select at most ``degree`` neighbours from each node's row of candidates, nearest first."""
    neighbours = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), BATCH_ROWS):
        batch = slice(start, start + BATCH_ROWS)
        pool = np.sort(candidates[batch])[:, ::-1]
        pool = pool[:, : max((pool != NO_NODE).sum(axis=1).max(), 1)]
        rows = np.arange(len(pool))
        # Centre on the node so that float32 distances stay accurate even in a tight cluster.
        centred = points[pool] - points[nodes[batch], None]
        gram = centred @ centred.transpose(0, 2, 1)
        sq_dists = np.diagonal(gram, axis1=1, axis2=2)
        remaining = np.where(
            (pool == NO_NODE) | (pool == nodes[batch, None]), np.inf, sq_dists
        )
        for slot in range(settings.degree):
            nearest = remaining.argmin(axis=1)
            has_candidate = np.isfinite(remaining[rows, nearest])
            neighbours[batch, slot] = np.where(
                has_candidate, pool[rows, nearest], NO_NODE
            )
            sq_dists_to_nearest = (
                sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest]
            )
            remaining[settings.alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
    return neighbours


def _add_reverse_edges(
    graph: np.ndarray,
    points: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add edges back to the new nodes from their neighbours, pruning any that exceed capacity."""
    row, slot = np.nonzero(graph[new_nodes] != NO_NODE)
    order = np.argsort(graph[new_nodes[row], slot], kind="stable")
    nodes, n_added = np.unique(graph[new_nodes[row], slot], return_counts=True)
    capacity = graph.shape[1]
    degrees = (graph[nodes] != NO_NODE).sum(axis=1)
    adjacency = np.pad(
        graph[nodes], ((0, 0), (0, n_added.max(initial=0))), constant_values=NO_NODE
    )
    adjacency[
        np.repeat(np.arange(len(nodes)), n_added), concat_ranges(degrees, n_added)
    ] = new_nodes[row[order]]
    graph[nodes] = adjacency[:, :capacity]

    overfull = degrees + n_added > capacity
    graph[nodes[overfull]] = NO_NODE
    graph[nodes[overfull], : settings.degree] = robust_prune(
        points, nodes[overfull], adjacency[overfull], settings
    )


def _to_sortable_ints(costs: np.ndarray) -> np.ndarray:
    """Map float32 values to integers with the same sort order."""
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31) & 0x7FFFFFFF).astype(np.int64)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
