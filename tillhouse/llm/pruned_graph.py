"""Vamana graph index over the unit vectors of one shard (Subramanya et al., 2019).

A greedy search for a node's own vector yields its candidate neighbours. Robust pruning keeps the nearest and drops
any candidate that is much closer to an already selected neighbour, so the out-edges point in diverse directions.
Search and pruning are vectorized with numpy over batches of nodes.
"""

from typing import NamedTuple

import numpy as np

# Padding value for unused slots in node arrays.
NO_NODE = -1

_BATCH_SIZE = 256
_N_ENTRY_POINTS = 32

# Each beam slot packs distance, node and an unexpanded flag into one int64, so a plain sort orders the beam.
_UNEXPANDED_FLAG = 1
_EMPTY_SLOT = np.int64(2**31 - 1) << 32


class Graph(NamedTuple):
    """A directed graph of unit `vectors`, with one adjacency row each in `edges` and entry points in `entries`."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` nearest nodes found by beam search for each unit query vector, nearest first."""
        starts = range(0, len(queries), _BATCH_SIZE)
        return np.concatenate(
            [
                self._walk(queries[start : start + _BATCH_SIZE], beam_width)[0]
                for start in starts
            ]
        )

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded node until none remain. Return the beams and the expanded nodes."""
        n_queries = len(queries)
        stride = len(self.vectors) + 1
        beams = np.full((n_queries, beam_width), _EMPTY_SLOT)
        # Flattened (query, node) mask. The first flag of each query is reserved for `NO_NODE`.
        unvisited = np.ones(n_queries * stride, bool)
        unvisited[::stride] = False

        active = np.arange(n_queries)
        frontier = np.tile(self.entries, (n_queries, 1))
        expanded = []
        while len(active):
            mask_idx = frontier + (active * stride + 1)[:, None]
            new_idx = np.flatnonzero(unvisited.take(mask_idx))
            unvisited[mask_idx.take(new_idx)] = False
            nodes = frontier.take(new_idx)
            query_idx = active.take(new_idx // frontier.shape[1])
            cosines = np.einsum(
                "ij,ij->i",
                self.vectors.take(nodes, axis=0),
                queries.take(query_idx, axis=0),
            )
            candidates = np.full(frontier.shape, _EMPTY_SLOT)
            candidates.put(new_idx, _encode_beam_slots(1 - cosines, nodes))
            nearest = np.sort(np.hstack([beams[active], candidates]), kind="stable")[
                :, :beam_width
            ]
            beams[active] = nearest

            is_unexpanded = (nearest & _UNEXPANDED_FLAG).astype(bool)
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            slot = is_unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, slot] ^= _UNEXPANDED_FLAG
            expanded.append(np.full(n_queries, NO_NODE, np.int32))
            expanded[-1][active] = _decode_beam_nodes(beams[active, slot])
            frontier = self.edges[expanded[-1][active]]
        return _decode_beam_nodes(beams), np.stack(expanded, axis=1)


def _encode_beam_slots(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Encode unexpanded nodes as beam slots. Non-negative floats keep their sort order when viewed as integers."""
    distance_bits = np.maximum(distances, 0, dtype=np.float32).view(np.int32)
    return (
        distance_bits.astype(np.int64) << 32 | (nodes - NO_NODE) << 1 | _UNEXPANDED_FLAG
    )


def _decode_beam_nodes(slots: np.ndarray) -> np.ndarray:
    return (slots.astype(np.int32) >> 1) + NO_NODE


def _distances(
    vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine distance (half the squared L2) from each point to its row of nodes; inf for `NO_NODE`."""
    cosines = (vectors.take(nodes, axis=0) @ points[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, np.float32(np.inf), 1 - cosines)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most `degree` diverse neighbours for each node from its row of `candidates`.

    Candidates are considered nearest first. The first pass skips those that are closer to a selected neighbour than
    to the node. The second pass fills the remaining slots, skipping only those that are `alpha` times closer.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[
        (np.diff(candidates, axis=1, prepend=NO_NODE) == 0)
        | (candidates == nodes[:, None])
    ] = NO_NODE
    distance = _distances(vectors, vectors[nodes], candidates)
    order = np.argsort(distance, axis=1, kind="stable")[
        :, : max(np.isfinite(distance).sum(axis=1).max(), 1)
    ]
    candidates = np.take_along_axis(candidates, order, 1)
    distance = np.take_along_axis(distance, order, 1)
    points = vectors.take(candidates, axis=0)
    cosines = points @ points.transpose(0, 2, 1)

    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), int)
    available = candidates != NO_NODE
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for relaxation in (1, alpha**2):
        while len(
            rows := np.flatnonzero(
                (
                    eligible := available & (relaxation * dist_to_selected > distance)
                ).any(axis=1)
            )
        ):
            nearest_idx = eligible[rows].argmax(axis=1)
            selected[rows, n_selected[rows]] = candidates[rows, nearest_idx]
            n_selected[rows] += 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], 1 - cosines[rows, nearest_idx]
            )
            available[rows, nearest_idx] = available[n_selected == degree] = False
    return selected


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> Graph:
    """Build a graph by inserting distinct unit vectors in random order, in batches of increasing size.

    Every node is reachable from the entry points.
    """
    order = np.random.default_rng(0).permutation(len(vectors)).astype(np.int32)
    # A node can accumulate up to `2 * degree` edges before it is pruned again.
    graph = Graph(
        vectors, np.full((len(vectors), 2 * degree), NO_NODE, np.int32), order[:1]
    )
    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = order[n_inserted : n_inserted + min(1 + n_inserted // 4, _BATCH_SIZE)]
        _, expanded = graph._walk(vectors[nodes], beam_width)
        graph.edges[nodes, :degree] = robust_prune(
            vectors, nodes, expanded, degree, alpha
        )
        _add_reverse_edges(graph, nodes, degree, alpha)
        n_inserted += len(nodes)
        graph = graph._replace(entries=order[: min(n_inserted, _N_ENTRY_POINTS)])

    overfull_nodes = np.flatnonzero(graph.edges[:, degree] != NO_NODE)
    _reprune_edges(graph, overfull_nodes, graph.edges[overfull_nodes], degree, alpha)
    edges = np.ascontiguousarray(graph.edges[:, :degree])
    return Graph(vectors, edges, _extend_entry_points(edges, graph.entries))


def _add_reverse_edges(
    graph: Graph, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add edges from the new nodes' neighbours back to them, and prune any adjacency rows that overflow."""
    row, slot = np.nonzero(graph.edges[nodes] != NO_NODE)
    by_target = np.argsort(graph.edges[nodes[row], slot], kind="stable")
    sources = nodes[row[by_target]]
    targets, first_idx, row = np.unique(
        graph.edges[sources, slot[by_target]], return_index=True, return_inverse=True
    )
    slot = (
        (graph.edges[targets] != NO_NODE).sum(axis=1)[row]
        + np.arange(len(sources))
        - first_idx[row]
    )

    capacity = graph.edges.shape[1]
    extended = np.full((len(targets), max(slot.max(), capacity) + 1), NO_NODE, np.int32)
    extended[:, :capacity] = graph.edges[targets]
    extended[row, slot] = sources
    graph.edges[targets] = extended[:, :capacity]
    has_overflow = extended[:, capacity] != NO_NODE
    _reprune_edges(graph, targets[has_overflow], extended[has_overflow], degree, alpha)


def _reprune_edges(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> None:
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        graph.edges[nodes[batch], :degree] = robust_prune(
            graph.vectors, nodes[batch], candidates[batch], degree, alpha
        )
    graph.edges[nodes, degree:] = NO_NODE


def _extend_entry_points(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return `entries` extended with enough entry points to make every node reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entries
    visited[NO_NODE] = True
    while True:
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
        if visited.all():
            return entries
        frontier = np.array([visited.argmin()], np.int32)
        entries = np.concatenate([entries, frontier])
