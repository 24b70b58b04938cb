"""Proximity graph construction and beam search for a single shard of vectors.

The directed graph uses robust pruning from Subramanya et al., "DiskANN" (2019). Edges connect
vectors with high cosine similarity, and search traverses them to maximize the inner product. Both
search and pruning are vectorized over batches. In a graph of ``n`` nodes, index ``n`` is a sentinel
meaning "no node".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4
_NUM_RANDOM_ENTRY_POINTS = 32
_NUM_HIGH_NORM_ENTRY_POINTS = 96


@dataclass(frozen=True)
class PruningConfig:
    """Maximum out-degree, beam width for candidate search, and pruning relaxation factor."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


@dataclass(frozen=True)
class ProximityGraph:
    """Adjacency lists (``edges``) and entry points (``entries``) that reach every node."""

    edges: np.ndarray
    entries: np.ndarray


def build_graph(vectors: np.ndarray, pruning: PruningConfig) -> ProximityGraph:
    """Insert non-zero ``vectors`` in random order, finding their neighbors by greedy search."""
    num_nodes, degree = len(vectors), pruning.degree
    points = scale_and_pad(_normalize_vectors(vectors))
    bias = -0.5 * np.square(points).sum(axis=1)
    insert_order = np.random.default_rng(0).permutation(num_nodes)
    # Allocate twice the degree so that a node can accumulate reverse edges between prunes.
    edges = np.full((num_nodes + 1, 2 * degree), num_nodes, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        for batch in _batch_slices(len(nodes)):
            edges[nodes[batch], :degree] = _robust_prune(
                points, nodes[batch], candidates[batch], pruning
            )
        edges[nodes, degree:] = num_nodes

    num_inserted = 1
    while num_inserted < num_nodes:
        nodes = insert_order[
            num_inserted : num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 4)
        ]
        partial_graph = ProximityGraph(
            edges, insert_order[: min(num_inserted, _NUM_RANDOM_ENTRY_POINTS)]
        )
        prune(
            nodes,
            _greedy_search(partial_graph, points, bias, points[nodes], pruning.beam)[1],
        )
        rows, columns = np.nonzero(edges[nodes] < num_nodes)
        pending_edges = np.column_stack([edges[nodes][rows, columns], nodes[rows]])
        while len(pending_edges):
            pending_edges = _append_edges(edges, pending_edges)
            full_nodes = np.unique(pending_edges[:, 0])
            prune(full_nodes, edges[full_nodes])
        num_inserted += len(nodes)
    over_degree_nodes = np.flatnonzero(edges[:, degree] < num_nodes)
    prune(over_degree_nodes, edges[over_degree_nodes])
    # High-norm vectors can score best even for dissimilar queries, so add them as entry points.
    high_norm_nodes = np.argsort(-np.linalg.norm(scale_and_pad(vectors)[:-1], axis=1))[
        :_NUM_HIGH_NORM_ENTRY_POINTS
    ]
    edges, entry_points = edges[:, :degree], np.union1d(
        insert_order[:_NUM_RANDOM_ENTRY_POINTS], high_norm_nodes
    )
    return ProximityGraph(
        edges, np.union1d(entry_points, _find_unreachable_nodes(edges, entry_points))
    )


def beam_search(
    graph: ProximityGraph, points: np.ndarray, queries: np.ndarray, beam: int
) -> Iterator[np.ndarray]:
    """Yield up to ``beam`` nodes with a high inner product for each query.

    The search is exhaustive if ``beam`` is at least the number of nodes.
    """
    bias = np.zeros(len(points), np.float32)
    unit_queries = _normalize_vectors(queries).astype(np.float32)
    for batch in _batch_slices(len(queries)):
        for nodes in _greedy_search(graph, points, bias, unit_queries[batch], beam)[0]:
            yield nodes[nodes < len(points) - 1]


def scale_and_pad(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors to fit in float32 and append a zero row for the sentinel node."""
    return np.pad(vectors / np.abs(vectors).max(), [(0, 1), (0, 0)]).astype(np.float32)


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _BATCH_SIZE) for start in range(0, count, _BATCH_SIZE)]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _greedy_search(
    graph: ProximityGraph,
    points: np.ndarray,
    bias: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily maximize ``query . point + bias``. Return the final beam and the expanded nodes."""
    sentinel = len(points) - 1
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points)), bool)
    seen[:, graph.entries] = True
    nodes = np.full((len(queries), max(beam, _EXPANSIONS_PER_STEP)), sentinel)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    is_open = np.zeros(nodes.shape, bool)
    candidates = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while True:
        candidate_scores = (points[candidates] @ queries[:, :, None])[:, :, 0] + bias[
            candidates
        ]
        scores = np.hstack(
            [scores, np.where(candidates < sentinel, candidate_scores, -np.inf)]
        )
        top_indices = np.argpartition(scores, candidates.shape[1], axis=1)[
            :, candidates.shape[1] :
        ]
        scores = scores[rows, top_indices]
        nodes = np.hstack([nodes, candidates])[rows, top_indices]
        is_open = np.hstack([is_open, candidates < sentinel])[rows, top_indices]
        if not is_open.any():
            return nodes, np.hstack(expanded)
        priority = np.where(is_open, -scores, np.inf)
        to_expand = np.argpartition(priority, _EXPANSIONS_PER_STEP - 1, axis=1)[
            :, :_EXPANSIONS_PER_STEP
        ]
        expanded.append(
            np.where(is_open[rows, to_expand], nodes[rows, to_expand], sentinel)
        )
        is_open[rows, to_expand] = False
        unseen = []
        for neighbors in graph.edges[expanded[-1].T]:
            unseen.append(np.where(seen[rows, neighbors], sentinel, neighbors))
            seen[rows, neighbors] = True
        candidates = np.sort(np.hstack(unseen), axis=1)
        candidates = candidates[:, : (candidates < sentinel).sum(axis=1).max()]


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    pruning: PruningConfig,
) -> np.ndarray:
    """Select up to ``degree`` neighbors for each node using robust pruning.

    Repeatedly keeps the nearest remaining candidate and discards the candidates that are at least
    ``alpha`` times closer to it than to the node.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    offsets = points[candidates] - points[nodes, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = np.einsum("nii->ni", dot_products)
    remaining = np.where(candidates < sentinel, sq_dists, np.inf)
    neighbors = np.empty((len(nodes), pruning.degree), np.int32)
    for slot in range(pruning.degree):
        nearest = remaining.argmin(axis=1)
        neighbors[:, slot] = np.where(
            remaining[rows, nearest] < np.inf, candidates[rows, nearest], sentinel
        )
        sq_dists_to_nearest = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * dot_products[rows, nearest]
        )
        remaining[pruning.alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
    return neighbors


def _append_edges(edges: np.ndarray, new_edges: np.ndarray) -> np.ndarray:
    """Append ``(source, target)`` edges in place and return those that did not fit."""
    new_edges = new_edges[np.argsort(new_edges[:, 0], kind="stable")]
    sources = new_edges[:, 0]
    rank_in_source = np.arange(len(new_edges)) - np.searchsorted(sources, sources)
    slots = (edges[sources] < len(edges) - 1).sum(axis=1) + rank_in_source
    fits = slots < edges.shape[1]
    edges[sources[fits], slots[fits]] = new_edges[fits, 1]
    return new_edges[~fits]


def _find_unreachable_nodes(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges), bool)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return np.flatnonzero(~visited[:-1])
