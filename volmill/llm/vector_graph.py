"""Build and search a flat proximity graph over one task's shard of unit vectors.

Implements the Vamana graph from Subramanya et al., "DiskANN" (2019), with vertices inserted in batches. A graph is
stored as a matrix with one row of neighbours per vertex, padded with -1.
"""

import numpy as np

from volmill.llm.arrays import is_new, lengths_to_offsets, parent_indices, concat_ranges

N_MEDOIDS = 8
# An edge is pruned if an already selected neighbour is closer to its target by at least this factor.
ALPHA = 1.2
ROW_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 8192


def centroids(
    vectors: np.ndarray, n_clusters: int, max_cosine: float, n_iter: int = 4
) -> np.ndarray:
    """Run spherical k-means, seeded with the first well-separated vectors so that a dense group gets one centroid."""

    def select_separated(candidates: np.ndarray) -> np.ndarray:
        selected = []
        while len(candidates) and len(selected) < n_clusters:
            selected.append(candidates[0])
            candidates = candidates[1:][candidates[1:] @ candidates[0] < max_cosine]
        return np.array(selected)

    centres = select_separated(vectors)
    for _ in range(n_iter):
        is_member = (vectors @ centres.T).argmax(axis=1) == np.arange(len(centres))[
            :, None
        ]
        sums = is_member.astype(vectors.dtype) @ vectors + 1e-3 * centres
        centres = select_separated(sums / np.linalg.norm(sums, axis=1, keepdims=True))
    return centres


def medoids(vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return the vertices nearest to a few centroids, for use as search entry points."""
    return np.unique(
        (centroids(vectors, N_MEDOIDS, max_cosine) @ vectors.T).argmax(axis=1)
    )


def pair_cosines(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise cosine similarity of ``left[left_idx]`` and ``right[right_idx]``."""
    cosines = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        cosines[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return cosines


def _cosines(
    queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return np.where(
        candidates >= 0, (vectors[candidates] @ queries[:, :, None])[:, :, 0], -np.inf
    )


def greedy_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``beam_width`` nearest vertices and their cosine similarities by best-first beam search."""
    candidates = np.full((len(queries), max(beam_width, len(entry_points))), -1)
    candidates[:, : len(entry_points)] = entry_points
    cosines = _cosines(queries, vectors, candidates)
    in_frontier = candidates >= 0
    is_visited = np.zeros((len(queries), len(vectors) + 1), bool)
    is_visited[:, [*entry_points, -1]] = True
    while len(active := np.flatnonzero(in_frontier.any(axis=1))):
        best = np.where(in_frontier[active], cosines[active], -np.inf).argmax(axis=1)
        in_frontier[active, best] = False
        neighbours = graph[candidates[active, best]]
        neighbours[is_visited[active[:, None], neighbours]] = -1
        is_visited[active[:, None], neighbours] = True
        merged_cosines = np.hstack(
            [cosines[active], _cosines(queries[active], vectors, neighbours)]
        )
        top_k = np.argpartition(-merged_cosines, candidates.shape[1] - 1)[
            :, : candidates.shape[1]
        ]
        cosines[active] = np.take_along_axis(merged_cosines, top_k, 1)
        candidates[active] = np.take_along_axis(
            np.hstack([candidates[active], neighbours]), top_k, 1
        )
        in_frontier[active] = np.take_along_axis(
            np.hstack([in_frontier[active], neighbours >= 0]), top_k, 1
        )
    return candidates, cosines


def robust_prune(
    vertices: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select each vertex's edges nearest first, pruning candidates that are much closer to a selected neighbour."""
    distances = 1 - _cosines(vectors[vertices], vectors, candidates)
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    edges = np.full((len(vertices), max_degree), -1)
    rows = np.arange(len(vertices))
    for slot in range(max_degree):
        nearest = distances.argmin(axis=1)
        edges[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distances[ALPHA**2 * pairwise_distances[rows, nearest] <= distances] = np.inf
        distances[rows, nearest] = np.inf
    return edges


def adjacency(
    sources: np.ndarray, targets: np.ndarray, n_vertices: int, max_degree: int
) -> np.ndarray:
    """Build a graph from an edge list, keeping the first ``max_degree`` edges of each vertex."""
    order = np.argsort(sources, kind="stable")
    slots = concat_ranges(0, np.bincount(sources, minlength=n_vertices))
    graph = np.full((n_vertices, max_degree), -1)
    in_bounds = slots < max_degree
    graph[sources[order][in_bounds], slots[in_bounds]] = targets[order][in_bounds]
    return graph


def build_graph(
    vectors: np.ndarray, entry_points: np.ndarray, max_degree: int, beam_width: int
) -> np.ndarray:
    """Insert vertices in growing batches: search for candidate neighbours, prune them, then add and prune reverse edges."""
    graph = np.full((len(vectors), max_degree), -1)
    order = np.concatenate(
        [entry_points, np.setdiff1d(np.arange(len(vectors)), entry_points)]
    )
    n_inserted = 1
    while len(
        new_vertices := order[n_inserted : n_inserted + min(n_inserted, ROW_BATCH_SIZE)]
    ):
        candidates, _ = greedy_search(
            vectors[new_vertices], vectors, graph, entry_points[:n_inserted], beam_width
        )
        graph[new_vertices] = robust_prune(
            new_vertices, vectors, candidates, max_degree
        )
        sources, slots = np.nonzero(graph[new_vertices] >= 0)
        reverse_edges = adjacency(
            graph[new_vertices[sources], slots],
            new_vertices[sources],
            len(vectors),
            max_degree,
        )
        affected = np.flatnonzero(reverse_edges[:, 0] >= 0)
        for batch in np.split(
            affected, range(ROW_BATCH_SIZE, len(affected), ROW_BATCH_SIZE)
        ):
            graph[batch] = robust_prune(
                batch,
                vectors,
                np.hstack([graph[batch], reverse_edges[batch]]),
                max_degree,
            )
        n_inserted += len(new_vertices)
    return graph


def _to_undirected(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the CSR offsets and neighbours of the undirected graph, in which pruning leaves no vertex unreachable."""
    sources, slots = np.nonzero(graph >= 0)
    targets = graph[sources, slots]
    edge_keys = np.sort(
        np.concatenate([sources * len(graph) + targets, targets * len(graph) + sources])
    )
    sources, targets = np.divmod(edge_keys[is_new(edge_keys)], len(graph))
    return lengths_to_offsets(np.bincount(sources, minlength=len(graph))), targets


def range_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (query, vertex) index pairs with a cosine similarity of at least ``min_cosine``.

    Greedy search finds the initial matches. These are expanded breadth-first until no new vertex is in range, so the
    number of results is not limited by the beam width.
    """
    candidates, cosines = greedy_search(
        queries, vectors, graph, entry_points, beam_width
    )
    query_idx, slots = np.nonzero(cosines >= min_cosine)
    vertex_idx, (offsets, neighbours) = candidates[query_idx, slots], _to_undirected(
        graph
    )
    is_visited = np.zeros((len(queries), len(vectors)), bool)
    pairs = [(query_idx, vertex_idx)]
    is_visited[query_idx, vertex_idx] = True
    while len(query_idx):
        degrees = offsets[vertex_idx + 1] - offsets[vertex_idx]
        was_visited = is_visited.copy()
        for start in range(0, len(query_idx), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            is_visited[
                query_idx[batch][parent_indices(degrees[batch])],
                neighbours[concat_ranges(offsets[vertex_idx[batch]], degrees[batch])],
            ] = True
        query_idx, vertex_idx = np.nonzero(is_visited & ~was_visited)
        in_range = pair_cosines(queries, query_idx, vectors, vertex_idx) >= min_cosine
        query_idx = query_idx[in_range]
        vertex_idx = vertex_idx[in_range]
        pairs.append((query_idx, vertex_idx))
    return tuple(map(np.concatenate, zip(*pairs)))
