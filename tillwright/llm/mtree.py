"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) over the vectors of one shard, stored as a table of entries.

The inner product is not a metric, so each vector is augmented with one extra component (`lift`) that gives all vectors
the same norm. Maximum inner product search then reduces to nearest neighbour search by Euclidean distance.

A page is the set of entries with the same `page` number, and page 0 is the root. Leaf entries are the indexed vectors.
Routing entries point to a `child` page, whose whole subtree lies within `radius` of the entry's vector. Every entry
stores `parent_distance`, its distance to the routing vector of its own page.
"""

import heapq
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwright.llm.batches import ragged_indices

# Distances are square roots of differences and lose precision, so bounds are relaxed by this fraction of the norms.
_ROUNDING_TOLERANCE = 1e-6


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating rows to `width` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[ragged_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


def _partition_points(points: np.ndarray, max_clusters: int) -> list[np.ndarray]:
    """Cluster equal-norm points into at most `max_clusters` groups with k-means, or split evenly if badly skewed."""
    centroids = points[np.linspace(0, len(points) - 1, max_clusters).astype(int)]
    for _ in range(4):
        labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
        groups = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.stack([points[group].mean(axis=0) for group in groups])
    if max(map(len, groups)) > 0.9 * len(points):
        return np.array_split(np.concatenate(groups), max_clusters)
    return groups


def bulk_load(rows: pa.Table, page_size: int) -> pa.Table:
    """Build the tree's entry table top-down from rows with `vec_id` and `vector` columns."""
    rows = rows.sort_by("vec_id")
    vectors = to_matrix(rows["vector"])
    squared_norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])

    def compute_distances(members: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[pivot], axis=1)

    pages = []
    pending = deque([(np.arange(len(rows)), 0)])
    while pending:
        members, parent = pending.popleft()
        entries, children, radii = (
            members,
            np.full(len(members), -1),
            np.zeros(len(members)),
        )
        if len(members) > page_size:
            fanout = min(page_size, 3 * len(members) // (2 * page_size) + 1)
            groups = [
                members[group] for group in _partition_points(points[members], fanout)
            ]
            entries = np.array(
                [
                    group[(points[group] @ points[group].mean(axis=0)).argmax()]
                    for group in groups
                ]
            )
            radii = np.array(
                [
                    compute_distances(group, pivot).max()
                    for group, pivot in zip(groups, entries)
                ]
            )
            children = len(pages) + len(pending) + 1 + np.arange(len(groups))
            pending.extend(zip(groups, entries))
        parent_distances = (
            compute_distances(entries, parent) if pages else np.zeros(len(entries))
        )
        pages.append(
            (
                entries,
                np.full(len(entries), len(pages)),
                children,
                radii,
                parent_distances,
            )
        )
    entries, *columns = map(np.concatenate, zip(*pages))
    tree = rows.take(entries).append_column("lift", pa.array(points[entries, -1]))
    for name, column in zip(("page", "child", "radius", "parent_distance"), columns):
        tree = tree.append_column(name, pa.array(column))
    return tree


class MTree:
    """Top-k search over the entries built by `bulk_load`. `computed` counts the inner products evaluated so far."""

    def __init__(self, entries: pa.Table) -> None:
        entries = entries.sort_by("page")
        self.vectors = to_matrix(entries["vector"])
        self.integral = pa.types.is_integer(entries["vector"].type.value_type)
        self.ids, self.children, self.radii, self.to_parent, lifts, pages = (
            entries[name].to_numpy()
            for name in ("vec_id", "child", "radius", "parent_distance", "lift", "page")
        )
        self.edges = np.searchsorted(pages, np.arange(pages[-1] + 2))
        self.square = (self.vectors[0] ** 2).sum() + lifts[0] ** 2
        self.computed = 0

    def neighbourhoods(self, queries: np.ndarray) -> np.ndarray:
        """Return the nearest root entry for each query. Queries that share one tend to visit the same pages."""
        return (queries @ self.vectors[: self.edges[1]].T).argmax(axis=1)

    def _scores(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Compute row-wise inner products. They are exact for integers, and independent of batching for floats."""
        dtype = np.int64 if self.integral else np.float64
        return (queries.astype(dtype) * self.vectors[entries].astype(dtype)).sum(axis=1)

    def _candidates(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, entry) index pairs that cover each query's `k` nearest neighbours, including ties.

        All queries share one priority queue of pages, ordered by lower bound, so each page is read at most once.
        """
        squared_norm_sums = (queries**2).sum(axis=1) + self.square
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(squared_norm_sums)
        top_distances = np.full((len(queries), k), np.inf)
        search_radii = np.full(len(queries), np.inf)
        queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), np.inf)]
        candidates = []
        while queue:
            _, page, active, pivot_distances, radius = heapq.heappop(queue)
            # A query's search radius may have shrunk since this page was enqueued.
            in_range = pivot_distances - radius <= search_radii[active]
            active = active[in_range]
            pivot_distances = pivot_distances[in_range]
            entries = np.arange(*self.edges[page : page + 2])
            # Prune with the triangle inequality on the two known distances, which needs no inner products.
            feasible = (
                np.abs(pivot_distances[:, None] - self.to_parent[entries])
                - self.radii[entries]
                <= search_radii[active, None]
            )
            active = active[feasible.any(axis=1)]
            entries = entries[feasible.any(axis=0)]
            if not len(active):
                continue
            self.computed += len(active) * len(entries)
            distances = np.sqrt(
                np.maximum(
                    squared_norm_sums[active, None]
                    - 2 * queries[active] @ self.vectors[entries].T,
                    0,
                )
            )
            if self.children[entries[0]] >= 0:
                for entry, entry_distances in zip(entries, distances.T):
                    lower_bounds = entry_distances - self.radii[entry]
                    if (should_visit := lower_bounds <= search_radii[active]).any():
                        item = (
                            self.children[entry],
                            active[should_visit],
                            entry_distances[should_visit],
                            self.radii[entry],
                        )
                        heapq.heappush(queue, (lower_bounds[should_visit].min(), *item))
                continue
            if excluded_ids is not None:
                distances[excluded_ids[active, None] == self.ids[entries]] = np.nan
            rows, columns = np.nonzero(distances <= search_radii[active, None])
            candidates.append(
                (active[rows], entries[columns], distances[rows, columns])
            )
            rows = np.unique(rows)
            updated = active[rows]
            top_distances[updated] = np.partition(
                np.hstack([top_distances[updated], distances[rows]]), k - 1
            )[:, :k]
            search_radii[updated] = top_distances[updated, k - 1] + tolerance[updated]
        query_indices, entries, distances = map(np.concatenate, zip(*candidates))
        within_radius = distances <= search_radii[query_indices]
        return query_indices[within_radius], entries[within_radius]

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, vector id and score of each query's top `k`, omitting its id in `excluded_ids`."""
        query_indices, entries = self._candidates(queries, excluded_ids, k)
        chunks = np.array_split(
            np.arange(len(query_indices)),
            len(query_indices) * queries.shape[1] // (1 << 18) + 1,
        )
        scores = np.concatenate(
            [
                self._scores(queries[query_indices[chunk]], entries[chunk])
                for chunk in chunks
            ]
        )
        order = np.lexsort((self.ids[entries], -scores, query_indices))
        top_k = order[ragged_indices(np.bincount(query_indices))[1] < k]
        return query_indices[top_k], self.ids[entries[top_k]], scores[top_k]
