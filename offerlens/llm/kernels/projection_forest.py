"""Maximum inner product search over one shard of vectors, using a forest of random-projection trees."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa

FOREST_SCHEMA = "dimensions int, shard long, forest binary"
MATCH_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_CALIBRATION_PROBES = 64

# Number of queries batched into one tree traversal. Each query has its own priority queue.
_QUERIES_PER_DESCENT = 16

# Candidates are scored in chunks of this size so that their vectors stay in the CPU cache.
_BYTES_PER_PRODUCT = 2**18


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of balanced trees in which each node splits its vectors at the median of a random projection.

    The split direction starts as the line through two randomly sampled vectors, and is then refined to connect
    the centroids of the two halves, which splits fewer clusters. Vectors are scaled into the unit ball and
    lifted onto the sphere with one extra coordinate, so the nearest neighbour is the one with the largest
    inner product (Bachrach et al., 2014). Vectors are deduplicated, and stored as float32 if that is lossless.

    ids, vector_of   each row's id, and the index of its vector in the deduplicated `vectors`
    planes           per tree and node, a unit normal followed by the negated split threshold.
                     Node n has children 2n and 2n + 1
    leaves           per tree and leaf, vector indices; a leaf that is one short is padded by repeating an index
    leaves_to_visit  number of leaves visited per search
    """

    ids: np.ndarray
    vector_of: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    leaves: np.ndarray
    leaves_to_visit: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Self:
        """Build a forest. Searches visit every leaf until it is tuned with `calibrated`."""
        vectors, vector_of = np.unique(vectors, axis=0, return_inverse=True)
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        depth = max(0, math.ceil(math.log2(len(vectors) / leaf_size)))
        planes, leaves = zip(
            *(_build_tree(augmented, depth, rng) for _ in range(trees)), strict=True
        )
        return cls(
            ids,
            vector_of,
            _downcast_if_lossless(vectors),
            np.float32(planes),
            np.int32(leaves),
            trees * 2**depth,
        )

    def calibrated(
        self, neighbours: int, recall: float, rng: np.random.Generator
    ) -> Self:
        """Return a forest with `leaves_to_visit` tuned to reach `recall` on a sample of the shard's own vectors."""
        if len(self.vectors) <= 2 * neighbours:
            return self
        leaves_needed = []
        vectors = np.asarray(self.vectors, float)
        probes = rng.permutation(len(vectors))[:_CALIBRATION_PROBES]
        for probe, leaves in zip(
            probes, self.promising_leaves(vectors[probes], len(vectors)), strict=True
        ):
            scores = vectors @ vectors[probe]
            scores[probe] = -np.inf
            missing = np.zeros(len(scores), bool)
            missing[np.argpartition(-scores, neighbours)[:neighbours]] = True
            for num_visited, leaf in enumerate(leaves, 1):
                leaves_needed += [num_visited] * np.count_nonzero(missing[leaf])
                missing[leaf] = False
                if not missing.any():
                    break
        return replace(
            self,
            leaves_to_visit=int(np.quantile(leaves_needed, recall, method="higher")),
        )

    def promising_leaves(
        self, queries: Iterable[np.ndarray], min_vectors: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's best leaves in order: at least `leaves_to_visit`, and enough to hold `min_vectors`."""
        trees, _, leaf_size = self.leaves.shape
        # At least one tree contributes count / trees of the leaves, and leaves of the same tree are disjoint.
        count = max(
            int(self.leaves_to_visit),
            trees * math.ceil(min_vectors / max(1, leaf_size - 1)),
        )
        for batch in batched(queries, _QUERIES_PER_DESCENT):
            yield from self._leaves_by_promise(batch, count)

    def candidates(
        self, query: np.ndarray, min_vectors: int, leaves: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the rows in the best `leaves`, visiting more leaves if needed to reach `min_vectors` vectors."""
        leaves = (
            next(self.promising_leaves([query], min_vectors))
            if leaves is None
            else leaves
        )
        found = np.zeros(len(self.vectors), bool)
        extra_leaves = iter(leaves[self.leaves_to_visit :])
        found[leaves[: self.leaves_to_visit]] = True
        while np.count_nonzero(found) < min(min_vectors, len(found)):
            found[next(extra_leaves)] = True
        return np.flatnonzero(found.take(self.vector_of))

    def shortlists(
        self, queries: Iterable[np.ndarray], count: int
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the candidate rows that may contain the top `count` ids."""
        for batch in batched(queries, _QUERIES_PER_DESCENT):
            batch_leaves = self.promising_leaves(batch, count)
            candidates = [
                self.candidates(query, count, leaves)
                for query, leaves in zip(batch, batch_leaves, strict=True)
            ]
            for query, rows, approx_scores in zip(
                batch, candidates, self._rough_scores(batch, candidates), strict=True
            ):
                yield self.contenders(query, rows, count, approx_scores)

    def contenders(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        count: int,
        approx_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Prune rows that cannot contain the top `count` ids, using `approx_scores` and a rounding error bound."""
        approx_scores = (
            self._rough_scores([query], [rows])[0]
            if approx_scores is None
            else approx_scores
        )
        min_rows = count * self._most_rows_per_id
        finfo = np.finfo(approx_scores.dtype)
        bound = self._extents @ np.abs(query)
        if len(rows) <= min_rows or bound > finfo.max / 2:
            return rows
        # No partial sum exceeds `bound`, so this covers all rounding and underflow in approximate and exact scores.
        max_error = (len(query) + 1) * (finfo.eps * bound + finfo.tiny)
        return rows[
            approx_scores
            >= np.partition(approx_scores, -min_rows)[-min_rows] - 2 * max_error
        ]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Unlike matmul, einsum sums every row the same way, so equal vectors tie."""
        chunks = self._vectors_in_parts(rows)
        return np.concatenate(
            [np.einsum("ij,j->i", np.asarray(chunk, float), query) for chunk in chunks]
        )

    def _rough_scores(
        self, queries: Sequence[np.ndarray], candidates: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Compute fast approximate scores for each query's candidates, fetching shared rows only once."""
        mask = np.zeros(len(self.ids), bool)
        query_matrix = _downcast_if_lossless(np.stack(queries))
        for rows in candidates:
            mask[rows] = True
        with np.errstate(over="ignore", invalid="ignore"):
            products = np.hstack(
                [
                    query_matrix @ chunk.T
                    for chunk in self._vectors_in_parts(np.flatnonzero(mask))
                ]
            )
        column_index = np.cumsum(mask) - 1
        return [
            scores.take(column_index.take(rows))
            for scores, rows in zip(products, candidates, strict=True)
        ]

    def _vectors_in_parts(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        indices = self.vector_of[rows]
        step = math.ceil(_BYTES_PER_PRODUCT / self.vectors[0].nbytes)
        return (
            self.vectors.take(indices[start : start + step], axis=0)
            for start in range(0, len(rows), step)
        )

    @cached_property
    def _extents(self) -> np.ndarray:
        return np.maximum(self.vectors.max(axis=0), -self.vectors.min(axis=0)).astype(
            float
        )

    @cached_property
    def _most_rows_per_id(self) -> int:
        return int(np.unique_counts(self.ids).counts.max())

    def _leaves_by_promise(
        self, queries: Sequence[np.ndarray], count: int
    ) -> Iterator[np.ndarray]:
        """Return each query's top `count` leaves, using a single priority queue across all trees.

        A node's cost is the sum of the squared margins crossed on the path to it. Its near child inherits that cost,
        so every node leads to a leaf of equal cost. The search can therefore expand all queued nodes at once, level
        by level, and keep only the best `count`. Ties are broken by tree, then by the last far child on the path.
        """
        trees, first_leaf, _ = self.leaves.shape
        # With a few thousand nodes per shard, one matrix product per tree is cheaper than gathering visited nodes.
        margins = (
            self.planes[:, None]
            @ np.float32([_augment_query(query) for query in queries])[:, :, None]
        )
        query, tree = np.arange(len(queries))[:, None], np.tile(
            np.arange(trees), (len(queries), 1)
        )
        cost, node, last_far_child = (
            np.zeros(tree.shape),
            np.ones_like(tree),
            np.ones_like(tree),
        )
        for _ in range(int(math.log2(first_leaf))):
            margin = margins[tree, query, node, 0].astype(float)
            child = 2 * node + (margin > 0)
            near, far = (cost, tree, child, last_far_child), (
                cost + margin * margin,
                tree,
                child ^ 1,
                child ^ 1,
            )
            queue = [np.hstack(sides) for sides in zip(near, far, strict=True)]
            cost, tree, node, last_far_child = _top_k_with_ties(queue, count)
        top = query, np.lexsort((last_far_child, tree, cost))[:, :count]
        all_leaves = self.leaves.reshape(trees * first_leaf, -1)
        return (
            all_leaves.take(leaf_ids, axis=0)
            for leaf_ids in tree[top] * first_leaf + node[top] - first_leaf
        )

    def to_bytes(self) -> bytes:
        """Serialize the forest as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(
            archive, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast the values to float32 if that is lossless; otherwise return them unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _augment_query(query: np.ndarray) -> np.ndarray:
    """Normalize the query, then append 0 for the extra coordinate and 1 for the hyperplane's bias term."""
    query = query / np.abs(query).max()
    return np.append(query / np.linalg.norm(query), [0, 1])


def _top_k_with_ties(queue: list[np.ndarray], count: int) -> list[np.ndarray]:
    """Filter parallel arrays (one row per query) to the `count` entries lowest in the first array, including ties."""
    priority = queue[0]
    if priority.shape[1] <= count:
        return queue
    cutoff = np.partition(priority, count - 1)[:, [count - 1]]
    count_with_ties = (priority <= cutoff).sum(axis=1).max()
    top_indices = np.argpartition(priority, count_with_ties - 1)[:, :count_with_ties]
    return [np.take_along_axis(values, top_indices, axis=1) for values in queue]


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    planes = np.zeros((2**depth, points.shape[1] + 1))
    members = {1: np.arange(len(points))}
    for node in range(1, 2**depth):
        indices = members.pop(node)
        pivot_a, pivot_b = points[rng.choice(indices, 2, replace=False)]
        node_points = points[indices]
        half = len(indices) // 2
        order = (node_points @ (pivot_a - pivot_b)).argsort()
        normal = node_points[order[half:]].mean(axis=0) - node_points[
            order[:half]
        ].mean(axis=0)
        normal /= np.linalg.norm(normal) or 1
        projections = node_points @ normal
        order = projections.argsort()
        planes[node] = np.append(
            normal, -projections[order[half - 1 : half + 1]].mean()
        )
        members[2 * node], members[2 * node + 1] = (
            indices[order[:half]],
            indices[order[half:]],
        )
    return planes, [
        np.resize(leaf, math.ceil(len(points) / 2**depth)) for leaf in members.values()
    ]


def index_shard(
    rows: pa.Table,
    trees: int,
    leaf_size: int,
    neighbours: int,
    recall: float,
    seed: int,
) -> pa.Table:
    """Build a calibrated forest from rows (dimensions, shard, vec_id, vector) and return it as a single row."""
    rng = np.random.default_rng([seed, rows["shard"][0].as_py()])
    forest = ProjectionForest.grow(
        *_extract_ids_and_vectors(rows), trees, leaf_size, rng
    ).calibrated(neighbours, recall, rng)
    return (
        rows.select(["dimensions", "shard"])
        .slice(0, 1)
        .append_column("forest", [[forest.to_bytes()]])
    )


def search_shard(queries: pa.Table, shard: pa.Table, neighbours: int) -> pa.Table:
    """Return the top matches for a block of queries, ranking the forest's candidates by exact inner product."""
    matches = []
    if len(queries) and len(shard):
        forest = ProjectionForest.from_bytes(shard["forest"][0].as_py())
        ids, vectors = _extract_ids_and_vectors(queries)
        for query_id, query, rows in zip(
            ids, vectors, forest.shortlists(vectors, neighbours + 1), strict=True
        ):
            matches.append(
                _top_k_matches(
                    query_id, forest.ids[rows], forest.scores(query, rows), neighbours
                )
            )
    return _matches_to_table(matches)


def scan_shard(queries: pa.Table, shard: pa.Table, neighbours: int) -> pa.Table:
    """Return the top matches for a block of queries by brute force, scoring every row in the shard."""
    matches = []
    if len(queries) and len(shard):
        forest = ProjectionForest.from_bytes(shard["forest"][0].as_py())
        all_rows = np.arange(len(forest.ids))
        for query_id, query in zip(*_extract_ids_and_vectors(queries), strict=True):
            matches.append(
                _top_k_matches(
                    query_id, forest.ids, forest.scores(query, all_rows), neighbours
                )
            )
    return _matches_to_table(matches)


def _top_k_matches(
    query_id: int, ids: np.ndarray, scores: np.ndarray, count: int
) -> dict:
    """Return the top `count` distinct ids by score, excluding the query's own id. Ties go to the smaller id."""
    not_self = ids != query_id
    ids = ids[not_self]
    scores = scores[not_self]
    shortlist_size = count
    while True:
        cutoff = (
            np.partition(scores, -shortlist_size)[-shortlist_size]
            if shortlist_size < len(ids)
            else -np.inf
        )
        top = np.flatnonzero(scores >= cutoff)
        top = top[np.lexsort((ids[top], -scores[top]))]
        top = top[np.sort(np.unique(ids[top], return_index=True)[1])][:count]
        if len(top) == count or shortlist_size >= len(ids):
            return {"query_id": query_id, "vec_ids": ids[top], "scores": scores[top]}
        shortlist_size *= 4


def _extract_ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _matches_to_table(matches: list[dict]) -> pa.Table:
    column_types = {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(matches, pa.schema(column_types))
