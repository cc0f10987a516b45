"""Vectorized matrix operations on the batches of points in a Spark task.

All executor-side Python code is in this module. It is pickled by value with each task, so
executors need NumPy and Arrow installed, but not this package.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Rows per matrix operation: small enough for the distances to 1,000 centroids to fit in the CPU cache.
BLOCK_ROWS = 1024

# Silhouette scoring makes several passes over the distances to thousands of cells, so process them in chunks of this size.
_CELLS_PER_PRODUCT = 128


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def _to_arrow(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def make_partition_aggregator(aggregate_block: Callable[..., np.ndarray]) -> Callable:
    """Return a `mapInArrow` function that sums `aggregate_block(*columns)` into one row per non-empty partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            columns = [_to_numpy(column) for column in batch.columns]
            for start in range(0, len(batch), BLOCK_ROWS):
                block_total = aggregate_block(
                    *(column[start : start + BLOCK_ROWS] for column in columns)
                )
                total = block_total if total is None else total + block_total
        if total is not None:
            yield pa.record_batch({"total": _to_arrow(total.reshape(1, -1))})

    return aggregate_partition


def project_vector(
    vector: Column, origin: np.ndarray, components: np.ndarray
) -> Column:
    """Subtract `origin` from an array column and project the result onto `components` (one per row)."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum gives identical rows identical results regardless of their position in the batch.
        return _to_arrow(
            np.einsum("if,cf->ic", _to_numpy(vectors) - origin, components)
        )

    return project(vector)


def find_nearest_centre_per_set(
    point: Column | str,
    centre_sets: Sequence[np.ndarray],
    offsets: np.ndarray | int = 0,
) -> Column:
    """Return the index of the point's nearest centroid in each set, plus that set's entry in `offsets`."""

    @arrow_udf("array<int>")
    def find_nearest(points: pa.Array) -> pa.Array:
        points_t = _to_numpy(points).T.copy()
        nearest_indices = np.empty((len(points), len(centre_sets)), int)
        for set_index, centroids in enumerate(centre_sets):
            nearest_indices[:, set_index] = _squared_distances(
                points_t, centroids
            ).argmin(axis=0)
        return _to_arrow((nearest_indices + offsets).astype(np.int32))

    return find_nearest(point)


def _squared_distances(points_t: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the transposed points, with one row per centroid.

    Dimensions are summed in the same order as in `points.find_nearest_centre`, so ties break the same way.
    """
    return np.array(
        [
            sum(
                (values - coord) ** 2
                for values, coord in zip(points_t, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def find_nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    scores = points @ (-2 * centroids.T)
    scores += squared_norms(centroids)
    return scores.argmin(axis=1)


def sum_by_group(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of `values` into `size` groups, where `places` holds each row's group index."""
    num_cols = values.shape[1]
    flat_indices = places[:, None] * num_cols + np.arange(num_cols)
    return np.bincount(flat_indices.ravel(), values.ravel(), size * num_cols).reshape(
        size, num_cols
    )


def moments(size: int, points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared norms and vector sum per group, using the group indices in `places`."""
    return sum_by_group(
        places,
        np.column_stack([np.ones(len(points)), squared_norms(points), points]),
        size,
    )


def nearest_moments(
    centre_sets: Sequence[np.ndarray], points: np.ndarray
) -> np.ndarray:
    """Return the `moments` of the points nearest to each centroid, stacked across centroid sets."""
    moment_terms = np.column_stack(
        [np.ones(len(points)), squared_norms(points), points]
    )
    centroids = np.vstack(centre_sets)
    set_offsets = np.cumsum([0, *map(len, centre_sets)]).tolist()
    weights = np.column_stack([-2 * centroids, squared_norms(centroids)])
    augmented_t = np.column_stack([points, np.ones(len(points))]).T.copy()
    return np.vstack(
        [
            _one_hot_argmin(weights[start:stop] @ augmented_t) @ moment_terms
            for start, stop in pairwise(set_offsets)
        ]
    )


def _one_hot_argmin(scores: np.ndarray) -> np.ndarray:
    """One-hot encode the first minimum of each column. Comparing whole rows is much faster than `argmin`."""
    is_min = scores == scores.min(axis=0)
    if np.count_nonzero(is_min) != scores.shape[1]:
        is_min = np.arange(len(scores))[:, None] == scores.argmin(axis=0)
    return is_min.astype(float)


def landmark_moments(
    landmarks: Sequence[np.ndarray], points: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Assign each point to its group's nearest landmark and return two rows of `moments` per landmark.

    The first row covers points that differ from the landmark, and the second covers its exact duplicates.
    """
    group_moments = []
    for group, group_landmarks in enumerate(landmarks):
        group_points = points[groups == group]
        nearest_indices = find_nearest_centres(group_points, group_landmarks)
        is_duplicate = (group_points == group_landmarks[nearest_indices]).all(axis=1)
        group_moments.append(
            moments(
                2 * len(group_landmarks),
                group_points,
                2 * nearest_indices + is_duplicate,
            )
        )
    return np.vstack(group_moments)


def scatter(origin: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the scatter matrix: the sum of the outer products of the points centred on `origin`."""
    centred = points - origin
    return centred.T @ centred


def silhouette_sums(
    segmentations: Sequence[tuple], points: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Sum the points' silhouette scores per group. Group IDs are numbered consecutively across segmentations.

    Each segmentation is a `(means, variances, counts)` tuple describing its summary cells, where
    `counts[cell, group]` is the number of that group's points in the cell.
    """
    sums, group_offset = [], 0
    for means, variances, counts in segmentations:
        mask = (groups >= group_offset) & (groups < group_offset + counts.shape[1])
        sums.append(
            _silhouette_sums(
                means, variances, counts, points[mask], groups[mask] - group_offset
            )
        )
        group_offset += counts.shape[1]
    return np.concatenate(sums)


def _silhouette_sums(
    means: np.ndarray,
    variances: np.ndarray,
    counts: np.ndarray,
    points: np.ndarray,
    groups: np.ndarray,
) -> np.ndarray:
    """Sum silhouette scores per group for one segmentation.

    Distances from a point to a cell's points are approximated by their root mean square, which
    can be computed exactly from the cell's moments.
    """
    point_terms = np.column_stack([points, squared_norms(points), np.ones(len(points))])
    cell_terms = np.column_stack(
        [-2 * means, np.ones(len(means)), squared_norms(means) + variances]
    )
    distance_sums = np.zeros((len(points), counts.shape[1]))
    for start in range(0, len(means), _CELLS_PER_PRODUCT):
        chunk = slice(start, start + _CELLS_PER_PRODUCT)
        sq_distances = point_terms @ cell_terms[chunk].T
        distance_sums += (
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)
            @ counts[chunk]
        )
    sizes = counts.sum(axis=0)
    own_group_index = (np.arange(len(points)), groups)
    intra_dist = distance_sums[own_group_index] / np.maximum(sizes[groups] - 1, 1)
    distance_sums[own_group_index] = np.inf
    inter_dist = (distance_sums / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    scores = np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(points)),
        where=(sizes[groups] > 1) & (max_dist > 0),
    )
    return np.bincount(groups, scores, len(sizes))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
