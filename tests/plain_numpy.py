"""In-memory NumPy reference implementations of the numerical methods, written for clarity."""

import numpy as np
import pandas as pd

from tests.compare import run_reference_sql


def matrix(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement and pivot its (person, feature, value) rows into a feature matrix."""
    return (
        run_reference_sql(statement, data_dir)
        .to_pandas()
        .pivot(index="person", columns="feature", values="value")
    )


def principal_components(
    scaled: pd.DataFrame,
) -> tuple[np.ndarray, pd.DataFrame, pd.DataFrame]:
    """Run PCA via SVD and return all explained variance ratios, plus the retained components' loadings and scores."""
    centred = scaled - scaled.mean()
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    retained = components[: max(1, (variance_ratios.cumsum() <= 0.805).sum())]
    signs = np.sign(
        retained[np.arange(len(retained)), np.abs(retained).round(9).argmax(axis=1)]
    )
    loadings = pd.DataFrame(retained * signs[:, None], columns=scaled.columns)
    return (
        np.pad(variance_ratios, (0, scaled.shape[1] - len(variance_ratios))),
        loadings,
        centred @ loadings.T,
    )


def pairwise_distances(points, centroids) -> np.ndarray:
    """Return the Euclidean distance from every point to every centroid."""
    return np.stack(
        [
            np.linalg.norm(np.asarray(points) - centroid, axis=1)
            for centroid in np.asarray(centroids)
        ],
        axis=1,
    )


def approx_pairwise_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    """Compute pairwise Euclidean distances with a matrix product, accurate to about seven digits."""
    return np.sqrt(
        np.abs(
            (points**2).sum(axis=1)[:, None]
            + (other_points**2).sum(axis=1)
            - 2 * points @ other_points.T
        )
    )


def means(points, labels) -> np.ndarray:
    """Return the centroid of each cluster, ordered by label."""
    return np.array(
        [
            np.asarray(points)[np.asarray(labels) == label].mean(axis=0)
            for label in np.unique(labels)
        ]
    )


def inertia(points, labels) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return (
        (
            np.asarray(points)
            - means(points, labels)[np.unique(labels, return_inverse=True)[1]]
        )
        ** 2
    ).sum()


def run_lloyd(points, labels) -> np.ndarray:
    """Run Lloyd's algorithm from the given labels until the cluster assignments converge."""
    labels = np.asarray(labels)
    while (
        (
            new_labels := np.unique(labels)[
                pairwise_distances(points, means(points, labels)).argmin(axis=1)
            ]
        )
        != labels
    ).any():
        labels = new_labels
    return labels


def best_labels(points, k: int, runs: int) -> np.ndarray:
    """Return the labels with the lowest inertia across several k-means++ runs."""
    points, rng, results = np.asarray(points), np.random.default_rng(0), []
    for _ in range(runs):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids.append(
                rng.choice(points, p=squared_distances / squared_distances.sum())
            )
        results.append(
            run_lloyd(points, pairwise_distances(points, centroids).argmin(axis=1))
        )
    return min(results, key=lambda labels: inertia(points, labels))


def best_inertia(points, k: int, runs: int) -> float:
    """Return the lowest inertia across several k-means++ runs."""
    return inertia(points, best_labels(points, k, runs))


def silhouettes(points, labels) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    points, (_, cluster_indices, sizes) = np.asarray(points), np.unique(
        labels, return_inverse=True, return_counts=True
    )
    membership = np.eye(len(sizes))[cluster_indices]
    blocks = np.array_split(points, len(points) // 100 + 1)
    distance_sums = np.vstack(
        [approx_pairwise_distances(block, points) @ membership for block in blocks]
    )
    a = (distance_sums * membership).sum(axis=1) / np.maximum(
        sizes[cluster_indices] - 1, 1
    )
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(sizes[cluster_indices] > 1, (b - a) / np.maximum(a, b), 0)
