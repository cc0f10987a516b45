"""Distributed k-means that clusters all customers in few passes over the data.

MLlib's estimator does not accept initial centres, gives results that depend on partitioning, and
needs a full fit for every restart and every k. Here a fixed-size summary of the points is used only
for initialization. All distinct initializations, for all values of k, are then run to convergence together
on the full dataset, one Spark pass per iteration, and the fit with the lowest inertia is selected for each k.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
from pyspark.sql.functions import desc

from offerlens.segmentation import blocks
from offerlens.segmentation.points import (
    Cells,
    Points,
    distance_to_centre,
    find_nearest_centre,
)

MAX_ITERATIONS = 300
RESTARTS = 50
SUMMARY_CELLS = 2048

# A fit has converged once no centre would shift further than this, in scaled feature units.
TOLERANCE = 0.005

# Fraction of the previous update added to the next one. Slow-moving centres then converge in far fewer passes.
MOMENTUM = 0.8

# A relative shift this small is floating-point noise from summation order: no assignment has changed.
_CONVERGENCE_EPSILON = 1e-13

# Relative tolerance for treating two inertias as equal.
_INERTIA_EPSILON = 1e-9

# A point within this distance of a centre is treated as identical to it.
_DISTANCE_EPSILON = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and summary statistics of the points assigned to each."""

    centres: np.ndarray
    members: Cells

    @property
    def means(self) -> np.ndarray:
        """The updated centres: each cluster's mean, or its current centre if the cluster is empty."""
        return np.where(
            self.members.sizes[:, None] > 0, self.members.means, self.centres
        )

    @property
    def inertia(self) -> float:
        """The sum of squared distances from every point to its cluster mean."""
        return float(self.members.sizes @ self.members.variances)

    def largest_first(self) -> "Clustering":
        """Drop empty clusters and sort the rest by descending size, then by centre coordinates."""
        sizes = self.members.sizes
        order = np.lexsort([*self.centres.T[::-1], -sizes])[: np.count_nonzero(sizes)]
        return Clustering(
            self.centres[order],
            Cells(sizes[order], self.means[order], self.members.variances[order]),
        )


def fit_kmeans(
    points: Points,
    counts: Sequence[int],
    seed: int,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Fit one clustering for each k in `counts`, with clusters ordered by descending size.

    A clustering has fewer than k clusters only if there are fewer than k distinct points.
    """
    if not points.groups:
        raise ValueError("There are no customers to segment")
    cells, _ = points.condense(SUMMARY_CELLS, seed)
    inits_per_k = [_distinct_starts(cells, count, seed, restarts) for count in counts]
    fits = iter(
        run_lloyd(
            points, list(chain.from_iterable(inits_per_k)), tolerance, momentum=MOMENTUM
        )
    )
    best_fits = [
        _select_best_fit(list(islice(fits, len(inits)))) for inits in inits_per_k
    ]
    return [
        _fill_empty_clusters(points, fit, count, tolerance)
        for fit, count in zip(best_fits, counts, strict=True)
    ]


def run_lloyd(
    points: Points,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = 0,
    steps: int = MAX_ITERATIONS,
    momentum: float = 0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until every centre is within `tolerance` of its cluster mean.

    Each update overshoots the means by `momentum` times their last shift. To prevent oscillation,
    momentum is applied only after an iteration that achieved the lowest inertia so far.
    """
    active_runs = dict(enumerate(initial_centres))
    results = {}
    best_inertias = [np.inf] * len(initial_centres)
    for _ in range(steps):
        if not active_runs:
            break
        end_offsets = np.cumsum([len(centres) for centres in active_runs.values()])
        moments = points.moments(
            partial(blocks.nearest_moments, list(active_runs.values())), end_offsets[-1]
        )
        for (run_id, centres), run_moments in zip(
            list(active_runs.items()), np.split(moments, end_offsets[:-1]), strict=True
        ):
            fit = Clustering(centres, Cells.from_moments(run_moments))
            previous_fit = results.get(run_id)
            results[run_id], active_runs[run_id] = fit, fit.means
            epsilon = _CONVERGENCE_EPSILON * (1 + np.linalg.norm(centres, axis=1))
            if (
                np.linalg.norm(fit.means - centres, axis=1) <= tolerance + epsilon
            ).all():
                del active_runs[run_id]
            elif previous_fit and fit.inertia < best_inertias[run_id] * (
                1 - _INERTIA_EPSILON
            ):
                active_runs[run_id] = fit.means + momentum * (
                    fit.means - previous_fit.means
                )
            best_inertias[run_id] = min(best_inertias[run_id], fit.inertia)
    return list(results.values())


def _select_best_fit(fits: Sequence[Clustering]) -> Clustering:
    """Return the first fit with the lowest inertia, ignoring floating-point noise from summation order."""
    min_inertia = min(fit.inertia for fit in fits)
    return next(
        fit for fit in fits if fit.inertia <= min_inertia * (1 + _INERTIA_EPSILON)
    )


def _distinct_starts(
    cells: Cells, count: int, seed: int, restarts: int
) -> list[np.ndarray]:
    """Run k-means++ `restarts` times on the size-weighted summary cells and deduplicate the resulting centre sets."""
    if len(cells.sizes) <= count:
        return [cells.means]
    rng = np.random.default_rng([abs(seed), count])
    centre_sets = [
        _cluster_cells(cells, _init_kmeans_plus_plus(cells, count, rng))
        for _ in range(restarts)
    ]
    return list(
        {
            np.unique(centres, axis=0).tobytes(): centres for centres in centre_sets
        }.values()
    )


def _init_kmeans_plus_plus(
    cells: Cells, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres by greedy k-means++ (Arthur and Vassilvitskii, 2007), keeping the best candidate per step."""
    centres, min_sq_distances, weights = (
        [],
        np.full(len(cells.sizes), np.inf),
        cells.sizes,
    )
    for _ in range(count):
        candidates = cells.means[
            rng.choice(len(weights), 3 if centres else 1, p=weights / weights.sum())
        ]
        trials = [
            (
                np.minimum(
                    min_sq_distances, blocks.squared_norms(cells.means - centre)
                ),
                centre,
            )
            for centre in candidates
        ]
        min_sq_distances, centre = min(trials, key=lambda trial: cells.sizes @ trial[0])
        centres.append(centre)
        weights = cells.sizes * min_sq_distances
    return np.array(centres)


def _cluster_cells(cells: Cells, centres: np.ndarray) -> np.ndarray:
    cell_totals = np.column_stack([cells.sizes, cells.means * cells.sizes[:, None]])
    for _ in range(MAX_ITERATIONS):
        sums = blocks.sum_by_group(
            blocks.find_nearest_centres(cells.means, centres), cell_totals, len(centres)
        )
        new_centres = np.divide(
            sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _fill_empty_clusters(
    points: Points, fit: Clustering, count: int, tolerance: float
) -> Clustering:
    """While fewer than `count` clusters are non-empty, add one at the point furthest from its nearest centre and refit."""
    fit = fit.largest_first()
    while len(fit.centres) < count:
        distance = distance_to_centre(
            "point", find_nearest_centre("point", fit.means), fit.means
        )
        furthest = (
            points.rows.select(distance.alias("gap"), "point")
            .orderBy(desc("gap"), "point")
            .first()
        )
        if furthest.gap <= _DISTANCE_EPSILON:
            break
        new_fit = run_lloyd(
            points, [np.vstack([fit.means, furthest.point])], tolerance
        )[0].largest_first()
        if len(new_fit.centres) <= len(fit.centres):
            break
        fit = new_fit
    return fit
