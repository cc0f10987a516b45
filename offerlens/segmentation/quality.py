"""Clustering quality metrics (inertia and silhouette score) and an elbow sweep over the number of segments.

The metrics accept any DataFrame with `person`, `point` and a segment column, whether learned or rule-based.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    var_pop,
    xxhash64,
)

from offerlens.segmentation import blocks
from offerlens.segmentation.kmeans import RESTARTS, Clustering, fit_kmeans
from offerlens.segmentation.points import Points
from offerlens.sources.tables import create_small_table

MAX_SEGMENTS = 256

# Default values of k and random seed for the elbow sweep.
SWEEP_COUNTS = (2, 3, 5, 8, 10, 15)
SWEEP_SEED = 120

# A silhouette estimate has converged once quadrupling the cell count changes no reported mean by more than this.
SILHOUETTE_TOLERANCE = 0.003

# Cell budget for the initial estimate: the total per segmentation, and the minimum per segment.
_FIRST_CELLS, _FIRST_CELLS_EACH = 768, 96


def index_segments(segmented_df: DataFrame, by: str) -> tuple[DataFrame, list]:
    """Return the rows with a non-null segment, with its index added as `group`, and the sorted list of segments."""
    assigned_df = segmented_df.dropna(subset=by)
    segments = sorted(
        row[0]
        for row in assigned_df.select(by).distinct().limit(MAX_SEGMENTS + 1).collect()
    )
    if len(segments) > MAX_SEGMENTS:
        raise ValueError(f"{by} has more than {MAX_SEGMENTS} segments")
    segment_index = array_position(lit(segments), col(by)) - 1
    return assigned_df.withColumn("group", segment_index.cast("int")), segments


def segment_inertia(segmented_df: DataFrame, by: str = "segments") -> DataFrame:
    """Compute each segment's inertia (sum of squared distances to its mean) and the total across segments."""
    return (
        segmented_df.select(by, posexplode("point").alias("axis", "value"))
        .groupBy(by, "axis")
        .agg(count("*").alias("customers"), var_pop("value").alias("variance"))
        .groupBy(by, "customers")
        .agg(expr("sum(variance * customers) AS inertia"))
        .withColumn("total_inertia", expr("sum(inertia) OVER ()"))
    )


def mean_silhouettes(
    points: Points, segment_counts: Sequence[int], pooled: bool, tolerance: float
) -> np.ndarray:
    """Estimate the mean silhouette score per group or, if `pooled`, per segmentation.

    Consecutive groups form segmentations. `segment_counts` gives the number of groups in each, at least two.

    The exact score (Rousseeuw, 1987) requires all pairwise distances. Instead, each customer is scored
    against cells that summarize all customers, which takes linear time and is exact for small segments.
    The cell count is increased until the estimate converges within `tolerance`, so it depends on the
    tolerance and the data distribution, not on the row count. All segmentations share the same passes.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    sizes = points.group_cells.sizes
    offsets = (
        np.cumsum([0, *segment_counts[:-1]]) if pooled else np.arange(points.groups)
    )

    def estimate_means(cell_budgets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            _silhouette_sums(points, segment_counts, cell_budgets), offsets
        ) / np.add.reduceat(sizes, offsets)

    cell_budgets = np.repeat(
        [max(_FIRST_CELLS // k, _FIRST_CELLS_EACH) for k in segment_counts],
        segment_counts,
    )
    estimate = estimate_means(cell_budgets)
    while (cell_budgets < 2 * sizes).any():
        cell_budgets, previous_estimate = 4 * cell_budgets, estimate
        estimate = estimate_means(cell_budgets)
        if np.abs(estimate - previous_estimate).max() <= tolerance:
            break
    return estimate


def _silhouette_sums(
    points: Points, segment_counts: Sequence[int], cell_budgets: np.ndarray
) -> np.ndarray:
    cells, cell_groups = points.condense(cell_budgets, seed=0)
    segmentations = []
    for start, stop in pairwise(np.cumsum([0, *segment_counts])):
        mask = (cell_groups >= start) & (cell_groups < stop)
        member_counts = (
            np.eye(stop - start)[cell_groups[mask] - start] * cells.sizes[mask, None]
        )
        segmentations.append((cells.means[mask], cells.variances[mask], member_counts))
    return points.sum(
        partial(blocks.silhouette_sums, segmentations), (points.groups,), "group"
    )


def compute_fit_silhouettes(
    points: Points, fits: Sequence[Clustering], tolerance: float = SILHOUETTE_TOLERANCE
) -> list[float | None]:
    """Return the mean silhouette score of each clustering of `points`, or None where it has a single cluster."""
    centre_sets = [fit.centres for fit in fits if len(fit.centres) > 1]
    if not centre_sets:
        return [None] * len(fits)
    scores = iter(
        mean_silhouettes(
            points.under(centre_sets), list(map(len, centre_sets)), True, tolerance
        ).tolist()
    )
    return [next(scores) if len(fit.centres) > 1 else None for fit in fits]


def segment_silhouette(
    segmented_df: DataFrame,
    by: str = "segments",
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> DataFrame:
    """Compute the mean Euclidean silhouette score per segment and overall. Scores are null for a single segment."""
    indexed_df, segments = index_segments(segmented_df, by)
    if len(segments) < 2:
        null_scores = dict.fromkeys(
            ["silhouette", "overall_silhouette"], lit(None).cast("double")
        )
        return (
            indexed_df.groupBy(by)
            .agg(count("*").alias("customers"))
            .withColumns(null_scores)
        )
    with Points.cached(indexed_df) as points:
        sizes = points.group_cells.sizes
        scores = mean_silhouettes(points, [len(segments)], False, tolerance)
    overall_score = np.average(scores, weights=sizes)
    rows = [
        (segment, int(size), score, overall_score)
        for segment, size, score in zip(segments, sizes, scores, strict=True)
    ]
    schema = {
        by: dict(segmented_df.dtypes)[by],
        "customers": "bigint",
        "silhouette": "double",
    }
    return create_small_table(
        segmented_df.sparkSession, rows, schema | {"overall_silhouette": "double"}
    )


def fit_and_score_clusterings(
    points_df: DataFrame,
    segment_counts: Sequence[int],
    seed: int,
    restarts: int = RESTARTS,
) -> dict[int, tuple[Clustering, float | None]]:
    """Map each k below the number of distinct points to the clustering `fit_segments` would give and its silhouette."""
    with Points.cached(points_df.select("person", "point")) as points:
        # The HLL sketch stores its first few hundred values individually, so it is exact in the range that matters here.
        (distinct_count,) = points.rows.agg(
            hll_sketch_estimate(hll_sketch_agg(xxhash64("point")))
        ).first()
        segment_counts = [k for k in segment_counts if k < distinct_count]
        fits = (
            fit_kmeans(points, segment_counts, seed, restarts) if segment_counts else []
        )
        return dict(
            zip(
                segment_counts,
                zip(fits, compute_fit_silhouettes(points, fits), strict=True),
                strict=True,
            )
        )


def elbow_sweep(
    points_df: DataFrame,
    segment_counts: Sequence[int] = SWEEP_COUNTS,
    seed: int = SWEEP_SEED,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Report inertia, silhouette score and min/max segment size for each k below the number of distinct points."""
    rows = [
        (
            k,
            fit.inertia,
            silhouette,
            int(fit.members.sizes.min()),
            int(fit.members.sizes.max()),
        )
        for k, (fit, silhouette) in fit_and_score_clusterings(
            points_df, segment_counts, seed, restarts
        ).items()
    ]
    schema = {
        "k": "int",
        "inertia": "double",
        "silhouette": "double",
        "smallest": "bigint",
        "largest": "bigint",
    }
    return create_small_table(points_df.sparkSession, rows, schema)
