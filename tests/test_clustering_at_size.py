"""Test clustering on far more customers than any summary has cells, against a NumPy reference on the full dataset."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from offerlens import Campaign
from offerlens.segmentation import kmeans, points, quality
from offerlens.segmentation.model import FeatureSpace, fit_segments
from offerlens.segmentation.points import Points
from tests import plain_numpy


@pytest.fixture(scope="module")
def customers(spark, large_folder):
    return Campaign.load(spark, large_folder).imputed_customers()


def make_points_df(spark, coordinates: np.ndarray, **columns):
    points_pdf = pd.DataFrame(
        {
            "person": map(str, range(len(coordinates))),
            "point": coordinates.tolist(),
            **columns,
        }
    )
    return spark.createDataFrame(points_pdf).coalesce(2)


@pytest.mark.parametrize("reduce", [True, False])
def test_inertia_and_silhouette_match_numpy_for_three_segments(customers, reduce):
    result = fit_segments(
        customers, FeatureSpace.fit(customers, reduce=reduce), 3, scored=True
    )
    rows = result.assigned.select("point", "segments").toPandas()
    coordinates = np.stack(rows.point)
    assert len(rows) >= 20_000
    assert result.inertia == pytest.approx(
        plain_numpy.inertia(coordinates, rows.segments)
    )
    assert result.inertia <= 1.01 * plain_numpy.best_inertia(coordinates, 3, runs=10)
    assert result.silhouette == pytest.approx(
        plain_numpy.silhouettes(coordinates, rows.segments).mean(), abs=0.005
    )


def test_elbow_sweep_metrics_match_fit_segments(customers):
    space = FeatureSpace.fit(customers)
    row = quality.elbow_sweep(space.place(customers), [2, 5]).where("k = 5").first()
    result = fit_segments(customers, space, 5, quality.SWEEP_SEED)
    rows = result.assigned.select("point", "segments").toPandas()
    coordinates = np.stack(rows.point)
    sizes = rows.segments.value_counts()
    assert (row.inertia, row.smallest, row.largest) == (
        pytest.approx(result.inertia),
        sizes.min(),
        sizes.max(),
    )
    assert row.inertia <= 1.02 * plain_numpy.best_inertia(coordinates, 5, runs=10)
    assert row.silhouette == pytest.approx(
        plain_numpy.silhouettes(coordinates, rows.segments).mean(), abs=0.005
    )


def test_kmeans_selects_restart_with_lowest_final_inertia_on_all_points(
    spark, monkeypatch
):
    local_optimum_init = np.array([[0.0], [1], [15]])
    global_optimum_init = np.array([[-5.0], [12], [26]])
    monkeypatch.setattr(
        kmeans, "_distinct_starts", lambda *_: [local_optimum_init, global_optimum_init]
    )
    with Points.cached(
        make_points_df(spark, np.array([[0.0], [1], [10], [20]]))
    ) as cached:
        (fit,) = kmeans.fit_kmeans(cached, [3], seed=0)
    assert fit.centres.ravel().tolist() == [0.5, 10, 20]


def test_momentum_converges_to_same_tolerance_in_fewer_passes(spark, monkeypatch):
    coordinates = np.linspace(0, 10, 2000)[:, None]
    initial_centroids = np.linspace(0, 1, 6)[:, None]
    monkeypatch.setattr(points, "sum_over", sum_over_spy := Mock(wraps=points.sum_over))
    with Points.cached(make_points_df(spark, coordinates)) as cached:
        (baseline_fit,) = kmeans.run_lloyd(
            cached, [initial_centroids], kmeans.TOLERANCE
        )
        baseline_passes = sum_over_spy.call_count
        (momentum_fit,) = kmeans.run_lloyd(
            cached, [initial_centroids], kmeans.TOLERANCE, momentum=kmeans.MOMENTUM
        )
    assert sum_over_spy.call_count - baseline_passes < baseline_passes / 2
    assert np.abs(momentum_fit.means - momentum_fit.centres).max() <= kmeans.TOLERANCE
    assert momentum_fit.inertia <= 1.001 * baseline_fit.inertia


def test_smaller_tolerance_reduces_silhouette_error(spark):
    coordinates = np.random.default_rng(0).lognormal(size=(4000, 8))
    labels = (coordinates.sum(axis=1) > 14).astype(int)
    exact = plain_numpy.silhouettes(coordinates, labels).mean()
    df = make_points_df(spark, coordinates, segments=labels)
    loose, tight = (
        quality.segment_silhouette(df, tolerance=t).first().overall_silhouette
        for t in (0.02, 1e-5)
    )
    assert abs(tight - exact) < 1e-5 < abs(loose - exact) < 0.02


def test_scoring_more_k_values_adds_no_passes_or_cached_rdds(spark, monkeypatch):
    cached_rdd_counts = []
    original_sum_over = points.sum_over
    pass_counts = []

    def sum_over_spy(*args):
        cached_rdd_counts.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return original_sum_over(*args)

    with Points.cached(
        make_points_df(spark, np.random.default_rng(0).normal(size=(2000, 2)))
    ) as cached:
        fits = kmeans.fit_kmeans(
            cached, [2, 3, 4, 6], seed=0, restarts=1, tolerance=0.1
        )
        baseline_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
        monkeypatch.setattr(points, "sum_over", sum_over_spy)
        for selected_fits in (fits[:1], fits):
            cached_rdd_counts.clear()
            quality.compute_fit_silhouettes(cached, selected_fits)
            pass_counts.append(len(cached_rdd_counts))
    assert pass_counts[0] == pass_counts[1]
    assert max(cached_rdd_counts) <= baseline_rdd_count
