"""Tests for PCA, k-means and clustering metrics against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from offerlens import Campaign
from offerlens.operators.missing import handle_missing
from offerlens.plans.modelling import Settings, segment
from offerlens.queries import features, segments
from offerlens.segmentation import quality, reports
from offerlens.segmentation.encoding import MAX_ONE_HOT_COLUMNS, Encoder
from offerlens.segmentation.model import FeatureSpace, SegmentModel, refine_segments
from tests import plain_numpy
from tests.compare import to_sorted_rows, run_reference_sql


@pytest.fixture(scope="module", params=["odd_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def components(folder):
    return plain_numpy.principal_components(
        plain_numpy.matrix("standard_scale", folder)
    )


@pytest.fixture(scope="module")
def points(components):
    return components[2]


@pytest.fixture(scope="module")
def audiences(folder, points):
    return (
        run_reference_sql("target_audiences", folder)
        .to_pandas()
        .set_index("person")
        .segments[points.index]
    )


def align_by_person(df, points):
    pdf = df.toPandas().set_index("person")
    assert sorted(pdf.index) == sorted(points.index)
    return pdf.loc[points.index]


def make_1d_points_df(spark, values, **columns):
    pdf = pd.DataFrame(
        {
            "person": map(str, range(len(values))),
            "x": np.array(values, float),
            **columns,
        }
    )
    return spark.createDataFrame(pdf)


def test_pca_matches_svd(spark, folder, components):
    explained_ratios, loadings, scores = components
    variance = features.pca_variance(spark, folder).toPandas().sort_values("component")
    np.testing.assert_allclose(variance.explained_ratio, explained_ratios, atol=1e-9)
    np.testing.assert_allclose(
        variance.cumulative_ratio, explained_ratios.cumsum(), atol=1e-8
    )
    assert variance.kept.tolist() == [
        index < len(loadings) for index in range(len(explained_ratios))
    ]
    weights = features.pca_loadings(spark, folder).toPandas()
    np.testing.assert_allclose(
        weights.pivot(index="component", columns="feature").weight, loadings, atol=1e-8
    )
    projected = features.pca_project(spark, folder).toPandas()
    np.testing.assert_allclose(
        projected.pivot(index="person", columns="component").score, scores, atol=1e-8
    )


def test_feature_matrix_matches_encoded_values(spark, folder):
    expected = plain_numpy.matrix("encode_features", folder)
    matrix = align_by_person(features.one_hot_features(spark, folder), expected)
    np.testing.assert_array_equal(matrix[expected.columns], expected)


def test_kmeans_converges_to_five_near_optimal_segments(spark, folder, points):
    result = align_by_person(segments.segment_customers(spark, folder), points)
    sizes = result.segments.value_counts().sort_index()
    assert sizes.index.tolist() == [0, 1, 2, 3, 4] and sizes.is_monotonic_decreasing
    distances = plain_numpy.pairwise_distances(
        points, plain_numpy.means(points, result.segments)
    )
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(points)), result.segments], atol=0.01
    )
    assert (distances.argmin(axis=1) == result.segments).mean() >= 0.99
    assert (result.distance**2).sum() <= 1.02 * plain_numpy.best_inertia(
        points, 5, runs=10
    )


def test_refinement_matches_lloyds_algorithm(spark, folder, points, audiences):
    result = align_by_person(segments.refine_segments(spark, folder), points)
    expected = plain_numpy.run_lloyd(points, audiences)
    assert result.start_segment.tolist() == audiences.tolist()
    assert result.segments.tolist() == expected.tolist()
    min_distances = plain_numpy.pairwise_distances(
        points, plain_numpy.means(points, expected)
    ).min(axis=1)
    np.testing.assert_allclose(result.distance, min_distances, atol=1e-8)


def test_centroids_map_back_to_original_units(spark, folder, components, audiences):
    _, loadings, points = components
    encoded = plain_numpy.matrix("encode_features", folder)
    labels = plain_numpy.run_lloyd(points, audiences)
    report = (
        segments.segment_vs_population(spark, folder)
        .toPandas()
        .pivot(index="segments", columns="feature")
    )
    centroids = (
        points.groupby(labels).mean() @ loadings * encoded.std(ddof=0) + encoded.mean()
    )
    np.testing.assert_allclose(report.centroid, centroids, atol=0.00501, rtol=0)
    np.testing.assert_allclose(
        report.segment_mean, encoded.groupby(labels).mean(), atol=0.00501, rtol=0
    )
    np.testing.assert_allclose(
        report.population_mean.iloc[0], encoded.mean(), atol=0.00501, rtol=0
    )


def test_new_customers_are_assigned_using_training_statistics(
    spark, folder, components, audiences
):
    _, loadings, points = components
    encoded = plain_numpy.matrix("encode_features", folder)
    members = run_reference_sql("customer_features", folder).to_pandas()
    fill_values = {
        "age": members.age.median(),
        "income": members.income.median(),
        "gender": members.gender.mode()[0],
    }
    incoming = (
        run_reference_sql("prepare_campaign_tables", folder)
        .to_pandas()
        .set_index("person")
    )
    new_customers = incoming.drop(points.index, errors="ignore").fillna(fill_values)
    new_customers = pd.get_dummies(new_customers, dtype=float).reindex(
        columns=encoded.columns, fill_value=0
    )
    projected = (
        (new_customers - encoded.mean())
        / encoded.std(ddof=0).replace(0, np.inf)
        @ loadings.T
    )
    distances = plain_numpy.pairwise_distances(
        projected, plain_numpy.means(points, plain_numpy.run_lloyd(points, audiences))
    )

    result = align_by_person(segments.assign_new_customers(spark, folder), projected)
    assert result.segments.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-8)


def test_audience_inertia_and_silhouette_match_numpy(spark, folder, points, audiences):
    inertia = segments.segment_inertia(spark, folder).toPandas().sort_values("segments")
    variances = points.groupby(audiences).var(ddof=0).sum(axis=1)
    np.testing.assert_allclose(inertia.inertia, variances * inertia.customers.values)
    np.testing.assert_allclose(
        inertia.total_inertia, plain_numpy.inertia(points, audiences)
    )

    scores = pd.Series(plain_numpy.silhouettes(points, audiences), points.index)
    silhouette = (
        segments.segment_silhouette(spark, folder).toPandas().sort_values("segments")
    )
    assert (
        silhouette.customers.tolist()
        == inertia.customers.tolist()
        == audiences.value_counts().sort_index().tolist()
    )
    np.testing.assert_allclose(
        silhouette.silhouette, scores.groupby(audiences).mean(), atol=0.01
    )
    np.testing.assert_allclose(silhouette.overall_silhouette, scores.mean(), atol=0.005)


def test_elbow_sweep_is_near_optimal_for_every_k(spark, folder, points):
    sweep = segments.elbow_sweep(spark, folder).toPandas()
    assert sweep.k.tolist() == [
        k for k in (2, 3, 5, 8, 10, 15) if k < len(points.round(9).drop_duplicates())
    ]
    for row in sweep.itertuples():
        best_labels = plain_numpy.best_labels(points, row.k, runs=30)
        assert 0.9 < row.inertia / plain_numpy.inertia(points, best_labels) < 1.04
        assert 1 <= row.smallest <= len(points) / row.k <= row.largest
        assert row.silhouette == pytest.approx(
            plain_numpy.silhouettes(points, best_labels).mean(), abs=0.02
        )


def test_segments_do_not_depend_on_partitioning_or_row_order(spark, medium_folder):
    customers = Campaign.load(spark, medium_folder).imputed_customers()
    layouts = [
        customers,
        customers.repartition(7, "income").sortWithinPartitions("total_amount"),
    ]
    first, second = (
        dict(segment(df).assigned.select("person", "segments").collect())
        for df in layouts
    )
    assert first == second


@pytest.mark.parametrize("scaler", ["standard", "minmax"])
@pytest.mark.parametrize("reduce", [True, False])
def test_separated_clusters_are_recovered_and_model_round_trips(
    spark, tmp_path, scaler, reduce
):
    true_labels = np.repeat([0, 1, 2], [60, 30, 10])
    x = np.array([100, 0, 50])[true_labels] + np.random.default_rng(0).normal(size=100)
    customers = make_1d_points_df(spark, x, y=5 - 2 * x, constant=0.1)
    result = segment(customers, Settings(3, scaler, reduce))
    expected = [[mean, 5 - 2 * mean, 0.1] for mean in plain_numpy.means(x, true_labels)]
    np.testing.assert_allclose(result.model.centroids(), expected, atol=1e-6)

    result.model.save(spark, str(tmp_path))
    reloaded = SegmentModel.load(spark, str(tmp_path))
    assert reloaded == result.model
    assigned = dict(reloaded.assign(customers).select("person", "segments").collect())
    assert [assigned[str(person)] for person in range(100)] == true_labels.tolist()


def test_segments_complete_customers_on_column_subset(golden, tmp_path):
    customers = handle_missing(golden.customers, "drop").select(
        "person", "gender", "age"
    )
    result = segment(customers, Settings(2), report_folder=str(tmp_path))
    assert result.customers.columns == ["person", "gender", "age", "segments"]
    assert result.model.space.names == ["age", "gender_F", "gender_M", "gender_O"]
    assert {path.name for path in tmp_path.iterdir()} == {
        "fit_summary",
        "centroid_table",
        "segment_sizes",
    }


def test_economics_and_best_offers_for_fitted_segments(golden):
    # Clustering on response rate alone separates p5, p6 and p8, who viewed no offer in time, from the other five.
    segmented = segment(
        golden.imputed_customers(), Settings(2, reduce=False, features=["offers_rr"])
    ).customers
    economics = reports.segment_economics(segmented, golden.customers_with_costs)
    assert [row[:7] for row in to_sorted_rows(economics)] == [
        (0, 5, 7, 63.75, 17, 42, 25),
        (1, 3, 2, 18.25, 0, 8, 8),
    ]
    best_offers = reports.segment_best_offers(segmented, golden.runs).select(
        "segments", "position", "id", "success_rate"
    )
    assert to_sorted_rows(best_offers) == [
        (0, 1, "o0", 1),
        (0, 2, "o1", 0.5),
        (0, 3, "o5", 0.5),
        (1, 1, "o6", 0),
    ]


def test_rare_points_get_own_segments_among_many_duplicates(spark):
    customers = make_1d_points_df(
        spark, [-100] * 40_000 + [100] * 30_000 + [-14, -14, -15]
    )
    for k, expected_sizes in {
        4: [40_000, 30_000, 2, 1],
        6: [40_000, 30_000, 2, 1],
    }.items():
        actual = (
            segment(customers, Settings(k, reduce=False))
            .customers.groupBy("segments")
            .count()
        )
        assert [size for _, size in sorted(actual.collect())] == expected_sizes


def test_identical_customers_form_one_segment(spark):
    result = segment(make_1d_points_df(spark, [0.1] * 5))
    assert result.model.space.components.ratios == [0]
    assert set(
        map(tuple, result.assigned.select("segments", "distance").collect())
    ) == {(0, 0)}


def test_refinement_preserves_empty_cluster_centroid_and_segment_ids(spark):
    customers = make_1d_points_df(spark, [0, 1, 9, 10], start=[2, 5, 5, 7])
    result = refine_segments(
        customers, FeatureSpace.fit(customers.drop("start"), reduce=False), "start"
    )
    assert [row.segments for row in result.assigned.orderBy("x").collect()] == [
        2,
        2,
        7,
        7,
    ]
    np.testing.assert_allclose(result.model.centroids().ravel(), [0.5, 5, 9.5])


def test_quality_metrics_for_two_1d_clusters(spark):
    pairs = make_1d_points_df(spark, [0, 1, 4, 5], name=list("aabb")).selectExpr(
        "person", "array(x) AS point", "name"
    )
    assert quality.segment_inertia(
        pairs, "name"
    ).first().total_inertia == pytest.approx(1)
    assert quality.segment_silhouette(
        pairs, "name"
    ).first().overall_silhouette == pytest.approx(0.746032, abs=1e-6)
    singleton = (
        quality.segment_silhouette(pairs.where("person < '3'"), "name")
        .where("name = 'b'")
        .first()
    )
    assert (singleton.customers, singleton.silhouette) == (1, 0)
    assert tuple(
        quality.segment_silhouette(pairs.where("name = 'a'"), "name").first()
    ) == ("a", 2, None, None)
    sweep = quality.elbow_sweep(pairs, [2, 4]).collect()
    assert list(map(tuple, sweep)) == [
        (2, pytest.approx(1), pytest.approx(0.746032, abs=1e-6), 2, 2)
    ]


def test_silhouette_is_accurate_with_many_duplicates_and_extreme_outliers(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3600, 6))
    labels = (points[:, 0] > 0).astype(int)
    points[:1200], labels[:1200] = 0.3, 1
    points[-10:] *= 50
    pdf = pd.DataFrame(
        {"person": map(str, range(3600)), "point": points.tolist(), "segments": labels}
    )
    actual = (
        quality.segment_silhouette(spark.createDataFrame(pdf))
        .toPandas()
        .sort_values("segments")
    )
    exact = pd.Series(plain_numpy.silhouettes(points, labels)).groupby(labels).mean()
    np.testing.assert_allclose(actual.silhouette, exact, atol=0.005)


def test_invalid_input_raises(spark):
    customers = make_1d_points_df(spark, [1, 2])
    with pytest.raises(ValueError, match="scaler"):
        segment(customers, Settings(scaler="robust"))
    with pytest.raises(ValueError, match="no customers"):
        segment(customers.limit(0))
    with pytest.raises(ValueError, match="finite"):
        segment(make_1d_points_df(spark, [1, np.inf]))
    with pytest.raises(ValueError, match="levels"):
        Encoder.fit(
            spark.range(MAX_ONE_HOT_COLUMNS + 1).selectExpr("string(id) AS note")
        )
