"""End-to-end tests that run jobs through the CLI and check their saved outputs."""

import json

import numpy as np
import pandas as pd
import pytest

from offerlens import Campaign
from offerlens.cli import main
from offerlens.operators.incremental import MemberStore, OfferStore
from offerlens.plans.refinement import REDUCED_FEATURES
from offerlens.queries import jobs, segments
from offerlens.segmentation.model import SegmentModel
from offerlens.sources import delimited
from offerlens.streaming.ingest import EventIngest
from tests import campaigns, plain_numpy
from tests.compare import assert_same_table, run_reference_sql


@pytest.fixture(scope="module")
def json_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("json")
    for name, rows in campaigns.GOLDEN_CAMPAIGN.items():
        text = "".join(
            json.dumps(record) + "\n" for record in campaigns.records(name, rows)
        )
        (folder / f"{name.removeprefix('member_')}.json").write_text(text)
    return folder


@pytest.fixture(scope="module")
def prepared(spark, json_folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    for _ in range(2):
        run("prepare", json_folder, output_dir, "--format", "json")
    return output_dir


def run(*args):
    main([str(arg) for arg in args])


def list_tables(folder):
    return {path.name for path in folder.iterdir()}


def test_prepare_from_json_is_idempotent(spark, golden, prepared):
    assert_same_table(delimited.load_customers(spark, str(prepared)), golden.customers)
    assert_same_table(delimited.load_offers(spark, str(prepared)), golden.offers)
    assert pd.read_parquet(prepared / "row_reconciliation").passed.tolist() == [True]
    assert pd.read_parquet(prepared / "repeated_profile_ids").empty


def test_report_saves_every_table(
    spark, golden_folder, json_folder, prepared, tmp_path
):
    run("report", json_folder, prepared, tmp_path, "--format", "json")
    profiling_tables = (
        "describe_customers",
        "customer_histograms",
        "feature_correlations",
    )
    for name in (*profiling_tables, "category_frequencies", "observation_span"):
        assert_same_table(
            spark.read.parquet(str(tmp_path / name)),
            run_reference_sql(name, golden_folder),
        )


def test_campaign_report_metrics_match_funnels_and_financials(spark, odd_folder):
    section_queries = {
        "events": "recorded_vs_corrected",
        "offers": "offer_funnel",
        "customers": "customer_funnel",
        "money": "campaign_financials",
    }
    expected = {}
    for section, query_name in section_queries.items():
        for row in run_reference_sql(query_name, odd_folder).to_pylist():
            item = row.pop("event", None) or row.pop("offer_type", "all")
            expected |= {
                (section, item, measure): value for measure, value in row.items()
            }
    metrics = jobs.campaign_report(spark, odd_folder).collect()
    assert len(metrics) == len(expected)
    assert {tuple(row[:3]): row.value for row in metrics} == pytest.approx(expected)


def test_saved_model_reproduces_training_assignments(prepared, tmp_path):
    run("segment-saved", prepared, tmp_path)
    assert list_tables(tmp_path) == {
        *("segment_model.json", "segmented_customers", "fit_summary", "centroid_table"),
        *("joint_missingness", "scaling_check", "pca_variance"),
        *(
            "segment_labels",
            "segment_sizes",
            "segment_rates",
            "segment_composition",
            "segment_box_stats",
        ),
    }
    assert pd.read_parquet(tmp_path / "scaling_check").passed.all()
    run("assign", prepared, tmp_path, tmp_path)
    fitted, assigned = (
        pd.read_parquet(tmp_path / name)
        for name in ("segmented_customers", "assigned_customers")
    )
    assert (
        assigned.set_index("person").segments.to_dict()
        == fitted.set_index("person").segments.to_dict()
    )


def test_segment_with_non_default_options(spark, golden_folder, tmp_path):
    run(
        "segment",
        golden_folder,
        tmp_path,
        "--segments",
        2,
        "--scaler",
        "minmax",
        "--no-pca",
        "--missing",
        "drop",
    )
    customers = pd.read_parquet(tmp_path / "segmented_customers")
    centroids = pd.read_parquet(tmp_path / "centroid_table").set_index("feature")
    assert len(customers) == 6
    expected = [*customers.groupby("segments").income.mean(), customers.income.mean()]
    np.testing.assert_allclose(centroids.loc["income"], expected, atol=0.005)


def test_segment_with_selected_features_and_no_report(
    spark, golden, golden_folder, tmp_path
):
    run(
        "segment", golden_folder, tmp_path, "--features", "age", "gender", "--no-report"
    )
    assert list_tables(tmp_path) == {"segment_model.json", "segmented_customers"}
    assert SegmentModel.load(spark, str(tmp_path)).space.names == [
        "age",
        "gender_F",
        "gender_M",
        "gender_O",
    ]
    assert list(pd.read_parquet(tmp_path / "segmented_customers")) == [
        *golden.customers.columns,
        "segments",
    ]


def test_sweep_on_saved_table_matches_raw_sweep_and_segment_fit(
    golden_folder, prepared, tmp_path
):
    run("sweep-saved", prepared, tmp_path / "saved")
    run("sweep", golden_folder, tmp_path / "raw")
    saved, raw = (
        pd.read_parquet(tmp_path / name / "elbow_sweep").set_index("k")
        for name in ("saved", "raw")
    )
    pd.testing.assert_frame_equal(saved.sort_index(), raw.sort_index())
    run("segment-saved", prepared, tmp_path, "--segments", 2)
    assert pd.read_parquet(tmp_path / "fit_summary").inertia[0] == pytest.approx(
        saved.inertia[2]
    )


def test_invalid_arguments_exit_with_clear_error_message(
    spark, golden_folder, tmp_path, capsys
):
    for args, message in [
        ((golden_folder, "--segments", 0), "at least 1"),
        ((tmp_path,), "does not exist"),
    ]:
        with pytest.raises(SystemExit, match="1"):
            run("segment", *args, tmp_path)
        assert message in capsys.readouterr().err


def test_history_and_query_commands_save_results(spark, golden_folder, tmp_path):
    run("history", golden_folder, "p4", "--offer", "o9", "--output", tmp_path)
    assert pd.read_parquet(tmp_path / "history").position.tolist() == [5, 6, 8]
    run("history", golden_folder, "p5", "--instances", "--output", tmp_path)
    assert pd.read_parquet(tmp_path / "history").id_unique.tolist() == [
        "o6-0.0",
        "o6-1.0",
    ]
    run("query", "repeat_sends", golden_folder, "--output", tmp_path)
    assert pd.read_parquet(tmp_path / "repeat_sends").values.tolist() == [
        [12, 10, 2, 0]
    ]


def test_merge_and_stream_commands_match_reference_sql(spark, odd_folder, tmp_path):
    run("merge-profiles", odd_folder, tmp_path, "monday")
    assert_same_table(
        MemberStore(spark, str(tmp_path)).changes(),
        run_reference_sql("upsert_profiles", odd_folder),
    )
    portfolio = Campaign.load(spark, odd_folder).portfolio
    run("merge-events", odd_folder, tmp_path, "monday")
    assert_same_table(
        OfferStore(spark, str(tmp_path)).read(portfolio),
        run_reference_sql("merge_late_events", odd_folder),
    )
    run("stream", "attribution", odd_folder, tmp_path / "live")
    streamed_df = OfferStore(spark, str(tmp_path / "live")).read(portfolio)
    assert_same_table(streamed_df, run_reference_sql("attribute_offers", odd_folder))


def test_json_files_are_ingested_incrementally_exactly_once(
    spark, golden, json_folder, tmp_path
):
    input_dir = tmp_path / "transcript.json"
    lines = (json_folder / "transcript.json").read_text().splitlines()
    input_dir.mkdir()
    for day, batch_lines in enumerate([lines[:25], lines[25:]]):
        (input_dir / f"day{day}.json").write_text("\n".join(batch_lines))
        run("ingest", tmp_path, tmp_path / "job", "--format", "json")
    assert_same_table(
        EventIngest(spark, str(tmp_path / "job")).events().drop("line_id"),
        golden.events,
    )


def test_sweep_skips_k_values_with_too_few_customers(spark, golden_folder, tmp_path):
    run("sweep", golden_folder, tmp_path, "--scaler", "minmax")
    assert sorted(pd.read_parquet(tmp_path / "elbow_sweep").k) == [2, 3, 5]


@pytest.mark.parametrize("campaign", ["odd_folder", "small_folder"])
def test_both_modelling_jobs_find_three_near_optimal_segments(spark, request, campaign):
    folder = request.getfixturevalue(campaign)
    _, loadings, points = plain_numpy.principal_components(
        plain_numpy.matrix("standard_scale", folder)
    )
    segmented_df = jobs.campaign_segmentation(spark, folder)
    assert_same_table(
        segmented_df.drop("segments"), run_reference_sql("impute_customers", folder)
    )
    labels = segmented_df.toPandas().set_index("person").segments[points.index]
    labelled = (
        jobs.segment_saved_customers(spark, folder)
        .toPandas()
        .set_index("person")
        .loc[points.index]
    )
    best_inertia = plain_numpy.best_inertia(points, 3, runs=100)
    assert (
        max(
            plain_numpy.inertia(points, labels),
            plain_numpy.inertia(points, labelled.segments),
        )
        <= 1.01 * best_inertia
    )
    assert all(
        row.segments_labeled.startswith(f"{row.segments + 1}_")
        for row in labelled.itertuples()
    )

    encoded = plain_numpy.matrix("encode_features", folder)
    centroids = (
        points.groupby(labels).mean() @ loadings * encoded.std(ddof=0) + encoded.mean()
    )
    actual = (
        segments.centroid_table(spark, folder)
        .toPandas()
        .set_index("feature")
        .loc[encoded.columns]
    )
    np.testing.assert_allclose(
        actual.T, [*centroids.values, encoded.mean()], atol=0.00501, rtol=0
    )


@pytest.mark.parametrize("campaign", ["odd_folder", "small_folder"])
def test_weighted_segment_means_match_population_means(spark, request, campaign):
    folder = request.getfixturevalue(campaign)
    labels = segments.segment_labels(spark, folder).toPandas()
    customers = run_reference_sql("customer_features", folder).to_pandas()
    metrics = ["bogo_cvr", "discount_cvr", "avg_discount_size"]
    assert labels.customers.sum() == len(customers)
    np.testing.assert_allclose(
        np.average(labels[metrics], axis=0, weights=labels.customers),
        customers[metrics].mean(),
    )


@pytest.mark.parametrize("campaign", ["odd_folder", "small_folder"])
def test_each_variant_matches_numpy_clustering_in_its_feature_space(
    spark, request, campaign
):
    folder = request.getfixturevalue(campaign)
    variants = (
        jobs.segmentation_variants(spark, folder)
        .toPandas()
        .groupby(["feature_set", "scaler", "pca"])
    )
    assert len(variants) == 6
    for (feature_set, scaler, pca), rows in variants:
        points = plain_numpy.matrix(f"{scaler}_scale", folder)
        if feature_set == "reduced":
            points = points.loc[:, points.columns.str.startswith(REDUCED_FEATURES)]
        if pca:
            points = plain_numpy.principal_components(points)[2]
        sizes = rows.sort_values("segments").customers
        assert sizes.sum() == len(points) and sizes.is_monotonic_decreasing
        assert set(rows.dimensions) == {points.shape[1]}
        best_labels = plain_numpy.best_labels(points, 3, runs=100)
        assert rows.inertia.iloc[0] == pytest.approx(
            plain_numpy.inertia(points, best_labels), rel=0.02
        )
        assert rows.silhouette.iloc[0] == pytest.approx(
            plain_numpy.silhouettes(points, best_labels).mean(), abs=0.01
        )
