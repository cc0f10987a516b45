"""Test model selection, backtesting, offer planning and segment refresh against SQL and NumPy references."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offerlens import Campaign
from offerlens.plans import preparation, refresh
from offerlens.plans.refinement import REDUCED_FEATURES
from offerlens.queries import jobs
from offerlens.queries.definitions import build_sql
from offerlens.segmentation.model import SegmentModel
from offerlens.sources import delimited
from offerlens.sources.json_lines import PORTFOLIO_FEED, PROFILE_FEED, TRANSCRIPT_FEED
from tests import plain_numpy
from tests.compare import assert_same_table, run_sql, run_reference_sql
from tests.test_jobs import run, list_tables


def compute_expected_segments(folder: str) -> pd.Series:
    points = plain_numpy.principal_components(
        plain_numpy.matrix("standard_scale", folder)
    )[2]
    audiences = (
        run_reference_sql("target_audiences", folder)
        .to_pandas()
        .set_index("person")
        .segments[points.index]
    )
    return pd.Series(
        plain_numpy.run_lloyd(points, audiences), points.index, name="segments"
    )


def test_selects_shortlisted_k_with_highest_silhouette(spark, small_folder):
    scaled = plain_numpy.matrix("standard_scale", small_folder)
    points = plain_numpy.principal_components(
        scaled.loc[:, scaled.columns.str.startswith(REDUCED_FEATURES)]
    )[2]
    result = jobs.choose_segmentation(spark, small_folder).toPandas()
    assert list(result) == [
        "k",
        "person",
        "segments",
        "inertia",
        "silhouette",
        "chosen",
    ]
    scores = result.groupby("k").first()
    assert scores.index.tolist() == [2, 3, 5, 8, 10, 15]
    assert scores.index[scores.chosen].tolist() == [scores.silhouette[[3, 5]].idxmax()]
    for k, rows in result.groupby("k"):
        labels = rows.set_index("person").segments[points.index]
        assert (
            labels.nunique() == k
            and labels.value_counts().sort_index().is_monotonic_decreasing
        )
        assert scores.inertia[k] == pytest.approx(plain_numpy.inertia(points, labels))
        assert scores.inertia[k] <= 1.05 * plain_numpy.best_inertia(points, k, runs=100)
        assert scores.silhouette[k] == pytest.approx(
            plain_numpy.silhouettes(points, labels).mean(), abs=0.005
        )


def test_choose_command_writes_report_only_when_requested(golden, tmp_path):
    delimited.save_customers(golden.customers, str(tmp_path))
    for name, options in {"plain": [], "reported": ["--report"]}.items():
        run(
            "choose",
            tmp_path,
            tmp_path / name,
            "--features",
            "age",
            "--counts",
            2,
            3,
            "--shortlist",
            2,
            *options,
        )
    default_tables = list_tables(tmp_path / "plain")
    assert default_tables == {
        "segment_counts",
        "segment_model.json",
        "segmented_customers",
    }
    report_tables = list_tables(tmp_path / "reported") - default_tables
    assert report_tables == {
        "centroid_table",
        "segment_sizes",
        "segment_rates",
        "fit_summary",
    }
    assert (
        pd.read_parquet(tmp_path / "plain" / "segmented_customers").segments.nunique()
        == 2
    )


def test_backtest_trains_before_cutoff_and_evaluates_on_holdout(
    spark, small_folder, tmp_path
):
    for name in ("portfolio", "member_profile", "transcript"):
        table = pq.read_table(f"{small_folder}/{name}.parquet")
        train_table = (
            table.filter(pc.field("time") < 480) if name == "transcript" else table
        )
        pq.write_table(train_table, tmp_path / f"{name}.parquet")
    segments = compute_expected_segments(str(tmp_path))
    offers = (
        run_reference_sql("attribute_offers", small_folder)
        .to_pandas()
        .join(segments, on="person", how="inner")
    )
    holdout = offers[offers.offer_received_time >= 480]
    by_segment = holdout.groupby(["segments", "offer_type"])

    run("backtest", small_folder, tmp_path)
    actual = (
        pd.read_parquet(tmp_path / "segment_validation")
        .set_index(["segments", "offer_type"])
        .sort_index()
    )
    assert actual.received.to_dict() == by_segment.size().to_dict()
    assert (
        actual.customers.groupby("segments").first().to_dict()
        == segments.value_counts().to_dict()
    )
    np.testing.assert_allclose(
        actual.response_rate, 100 * by_segment.viewed_on_time.mean()
    )
    baseline_rate = holdout.groupby("offer_type").completed_after_viewing.mean()
    np.testing.assert_allclose(
        actual.lift, by_segment.completed_after_viewing.mean() / baseline_rate
    )


@pytest.mark.parametrize("campaign", ["odd_folder", "small_folder"])
def test_plan_assigns_best_eligible_offer_excluding_open_offers(
    spark, request, campaign, tmp_path
):
    folder = request.getfixturevalue(campaign)
    segments = compute_expected_segments(folder)
    now = pd.read_parquet(f"{folder}/transcript.parquet").time.max()
    offers = (
        run_reference_sql("attribute_offers", folder)
        .to_pandas()
        .join(segments, on="person", how="inner")
    )
    open_offers = offers.query(
        f"offer_received_time > 0 and completed_binary == 0 and offer_end_time > {now}"
    )
    ranked = offers.groupby(
        ["segments", "id", "offer_type", "reward"]
    ).completed_after_viewing.agg(["mean", "size"])
    ranked = ranked.reset_index().sort_values(
        ["mean", "size", "id"], ascending=[False, False, True]
    )
    offer_types = {
        "bogo-type": ["bogo"],
        "discount-type": ["discount"],
        "mixed": ["bogo", "discount"],
        "disinterested": [],
    }

    run("plan", folder, tmp_path)
    plan = pd.read_parquet(tmp_path / "next_offers")
    assert plan.set_index("person").segments.to_dict() == segments.to_dict()
    for member in plan.itertuples():
        eligible = ranked[
            (ranked.segments == member.segments)
            & ranked.offer_type.isin(offer_types[member.segments_labeled[2:]])
        ]
        available = eligible[
            ~eligible.id.isin(open_offers.id[open_offers.person == member.person])
        ]
        assert member.offer_id == next(iter(available.id), None)
        assert member.expected_reward == pytest.approx(
            next(iter(available["mean"] * available.reward), np.nan), nan_ok=True
        )
    recipients = (
        pd.read_parquet(tmp_path / "offer_forecast")
        .set_index("offer_id")
        .recipients.to_dict()
    )
    assert (
        recipients
        == pd.read_parquet(tmp_path / "send_lists").offer_id.value_counts().to_dict()
        != {}
    )


def test_events_arriving_before_profile_and_portfolio_are_counted_once(
    spark, odd_folder, tmp_path
):
    campaign = Campaign.load(spark, odd_folder)
    lines_by_feed = preparation.delivered_lines(spark, odd_folder)
    for feeds in ([TRANSCRIPT_FEED], [TRANSCRIPT_FEED, PROFILE_FEED], [PORTFOLIO_FEED]):
        delivery = {
            feed: df if feed in feeds else df.limit(0)
            for feed, df in lines_by_feed.items()
        }
        stored_df = refresh.refresh_customer_segments(
            campaign, delivery, str(tmp_path), feeds[-1].name
        )

    profile_cols = "person AS id, gender, age, strftime(became_member_on, '%Y%m%d')::INT AS became_member_on, income"
    merge_queries = {
        "portfolio": build_sql("merged_portfolio"),
        "transcript": build_sql("merged_transcript"),
        "member_profile": f"SELECT {profile_cols} FROM ({build_sql('upsert_profiles')})",
    }
    for name, query in merge_queries.items():
        pq.write_table(run_sql(query, odd_folder), tmp_path / f"{name}.parquet")
    features_df = stored_df.drop("previous_segment", "segments")
    assert_same_table(
        features_df, run_reference_sql("customer_features", str(tmp_path))
    )

    assigned_df = SegmentModel.load(spark, str(tmp_path)).assign(features_df)
    assert_same_table(
        stored_df.select("person", "segments"), assigned_df.select("person", "segments")
    )
    previous_segments = compute_expected_segments(odd_folder).to_dict() | dict.fromkeys(
        ["n1", "n2", "n3"]
    )
    assert (
        dict(stored_df.select("person", "previous_segment").collect())
        == previous_segments
    )
    assert len(list(tmp_path.glob("deliveries/*/*_feed/status=rejected"))) == 4
