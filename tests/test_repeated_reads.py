"""Tests for how many times the jobs scan their large inputs. All customers and events are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from offerlens import Campaign
from offerlens.operators import profiling, quality, skew
from offerlens.plans import preparation, reporting
from offerlens.queries import checks
from offerlens.sources import delimited
from offerlens.sources.scratch import materialize
from tests import campaigns
from tests.compare import assert_same_table

DIRTY_CAMPAIGN = {
    "portfolio": [
        *campaigns.PORTFOLIO,
        campaigns.PORTFOLIO[0],
        ("unpriced", "bogo", 1, None, 9.0, None),
    ],
    "member_profile": [
        *campaigns.GOLDEN_CAMPAIGN["member_profile"] * 2,
        (None, "F", 20, 20150101, None),
    ],
    "transcript": [
        *campaigns.GOLDEN_CAMPAIGN["transcript"] * 2,
        *campaigns.events(
            "p1", "R unpriced 1; V unpriced 2; C unpriced 3; R retired 4; C retired 5"
        ),
        (None, "offer received", 1, {"offer id": "o0"}),
        ("p2", "offer received", 2, None),
        ("p2", None, 3, {"reward": 0.07}),
        ("p3", "", None, {"reward": -1.115}),
        *[
            ("p4", "offer completed", 4, {"reward": reward})
            for reward in (0.004, 0.004, math.nan, math.inf)
        ],
    ],
}

# Person IDs that collide with event names and hours, a null person in the last hour, and missing genders or join dates.
AMBIGUOUS_VALUES_CAMPAIGN = {
    "portfolio": campaigns.PORTFOLIO,
    "member_profile": [
        ("9", None, 30, 20170229, 1.0),
        ("", "", None, None, None),
        ("p1", None, 40, 20170101, 2.0),
    ],
    "transcript": [
        ("transaction", "transaction", 9, {"amount": 1.0}),
        ("9", "9", -20, {"reward": 2.5}),
        ("", "", 9, None),
        (None, None, 100, None),
    ],
}


def capture_file_scans(spark, action) -> list[str]:
    """Run the action and return the FileScan nodes from the final plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    action()
    nodes = [
        node.desc()
        for new_id in get_execution_ids() - previous_ids
        for node in as_list(status_store.planGraph(new_id).allNodes())
    ]
    return [node for node in nodes if node.startswith("FileScan")]


@pytest.fixture
def session(spark):
    """Return a session that does not truncate file paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_report_scans_each_input_once(session, golden_folder, tmp_path):
    campaign = Campaign.load(session, golden_folder)
    folder = str(tmp_path)
    preparation.save_tables(campaign, folder)
    scans = capture_file_scans(
        session, lambda: reporting.write_campaign_report(campaign, folder, folder)
    )
    inputs = (
        delimited.OFFER_TABLE,
        delimited.CUSTOMER_TABLE,
        "transcript.parquet",
        "member_profile.parquet",
    )
    expected = dict.fromkeys(inputs, 1)
    assert {name: sum(name in scan for scan in scans) for name in expected} == expected


@pytest.mark.parametrize(
    "inputs",
    [DIRTY_CAMPAIGN, AMBIGUOUS_VALUES_CAMPAIGN, {}],
    ids=["untidy", "lookalikes", "empty"],
)
def test_preaggregated_report_matches_row_level_report(spark, tmp_path, inputs):
    campaign = Campaign.load(spark, campaigns.write(tmp_path, **inputs))
    folder = str(tmp_path / "report")
    preparation.save_tables(campaign, folder)
    metrics = reporting.write_campaign_report(campaign, folder, folder)
    offers = delimited.load_offers(spark, folder)
    customers = delimited.load_customers(spark, folder)
    assert_same_table(
        metrics,
        reporting.compute_headline_metrics(campaign.events, offers, customers),
        tolerance=0,
    )
    frequencies = profiling.category_frequencies(
        campaign.events, campaign.profiles, offers
    )
    assert_same_table(spark.read.parquet(f"{folder}/category_frequencies"), frequencies)
    span = profiling.observation_span(campaign.events, campaign.profiles)
    assert_same_table(
        spark.read.parquet(f"{folder}/observation_span"), span, tolerance=0
    )
    histograms = profiling.customer_histograms(customers, campaign.profiles)
    assert_same_table(
        spark.read.parquet(f"{folder}/customer_histograms"), histograms, tolerance=0
    )


def test_histograms_scan_input_once(session, golden_folder):
    campaign = Campaign.load(session, golden_folder)
    histograms = profiling.customer_histograms(
        materialize(campaign.customers), campaign.profiles
    )
    assert len(capture_file_scans(session, histograms.collect)) == 1


@pytest.fixture
def as_if_large(monkeypatch):
    """Treat every table as too large to broadcast or to skip hot key sampling."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)


def test_reconciliation_samples_large_event_log_once(
    session, golden_folder, as_if_large
):
    sampling_scans = capture_file_scans(
        session, lambda: checks.row_reconciliation(session, golden_folder)
    )
    assert ["transcript.parquet" in scan for scan in sampling_scans] == [True]


def test_reconciliation_counts_events_during_key_sampling(
    session, golden_folder, as_if_large
):
    scans = capture_file_scans(
        session, lambda: checks.row_reconciliation(session, golden_folder).collect()
    )
    assert sum("transcript.parquet" in scan for scan in scans) == 3


def test_key_sample_totals_include_unsampled_rows(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(skew, "DOMINANT_ROWS", 500)
    person_expr = "CASE WHEN id < 2000 THEN 'shared' WHEN id < 4000 THEN NULL WHEN id < 4010 THEN '' ELSE string(id) END"
    df = spark.range(10_000).selectExpr(f"{person_expr} AS person")
    key_sample = skew.sample_keys_with_totals(
        df, "person", [count("*").alias("events")]
    )
    assert key_sample.agg(F.sum("events")).first()[0] == 10_000
    assert skew.find_hot_keys(df, "person", key_sample) == ["shared"]


@pytest.mark.parametrize(
    ("inputs", "busy", "passed"),
    [(DIRTY_CAMPAIGN, ["p4", "p1"], False), ({}, [], True)],
    ids=["untidy", "empty"],
)
def test_reconciliation_counts_are_unchanged_with_shared_key_sample(
    spark, tmp_path, monkeypatch, as_if_large, inputs, busy, passed
):
    monkeypatch.setattr(skew, "DOMINANT_ROWS", 16)
    monkeypatch.setattr(skew, "_SIGHTINGS", 16)
    folder = campaigns.write(tmp_path, **inputs)
    campaign = Campaign.load(spark, folder)
    counts = checks.row_reconciliation(spark, folder).first()
    stages = (
        campaign.events,
        campaign.enriched_events,
        campaign.offers,
        campaign.profiles,
        campaign.rollup,
    )
    assert skew.find_hot_keys(campaign.events, "person") == busy
    assert counts == quality.row_reconciliation(*stages).first()
    assert counts.passed == passed
