"""Scalability tests: query plans stay efficient and no single task processes all rows of a hot key."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from offerlens import Campaign
from offerlens.operators import attribution, cleaning, skew, timelines
from offerlens.plans.modelling import Settings, segment
from offerlens.queries import checks, reports, tables
from offerlens.queries.catalogue import QUERIES
from offerlens.segmentation import reports as segment_reports
from tests.compare import assert_same_table, run_reference_sql

RELATIONAL_QUERIES = [
    name
    for module in (tables, reports, checks)
    for name in vars(module)
    if name in QUERIES
]


def get_query_plan(rows) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large tables by disabling automatic broadcasts and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="module")
def lopsided_events(cluster):
    """Return 600,000 skewed events, a third of which are duplicates of a single event."""
    return cluster.range(0, 600_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'shared', string(id % 20000)) AS person",
        "'offer received' AS event",
        "int(if(id % 3 = 0, 0, id % 719)) AS time",
        "if(id % 3 = 0, 'o0', concat('o', id % 10)) AS id",
        "double(NULL) AS amount",
        "double(NULL) AS rewarded",
    )


def largest_task_share(rows) -> float:
    # Hash every column so that column pruning cannot optimize away the work under test.
    partition_stats = rows.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash("*"))
    )
    sizes = [partition.size for partition in partition_stats.collect()]
    assert sum(sizes) == 600_000
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_relational_queries_avoid_python_udfs_and_cartesian_products(
    cluster, small_folder, name
):
    plan = get_query_plan(QUERIES[name](cluster, small_folder))
    assert not re.findall(r"Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("offer_funnel", 2), ("attribute_offers", 1), ("customer_spend", 1)],
)
def test_event_log_is_scanned_once_with_minimal_shuffles(
    spark, small_folder, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, small_folder))
    assert plan.count("FileScan parquet [person") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize("name", ["customer_rollup", "campaign_financials"])
def test_offers_spend_and_profiles_are_each_shuffled_once(cluster, small_folder, name):
    plan = get_query_plan(QUERIES[name](cluster, small_folder))
    assert plan.count("FileScan parquet [person") == 2
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    ("limit", "join"), [(256, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_box_stats_use_broadcast_join_only_within_segment_limit(
    spark, monkeypatch, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(segment_reports, "MAX_SEGMENTS", limit)
    segmented = session.range(100).selectExpr("id % 3 AS segments", "id AS age")
    plan = get_query_plan(segment_reports.segment_box_stats(segmented, metrics=["age"]))
    assert re.findall(r"(\w+Join) \[segments#\w+, metric#\w+\]", plan) == [join]


def test_segment_assignment_uses_one_python_stage(golden):
    model = segment(golden.imputed_customers(), Settings(2)).model
    assert get_query_plan(model.assign(golden.customers)).count("Python") == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [("describe_customers", 2), ("customer_histograms", 1), ("response_latency", 1)],
)
def test_two_level_statistics_compute_input_once(cluster, small_folder, name, scans):
    result = QUERIES[name](cluster, small_folder)
    result.collect()
    assert get_query_plan(result).count("FileScan parquet [person") == scans


def test_predicate_pushdown_and_column_pruning(spark, small_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    campaign = Campaign.load(session, small_folder)
    assert "PushedFilters: [In(event" in get_query_plan(campaign.offers)
    assert "amount" not in get_query_plan(campaign.offers)
    assert "EqualTo(person,p1)" in get_query_plan(
        timelines.customer_history(campaign.events, "p1")
    )


def test_detects_only_the_hot_key(lopsided_events):
    assert skew.find_hot_keys(lopsided_events, "person") == ["shared"]
    assert skew.find_hot_keys(lopsided_events.limit(0), "person") == []


def test_detects_hot_key_with_many_rows_but_small_share(cluster, monkeypatch):
    monkeypatch.setattr(skew, "DOMINANT_ROWS", 2000)
    events = cluster.range(60_000_000).selectExpr(
        "if(id % 15000 = 0, -1, id div 400) AS person"
    )
    assert skew.find_hot_keys(events, "person") == [-1]


def test_skew_handling_applies_to_all_keys_when_hot_key_limit_is_exceeded(
    cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_DOMINANT_KEYS", 1)
    events = cluster.range(0, 600_000, numPartitions=16).selectExpr(
        "string(id % 3) AS person",
        "'transaction' AS event",
        "0 AS time",
        "'' AS id",
        "1D AS amount",
        "0D AS rewarded",
    )
    assert largest_task_share(timelines.customer_timelines(events)) < 0.1


def test_hot_key_rows_are_spread_across_partitions(
    cluster, lopsided_events, golden_folder
):
    campaign = Campaign.load(cluster, golden_folder)
    results = [
        attribution.attribute_offers(lopsided_events, campaign.portfolio),
        attribution.event_ordinals(lopsided_events),
        cleaning.enrich_events(lopsided_events, campaign.profiles, campaign.portfolio),
        timelines.customer_timelines(lopsided_events),
    ]
    assert max(map(largest_task_share, results)) < 0.1


def test_non_broadcast_dimension_join_is_balanced_and_matches_left_join(
    cluster, lopsided_events
):
    members = cluster.range(3_000_000).selectExpr(
        "if(id = 1, 'shared', string(id)) AS person", "id AS number"
    )
    facts = lopsided_events.withColumn("person", expr("nullif(person, '2')"))
    joined = skew.join_dimension(facts, members, "person")
    assert not skew.is_broadcastable(members)
    assert largest_task_share(joined) < 0.1
    assert joined.exceptAll(facts.join(members, "person", "left")).isEmpty()


@pytest.mark.parametrize("name", ["attribute_offers", "enrich_events"])
def test_results_match_reference_with_broadcast_disabled(
    cluster, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    result = QUERIES[name](cluster, odd_folder)
    assert "Broadcast" not in get_query_plan(result)
    assert_same_table(result, run_reference_sql(name, odd_folder))


def test_timeline_numbering_matches_reference_with_hot_keys(spark, odd_folder):
    hot_keys = ["shared", "busy", "p3", "ミ", "nobody"]
    numbered = timelines.customer_timelines(
        Campaign.load(spark, odd_folder).events, hot_keys
    )
    assert_same_table(numbered, run_reference_sql("customer_timelines", odd_folder))
