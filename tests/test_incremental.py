"""Test that incremental merges give the same tables when deliveries are split, reordered, replayed or interrupted."""

from pathlib import Path

import pytest
from hypothesis import given, settings

from offerlens import Campaign
from offerlens.operators import attribution
from offerlens.operators.incremental import OfferStore, compute_changed_runs
from offerlens.plans import updates
from offerlens.sources.tables import read_input
from offerlens.sources.versioned import PersonBucketedTable
from tests.campaigns import make_events_df, events, make_df, make_line_rows
from tests.compare import assert_same_table, to_sorted_rows, run_reference_sql
from tests.test_attribution import reference_attribution, random_logs


def test_profile_merge_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    profiles = Campaign.load(spark, odd_folder).profiles
    lines = read_input(spark, odd_folder, "profile_lines")
    for delivery_id, delivery_df in enumerate(
        [lines.filter("line_id > 1"), lines.filter("line_id = 1"), lines]
    ):
        merged_df = updates.merge_profiles(
            profiles, delivery_df, str(tmp_path), str(delivery_id)
        )
        assert_same_table(merged_df, run_reference_sql("upsert_profiles", odd_folder))


def test_event_merge_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    campaign = Campaign.load(spark, odd_folder)
    offer_lines, event_lines = (
        read_input(spark, odd_folder, name)
        for name in ("portfolio_lines", "transcript_lines")
    )
    deliveries = [
        (offer_lines.filter("line_id > 1"), event_lines.filter("line_id > 10")),
        (
            offer_lines.filter("line_id = 1"),
            event_lines.filter("line_id < 20").union(event_lines.filter("line_id < 5")),
        ),
        (offer_lines.limit(0), event_lines),
    ]
    for delivery_id, delivery in enumerate(deliveries):
        merged_df = updates.merge_events(
            campaign, *delivery, str(tmp_path), str(delivery_id)
        )
    assert_same_table(merged_df, run_reference_sql("merge_late_events", odd_folder))
    assert len(list(tmp_path.glob("deliveries/*/transcript_feed/status=rejected"))) == 2


def test_each_delivery_requires_a_name_and_has_its_own_quarantine(
    spark, golden, tmp_path
):
    for name in ("monday", "tuesday"):
        delivery_df = make_df(
            spark, "profile_lines", make_line_rows([f"damaged on {name}"])
        )
        updates.merge_profiles(golden.profiles, delivery_df, str(tmp_path), name)
    quarantine_paths = sorted(
        tmp_path.glob("deliveries/*/profile_feed/status=rejected")
    )
    rejected_lines = [
        spark.read.parquet(str(path)).first().line for path in quarantine_paths
    ]
    assert rejected_lines == ["damaged on monday", "damaged on tuesday"]
    with pytest.raises(TypeError, match="delivery"):
        updates.merge_profiles(golden.profiles, delivery_df, str(tmp_path))


def count_scanned_rows(df) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_small_batch_on_long_history_scans_few_directories_and_rows(
    spark, golden, tmp_path, monkeypatch
):
    store = OfferStore(spark, str(tmp_path))
    history_dfs = []
    original_around = PersonBucketedTable.around
    for batch_id in range(41):
        sends_df = spark.range(200, numPartitions=1).selectExpr(
            "string(id) AS person", "'offer received' AS event"
        )
        store.record_batch(
            sends_df.selectExpr("*", f"{batch_id + 1} AS time", "'o0' AS id"), batch_id
        )
    store.refresh()

    monkeypatch.setattr(
        PersonBucketedTable,
        "around",
        lambda *args: history_dfs.append(original_around(*args)) or history_dfs[-1],
    )
    store.record_batch(make_events_df(spark, events("7", "V o0 3")), 41)
    store.refresh()

    (history_df,) = history_dfs
    assert len({Path(file).parents[1] for file in history_df.inputFiles()}) == 6
    assert 41 <= count_scanned_rows(history_df) < 0.1 * 41 * 200
    offers = store.read(golden.portfolio)
    assert offers.count() == 41 * 200
    assert to_sorted_rows(
        offers.filter("viewed_binary = 1").select(
            "person", *attribution.STAGE_TIME_COLUMNS
        )
    ) == [("7", 1, 3, 0)]


def test_interrupted_merge_preserves_previous_table_and_can_resume(
    spark, golden, tmp_path
):
    late_events_df = make_events_df(spark, events("p5", "V o6 4; C o6 9"))
    store = OfferStore(spark, str(tmp_path))
    store.create(golden.events)
    store.record_batch(late_events_df, 1)

    restarted_store = OfferStore(spark, str(tmp_path))
    assert_same_table(restarted_store.read(golden.portfolio), golden.offers)
    restarted_store.refresh()
    expected_df = attribution.attribute_offers(
        golden.events.union(late_events_df), golden.portfolio
    )
    assert_same_table(restarted_store.read(golden.portfolio), expected_df)


def collect_revisions(spark, existing_events, new_events):
    event_counts = [
        attribution.count_offer_events(make_events_df(spark, log))
        for log in (existing_events, new_events)
    ]
    instances_df = attribution.explode_runs(compute_changed_runs(*event_counts))
    return to_sorted_rows(
        instances_df.select("person", "id_unique", *attribution.STAGE_TIME_COLUMNS)
    )


def test_late_event_for_hot_key_revises_few_instances(spark):
    existing_events = events("shared", "R o0 10; R o0 20; V o0 30") * 1000
    assert collect_revisions(spark, existing_events, events("shared", "R o0 5")) == [
        ("shared", "o0-0.0", 5, 30, 0),
        ("shared", "o0-1000.0", 10, 0, 0),
        ("shared", "o0-2000.0", 20, 0, 0),
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(earlier=random_logs, arrived=random_logs)
def test_revisions_contain_exactly_the_new_and_changed_instances(
    spark, earlier, arrived
):
    before, after = (
        {instance[:5] for instance in reference_attribution(log)}
        for log in (earlier, earlier + arrived)
    )
    assert collect_revisions(spark, earlier, arrived) == sorted(after - before)
