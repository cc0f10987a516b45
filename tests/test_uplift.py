"""Tests for the forward-window spend behind send uplift: correctness and bounded partition sizes."""

import random

from pyspark.sql.functions import spark_partition_id

from offerlens.operators import uplift
from offerlens.sources import tables
from tests.compare import to_sorted_rows

EVENTS_SCHEMA = "person string, event string, time int, amount double, rewarded double"


def test_partition_size_stays_bounded_as_event_log_grows(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def get_max_partition_size(num_members: int) -> int:
        profiles = session.range(num_members).selectExpr("string(id) AS person")
        events = profiles.selectExpr(
            "person",
            "'transaction' AS event",
            "0 AS time",
            "1D AS amount",
            "0D AS rewarded",
        )
        counts_df = (
            uplift._forward_window_spend(events, profiles, 7)
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        assert sum(partition_sizes) == 7 * num_members
        return max(partition_sizes)

    assert get_max_partition_size(8000) < 1.5 * get_max_partition_size(2000)


def test_running_sums_match_naive_sums_with_gaps_refunds_and_duplicate_profiles(spark):
    rng, window_days = random.Random(0), 3
    kinds = [
        ("offer received", None, None),
        ("transaction", 2.0, None),
        ("transaction", -2.0, None),
        (None, None, 5.0),
    ]
    samples = [
        (f"p{rng.randrange(20)}", rng.randrange(-48, 480), rng.choice(kinds))
        for _ in range(300)
    ]
    event_rows = [
        (person, event, time, amount, reward)
        for person, time, (event, amount, reward) in samples
    ]
    member_ids = [f"p{i}" for i in range(5, 25)]

    expected = []
    for person in member_ids:
        for day in range(-10, 25):
            window_rows = [
                row
                for row in event_rows
                if row[0] == person and day <= row[2] // 24 < day + window_days
            ]
            offer_sent = any(
                row[1] == "offer received" and row[2] // 24 == day
                for row in window_rows
            )
            spend_cents, reward_cents = (
                sum(100 * (row[index] or 0) for row in window_rows) for index in (3, 4)
            )
            if offer_sent or spend_cents or reward_cents:
                expected.append((person, day, offer_sent, spend_cents, reward_cents))

    null_key_rows = [
        ("p5", "transaction", None, 1.0, None),
        (None, "transaction", 0, 1.0, None),
    ]
    events = spark.createDataFrame(event_rows + null_key_rows, EVENTS_SCHEMA)
    profiles = spark.createDataFrame(
        [(person,) for person in [*member_ids, "p5", None]], "person string"
    )
    assert to_sorted_rows(
        uplift._forward_window_spend(events, profiles, window_days)
    ) == sorted(expected)
