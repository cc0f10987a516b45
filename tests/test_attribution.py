"""Tests for attribution against hand-computed cases and a Python reference implementation on random event logs."""

from collections import defaultdict
from itertools import zip_longest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat

from offerlens.operators import attribution, funnels
from offerlens.operators.skew import CHUNK_ROWS
from offerlens.schemas import OFFER_EVENTS
from tests.campaigns import PORTFOLIO, make_events_df, events, make_df
from tests.compare import assert_same_table, to_sorted_rows

FLAG_COLUMNS = [
    "viewed_binary",
    "viewed_on_time",
    "completed_binary",
    "completed_on_time",
    "completed_after_viewing",
]

random_logs = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.sampled_from([*OFFER_EVENTS, "transaction"]),
        st.sampled_from([0, 1, 2, 24, 48, 49, 168, 300]),
        st.sampled_from(["o1", "o1", "o4", "unknown", None]).map(
            lambda offer: {"offer id": offer}
        ),
    ),
    min_size=20,
    max_size=120,
)


def summary(offers):
    columns = [
        "person",
        "id_unique",
        *attribution.STAGE_TIME_COLUMNS,
        "offer_end_time",
        concat(*FLAG_COLUMNS),
    ]
    return to_sorted_rows(offers.select(columns))


def run_attribution(spark, log, busy=None):
    pairings = attribution.pair_events(make_events_df(spark, log), busy)
    return attribution.build_offer_table(
        pairings, make_df(spark, "portfolio", PORTFOLIO)
    )


def reference_attribution(log):
    event_times = defaultdict(lambda: {name: [] for name in OFFER_EVENTS})
    for person, event, time, value in log:
        if event in OFFER_EVENTS and value["offer id"] is not None:
            event_times[person, value["offer id"]][event].append(time or 0.5)
    durations = {offer[0]: offer[4] for offer in PORTFOLIO}
    for (person, offer), stages in event_times.items():
        for ordinal, (received, viewed, completed) in enumerate(
            zip_longest(*map(sorted, stages.values()), fillvalue=0)
        ):
            end = received + 24 * durations[offer] if offer in durations else None
            flags = [
                viewed > 0,
                end and 0 < viewed < end,
                completed > 0,
                end and 0 < completed < end,
                end and 0 < viewed < completed < end,
            ]
            yield person, f"{offer}-{ordinal}.0", received, viewed, completed, end, "".join(
                "1" if flag else "0" for flag in flags
            )


def test_attribution_rules_on_golden_dataset(golden):
    assert summary(golden.offers) == [
        ("p1", "o0-0.0", 0.5, 6, 24, 144.5, "11111"),  # standard conversion
        ("p1", "o4-0.0", 168, 170, 0, 192, "11000"),  # informational offer, viewed
        ("p2", "o3-0.0", 168, 0, 200, 384, "00110"),  # completed but never viewed
        ("p2", "o5-0.0", 0.5, 18, 12, 60.5, "11110"),  # viewed after completion
        (
            "p3",
            "o1-0.0",
            168,
            180,
            180,
            216,
            "11110",
        ),  # viewed and completed in the same hour
        ("p3", "o8-0.0", 336, 372, 0, 372, "10000"),  # viewed exactly at expiry
        (
            "p4",
            "o1-0.0",
            0.5,
            0.5,
            48,
            48.5,
            "11111",
        ),  # hour 0 maps to 0.5, so hour 48 is still on time
        ("p4", "o7-0.0", 408, 0, 0, 744, "00000"),  # never viewed or completed
        ("p4", "o9-0.0", 168, 174, 276, 276, "11100"),  # completed exactly at expiry
        (
            "p5",
            "o6-0.0",
            0.5,
            342,
            348,
            288.5,
            "10100",
        ),  # the response is attributed to the first send
        ("p5", "o6-1.0", 336, 0, 0, 624, "00000"),  # so the second send is unmatched
        ("p7", "o5-0.0", 0, 10, 20, 60, "11111"),  # missing received event
        ("p9", "o0-0.0", 24, 0, 30, 168, "00110"),  # missing customer profile
    ]


def test_unknown_offer_has_no_expiry_and_is_never_on_time(spark):
    offers = run_attribution(spark, events("p", "R a-b 1; V a-b 2; C a-b 3"))
    assert summary(offers) == [("p", "a-b-0.0", 1, 2, 3, None, "10100")]
    assert offers.first().id == "a-b"


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(log=random_logs)
def test_random_logs_match_reference_for_hot_and_regular_keys(spark, log):
    assert summary(run_attribution(spark, log, busy=["b"])) == sorted(
        reference_attribution(log)
    )


def test_hot_key_is_run_length_encoded_and_expands_losslessly(spark):
    num_sends = 2 * CHUNK_ROWS + 5
    log = (
        events("shared", "R o1 0") * num_sends
        + events("shared", "V o1 3") * CHUNK_ROWS
        + events("shared", "V o1 200")
    )
    runs = attribution.pair_events(make_events_df(spark, log), busy=["shared"])
    assert to_sorted_rows(runs.select("ordinal", "copies", "offer_viewed_time")) == [
        (0, CHUNK_ROWS, 3),
        (CHUNK_ROWS, 1, 200),
        (CHUNK_ROWS + 1, CHUNK_ROWS + 4, 0),
    ]
    assert summary(run_attribution(spark, log, busy=["shared"])) == sorted(
        reference_attribution(log)
    )


def test_counts_beyond_32_bits_are_aggregated_without_being_expanded(spark):
    event_counts = [
        ("shared", "o0", stage, stage + 1.0, billions * 10**9)
        for stage, billions in enumerate([9, 5, 6])
    ]
    pairings = attribution.pair_by_ordinal(
        spark.createDataFrame(event_counts, list(attribution.EVENT_COUNT_SCHEMA))
    )
    funnel = funnels.offer_funnel(
        attribution.apply_offer_terms(pairings, make_df(spark, "portfolio", PORTFOLIO))
    )
    assert tuple(funnel.first()) == (
        "discount",
        9 * 10**9,
        5 * 10**9,
        6 * 10**9,
        5 * 10**9,
        2e10,
        4e9,
    )


def test_reports_match_for_run_length_encoded_and_expanded_rows(spark):
    events_df = make_events_df(
        spark,
        events("p", "R o0 0; V o0 1; C o0 2; R o5 3; C o5 4") * 3
        + events("p", "R o0 9"),
    )
    portfolio = make_df(spark, "portfolio", PORTFOLIO)
    runs = attribution.apply_offer_terms(
        attribution.pair_events(events_df, busy=["p"]), portfolio
    )
    for report in (
        funnels.offer_funnel,
        funnels.completion_attribution,
        attribution.first_attributed_offers,
    ):
        assert_same_table(
            report(runs), report(attribution.attribute_offers(events_df, portfolio))
        )


def test_latest_receipt_attribution_credits_most_recent_send(golden):
    sends = attribution.latest_receipt_attribution(golden.events, golden.portfolio)
    rows = sends.filter("person IN ('p5', 'p7')").drop("person", "id").collect()
    assert sorted(map(tuple, rows)) == [
        (0.5, None, None, 288.5, 0, 0),
        (336, 342, 348, 624, 1, 1),
    ]
