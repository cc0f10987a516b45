"""Check query results against expected values calculated by hand from the small test campaigns."""

from datetime import date

import pytest

from offerlens.queries.catalogue import QUERIES
from tests import campaigns

# Query name -> (SQL filter condition, expected rows).
GOLDEN_EXPECTED = {
    "rewards_by_type": ("true", [("bogo", 1, 7, 7 / 17), ("discount", 2, 10, 10 / 17)]),
    # With latest-receipt attribution, p5's second send converts, and p7 is excluded for having no receipt.
    "attribution_comparison": (
        "true",
        [
            ("bogo", 5, 4, 3, 3, 1, 1, 100 / 3, 100 / 3, 7, 8, 0, 1),
            ("discount", 6, 6, 3, 3, 2, 2, 200 / 3, 200 / 3, 10, 10, 0, 0),
            ("informational", 2, 2, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    # On day 14, p3 and p5 receive offers and spend 0 and 15; no other customer has a transaction that week.
    "send_uplift": (
        "day >= 14",
        [
            (14, 2, 6, 7.5, 0, 7.5, -7.2, 22.2, 4, 7),
            (17, 1, 7, 0, 0, 0, None, None, 0, 0),
        ],
    ),
    "misattribution_reasons": (
        "true",
        [
            ("bogo", "expired", 2, 19),
            ("bogo", "viewed_afterwards", 1, 7),
            ("discount", "never_viewed", 2, 5),
            ("discount", "viewed_in_same_hour", 1, 6),
        ],
    ),
    "customer_misattribution": (
        "true",
        [
            ("p1", 1, 0, 0, 0, 0, 0, 4, 4, 0),
            ("p2", 2, 1, 1, 0, 7, 1, 8, 0, 8),
            ("p3", 1, 0, 1, 1, 0, 6, 6, 0, 6),
            ("p4", 1, 1, 0, 0, 11, 0, 17, 6, 11),
            ("p5", 0, 1, 0, 0, 8, 0, 8, 0, 8),
            ("p7", 1, 0, 0, 0, 0, 0, 7, 7, 0),
            ("p9", 1, 0, 1, 0, 0, 4, 4, 0, 4),
        ],
    ),
    "offer_window_spend": (
        "true",
        [
            ("p1", "o0-0.0", 1, 12.5, True, 1),
            ("p1", "o4-0.0", 0, 0, True, 0),
            ("p2", "o3-0.0", 1, 5.25, True, 1),
            ("p2", "o5-0.0", 1, 8, True, 1),
            ("p3", "o1-0.0", 1, 10, True, 1),
            ("p3", "o8-0.0", 0, 0, True, 0),
            ("p4", "o1-0.0", 1, 11, True, 1),
            ("p4", "o7-0.0", 0, 0, False, 0),
            ("p4", "o9-0.0", 0, 0, False, 0),
            ("p5", "o6-0.0", 0, 0, False, 0),
            ("p5", "o6-1.0", 1, 15, True, 0),
            ("p9", "o0-0.0", 1, 12, True, 1),
        ],
    ),
    "influenced_revenue": (
        "true",
        [
            ("p1", 1, 0, 12.5, 0),
            ("p2", 0, 2, 0, 13.25),
            ("p3", 0, 1, 0, 10),
            ("p4", 1, 1, 11, 10),
            ("p5", 0, 1, 0, 15),
            ("p6", 0, 1, 0, 3.25),
            ("p7", 1, 0, 7, 0),
            ("p9", 0, 1, 0, 12),
        ],
    ),
    "daily_campaign_ledger": (
        "true",
        [
            (0, 4, 4, 2, 2, 2, 15, 14, 15, 14),
            (1, 1, 0, 2, 2, 2, 24.5, 8, 39.5, 22),
            (2, 0, 0, 1, 2, 2, 14.25, 6, 53.75, 28),
            (7, 4, 3, 1, 1, 1, 10, 6, 63.75, 34),
            (8, 0, 0, 1, 1, 1, 5.25, 1, 69, 35),
            (11, 0, 0, 1, 1, 1, 10, 11, 79, 46),
            (14, 2, 1, 1, 1, 1, 15, 8, 94, 54),
            (15, 0, 1, 0, 0, 0, 0, 0, 94, 54),
            (17, 1, 0, 0, 0, 0, 0, 0, 94, 54),
        ],
    ),
    "segment_economics": (
        "true",
        [
            (0, 5, 5, 41.5, 0, 22, 22, 8.3, None, 1950 / 22),
            (1, 1, 1, 7, 7, 7, 0, 7, 0, 0),
            (2, 2, 3, 33.5, 10, 21, 11, 33.5 / 3, 235, 1250 / 21),
        ],
    ),
    "stream_customer_totals": (
        "true",
        [
            ("p1", True, 6, 1, 12.5, 4, 170),
            ("p2", True, 7, 2, 13.25, 8, 200),
            ("p3", True, 6, 1, 10, 6, 372),
            ("p4", True, 9, 2, 21, 17, 408),
            ("p5", True, 5, 1, 15, 8, 348),
            ("p6", True, 1, 1, 3.25, 0, 50),
            ("p7", True, 3, 1, 7, 7, 20),
            ("p9", False, 3, 1, 12, 4, 30),
        ],
    ),
    "stream_offer_activity": (
        "id = 'o0'",
        [
            (-18, "o0", "discount", 1, 0, 0, 0),
            *[(start, "o0", "discount", 1, 1, 0, 0) for start in (-12, -6, 0)],
            (6, "o0", "discount", 1, 1, 1, 4),
            *[(start, "o0", "discount", 1, 0, 2, 8) for start in (12, 18, 24)],
            (30, "o0", "discount", 0, 0, 1, 4),
        ],
    ),
    "offer_performance": (
        "true",
        [
            ("o0", "discount", 2, 2, 1, 1, 50, 100, 4, 4),
            ("o1", "discount", 2, 2, 2, 1, 100, 50, 6, 6),
            ("o2", "bogo", 0, 0, 0, 0, 0, 0, 0, 0),
            ("o3", "discount", 1, 1, 0, 0, 0, 0, 0, 1),
            ("o4", "informational", 1, 1, 1, 0, 100, 0, 0, 0),
            ("o5", "bogo", 2, 2, 2, 1, 100, 50, 7, 7),
            ("o6", "bogo", 1, 2, 0, 0, 0, 0, 0, 8),
            ("o7", "discount", 1, 1, 0, 0, 0, 0, 0, 0),
            ("o8", "informational", 1, 1, 0, 0, 0, 0, 0, 0),
            ("o9", "bogo", 1, 1, 1, 0, 100, 0, 0, 11),
        ],
    ),
    "channel_performance": (
        "true",
        [
            ("email", "bogo", 2, 0, 0, 0, 0),
            ("email", "discount", 1, 0, 0, 0, 0),
            ("mobile", "bogo", 2, 0, 0, 0, 0),
            ("mobile", "discount", 2, 1, 1, 50, 100),
            ("mobile", "informational", 1, 1, 0, 100, 0),
            ("social", "bogo", 2, 2, 1, 100, 50),
            ("social", "discount", 2, 2, 1, 100, 50),
            ("social", "informational", 1, 0, 0, 0, 0),
            ("web", "bogo", 1, 1, 0, 100, 0),
            ("web", "discount", 3, 2, 1, 200 / 3, 50),
            ("web", "informational", 1, 1, 0, 100, 0),
        ],
    ),
    "demographic_response": (
        "age_decade = 'all' AND member_year IN ('all', '2017') OR age_decade = '60' AND gender = 'M'",
        [
            ("F", "all", "all", 2, 4, 3, 1, 22.5, 75, 100 / 3),
            ("M", "60", "2016", 1, 3, 2, 1, 21, 200 / 3, 50),
            ("M", "60", "all", 1, 3, 2, 1, 21, 200 / 3, 50),
            ("M", "all", "all", 2, 5, 3, 1, 34.25, 60, 100 / 3),
            ("O", "all", "2017", 1, 2, 0, 0, 15, 0, 0),
            ("O", "all", "all", 2, 3, 1, 1, 22, 100 / 3, 100),
            ("all", "all", "2017", 2, 2, 0, 0, 15, 0, 0),
            ("all", "all", "all", 8, 12, 7, 3, 82, 700 / 12, 300 / 7),
            ("unknown", "all", "2017", 1, 0, 0, 0, 0, 0, 0),
            ("unknown", "all", "all", 2, 0, 0, 0, 3.25, 0, 0),
        ],
    ),
    "response_latency": (
        "true",
        [
            ("o0", "completion", 1, 18, 18, 18),
            ("o0", "view", 1, 5.5, 5.5, 5.5),
            ("o1", "completion", 1, 47.5, 47.5, 47.5),
            ("o1", "view", 2, 6, 6, 10.8),
            ("o4", "view", 1, 2, 2, 2),
            ("o5", "completion", 1, 10, 10, 10),
            ("o5", "view", 1, 17.5, 17.5, 17.5),
            ("o9", "view", 1, 6, 6, 6),
        ],
    ),
    "customer_rate_fractions": (
        "true",
        [
            ("p1", 1, 0.5, 0, 0, 1, 1, 1),
            ("p2", 0.5, 0, 1, 0, 0, 0, 0),
            ("p3", 0.5, 0, 0, 0, 1, 0, 0),
            ("p4", 2 / 3, 0.5, 1, 0, 0.5, 1, 0),
            ("p5", 0, 0, 0, 0, 0, 0, 0),
            ("p7", 1, 1, 1, 1, 0, 0, 0),
            ("p9", 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "recorded_vs_corrected": (
        "true",
        [("offer completed", 9, 3), ("offer received", 12, 12), ("offer viewed", 9, 7)],
    ),
    "customer_funnel": ("true", [(8, 6, 2, 5, 1, 3, 2, 62.5, 37.5)]),
    "enrich_events": (
        "person = 'p7' OR person = 'p9' AND time = 24",
        [
            (
                "p7",
                date(2018, 3, 15),
                80,
                "O",
                90_000,
                10,
                "o5",
                2.5,
                7,
                None,
                None,
                0,
                0,
                1,
                0,
                1,
                0,
                0,
            ),
            (
                "p7",
                date(2018, 3, 15),
                80,
                "O",
                90_000,
                20,
                None,
                None,
                None,
                7,
                None,
                0,
                0,
                0,
                1,
                0,
                0,
                0,
            ),
            (
                "p7",
                date(2018, 3, 15),
                80,
                "O",
                90_000,
                20,
                "o5",
                2.5,
                7,
                None,
                7,
                1,
                0,
                0,
                0,
                1,
                0,
                0,
            ),
            (
                "p9",
                None,
                None,
                None,
                None,
                24,
                "o0",
                6,
                4,
                None,
                None,
                0,
                1,
                0,
                0,
                0,
                1,
                0,
            ),
        ],
    ),
    "event_ordinals": (
        "person = 'p5'",
        [
            ("p5", "o6", "offer completed", 348, "o6-0.0"),
            ("p5", "o6", "offer received", 0.5, "o6-0.0"),
            ("p5", "o6", "offer received", 336, "o6-1.0"),
            ("p5", "o6", "offer viewed", 342, "o6-0.0"),
        ],
    ),
    "incomplete_customers": (
        "true",
        [
            (person, *fill)
            for person in ("p6", "p8")
            for fill in (("age", "55.5"), ("gender", "F"), ("income", "65000.0"))
        ],
    ),
    "observation_span": (
        "true",
        [(40, 8, 8, 17, date(2013, 8, 5), date(2018, 3, 15), 2013, 2018)],
    ),
    "category_frequencies": (
        "true",
        [
            ("event", "offer completed", 9, 3, True),
            ("event", "offer received", 12, 1, False),
            ("event", "offer viewed", 9, 4, True),
            ("event", "transaction", 10, 2, True),
            ("gender", "F", 2, 1, False),
            ("gender", "M", 2, 2, True),
            ("gender", "O", 2, 3, True),
            ("offer_type", "bogo", 5, 2, True),
            ("offer_type", "discount", 6, 1, False),
            ("offer_type", "informational", 2, 3, True),
        ],
    ),
    "null_profile": (
        "missing > 0",
        [
            *[("customers", column, 6, 2) for column in ("age", "gender", "income")],
            ("events", "amount", 10, 30),
            ("events", "id", 30, 10),
            ("events", "rewarded", 9, 31),
        ],
    ),
    "joint_missingness": ("true", [(8, 2, 2, 2, 2, 25, True)]),
    "segment_rates": (
        "metric = 'offers_rr'",
        [
            (0, "offers_rr", 5, 20, -4.005, 44.005),
            (1, "offers_rr", 1, 100, None, None),
            (2, "offers_rr", 2, 83.335, 50.6716, 115.9984),
        ],
    ),
    "segment_composition": (
        "level IN ('F', '2018')",
        [
            (0, "became_member_on", "2018", "2018", 1, 0.2),
            (0, "gender", "F", "Female", 3, 0.6),
            (1, "became_member_on", "2018", "2018", 1, 1),
            (1, "gender", "F", "Female", 0, 0),
            (2, "became_member_on", "2018", "2018", 0, 0),
            (2, "gender", "F", "Female", 1, 0.5),
        ],
    ),
    "segment_best_offers": (
        "true",
        [
            (0, 1, "o6", "bogo", 2, 0, 0),
            (0, 2, "o1", "discount", 1, 0, 0),
            (0, 3, "o3", "discount", 1, 0, 0),
            (1, 1, "o5", "bogo", 1, 1, 1),
            (2, 1, "o0", "discount", 1, 1, 1),
            (2, 2, "o1", "discount", 1, 1, 1),
            (2, 3, "o7", "discount", 1, 0, 0),
        ],
    ),
}

EDGE_CASE_EXPECTED = {
    "duplicate_profile_ids": (
        "true",
        [
            ("P1", 1, 1, 1),
            ("n1", 0, 2, 2),
            ("n2", 0, 2, 1),
            ("p1", 1, 1, 1),
            ("p2", 1, 1, 2),
        ],
    ),
    "upsert_profiles": (
        "change != 'unchanged' OR lower(person) = 'p1'",
        [
            ("P1", None, "f", None, None, "unchanged"),
            ("n1", date(2025, 1, 1), "X", None, None, "inserted"),
            ("n2", None, None, None, None, "inserted"),
            ("n3", None, None, None, None, "inserted"),
            ("p1", date(2013, 8, 5), "F", 30, 40_000, "unchanged"),
            ("p2", date(2014, 1, 10), "M", 41, 50_000, "updated"),
        ],
    ),
}


def assert_rows(result_df, condition: str, expected: list[tuple]) -> None:
    actual = result_df.filter(condition).orderBy(result_df.columns).collect()
    assert list(map(tuple, actual)) == list(map(pytest.approx, expected))


@pytest.mark.parametrize("name", GOLDEN_EXPECTED)
def test_query_returns_expected_rows_for_golden_campaign(spark, golden_folder, name):
    assert_rows(QUERIES[name](spark, golden_folder), *GOLDEN_EXPECTED[name])


@pytest.mark.parametrize("name", EDGE_CASE_EXPECTED)
def test_profile_query_returns_expected_rows_for_edge_cases(spark, odd_folder, name):
    assert_rows(QUERIES[name](spark, odd_folder), *EDGE_CASE_EXPECTED[name])


def test_event_log_audit_reports_every_data_quality_issue(spark, tmp_path):
    event_rows = [
        *campaigns.events(
            "p1", "R o0 0; R o0 0; R o0 0; C o0 5; T -1.00 6; R retired 7; C retired 8"
        ),
        *campaigns.events("stranger", "T 2.00 1; T 2.00 1; T 0 2"),
        ("p2", "offer completed", 9, {"offer_id": "o0", "reward": 5.0}),
        ("p3", "offer completed", 9, {"offer_id": "o0"}),
        ("p2", "offer viewed", 9, None),
        ("p2", "transaction", 9, {"amount": campaigns.NAN}),
        ("p2", "Transaction", 9, {"amount": -1.0}),
    ]
    data_dir = campaigns.write(
        tmp_path, **campaigns.GOLDEN_CAMPAIGN | {"transcript": event_rows}
    )
    expected = [
        ("missing_amount", 1, 1),
        ("missing_offer_id", 1, 1),
        ("negative_amount", 1, 1),
        ("no_profile", 3, 1),
        ("repeated", 3, 2),
        ("reward_mismatch", 2, 2),
        ("unknown_event", 1, 1),
        ("unknown_offer", 2, 1),
    ]
    assert_rows(QUERIES["event_log_audit"](spark, data_dir), "true", expected)
