"""Test customer features, missing-value handling and campaign totals against hand-calculated values."""

import datetime

import numpy as np
import pytest

from offerlens.functions.numbers import money_sum, round_two_decimals
from offerlens.operators import financials, funnels
from offerlens.operators.cleaning import clean_profiles
from offerlens.operators.customers import customers_without_offers
from offerlens.operators.missing import Imputer, handle_missing
from offerlens.schemas import CUSTOMERS_SCHEMA
from tests.campaigns import NAN, make_df
from tests.compare import to_sorted_rows


def test_golden_campaign_customer_features(golden):
    assert golden.customers.dtypes == list(CUSTOMERS_SCHEMA.items())
    count_cols = ["offers_received", "offers_viewed", "offers_completed"]
    spend_cols = [
        "total_rewarded",
        "total_amount",
        "transactions_num",
        "avg_order_size",
    ]
    assert to_sorted_rows(
        golden.customers.select(
            "person", *count_cols, *spend_cols, "offers_rr", "offers_cvr"
        )
    ) == [
        ("p1", 2, 2, 1, 4, 12.5, 1, 12.5, 100, 50),
        ("p2", 2, 1, 0, 0, 13.25, 2, 6.62, 50, 0),
        ("p3", 2, 1, 0, 0, 10, 1, 10, 50, 0),
        ("p4", 3, 2, 1, 6, 21, 2, 10.5, 66.67, 50),
        ("p5", 2, 0, 0, 0, 15, 1, 15, 0, 0),
        ("p6", 0, 0, 0, 0, 3.25, 1, 3.25, 0, 0),
        ("p7", 1, 1, 1, 7, 7, 1, 7, 100, 100),
        ("p8", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_golden_campaign_rewards_and_revenue(golden):
    total_filter = "offer_type = 'all'"
    assert tuple(
        funnels.completion_attribution(golden.runs).filter(total_filter).first()
    ) == ("all", 9, 3, 6)
    assert tuple(
        funnels.wasted_rewards(golden.runs, golden.events).filter(total_filter).first()
    ) == ("all", 54, 17, 37)
    totals = financials.campaign_financials(
        golden.profiles, golden.runs, golden.spend
    ).first()
    assert (
        totals.revenue,
        totals.transactions,
        totals.true_cost,
        totals.actual_cost,
    ) == (82, 9, 17, 54)
    assert totals.true_roi == pytest.approx((82 - 17) / 17 * 100)
    assert (
        financials.financials_from_saved_customers(
            golden.customers, golden.events
        ).first()
        == totals
    )


def test_customers_without_offers_only_includes_customers_in_event_log(golden):
    assert [
        row.person for row in customers_without_offers(golden.events).collect()
    ] == ["p6"]


def test_invalid_membership_dates_become_null(spark):
    raw_dates = [
        20160229,
        20170229,
        20171301,
        20170100,
        2017011,
        201701011,
        -2017011,
        0,
        None,
    ]
    profiles = make_df(
        spark,
        "member_profile",
        [(str(value), None, None, value, None) for value in raw_dates],
    )
    dates = (
        clean_profiles(profiles)
        .dropna(subset="became_member_on")
        .select("became_member_on")
        .collect()
    )
    assert [row[0] for row in dates] == [datetime.date(2016, 2, 29)]


def test_imputation_uses_exact_medians_and_breaks_gender_ties_alphabetically(golden):
    assert Imputer.fit(golden.customers) == Imputer(age=55.5, income=65000, gender="F")
    imputed_df = (
        handle_missing(golden.customers)
        .filter("person IN ('p2', 'p8')")
        .select("gender", "age", "income")
    )
    assert to_sorted_rows(imputed_df) == [("F", 55.5, 65000), ("M", 40, 50000)]


def test_all_null_column_stays_null_after_imputation(spark):
    profiles = clean_profiles(
        make_df(
            spark,
            "member_profile",
            [("a", None, 118, 0, NAN), ("b", None, None, 0, 5.0)],
        )
    )
    imputed_df = handle_missing(profiles).select("gender", "age", "income")
    assert to_sorted_rows(imputed_df) == [(None, None, 5.0)] * 2


def test_drop_mode_keeps_only_complete_profiles(golden):
    assert handle_missing(golden.customers, "drop").count() == 6


def test_unknown_missing_value_mode_raises(golden):
    with pytest.raises(ValueError, match="impute"):
        handle_missing(golden.customers, "ignore")


def test_round_two_decimals_matches_numpy_on_ties(spark):
    values_df = spark.range(-5000, 15000).selectExpr("id / 1000 AS value")
    result = values_df.select(
        "value", round_two_decimals("value").alias("short")
    ).toArrow()
    np.testing.assert_array_equal(
        result["short"], np.round(result["value"].to_numpy(), 2)
    )


def test_money_sum_is_exact(spark):
    amounts_df = spark.createDataFrame(
        [(0.1,)] * 30 + [(None,), (NAN,), (-0.3,)], "amount double"
    )
    assert amounts_df.agg(money_sum("amount")).first()[0] == 2.7
    assert amounts_df.limit(0).agg(money_sum("amount")).first()[0] == 0
