"""Edge case tests for quantiles, histograms, correlations, sketches and segment reports."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.operators import profiling
from offerlens.operators.quantiles import (
    unpivot_numeric,
    quantile,
    rank_values,
    value_counts,
)
from offerlens.queries import reports as queries
from offerlens.schemas import OFFER_EVENTS
from offerlens.segmentation import audiences, reports
from tests.compare import to_sorted_rows, run_sql, run_reference_sql

QUANTILES = [0, 0.25, 0.5, 0.9, 1]
numbers = st.one_of(
    st.floats(-1e9, 1e9), st.integers(-3, 3).map(float), st.floats(1000, 1001)
)


def column(spark, values):
    rows = [(0, None if value is None else float(value)) for value in values]
    return spark.createDataFrame(rows, "segments int, x double")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(st.lists(numbers, min_size=1, max_size=60), min_size=4, max_size=8)
)
def test_quantiles_match_numpy(spark, groups):
    pairs = [(key, value) for key, group in enumerate(groups) for value in group]
    df = spark.createDataFrame(pairs, "key int, value double")
    actual = (
        rank_values(value_counts(df, ["key"]), ["key"])
        .groupBy("key")
        .agg(*map(quantile, QUANTILES))
    )
    expected = [np.quantile(group, QUANTILES) for group in groups]
    np.testing.assert_allclose(
        [row[1:] for row in sorted(actual.collect())], expected, atol=1e-6
    )


def test_describe_interpolates_and_keeps_all_null_column(spark):
    df = column(spark, [1, 2, 3, 10, None]).selectExpr(
        "x", "double(NULL) AS empty", "if(x = 1, 7, NULL) AS single"
    )
    summary = {
        row.feature: tuple(row[1:])
        for row in profiling.describe_numeric_columns(df).collect()
    }
    assert summary["x"] == pytest.approx(
        (4, 4, np.std([1, 2, 3, 10], ddof=1), 1, 1.75, 2.5, 4.75, 10)
    )
    assert summary["empty"] == (0, *[None] * 7)
    assert summary["single"] == (1, 7, None, 7, 7, 7, 7, 7)


@pytest.mark.parametrize("values", [list(range(11)), [5, 5], [-3, 0.25, 17]])
def test_histograms_match_numpy(spark, values):
    bins = (
        profiling.histograms(unpivot_numeric(column(spark, values), ["x"], "feature"))
        .orderBy("bin")
        .toPandas()
    )
    counts, edges = np.histogram(values)
    assert bins.customers.tolist() == counts.tolist()
    np.testing.assert_allclose([*bins.bin_start, bins.bin_end.iloc[-1]], edges)


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    extra_columns = ["if(x < 9, -x, NULL) AS y", "0.1D AS same", "double(NULL) AS none"]
    df = column(spark, [1, 2, 4, 9]).selectExpr("x", *extra_columns)
    matrix = {
        (row.x, row.y): (row.n, row.r)
        for row in profiling.correlations(df, df.columns).collect()
    }
    assert len(matrix) == 16
    assert matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(-1))
    assert (matrix["x", "x"], matrix["x", "same"], matrix["none", "x"]) == (
        (4, 1),
        (4, None),
        (0, None),
    )


def test_box_stats_exclude_outlier_from_whiskers(spark):
    df = column(spark, [1, 2, 3, 4, 100]).selectExpr("*", "double(NULL) AS withheld")
    box_stats = reports.segment_box_stats(df, metrics=["x", "withheld"])
    assert to_sorted_rows(box_stats) == [
        (0, "withheld", *[None] * 5, 0),
        (0, "x", 2, 3, 4, 1, 4, 1),
    ]


def test_segment_percentages_round_half_to_even(spark):
    sizes = reports.segment_sizes(
        spark.createDataFrame([("a",)] + [("b",)] * 7, ["label"]), by="label"
    )
    assert to_sorted_rows(sizes) == [
        ("a", 1, 12, "1 (12%)", 1),
        ("b", 7, 88, "7 (88%)", 2),
    ]


def test_labels_use_mean_conversion_rates_and_support_two_digit_segments(spark):
    rates = [
        (0, 9.99, 0.0),
        (1, 10.0, 0.0),
        (2, 0.0, 30.0),
        (2, 20.0, 0.0),
        (10, 10.1, 10.3),
        (10, 10.2, 10.0),
    ]
    labelled = audiences.label_customers(
        spark.createDataFrame(rates, ["segments", "bogo_cvr", "discount_cvr"])
    )
    names = [row.segments_labeled for row in labelled.orderBy("segments").collect()]
    assert names == [
        "1_disinterested",
        "2_bogo-type",
        "3_discount-type",
        "3_discount-type",
        "11_mixed",
        "11_mixed",
    ]


@pytest.mark.parametrize("campaign", ["odd_folder", "medium_folder"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, campaign):
    folder = request.getfixturevalue(campaign)
    events = (
        run_reference_sql("normalize_events", folder)
        .to_pandas()
        .merge(run_sql("FROM portfolio", folder).to_pandas())
    )
    events = events[events.event.isin(OFFER_EVENTS)].assign(
        offer=events.id, type=events.offer_type, all="all"
    )
    levels = events.melt(["person", "event"], ["offer", "type", "all"], "level", "item")
    exact = levels.groupby(["level", "item", "event"]).person
    reach = (
        queries.approx_offer_reach(spark, folder)
        .toPandas()
        .set_index(["level", "item", "event"])
        .sort_index()
    )
    assert reach.events.to_dict() == exact.size().to_dict()
    np.testing.assert_allclose(reach.people, exact.nunique(), rtol=0.03)


@pytest.mark.parametrize("campaign", ["odd_folder", "medium_folder"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, campaign
):
    folder = request.getfixturevalue(campaign)
    events = run_reference_sql("normalize_events", folder).to_pandas()
    measures = {
        "order_amount": events.amount[events.event == "transaction"],
        "total_amount": run_reference_sql("customer_spend", folder)["total_amount"],
        "income": run_reference_sql("clean_profiles", folder)["income"],
    }
    estimates = queries.approx_spend_quantiles(spark, folder).collect()
    assert len(estimates) == 15
    for row in estimates:
        values = pd.Series(np.asarray(measures[row.measure])).dropna()
        probability = row.percentile / 100
        assert row.n == len(values) and (values == row.value).any()
        assert (values < row.value).sum() <= (probability + 0.001) * row.n + 1
        assert (values <= row.value).sum() >= (probability - 0.001) * row.n - 1
