"""Test that reports return zeros or no rows, rather than failing, when there are no events or members."""

import pytest

from offerlens.queries.catalogue import QUERIES
from tests import campaigns
from tests.compare import assert_same_table, run_reference_sql

WHOLE_TABLE_REPORTS = [
    "repeat_sends",
    "completion_attribution",
    "wasted_rewards",
    "recorded_vs_corrected",
    "customer_funnel",
    "campaign_financials",
    "offer_performance",
    "demographic_response",
    "observation_span",
    "joint_missingness",
    "row_reconciliation",
    "customer_histograms",
    "standard_scale",
    "target_audiences",
    "segment_composition",
    "prepare_campaign_tables",
    "merge_late_events",
    "upsert_profiles",
    "stream_event_ingest",
    "stream_customer_totals",
]


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return campaigns.write(
        tmp_path_factory.mktemp("empty"), portfolio=campaigns.PORTFOLIO
    )


@pytest.mark.parametrize("name", WHOLE_TABLE_REPORTS)
def test_report_matches_reference_sql_on_empty_input(spark, empty_folder, name):
    assert_same_table(
        QUERIES[name](spark, empty_folder), run_reference_sql(name, empty_folder)
    )


@pytest.mark.parametrize(
    ("name", "count", "rows"),
    [
        ("event_log_audit", "events", 8),
        ("describe_customers", "n", 29),
        ("feature_correlations", "n", 64),
        ("null_profile", "missing", 44),
    ],
)
def test_fixed_size_reports_return_all_rows_with_zero_counts(
    spark, empty_folder, name, count, rows
):
    assert [row[count] for row in QUERIES[name](spark, empty_folder).collect()] == [
        0
    ] * rows
