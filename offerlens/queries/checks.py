"""Data quality checks for a campaign's input and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import quality
from offerlens.operators.skew import sample_keys_with_totals
from offerlens.plans.campaign import Campaign
from offerlens.sources.json_lines import PROFILE_FEED, get_accepted_lines, parse_lines
from offerlens.sources.tables import read_input


def duplicate_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs across stored and incoming profiles, and flag conflicting records."""
    incoming_df = get_accepted_lines(
        parse_lines(read_input(spark, folder, "profile_lines"), PROFILE_FEED),
        PROFILE_FEED,
    )
    return quality.duplicate_profile_ids(
        incoming_df, read_input(spark, folder, "member_profile")
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and non-null values in each column of the portfolio, event and customer tables."""
    campaign = Campaign.load(spark, folder)
    datasets = {
        "portfolio": campaign.portfolio,
        "events": campaign.events,
        "customers": campaign.customers,
    }
    return quality.null_profile(datasets)


def joint_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether members with missing gender are also missing age and income, and report their share."""
    return quality.joint_missingness(Campaign.load(spark, folder).profiles)


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts to check that enrichment, attribution and the rollup do not drop or duplicate rows."""
    campaign = Campaign.load(spark, folder)
    key_sample = sample_keys_with_totals(
        campaign.events, "person", quality.event_log_aggregates()
    )
    campaign = campaign.probed_once(key_sample)
    return quality.row_reconciliation(
        campaign.events,
        campaign.enriched_events,
        campaign.offers,
        campaign.profiles,
        campaign.rollup,
        key_sample,
    )


def event_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the event log for data quality issues that distort attribution, revenue or cost."""
    campaign = Campaign.load(spark, folder)
    return quality.event_log_audit(
        campaign.events, campaign.profiles, campaign.portfolio
    )
