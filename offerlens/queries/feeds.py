"""Queries that ingest feeds, merge them into stored tables and export data."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import updates
from offerlens.plans.campaign import Campaign
from offerlens.plans.preparation import Delivery, delivered_lines
from offerlens.sources import delimited, json_lines
from offerlens.sources.json_lines import (
    PORTFOLIO_FEED,
    PROFILE_FEED,
    TRANSCRIPT_FEED,
    Feed,
)
from offerlens.sources.scratch import new_scratch_path
from offerlens.sources.tables import write_table


def _load_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    output_path = new_scratch_path(spark, feed.name)
    records_df = Delivery.land(
        delivered_lines(spark, folder, [feed]), output_path
    ).records(feed)
    return write_table(records_df, output_path, feed.name) if feed.key else records_df


def load_transcript_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid event feed records into a typed table and quarantine malformed lines."""
    return _load_feed(spark, folder, TRANSCRIPT_FEED)


def load_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid record per member from the profile feed and quarantine malformed lines."""
    return _load_feed(spark, folder, PROFILE_FEED)


def load_portfolio_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid record per offer from the portfolio feed and quarantine malformed lines."""
    return _load_feed(spark, folder, PORTFOLIO_FEED)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed lines from all three feeds and return them with their source and rejection reason."""
    parsed_by_feed = {
        feed: json_lines.parse_lines(lines_df, feed)
        for feed, lines_df in delivered_lines(spark, folder).items()
    }
    return write_table(
        json_lines.rejected_lines(parsed_by_feed),
        new_scratch_path(spark, "feeds"),
        "quarantine",
    )


def export_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customer table to CSV and read it back, parsing the membership year as a date."""
    output_path = new_scratch_path(spark, "export")
    delimited.save_customers(Campaign.load(spark, folder).customers, output_path)
    return delimited.load_customers(spark, output_path, year_as_date=True)


def export_offer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the offer table to CSV and read it back."""
    output_path = new_scratch_path(spark, "export")
    delimited.save_offers(Campaign.load(spark, folder).offers, output_path)
    return delimited.load_offers(spark, output_path)


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the profile feed into the member table and return the table with each member's changes."""
    (lines_df,) = delivered_lines(spark, folder, [PROFILE_FEED]).values()
    store_path = new_scratch_path(spark, "members")
    return updates.merge_profiles(
        Campaign.load(spark, folder).profiles, lines_df, store_path, delivery="first"
    )


def merge_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and late-arriving events into the offer table and return the updated table."""
    offer_lines_df, event_lines_df = delivered_lines(
        spark, folder, [PORTFOLIO_FEED, TRANSCRIPT_FEED]
    ).values()
    store_path = new_scratch_path(spark, "offers")
    return updates.merge_events(
        Campaign.load(spark, folder),
        offer_lines_df,
        event_lines_df,
        store_path,
        delivery="first",
    )
