"""Preparation job: build and save the offer and customer tables from three raw JSON Lines feeds."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import quality
from offerlens.plans.campaign import Campaign
from offerlens.session import run_concurrently
from offerlens.sources import delimited, json_lines
from offerlens.sources.json_lines import (
    FEEDS,
    PORTFOLIO_FEED,
    PROFILE_FEED,
    TRANSCRIPT_FEED,
    Feed,
)
from offerlens.sources.tables import repartition_if_small, read_input, write_table

log = logging.getLogger(__name__)


def delivered_lines(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read each feed's raw lines from `<feed>_lines.parquet` in `folder`."""
    return {
        feed: repartition_if_small(
            read_input(spark, folder, f"{feed.name}_lines"), "line_id"
        )
        for feed in feeds
    }


def json_file_lines(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    """Read the three feeds from `<feed>.json` in `folder`, each a JSON Lines file or a directory of such files."""
    return {
        feed: json_lines.read_lines(
            spark, f"{folder}/{feed.name}.json", ordered=bool(feed.key)
        )
        for feed in FEEDS
    }


@dataclass(frozen=True)
class Delivery:
    """One batch of input feeds, parsed and persisted."""

    parsed: Mapping[Feed, DataFrame]

    @classmethod
    def land(cls, lines_by_feed: Mapping[Feed, DataFrame], folder: str) -> "Delivery":
        """Parse each feed once, writing a typed table and its quarantined lines to `folder`."""
        spark = next(iter(lines_by_feed.values())).sparkSession
        ingest_tasks = [
            partial(json_lines.land_feed, lines, feed, folder)
            for feed, lines in lines_by_feed.items()
        ]
        return cls(
            dict(zip(lines_by_feed, run_concurrently(spark, ingest_tasks), strict=True))
        )

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's current records, with corrections applied."""
        return json_lines.get_current_records(self.parsed[feed], feed)

    def transcript(self) -> DataFrame:
        """Return the delivered events in the event log schema, plus `line_id`."""
        return json_lines.to_transcript(self.records(TRANSCRIPT_FEED))

    def campaign(self) -> Campaign:
        """Build a campaign from this delivery only."""
        return Campaign(
            self.records(PORTFOLIO_FEED), self.records(PROFILE_FEED), self.transcript()
        )


def prepare_tables(lines_by_feed: Mapping[Feed, DataFrame], output: str) -> DataFrame:
    """Ingest the feeds, build and save the offer and customer tables, and return the saved customers.

    Also writes the parsed feeds, their quarantined lines, duplicate profile ids and a row count
    reconciliation to `output`. Raises RuntimeError if the counts do not match.
    """
    delivery = Delivery.land(lines_by_feed, output)
    campaign = delivery.campaign().attributed_once()
    spark = campaign.portfolio.sparkSession
    duplicate_ids = quality.duplicate_profile_ids(
        json_lines.get_accepted_lines(delivery.parsed[PROFILE_FEED], PROFILE_FEED)
    )
    run_concurrently(
        spark,
        [
            partial(save_tables, campaign, output),
            partial(write_table, duplicate_ids, output, "repeated_profile_ids"),
        ],
    )

    offers = delimited.load_offers(spark, output)
    customers = delimited.load_customers(spark, output)
    row_counts = quality.row_reconciliation(
        campaign.events, campaign.enriched_events, offers, campaign.profiles, customers
    )
    reconciliation = write_table(row_counts, output, "row_reconciliation").first()
    if not reconciliation.passed:
        raise RuntimeError(f"Preparation lost or multiplied rows: {reconciliation}")
    log.info("Prepared %s", reconciliation)
    return customers


def save_tables(campaign: Campaign, output: str) -> None:
    """Save the campaign's offer and customer tables as semicolon-separated text."""
    write_tasks = [
        partial(delimited.save_offers, campaign.offers, output),
        partial(delimited.save_customers, campaign.customers, output),
    ]
    run_concurrently(campaign.portfolio.sparkSession, write_tasks)
