"""Incremental update jobs: merge a delivery into the stored member and offer tables.

Both jobs are safe to rerun after an interruption and can merge any number of deliveries into the same
folder. Parsed and quarantined lines are written to `<folder>/deliveries/<delivery>`, so each
delivery needs a unique name.
"""

from functools import partial

from pyspark.sql import DataFrame

from offerlens.operators.cleaning import normalize_events
from offerlens.operators.incremental import MemberStore, OfferStore
from offerlens.plans.campaign import Campaign
from offerlens.plans.preparation import Delivery
from offerlens.session import run_concurrently
from offerlens.sources.json_lines import PORTFOLIO_FEED, PROFILE_FEED, TRANSCRIPT_FEED


def merge_profiles(
    profiles: DataFrame, profile_lines: DataFrame, folder: str, delivery: str
) -> DataFrame:
    """Upsert profile lines into the member table, initialized from `profiles`, and return it with each row's change."""
    store = MemberStore(profiles.sparkSession, folder)
    ingest_task = partial(
        Delivery.land, {PROFILE_FEED: profile_lines}, f"{folder}/deliveries/{delivery}"
    )
    parsed_delivery, _ = run_concurrently(
        profiles.sparkSession, [ingest_task, partial(store.create, profiles)]
    )
    store.upsert(parsed_delivery.records(PROFILE_FEED))
    return store.changes()


def merge_events(
    campaign: Campaign,
    offer_lines: DataFrame,
    event_lines: DataFrame,
    folder: str,
    delivery: str,
) -> DataFrame:
    """Merge new offers and new or late-arriving events into the offer table, initialized from `campaign`."""
    spark = campaign.portfolio.sparkSession
    store = OfferStore(spark, folder)
    lines_by_feed = {PORTFOLIO_FEED: offer_lines, TRANSCRIPT_FEED: event_lines}
    ingest_task = partial(
        Delivery.land, lines_by_feed, f"{folder}/deliveries/{delivery}"
    )
    parsed_delivery, _ = run_concurrently(
        spark, [ingest_task, partial(store.create, campaign.events)]
    )
    write_tasks = [
        partial(store.record_offers, parsed_delivery.records(PORTFOLIO_FEED)),
        partial(
            store.record_lines,
            normalize_events(parsed_delivery.transcript(), "line_id"),
        ),
    ]
    run_concurrently(spark, write_tasks)
    store.refresh()
    return store.read(campaign.portfolio)
