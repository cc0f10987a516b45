"""Streaming jobs. Each runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators.attribution import STAGE_TIME_COLUMNS
from offerlens.plans.campaign import Campaign
from offerlens.sources.scratch import new_scratch_path
from offerlens.sources.tables import stream_input
from offerlens.streaming.activity import OfferActivity
from offerlens.streaming.attribution import OfferAttribution
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.totals import CustomerTotals


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event feed into event and quarantine tables, and return a per-file ingestion summary."""
    job = EventIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(stream_input(spark, folder, "transcript_lines"))


def stream_offer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sends, views, completions and reward cost per offer over 24-hour windows sliding every 6 hours."""
    job = OfferActivity(
        Campaign.load(spark, folder).portfolio, new_scratch_path(spark, "activity")
    )
    return job.catch_up(stream_input(spark, folder, "transcript"))


def stream_offer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each offer instance and its attribution from the event stream."""
    job = OfferAttribution(
        Campaign.load(spark, folder).portfolio, new_scratch_path(spark, "attribution")
    )
    flag_columns = ("viewed_on_time", "completed_on_time", "completed_after_viewing")
    offers_df = job.catch_up(stream_input(spark, folder, "transcript"))
    return offers_df.select(
        "person", "id_unique", *STAGE_TIME_COLUMNS, "offer_end_time", *flag_columns
    )


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each person's spend, purchase count and paid rewards from the event stream."""
    job = CustomerTotals(
        Campaign.load(spark, folder).profiles, new_scratch_path(spark, "totals")
    )
    return job.catch_up(stream_input(spark, folder, "transcript"))
