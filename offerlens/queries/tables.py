"""Queries for derived tables: cleaned inputs, attributed offers and customers."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import attribution, customers, missing, purchases, timelines
from offerlens.plans.campaign import Campaign


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return member profiles with the join date parsed and unknown values set to null."""
    return Campaign.load(spark, folder).profiles


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the event payload and coalesce the offer ID fields into one column."""
    return Campaign.load(spark, folder).events


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with its member profile, offer terms and 0/1 indicator columns."""
    return Campaign.load(spark, folder).enriched_events


def customer_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its position in the person's event history."""
    return timelines.customer_timelines(Campaign.load(spark, folder).events)


def event_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each receipt, view and completion to its offer instance."""
    return attribution.event_ordinals(Campaign.load(spark, folder).events)


def attribute_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per offer sent, flagged by whether it was viewed and then completed before expiry."""
    return Campaign.load(spark, folder).offers


def first_attributed_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five attributed offers in key order, as a spot check."""
    return attribution.first_attributed_offers(Campaign.load(spark, folder).runs)


def latest_receipt_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each response to the most recent send, as a cross-check."""
    campaign = Campaign.load(spark, folder)
    return attribution.latest_receipt_attribution(campaign.events, campaign.portfolio)


def offer_window_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's spend during each offer's validity window, along with the recorded completion."""
    campaign = Campaign.load(spark, folder)
    return purchases.offer_window_spend(campaign.runs, campaign.events)


def influenced_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Split each buyer's purchases by whether a viewed offer was active at the time."""
    campaign = Campaign.load(spark, folder)
    return purchases.influenced_revenue(campaign.runs, campaign.events)


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend and purchase count for each person in the event log."""
    return Campaign.load(spark, folder).spend.drop("reward_recorded")


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per member with spend, funnel counts and earned rewards by offer type."""
    return Campaign.load(spark, folder).rollup


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rollup with membership year, average order and reward sizes, and response and conversion rates."""
    return Campaign.load(spark, folder).customers


def customer_rate_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact response and conversion fractions for each person with at least one offer."""
    return customers.customer_rate_fractions(Campaign.load(spark, folder).runs)


def customers_without_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the people in the event log who have no offers."""
    return customers.customers_without_offers(Campaign.load(spark, folder).events)


def incomplete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List each missing profile value with its imputed replacement."""
    return missing.incomplete_customers(Campaign.load(spark, folder).profiles)


def impute_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer features, imputing age and income with the median and gender with the mode."""
    campaign = Campaign.load(spark, folder)
    return missing.handle_missing(campaign.customers, "impute", campaign.imputer())


def drop_incomplete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer features, dropping members with missing profile values."""
    return missing.handle_missing(Campaign.load(spark, folder).customers, "drop")
