"""End-to-end jobs. Each writes its outputs to a new scratch directory and returns its main table."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import (
    modelling,
    preparation,
    refinement,
    refresh,
    reporting,
    selection,
    targeting,
)
from offerlens.plans.campaign import Campaign
from offerlens.sources import delimited
from offerlens.sources.scratch import new_scratch_path


def prepare_campaign_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the offer and customer tables from the three JSON Lines feeds, and return the customers."""
    return preparation.prepare_tables(
        preparation.delivered_lines(spark, folder), new_scratch_path(spark, "prepared")
    )


def campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the offer and customer tables, write the campaign report and return its summary metrics."""
    campaign = Campaign.load(spark, folder)
    output_path = new_scratch_path(spark, "report")
    preparation.save_tables(campaign.attributed_once(), output_path)
    return reporting.write_campaign_report(campaign, output_path, output_path)


def campaign_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit three segments from offers, profiles and events, write a report and return the segmented customers."""
    return modelling.segment_campaign(
        Campaign.load(spark, folder), new_scratch_path(spark, "segments")
    )


def segment_saved_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Save the customer table, fit a segmentation model on it and return each customer's labelled segment."""
    output_path = new_scratch_path(spark, "segments")
    delimited.save_customers(Campaign.load(spark, folder).customers, output_path)
    labelled_df = modelling.segment_saved_customers(spark, output_path, output_path)
    return labelled_df.select(
        "person", "segments", "segments_labeled", "bogo_cvr", "discount_cvr"
    )


def segmentation_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six three-segment models that vary by scaler, dimensionality reduction and feature set."""
    customers_df = Campaign.load(spark, folder).imputed_customers()
    return refinement.compare_variants(
        customers_df, new_scratch_path(spark, "variants")
    )


def choose_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Save the customer table, fit six values of k on the reduced feature set and select k=3 or k=5."""
    output_path = new_scratch_path(spark, "selection")
    delimited.save_customers(Campaign.load(spark, folder).customers, output_path)
    return selection.choose_segmentation(
        spark, output_path, output_path, refinement.REDUCED_FEATURES
    )


def backtest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether segments trained on the first 20 days predict responses to later sends."""
    return targeting.backtest_segments(
        Campaign.load(spark, folder), new_scratch_path(spark, "backtest")
    )


def plan_next_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend each member's next offer by conversion rate in their segment, with its expected reward."""
    return targeting.plan_next_campaign(
        Campaign.load(spark, folder), new_scratch_path(spark, "plan")
    )


def refresh_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a batch of all three feeds into the customer table and return it with old and new segments."""
    lines_by_feed = preparation.delivered_lines(spark, folder)
    store_path = new_scratch_path(spark, "customers")
    return refresh.refresh_customer_segments(
        Campaign.load(spark, folder), lines_by_feed, store_path, delivery="first"
    )


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier sends and predict the probability that each later send is viewed and then completed."""
    return targeting.score_propensity(
        Campaign.load(spark, folder), new_scratch_path(spark, "propensity")
    )
