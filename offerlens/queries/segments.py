"""Queries for k-means segments, rule-based audiences and their reports."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans.campaign import Campaign
from offerlens.plans.modelling import (
    CAMPAIGN_SEGMENTS,
    Settings,
    assign_customers,
    refine_audiences,
    segment,
    sweep_segment_counts,
)
from offerlens.plans.preparation import Delivery, delivered_lines
from offerlens.segmentation import audiences, quality, reports
from offerlens.segmentation.audiences import with_audiences
from offerlens.segmentation.model import FeatureSpace
from offerlens.session import run_concurrently
from offerlens.sources.scratch import materialize, new_scratch_path
from offerlens.sources.tables import write_table


def _build_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    customers_df = Campaign.load(spark, folder).imputed_customers()
    return FeatureSpace.fit(customers_df).place(customers_df)


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means (k=5) on the top principal components and return each customer's segment and centroid distance."""
    return segment(Campaign.load(spark, folder).imputed_customers()).assigned.select(
        "person", "segments", "distance"
    )


def segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each of the five k-means segments by its mean conversion rates."""
    return audiences.segment_labels(
        segment(Campaign.load(spark, folder).imputed_customers()).customers
    )


def centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroids of three k-means segments in original units, along with the population mean."""
    result = segment(
        Campaign.load(spark, folder).imputed_customers(), Settings(CAMPAIGN_SEGMENTS)
    )
    return reports.centroid_table(spark, result.model)


def elbow_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inertia and silhouette score over a range of k to help choose the number of segments."""
    return sweep_segment_counts(Campaign.load(spark, folder).imputed_customers())


def refine_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the rule-based audiences with k-means, keeping segment IDs stable across runs."""
    result = refine_audiences(Campaign.load(spark, folder))
    return result.assigned.select("person", "start_segment", "segments", "distance")


def segment_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each refined segment's centroid, in original units, with the segment and population means."""
    result = refine_audiences(Campaign.load(spark, folder))
    return reports.segment_vs_population(result.customers, result.model)


def assign_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign newly ingested members to the refined segments using a saved and reloaded model."""
    campaign = Campaign.load(spark, folder)
    output_path = new_scratch_path(spark, "assignment")
    _, delivery = run_concurrently(
        spark,
        [
            lambda: refine_audiences(campaign).model.save(spark, output_path),
            lambda: Delivery.land(delivered_lines(spark, folder), output_path),
        ],
    )
    return assign_customers(
        delivery.campaign().customers.join(campaign.profiles, "person", "left_anti"),
        output_path,
    )


def target_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign members to labelled audiences by their conversion rates and write target lists partitioned by label."""
    rates_df = materialize(
        Campaign.load(spark, folder).customers.select(
            "person", "bogo_cvr", "discount_cvr"
        )
    )
    labelled_df = audiences.label_customers(with_audiences(rates_df))
    return write_table(
        labelled_df,
        new_scratch_path(spark, "audiences"),
        "target_lists",
        partition_by=["segments_labeled"],
    )


def segment_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Measure audience cohesion using inertia, the sum of squared distances to the centroid."""
    return quality.segment_inertia(
        with_audiences(_build_feature_vectors(spark, folder))
    )


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Measure audience separation using the Euclidean silhouette score."""
    return quality.segment_silhouette(
        with_audiences(_build_feature_vectors(spark, folder))
    )


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and share of members in each audience, smallest first."""
    return reports.segment_sizes(with_audiences(Campaign.load(spark, folder).customers))


def segment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean response and conversion rates per audience, with 95% confidence intervals."""
    return reports.segment_rates(with_audiences(Campaign.load(spark, folder).customers))


def segment_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each gender and membership year within each audience."""
    campaign = Campaign.load(spark, folder)
    return reports.segment_composition(
        with_audiences(campaign.imputer().fill(campaign.customers))
    )


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return quartiles, whiskers and outliers of demographics, spending and rewards per audience."""
    return reports.segment_box_stats(
        with_audiences(Campaign.load(spark, folder).imputed_customers())
    )


def segment_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, reward cost, wasted rewards and ROI per audience."""
    costs_df = materialize(Campaign.load(spark, folder).customers_with_costs)
    return reports.segment_economics(with_audiences(costs_df), costs_df)


def segment_best_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top three offers by conversion rate for each audience."""
    campaign = Campaign.load(spark, folder).attributed_once()
    return reports.segment_best_offers(
        with_audiences(campaign.customers), campaign.runs
    )
