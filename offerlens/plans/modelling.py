"""Modelling jobs: segment customers and write validation reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators.missing import Imputer, handle_missing
from offerlens.operators.quality import joint_missingness
from offerlens.plans.campaign import Campaign
from offerlens.schemas import RATES
from offerlens.segmentation import reports
from offerlens.segmentation.audiences import (
    classify_audience,
    label_customers,
    segment_labels,
)
from offerlens.segmentation.kmeans import RESTARTS
from offerlens.segmentation.model import (
    FeatureSpace,
    Segmentation,
    SegmentModel,
    fit_segments,
    refine_segments,
)
from offerlens.segmentation.quality import elbow_sweep
from offerlens.segmentation.scaling import scaling_check
from offerlens.session import run_concurrently
from offerlens.sources import delimited
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import create_small_table, write_table, write_tables

log = logging.getLogger(__name__)

# Default number of segments for campaign planning.
CAMPAIGN_SEGMENTS = 3


@dataclass(frozen=True)
class Settings:
    """Configuration for fitting a segmentation.

    `reduce` projects onto the leading principal components. `features` lists the columns to segment on
    and defaults to all numeric and string columns except `person`.
    """

    segments: int = 5
    scaler: str = "standard"
    reduce: bool = True
    seed: int = 0
    restarts: int = RESTARTS
    features: Sequence[str] | None = None

    def __post_init__(self):
        if self.segments < 1 or self.restarts < 1:
            raise ValueError("segments and restarts must be at least 1")


def segment(
    customers: DataFrame,
    settings: Settings | None = None,
    report_folder: str | None = None,
) -> Segmentation:
    """Segment customers on their numeric and string columns, and write a report if a folder is given.

    Expects imputed or complete rows, with any subset of the features. The input is read several times,
    so it should be materialized first (see `materialize`).
    """
    result = _fit(customers, settings or Settings(), scored=bool(report_folder))
    if report_folder:
        write_segment_report(result, report_folder)
    return result


def sweep_segment_counts(
    customers: DataFrame,
    scaler: str = "standard",
    reduce: bool = True,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return inertia and silhouette for each default segment count. Expects materialized input without nulls."""
    return elbow_sweep(
        build_feature_space(customers, scaler, reduce, features).place(customers)
    )


def build_feature_space(
    customers: DataFrame,
    scaler: str = "standard",
    reduce: bool = True,
    features: Sequence[str] | None = None,
) -> FeatureSpace:
    """Fit a feature space on the given feature columns, or on all features if none are given."""
    if invalid_features := [
        name
        for name in features or ()
        if name == "person" or name not in customers.columns
    ]:
        raise ValueError(
            f"These are not features of the customers: {', '.join(invalid_features)}"
        )
    return FeatureSpace.fit(
        customers.select(*dict.fromkeys(features)) if features else customers,
        scaler,
        reduce,
    )


def _fit(customers: DataFrame, settings: Settings, scored: bool) -> Segmentation:
    space = build_feature_space(
        customers, settings.scaler, settings.reduce, settings.features
    )
    return fit_segments(
        customers, space, settings.segments, settings.seed, settings.restarts, scored
    )


def fit_summary(result: Segmentation) -> DataFrame:
    """Return a one-row summary of a scored fit: dimensions, explained variance ratio, inertia and silhouette."""
    space = result.model.space
    silhouette = result.silhouette
    explained_variance = (
        sum(space.components.ratios[: space.dimensions]) if space.components else 1.0
    )
    log.info(
        "%d dimensions explain %.3f of the variance; silhouette %s",
        space.dimensions,
        explained_variance,
        silhouette,
    )
    schema = {
        "dimensions": "int",
        "explained_variance": "double",
        "inertia": "double",
        "silhouette": "double",
    }
    row = (space.dimensions, explained_variance, result.inertia, silhouette)
    return create_small_table(result.assigned.sparkSession, [row], schema)


def write_segment_report(
    result: Segmentation,
    folder: str,
    stored: DataFrame | None = None,
    by: str = "segments",
) -> dict[str, DataFrame]:
    """Write the fit summary, centroids, segment sizes and mean rates, and return the tables as read back.

    Pass a saved copy of the segmented customers as `stored` to avoid recomputing the assignments.
    """
    spark = result.assigned.sparkSession
    segmented = result.customers if stored is None else stored
    tables = {
        "centroid_table": reports.centroid_table(spark, result.model),
        "segment_sizes": reports.segment_sizes(segmented, by),
    }
    if rate_columns := [name for name in RATES if name in segmented.columns]:
        tables["segment_rates"] = reports.segment_rates(segmented, by, rate_columns)
    summary, saved_tables = run_concurrently(
        spark,
        [
            lambda: write_table(fit_summary(result), folder, "fit_summary"),
            partial(write_tables, tables, folder),
        ],
    )
    return saved_tables | {"fit_summary": summary}


def _fit_and_save(
    customers: DataFrame,
    imputer: Imputer,
    settings: Settings,
    output: str,
    scored: bool = True,
) -> Segmentation:
    result = _fit(customers, settings, scored)
    replace(result.model, imputer=imputer).save(customers.sparkSession, output)
    return result


def segment_campaign(
    campaign: Campaign,
    output: str,
    settings: Settings | None = None,
    missing: str = "impute",
    report: bool = True,
) -> DataFrame:
    """Segment a campaign's customers from its raw inputs, then save and return them.

    `missing` is 'impute' or 'drop'. Also writes the model to `output`, plus the segment report if `report` is set.
    """
    materialized_customers, imputer = campaign.modelling_input()
    customers = handle_missing(materialized_customers, missing, imputer)
    result = _fit_and_save(
        customers,
        imputer,
        settings or Settings(CAMPAIGN_SEGMENTS),
        output,
        scored=report,
    )
    segmented = write_table(result.customers, output, "segmented_customers")
    if report:
        write_segment_report(result, output, segmented)
    return segmented


def refine_audiences(campaign: Campaign) -> Segmentation:
    """Fit k-means segments initialized from the rule-based audiences, which are kept as `start_segment`."""
    materialized_customers, imputer = campaign.modelling_input()
    customers = imputer.fill(materialized_customers)
    initial_assignments = customers.withColumn("start_segment", classify_audience())
    result = refine_segments(
        initial_assignments, FeatureSpace.fit(customers), "start_segment"
    )
    return replace(result, model=replace(result.model, imputer=imputer))


def assign_customers(customers: DataFrame, model_folder: str) -> DataFrame:
    """Return each customer's segment and distance to its centroid using a saved model, without refitting."""
    model = SegmentModel.load(customers.sparkSession, model_folder)
    return model.assign(customers).select("person", "segments", "distance")


def segment_saved_customers(
    spark: SparkSession,
    input_folder: str,
    output: str,
    seed: int = 0,
    num_segments: int = CAMPAIGN_SEGMENTS,
) -> DataFrame:
    """Segment and label the customer table in `input_folder`, then save and return the result.

    Also writes the model, its input validation tables and a full profile of each segment to `output`.
    """
    customers = materialize(delimited.load_customers(spark, input_folder))
    settings = Settings(num_segments, seed=seed, restarts=100)
    imputer = Imputer.fit(customers)
    result = _fit_and_save(imputer.fill(customers), imputer, settings, output)
    labelled = write_table(
        label_customers(result.customers), output, "segmented_customers"
    )
    space = result.model.space
    label_column = "segments_labeled"
    tables = {
        "joint_missingness": joint_missingness(customers),
        "scaling_check": scaling_check(
            space.encode(labelled), space.names, space.scaler
        ),
        "pca_variance": space.components.variance_table(spark),
        "segment_labels": segment_labels(labelled),
        "segment_composition": reports.segment_composition(labelled, label_column),
        "segment_box_stats": reports.segment_box_stats(labelled, label_column),
    }
    write_tasks = [
        partial(write_segment_report, result, output, labelled, label_column),
        partial(write_tables, tables, output),
    ]
    run_concurrently(spark, write_tasks)
    return labelled
