"""Refinement job: compare segmentations across scalers and feature sets, with and without PCA."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerlens.plans.modelling import CAMPAIGN_SEGMENTS, write_segment_report
from offerlens.schemas import RATES
from offerlens.segmentation.audiences import segment_labels
from offerlens.segmentation.model import FeatureSpace, fit_segments
from offerlens.session import run_concurrently
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import write_table

# Profile, monetary and rate features, excluding the raw funnel counts.
REDUCED_FEATURES = (
    "gender",
    "age",
    "became_member_on",
    "income",
    "total_amount",
    "total_rewarded",
    "transactions_num",
    "avg_order_size",
    "total_bogo",
    "total_discount",
    "avg_bogo_size",
    "avg_discount_size",
    "offers_cvr",
    "bogo_rr",
    "bogo_cvr",
    "discount_rr",
    "discount_cvr",
    "informational_rr",
)

# The (feature set, scaler) pairs to compare, each fitted with and without PCA.
FEATURE_SPACE_VARIANTS = (
    ("all", "standard"),
    ("all", "minmax"),
    ("reduced", "standard"),
)


def compare_variants(
    customers: DataFrame,
    output: str,
    num_segments: int = CAMPAIGN_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Fit every variant on materialized, imputed customers, then save and return one row per variant and segment.

    Each variant's segment report is written to a subfolder of `output` named after the variant.
    """

    def evaluate_variant(
        feature_set: str, space: FeatureSpace, use_pca: bool
    ) -> DataFrame:
        scaler = space.scaler.kind
        result = fit_segments(
            customers,
            space if use_pca else replace(space, components=None),
            num_segments,
            seed,
            scored=True,
        )
        report_folder = (
            f"{output}/{feature_set}_{scaler}_{'pca' if use_pca else 'full'}"
        )
        segmented = materialize(result.customers.select("segments", *RATES))
        summary = write_segment_report(result, report_folder, segmented)[
            "fit_summary"
        ].first()
        return segment_labels(segmented).select(
            lit(feature_set).alias("feature_set"),
            lit(scaler).alias("scaler"),
            lit(use_pca).alias("pca"),
            "segments",
            lit(summary.dimensions).alias("dimensions"),
            "customers",
            "bogo_cvr",
            "discount_cvr",
            lit(summary.inertia).alias("inertia"),
            lit(summary.silhouette).cast("double").alias("silhouette"),
        )

    spark = customers.sparkSession
    feature_sets = {"all": customers, "reduced": customers.select(*REDUCED_FEATURES)}
    spaces = run_concurrently(
        spark,
        [
            partial(FeatureSpace.fit, feature_sets[name], scaler)
            for name, scaler in FEATURE_SPACE_VARIANTS
        ],
    )
    variants = [
        (name, space, use_pca)
        for (name, _), space in zip(FEATURE_SPACE_VARIANTS, spaces, strict=True)
        for use_pca in (True, False)
    ]
    results = run_concurrently(
        spark, [partial(evaluate_variant, *variant) for variant in variants]
    )
    return write_table(reduce(DataFrame.unionByName, results), output, "variants")
