"""Rule-based audiences, and labelling for both rule-based and clustered segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    format_string,
    greatest,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from offerlens.functions.numbers import money_sum

# Conversion rate, in percent. A member or segment below it for both offer types is classified as disinterested.
INTEREST_THRESHOLD = 10


def _is_disinterested() -> Column:
    return greatest("bogo_cvr", "discount_cvr") < INTEREST_THRESHOLD


def classify_audience() -> Column:
    """Classify a member by their conversion rates: 0 if disinterested, 1 if they prefer bogo offers, otherwise 2."""
    return (
        when(_is_disinterested(), 0)
        .when(expr("bogo_cvr > discount_cvr"), 1)
        .otherwise(2)
    )


def with_audiences(customers_df: DataFrame) -> DataFrame:
    """Add each customer's audience ID as the `segments` column."""
    return customers_df.withColumn("segments", classify_audience())


def segment_labels(segmented_df: DataFrame) -> DataFrame:
    """Label each segment by its mean conversion rates (e.g. '2_bogo-type'), adding mean discount size if available."""
    # The features have two decimal places, so `money_sum` avoids floating-point drift between equal means.
    metric_columns = [
        column
        for column in ("bogo_cvr", "discount_cvr", "avg_discount_size")
        if column in segmented_df.columns
    ]
    means_df = segmented_df.groupBy("segments").agg(
        count("*").alias("customers"),
        *[(money_sum(column) / count("*")).alias(column) for column in metric_columns]
    )
    segment_type = (
        when(_is_disinterested(), "disinterested")
        .when(expr("bogo_cvr > discount_cvr"), "bogo-type")
        .when(expr("bogo_cvr < discount_cvr"), "discount-type")
        .otherwise("mixed")
    )
    label = format_string("%d_%s", col("segments") + 1, segment_type)
    return means_df.select(
        "segments", label.alias("label"), "customers", *metric_columns
    )


def label_customers(segmented_df: DataFrame) -> DataFrame:
    """Add each customer's segment label as `segments_labeled`. The input is scanned twice.

    Labels are looked up in a map with one entry per segment, since a join on such a low-cardinality key would be skewed.
    """
    label_map_df = segment_labels(segmented_df).agg(
        map_from_entries(collect_list(struct("segments", "label")))
    )
    return segmented_df.withColumn(
        "segments_labeled", try_element_at(label_map_df.scalar(), "segments")
    )
