"""Reshape global aggregates into small summary tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Column names must be unique across the inputs."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned_df.selectExpr(
        [f"max({name}) AS {name}" for name in unioned_df.columns]
    )


def aggregate_to_labelled_rows(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate `df` in one pass into a fixed set of labelled rows, which are returned even if it is empty.

    `aggs_by_label` maps each label to that row's aggregate expressions, keyed by output column name.
    """
    records = [
        struct(
            lit(label).alias(label_col),
            *[expr.alias(column) for column, expr in aggs.items()],
        )
        for label, aggs in aggs_by_label.items()
    ]
    return df.agg(array(*records).alias("records")).select(inline("records"))
