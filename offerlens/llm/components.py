"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from offerlens.llm.staging import StagingArea


def connected_components(pairs_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Label each `node` in the two-column edge list `pairs_df` with the smallest connected node as its `component`.

    The smallest node of each component is omitted from the result. In each iteration, every node hooks onto its
    smallest neighbour and the resulting trees are contracted to their roots. Two iterations at least halve the
    node count. Neighbours are only aggregated or joined, so a high-degree node needs no dedicated task.
    """
    edges_df = staging.stage(_orient_edges(pairs_df))
    labels_df = _find_roots(edges_df, staging)
    roots_df = labels_df
    while not (
        edges_df := staging.stage(_contract_edges(edges_df, roots_df))
    ).isEmpty():
        roots_df = _find_roots(edges_df, staging)
        labels_df = staging.stage(
            relabel(labels_df, "component", roots_df).unionByName(roots_df)
        )
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.select(
        col("node").alias(column), col("component").alias("moved_to")
    )
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, coalesce("moved_to", column))
        .select(df.columns)
    )


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter("one != other")
    return edges_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return _orient_edges(
        relabel(relabel(edges_df, "high", roots_df), "low", roots_df)
    ).distinct()


def _find_roots(edges_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Find each node's root by pointer jumping, using its smallest neighbour as the initial parent."""
    parents_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("component")
    )
    while True:
        grandparents_df = parents_df.selectExpr(
            "node AS component", "component AS onward"
        )
        joined_df = staging.stage(parents_df.join(grandparents_df, "component", "left"))
        parents_df = joined_df.selectExpr(
            "node", "coalesce(onward, component) AS component"
        )
        if joined_df.filter("onward IS NOT NULL").isEmpty():
            return parents_df
