"""Approximate nearest-neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned into shards with their ids in the key, so duplicate vectors do not cause skew, and
one forest is built per shard. Queries run against every shard in blocks. Within a shard, a priority queue over
all trees selects the most promising leaves, whose vectors are ranked exactly. Spark then merges the top results
across shards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from offerlens.llm.kernels import projection_forest
from offerlens.llm.staging import stage

QUERIES_PER_BLOCK = 2048

_VALID_VECTOR_CONDITION = """
vec_id IS NOT NULL
AND exists(vector, x -> x != 0)
AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))
"""


@dataclass(frozen=True)
class ForestIndex:
    """An index over the valid rows of a (vec_id, embedding) table. `shards` can be saved and loaded like any table.

    Rows are ignored, both as queries and as candidates, if their id is null or their vector is null, empty, all
    zeros or has a null or non-finite component. Only vectors of the same dimension are compared. Duplicate ids
    are deduplicated, keeping the best score. Empty input returns an empty result.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        neighbours: int = 20,
        recall: float = 0.96,
        trees: int = 16,
        leaf_size: int = 32,
        shard_rows: int = 16_384,
        seed: int = 0,
    ) -> Self:
        """Build the forests, calibrating each search budget against brute force to reach `recall` at `neighbours`."""
        if (
            min(neighbours, trees, shard_rows) < 1
            or leaf_size < 2
            or not 0 < recall <= 1
        ):
            raise ValueError(
                "Counts must be positive, leaf_size at least 2, and recall above 0 and at most 1"
            )
        valid_df = _filter_valid_embeddings(embeddings)
        shard_id = pmod(
            xxhash64("vec_id", "vector"), lit(_num_partitions(valid_df, shard_rows))
        )
        forests_df = (
            valid_df.distinct()
            .withColumn("shard", shard_id)
            .groupBy("dimensions", "shard")
            .applyInArrow(
                lambda shard: projection_forest.index_shard(
                    shard, trees, leaf_size, neighbours, recall, seed
                ),
                projection_forest.FOREST_SCHEMA,
            )
        )
        return cls(stage(forests_df, "forests"))

    def search(self, queries: DataFrame, neighbours: int = 20) -> DataFrame:
        """Return (query_id, rank, vec_id, score) rows for `queries` (vec_id, embedding), excluding self-matches.

        The score is the exact inner product in double precision. Ranks start at 1, and ties go to the smaller id.
        """
        return self._nearest(queries, neighbours, projection_forest.search_shard)

    def measure_recall(self, queries: DataFrame, neighbours: int = 20) -> float:
        """Return the recall of `search` against a brute-force search, or 1 if there are no true neighbours."""
        approximate_df = self.search(queries, neighbours).selectExpr(
            "query_id", "vec_id", "1 AS found"
        )
        exact_df = self._nearest(queries, neighbours, projection_forest.scan_shard)
        joined_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left")
        return joined_df.agg(expr("coalesce(avg(coalesce(found, 0)), 1)")).first()[0]

    def _nearest(
        self, queries: DataFrame, neighbours: int, search_fn: Callable
    ) -> DataFrame:
        queries = _filter_valid_embeddings(queries)
        num_blocks = _num_partitions(queries, QUERIES_PER_BLOCK)
        max_shard_id = self.shards.agg(F.max("shard")).first()[0] or 0
        replicated_queries_df = queries.distinct().selectExpr(
            "*",
            f"pmod(xxhash64(vec_id, vector), {num_blocks}) AS block",
            f"explode(sequence(0L, {max_shard_id})) AS shard",
        )
        replicated_forests_df = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        group_keys = ("dimensions", "shard", "block")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            replicated_queries_df.groupBy(*group_keys)
            .cogroup(replicated_forests_df.groupBy(*group_keys))
            .applyInArrow(
                lambda block, shard: search_fn(block, shard, neighbours),
                projection_forest.MATCH_SCHEMA,
            )
            .select("query_id", inline(arrays_zip("vec_ids", "scores")))
            .groupBy("query_id", col("vec_ids").alias("vec_id"))
            .agg(F.max("scores").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= neighbours)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    return vectors_df.filter(_VALID_VECTOR_CONDITION).withColumn(
        "dimensions", size("vector")
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))
