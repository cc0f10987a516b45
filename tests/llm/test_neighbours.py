"""Tests for the forest index, checked against brute-force search. All vectors are synthetic."""

import heapq
import math
from dataclasses import replace
from itertools import islice
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import neighbours, queries
from offerlens.llm.kernels import projection_forest
from offerlens.llm.kernels.projection_forest import ProjectionForest
from offerlens.llm.neighbours import ForestIndex
from tests.llm.corpora import (
    to_sorted_rows,
    read_generated_rows,
    make_df,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def compute_recall(results_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@20, asserting that scores are exact and ranks are ordered. Vector IDs must be row indices."""
    vectors = vectors.astype(np.float32).astype(float)
    rows = sorted(results_df.collect())
    hits = 0
    for query_id in query_ids:
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        scores[query_id] = -np.inf
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row["rank"] for row in query_rows] == list(range(1, 21))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            scores[[row.vec_id for row in query_rows]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-scores, stable=True)[:20])
        )
    return hits / len(rows)


def reference_leaf_search(forest: ProjectionForest, query: np.ndarray):
    """Yield leaves in best-first order, popping one node at a time from a priority queue."""
    query = query / np.abs(query).max()
    first_leaf = forest.leaves.shape[1]
    margins = (
        forest.planes @ np.float32([*query / np.linalg.norm(query), 0, 1])
    ).tolist()
    queue = [(0.0, tree, 1) for tree in range(len(margins))]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < first_leaf:
            margin = margins[tree][node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield forest.leaves[tree, node - first_leaf].tolist()


def build_rows_and_shard(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    rows = pa.table(
        {
            "vec_id": ids,
            "vector": vectors.tolist(),
            "dimensions": [*map(len, vectors)],
            "shard": ids * 0,
        }
    )
    return rows, projection_forest.index_shard(
        rows, trees=16, leaf_size=32, neighbours=20, recall=0.96, seed=0
    )


def test_recall_with_skewed_norms_and_duplicates_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0] * 2
    embeddings = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = ForestIndex.build(embeddings, shard_rows=1000)
    query_df = embeddings.filter("vec_id % 20 = 0")
    recall = compute_recall(index.search(query_df), vectors, range(0, 3000, 20))
    assert index.shards.count() == 3
    assert recall >= 0.9
    assert index.measure_recall(query_df) == pytest.approx(recall)


def test_clustered_vectors_scan_small_fraction_of_shard():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(100, 32)).repeat(80, axis=0)
        + rng.normal(size=(8000, 32)) * 0.2
    )
    forest = ProjectionForest.grow(np.arange(8000), vectors, 16, 32, rng).calibrated(
        20, 0.96, rng
    )
    assert (
        np.mean([len(forest.candidates(query, 21)) for query in vectors[::100]]) < 400
    )


@pytest.mark.parametrize("rows", [1, 9, 500])
@pytest.mark.parametrize("decimals", [0, 9], ids=["tied margins", "distinct margins"])
def test_leaf_order_matches_reference_search(rows, decimals):
    rng = np.random.default_rng(0)
    vectors = np.column_stack(
        [rng.normal(size=(rows, 3)).round(decimals), np.ones(rows)]
    )
    forest = ProjectionForest.grow(np.arange(rows), vectors, 5, 4, rng).calibrated(
        1, 0.5, rng
    )
    for min_candidates in (1, 21, 1000):
        for query, leaves in zip(
            vectors[:40],
            forest.promising_leaves(vectors[:40], min_candidates),
            strict=True,
        ):
            assert leaves.tolist() == list(
                islice(reference_leaf_search(forest, query), len(leaves))
            )
            assert len(forest.candidates(query, min_candidates, leaves)) >= min(
                min_candidates, rows
            )


def test_tree_traversal_is_batched_across_queries():
    rows, shard = build_rows_and_shard(
        np.arange(320), np.random.default_rng(0).normal(size=(320, 8))
    )
    with mock.patch.object(
        ProjectionForest,
        "_leaves_by_promise",
        autospec=True,
        side_effect=ProjectionForest._leaves_by_promise,
    ) as traversal_spy:
        assert len(projection_forest.search_shard(rows, shard, 20)) == 320
    assert 0 < traversal_spy.call_count <= 20


def test_prunes_candidates_before_exact_scoring():
    vectors = np.random.default_rng(0).normal(size=(2000, 48)).astype(np.float32)
    rows, shard = build_rows_and_shard(np.arange(2000), vectors)
    with mock.patch.object(
        ProjectionForest, "scores", autospec=True, side_effect=ProjectionForest.scores
    ) as scores_spy:
        projection_forest.search_shard(rows.slice(0, 50), shard, 20)
    assert max(len(call.args[2]) for call in scores_spy.call_args_list) < 30


EDGE_CASE_TRANSFORMS = {
    "ordinary": lambda values: np.float32(values),
    "exact ties": lambda values: np.sign(values),
    "ties within rounding": lambda values: np.float32(1 + values * 1e-7),
    "uneven components": lambda values: np.float32(values**15),
    "products that overflow": lambda values: np.float32(values * 1e30),
    "products that underflow": lambda values: np.float32(values * 3e-23),
    "double precision": lambda values: 1 + values * 1e-12,
}


@pytest.mark.parametrize("rows_per_id", [1, 3])
@pytest.mark.parametrize("kind", EDGE_CASE_TRANSFORMS)
def test_approximate_prefilter_keeps_all_top_k_ids(kind, rows_per_id):
    rng = np.random.default_rng(0)
    rows = np.arange(1500)
    ids = rows // rows_per_id
    vectors = EDGE_CASE_TRANSFORMS[kind](
        rng.normal(size=(1500, 12))[ids] + rng.normal(size=(1500, 12)) / 100
    ).astype(float)
    forest = ProjectionForest.grow(ids, vectors, 1, 32, rng)
    for query in vectors[::100]:
        exact_scores = np.einsum("ij,j->i", vectors, query)
        threshold = np.sort(exact_scores.reshape(-1, rows_per_id).max(axis=1))[-21]
        shortlist = forest.contenders(query, rows, 21)
        assert set(shortlist) >= set(rows[exact_scores >= threshold])
        assert (
            forest.scores(query, shortlist).tolist() == exact_scores[shortlist].tolist()
        )


def test_shared_candidates_are_fetched_once():
    rows, shard = build_rows_and_shard(
        np.arange(2000), np.random.default_rng(0).normal(size=(2000, 48))
    )
    with mock.patch.object(
        ProjectionForest,
        "_vectors_in_parts",
        autospec=True,
        side_effect=ProjectionForest._vectors_in_parts,
    ) as fetch_spy:
        projection_forest.search_shard(rows.slice(0, 16), shard, 20)
    assert sum(len(call.args[1]) for call in fetch_spy.call_args_list) < 2000 + 16 * 30


@pytest.mark.parametrize("rows_per_id", [1, 3, 900])
@pytest.mark.parametrize("kind", EDGE_CASE_TRANSFORMS)
def test_top_k_is_independent_of_other_queries_in_block(kind, rows_per_id):
    ids = np.arange(900) // rows_per_id
    vectors = EDGE_CASE_TRANSFORMS[kind](
        np.random.default_rng(0).normal(size=(900, 12))
    ).astype(float)
    forest = replace(
        ProjectionForest.grow(ids, vectors, 2, 32, np.random.default_rng(0)),
        leaves_to_visit=6,
    )
    block = pa.table({"vec_id": ids[:40], "vector": vectors[:40].tolist()})
    results = projection_forest.search_shard(
        block, pa.table({"forest": [forest.to_bytes()]}), 20
    ).to_pylist()
    for query, match in zip(vectors[:40], results, strict=True):
        rows = forest.candidates(query, 21)
        best_scores = {}
        for neg_score, vec_id in sorted(
            zip(-np.einsum("ij,j->i", vectors[rows], query), ids[rows], strict=True)
        ):
            best_scores.setdefault(vec_id, -neg_score)
        best_scores.pop(match["query_id"], None)
        assert (
            list(zip(match["vec_ids"], match["scores"], strict=True))
            == list(best_scores.items())[:20]
        )


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (4, [-1, 0]),
        (4, [-3, 0]),
        (5, [7]),
        (None, [9, 9]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_SCHEMA)
    )
    results_df = ForestIndex.build(embeddings).search(
        embeddings.filter("vec_id NOT IN (3, 4)")
    )
    assert to_sorted_rows(results_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (2, 1, 3, 9.0),
        (2, 2, 1, 2.0),
        (2, 3, 4, -2.0),
    ]


def test_handles_empty_input(spark):
    embeddings = make_df(spark, [], EMBEDDINGS_SCHEMA)
    index = ForestIndex.build(embeddings)
    assert index.search(embeddings).collect() == []
    assert index.measure_recall(embeddings) == 1


def test_query_schema_and_recall_on_generated_embeddings(spark, medium_folder):
    rows = read_generated_rows(medium_folder, "embeddings", "vec_id", "embedding")
    vectors = np.array([vector for _, vector in sorted(rows)])
    results_df = queries.nearest_neighbours(spark, medium_folder)
    assert results_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(results_df, vectors, range(0, len(vectors), 20)) >= 0.9
