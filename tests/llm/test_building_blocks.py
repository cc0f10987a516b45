"""Tests for staging tables, Bloom filters, Bloom joins and connected components."""

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from offerlens.llm import documents
from offerlens.llm.bloom import BloomFilter
from offerlens.llm.components import connected_components
from offerlens.llm.staging import StagingArea, stage
from tests.llm import brute_force
from tests.llm.corpora import to_sorted_rows, make_df


def test_staging_area_cleans_up_only_its_own_tables(spark):
    with StagingArea(spark, "test") as staging:
        temp_df = staging.stage(spark.range(5))
        temp_files = temp_df.inputFiles()
        persistent_df = stage(temp_df.filter("id > 2"), "test")
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert to_sorted_rows(persistent_df) == [(3,), (4,)]


def test_multi_block_bloom_filter_has_no_false_negatives_and_meets_false_positive_rate(
    spark,
):
    keys_df = spark.range(100_000)
    bloom = BloomFilter.of(keys_df.filter("id < 50000"), 50_000, 0.01)
    match_counts = dict(
        keys_df.filter(bloom.might_contain(keys_df.id))
        .groupBy(keys_df.id < 50_000)
        .count()
        .collect()
    )
    assert len(bloom.bits) > 50_000
    assert match_counts[True] == 50_000 and match_counts[False] <= 500


def test_bloom_join_explain_output_does_not_grow_with_key_count(spark, capsys):
    def get_plan_length(n_keys: int) -> int:
        documents.bloom_join(
            spark.range(10**6), spark.range(n_keys), "id", "left"
        ).explain("formatted")
        return len(capsys.readouterr().out)

    assert get_plan_length(200_000) < get_plan_length(10) + 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1000])
def test_bloom_join_matches_regular_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(documents, "MAX_FILTERED_KEYS", limit)
    left_df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    right_df = spark.range(0, 2500, 7).selectExpr("id AS key", "-id AS finding")
    assert to_sorted_rows(
        documents.bloom_join(left_df, right_df, "key", how)
    ) == to_sorted_rows(left_df.join(right_df, "key", how))


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(20)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    edges_df = make_df(
        spark, [*edges, (None, 3)], pa.schema({"one": pa.int64(), "other": pa.int64()})
    )
    with StagingArea(spark, "test") as staging:
        actual = to_sorted_rows(
            connected_components(edges_df, staging).select("node", "component")
        )
    assert actual == to_sorted_rows(
        entry
        for entry in brute_force.find_connected_components(edges).items()
        if entry[0] != entry[1]
    )
