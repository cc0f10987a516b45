"""Tests for signature trees and the Jaccard join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from offerlens.llm import jaccard_join, queries
from offerlens.llm.jaccard_join import JaccardJoin
from offerlens.llm.kernels import signature_tree
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    to_sorted_rows,
    generate_text,
    read_generated_rows,
    with_conflicting_columns,
)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build (doc_id, text) rows for deduplication tests.

    Includes near-duplicates at varying edit distances, a chain of successive edits, many exact
    duplicates, and documents that share one passage but have different endings.
    """
    texts = [
        replace_words(generate_text(150, base_seed), variant % 9, variant)
        for base_seed in (100, 101)
        for variant in range(40)
    ]
    for step in range(12):
        texts.append(replace_words(texts[-1], 2, step))
    texts += [generate_text(60, 102)] * 30 + [
        f"{generate_text(100, 103)} {generate_text(4 + n, 200 + n)}" for n in range(30)
    ]
    return list(
        zip(random.Random(1).sample(range(100, 1000), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("max_bits", [64, 8192])
@pytest.mark.parametrize("two_sided", [False, True])
def test_tree_traversal_finds_all_pairs_despite_bit_collisions(
    monkeypatch, max_bits, two_sided
):
    monkeypatch.setattr(signature_tree, "MAX_BITS", max_bits)
    rng = np.random.default_rng(0)
    base_sets = [rng.integers(0, 2000, size) for size in (1, 3, 40, 45, 300)]
    token_sets = [
        np.unique([*base[rng.random(len(base)) < 0.9], base[0]])
        for base in base_sets
        for _ in range(14)
    ]
    sides = rng.random(len(token_sets)) < 0.3 * two_sided
    expected = {
        (i, j)
        for i, j in combinations(range(len(token_sets)), 2)
        if 5 * len(np.intersect1d(token_sets[i], token_sets[j]))
        >= 4 * len(np.union1d(token_sets[i], token_sets[j]))
        and (sides[i] != sides[j] or not two_sided)
    }
    pairs = signature_tree.find_similar_pairs(
        token_sets, sides, np.arange(len(token_sets)), Fraction(4, 5), unite=False
    )
    assert sorted(tuple(sorted(pair[:2])) for pair in pairs) == sorted(expected)


def test_dissimilar_sets_are_pruned_at_root(monkeypatch):
    visited_counts = []
    original_may_reach = signature_tree.TreeLevel.may_reach

    def may_reach_spy(nodes, *args):
        visited_counts.append(len(nodes))
        return original_may_reach(nodes, *args)

    monkeypatch.setattr(signature_tree.TreeLevel, "may_reach", may_reach_spy)
    token_sets = [
        np.append(np.arange(50), np.arange(50) + 100 * i) for i in range(1, 200)
    ]
    assert not list(
        signature_tree.find_similar_pairs(
            token_sets, np.zeros(199, bool), np.arange(199), Fraction(4, 5), False
        )
    )
    assert sum(visited_counts) == 1


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (4, "a b c d e f g h i j"),
        (3, "A b c d e f g h i"),
        (2, "a b c d e f g h"),
        (1, "É"),
        (0, "é"),
    ]
    groups_df = JaccardJoin(shingle_words=1, threshold=0.9).groups(
        make_documents_df(spark, rows)
    )
    assert to_sorted_rows(groups_df) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 8, 2),
        (3, 9, 3),
        (4, 10, 3),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_size"), [(3, 90, 256), (3, 90, 3), (5, 80, 5)]
)
def test_groups_match_brute_force_for_any_block_size(spark, width, percent, block_size):
    rows = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_ROWS,
        (4, replace_words(generate_text(150, 100), 1, 77)),
    ]
    groups_df = JaccardJoin(width, percent / 100, block_size).groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_sorted_rows(groups_df) == to_sorted_rows(
        brute_force.find_near_duplicate_groups(rows, width, percent)
    )


@pytest.mark.parametrize(("percent", "listed"), [(50, 20), (90, 1000)])
def test_prefix_filter_finds_all_pairs_with_small_vocabulary(
    spark, monkeypatch, percent, listed
):
    monkeypatch.setattr(jaccard_join, "MAX_FREQUENT_TOKENS", listed)
    rng = random.Random(percent)
    words = generate_text(70, 0).split()
    texts = {
        " ".join(rng.choices(words[: rng.randint(1, 70)], k=rng.randint(1, 150)))
        for _ in range(150)
    }
    rows = [
        (n, f"{text} rare{n // 4}" if n % 2 else text)
        for n, text in enumerate(sorted(texts))
    ]
    pairs_df, _ = JaccardJoin(shingle_words=1, threshold=percent / 100).pairs(
        make_documents_df(spark, rows)
    )
    assert to_sorted_rows(pairs_df.drop("similarity")) == to_sorted_rows(
        brute_force.similar_pairs(rows, 1, percent)
    )


def test_pairs_include_all_matches_between_distinct_texts(spark):
    rows = make_near_duplicate_corpus()
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs_df, canonical_ids_df = JaccardJoin(block_size=8).pairs(
        make_documents_df(spark, rows)
    )
    expected = brute_force.similar_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()], 5, 80
    )
    assert to_sorted_rows(pairs_df) == to_sorted_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert to_sorted_rows(canonical_ids_df) == to_sorted_rows(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_schema(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_sorted_rows(deduplicated_df) == to_sorted_rows(
        {row for row in to_sorted_rows(documents_df) if row[0] not in (5, 9)}
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_near_duplicate_groups_query_matches_brute_force(spark, medium_folder):
    expected = brute_force.find_near_duplicate_groups(
        read_generated_rows(medium_folder, "documents", "doc_id", "text"), 3, 90
    )
    assert to_sorted_rows(
        queries.near_duplicate_groups(spark, medium_folder)
    ) == to_sorted_rows(expected)
