"""Tests that water-filling allocation matches hand-computed cases and that samples meet their targets."""

from collections import Counter, defaultdict

import pytest

from offerlens.llm import mixing, queries
from offerlens.llm.mixing import SourceMixture, weights_by_name, round_robin_weights
from offerlens.llm.staging import using_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_rows,
    read_generated_rows,
    with_conflicting_columns,
)


def assert_near_targets(allocation) -> None:
    by_source = defaultdict(list)
    for row in allocation:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.repeats for row in rows) <= min(
            3, min(row.repeats for row in rows) + 1
        )


def test_capping_one_source_can_push_another_over_its_cap(spark):
    # Weights 1, 2, 3, 1 split 700 words at 100 per unit of weight. Capping "b" at 30 raises that to 134,
    # which caps "a" at 240. The remaining 430 words go to the other two sources.
    source_sizes = {"Z": 500, "a": 80, "b": 10, None: 110}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 5)
    ]
    rows = [
        (doc_id, "five words in a row", "en", source)
        for doc_id, source in enumerate(sources)
    ]
    allocation_df = SourceMixture.plan(
        make_documents_df(spark, rows), round_robin_weights([1, 2, 3])
    ).allocation()
    totals_df = allocation_df.groupBy("source", "target").sum("taken")
    assert to_sorted_rows(totals_df) == [
        ("Z", 215, 215),
        ("a", 240, 240),
        ("b", 30, 30),
        (None, 215, 215),
    ]
    assert_near_targets(allocation_df.collect())


def test_round_robin_weights_preserve_order_across_range_partitions(spark):
    source_names = [
        *sorted(f"{letter}{number}" for letter in "aZé～😀" for number in range(401)),
        None,
    ]
    sources_df = make_documents_df(
        spark, [(0, "", "en", name) for name in reversed(source_names)]
    ).select("source")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(round_robin_weights([1, 2, 3])(sources_df).collect())
    assert weights == {name: 1 + index % 3 for index, name in enumerate(source_names)}


def test_handles_budget_above_all_caps_and_missing_or_negative_weights(spark):
    rows = [
        (1, "a b", "en", "books"),
        (2, "c d e", "en", "web"),
        (3, "f", "en", "spam"),
        (4, "g", "en", None),
    ]
    mixture = SourceMixture.plan(
        make_documents_df(spark, rows),
        weights_by_name({"books": 5, "web": 1, "spam": -1}),
        100,
        max_epochs=2,
    )
    allocation_df = mixture.allocation().select("doc_id", "target", "taken")
    assert to_sorted_rows(allocation_df) == [(1, 4, 4), (2, 6, 6), (3, 0, 0), (4, 0, 0)]


def test_sampling_is_deterministic_per_seed_and_meets_targets_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BAND_SHIFT", 58)
    documents_df = make_documents_df(
        spark,
        [
            (n, "word " * (1 + n % 17), "en", "large" if n % 10 else "small")
            for n in range(3000)
        ],
    )
    weights = weights_by_name({"large": 3, "small": 1})
    baseline, repartitioned, reseeded = (
        SourceMixture.plan(df, weights, seed=seed).allocation().collect()
        for df, seed in [
            (documents_df, 0),
            (documents_df.repartition(7), 0),
            (documents_df, 1),
        ]
    )
    assert sorted(baseline) == sorted(repartitioned) != sorted(reseeded)
    assert_near_targets(baseline)


def test_apply_repeats_edge_case_rows_as_allocated(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    mixture = SourceMixture.plan(documents_df, round_robin_weights([1, 2, 3]))
    allocation = mixture.allocation().collect()
    mixed_df = mixture.apply(documents_df)
    expected_sizes = [
        (doc_id, len(brute_force.split_words(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_sorted_rows(
        (row.doc_id, row.size) for row in allocation
    ) == to_sorted_rows(expected_sizes)
    assert mixed_df.dtypes == documents_df.dtypes and set(
        to_sorted_rows(mixed_df)
    ) <= set(to_sorted_rows(documents_df))
    repeat_counts = Counter(
        row.doc_id for row in allocation for _ in range(row.repeats)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == repeat_counts
    assert repeat_counts[8] == 6 and repeat_counts[3] == 0


def test_handles_empty_input(spark):
    assert (
        SourceMixture.plan(make_documents_df(spark, []), round_robin_weights([1]))
        .allocation()
        .collect()
        == []
    )


def test_source_mix_query_allocates_total_word_count(spark, medium_folder):
    allocation = queries.source_mix(spark, medium_folder).collect()
    total_words = sum(
        len(brute_force.split_words(text))
        for (text,) in read_generated_rows(medium_folder, "documents", "text")
    )
    assert sum(
        {row.source: row.target for row in allocation}.values()
    ) == pytest.approx(total_words)
    assert_near_targets(allocation)
