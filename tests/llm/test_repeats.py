"""Tests for Burrows-Wheeler transform merging and duplicate span detection, checked against brute force."""

import hashlib
import os
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import queries
from offerlens.llm.kernels import burrows_wheeler
from offerlens.llm.repeats import DuplicateSpanFinder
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

BYTE_STRINGS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(
    bytes
) | st.just(b"ab" * 20)


def collect_repeats(finder: DuplicateSpanFinder, df) -> list[tuple]:
    return to_sorted_rows(
        (*row[:2], list(map(tuple, row.spans)), row.kept)
        for row in finder.find(df).collect()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=5))
def test_bwt_merge_returns_suffix_and_lcp_arrays(shards):
    strings = [string for shard in shards for string in shard]
    terminated = [[*string, i - len(strings)] for i, string in enumerate(strings)]
    suffixes = [
        symbols[start:] for symbols in terminated for start in range(len(symbols))
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)

    lengths = [list(map(len, shard)) for shard in shards]
    merged = burrows_wheeler.merge(
        burrows_wheeler.compute_bwts(shards), lengths, depth=41
    )

    assert merged.positions.tolist() == suffix_array
    lcp_array = [
        len(os.path.commonprefix([suffixes[left], suffixes[right]]))
        for left, right in pairwise(suffix_array)
    ]
    assert merged.common_prefixes.tolist() == lcp_array


def test_bwt_of_banana():
    (symbols,) = burrows_wheeler.compute_bwts([[b"banana"]])
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols) == "annb$aa"
    )


def test_spans_match_hand_computed_example(spark):
    rows = [
        (1, "..abcde--wxy"),
        (2, "z+abcd"),
        (3, "wxyz"),
        (4, "qqqqq"),
        (5, "rrrr"),
        (6, "bcde"),
    ]
    assert collect_repeats(
        DuplicateSpanFinder(window=4), make_documents_df(spark, rows)
    ) == [
        (1, 12, [(2, 7)], b"..--wxy"),
        (2, 6, [(2, 6)], b"z+"),
        (3, 4, [], b"wxyz"),
        (4, 5, [(0, 5)], b""),
        (5, 4, [], b"rrrr"),
        (6, 4, [(0, 4)], b""),
    ]


def test_handles_edge_case_rows_and_window_size_boundaries(spark):
    passage = generate_text(200, 20).encode("ascii", "ignore").decode()
    rows = EDGE_CASE_ROWS + [
        (20, f"<{passage[:400]}>"),
        (21, f"[{passage[:400]}]"),
        (22, f"<{passage[500:899]}>"),
        (22, f"[{passage[500:899]}]"),
        (24, replace_words(generate_text(30_000, 11)[118_000:131_000], 12, 1)),
        (25, "b" * 401),
        (26, "c" * 400),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_repeats(DuplicateSpanFinder(), df) == to_sorted_rows(
        brute_force.repeats(rows, 400)
    )


def test_skewed_anchors_are_split_without_changing_results(spark, monkeypatch):
    rows = [
        (
            n,
            generate_text(9, n)
            + generate_text(40, 1000)[n % 7 :]
            + generate_text(9, -n - 500),
        )
        for n in range(150)
    ]
    anchor_sizes = []
    original_method = DuplicateSpanFinder._pieces_with_shared_anchors

    def record_anchor_size(finder, texts, anchor_bytes, work):
        anchor_sizes.append(anchor_bytes)
        return original_method(finder, texts, anchor_bytes, work)

    monkeypatch.setattr(
        DuplicateSpanFinder, "_pieces_with_shared_anchors", record_anchor_size
    )
    assert collect_repeats(
        DuplicateSpanFinder(64, merge_bytes=1000), make_documents_df(spark, rows)
    ) == to_sorted_rows(brute_force.repeats(rows, 64))
    assert anchor_sizes == [32, 60, 64]


def test_remove_preserves_other_columns_and_valid_utf8(spark):
    # The two-byte characters on either side of the duplicate span each share one byte with their counterpart in the other text.
    rows = [(1, "oneä-same-éend"), (2, "twoŤ-same-èfin"), (3, None), (4, "alone")]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = DuplicateSpanFinder(window=6).remove(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "oneend"),
        (2, "twofin"),
        (3, None),
        (4, "alone"),
    ]
    assert to_sorted_rows(deduplicated_df.drop("text")) == to_sorted_rows(
        df.drop("text")
    )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert DuplicateSpanFinder().find(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        DuplicateSpanFinder(window=0)


def test_query_matches_brute_force_on_generated_documents(spark, small_folder):
    rows = read_generated_rows(small_folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force.repeats(rows, 400)
    ]
    assert to_sorted_rows(
        queries.repeated_passages(spark, small_folder)
    ) == to_sorted_rows(expected)
