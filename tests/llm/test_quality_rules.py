"""Tests for text counts against a Python reference, and for robust covariance on known distributions and injected outliers."""

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import queries
from offerlens.llm.quality_rules import evaluate_quality, filter_by_quality
from offerlens.llm.robust_covariance import RobustCovariance, chi_square_quantile
from offerlens.llm.text_statistics import compute_text_counts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_rows,
    generate_text,
    read_generated_rows,
    make_df,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.5, 2), (0.975, 5), (0.999, 10)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 12.833, 29.588], abs=0.001)


def test_covariance_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    outliers = rng.normal([7, -7, 0], 1, (1000, 3))
    groups = {
        "clean": rng.multivariate_normal([5, 0, -5], covariance, 3000),
        "spoilt": np.vstack(
            [rng.multivariate_normal([0, 0, 0], covariance, 2000), outliers]
        ),
        "constant": np.ones((40, 3)),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = make_df(
        spark, rows, pa.schema({"group": pa.string(), "point": pa.list_(pa.float64())})
    )
    estimates = {
        row.group: row
        for row in RobustCovariance([0.01] * 3, tolerance=0.01).fit(points_df).collect()
    }

    for name, centre in [("clean", [5, 0, -5]), ("spoilt", [0, 0, 0])]:
        assert estimates[name].centre == pytest.approx(centre, abs=0.1)
        assert np.linalg.inv(
            np.reshape(estimates[name].precision, (3, 3))
        ) == pytest.approx(covariance, abs=0.2)
    assert estimates["constant"].precision == pytest.approx(
        np.eye(3).ravel() * 10_000, abs=0.001
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about ten pairs collide on a 32-bit hash.
    text = " ".join(f"w{n}" for n in range(300_000))
    df = make_documents_df(spark, [(1, text), (2, f"{text} w7 w8 w9")])
    assert to_sorted_rows(
        compute_text_counts(df, {"id": df.doc_id}, {}).select("id", "n_repeat_words")
    ) == [(1, 0), (2, 6)]


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    rows = EDGE_CASE_ROWS + [
        (20, " ".join(unique_words[:49])),
        (21, " ".join(unique_words)),
        (22, " ".join(unique_words[:30] + ["x"] * 30)),
        (23, " ".join(unique_words[:30] + ["x"] * 31)),
        (24, "a b c\n \na b c\n \na b c d\na b c"),
    ]
    verdicts = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_sorted_rows(verdicts.select(COUNT_COLUMNS)) == to_sorted_rows(
        (row[0], *brute_force.text_counts(row[1])) for row in rows
    )
    assert to_sorted_rows(verdicts.filter("doc_id = 24").select(COUNT_COLUMNS)) == [
        (24, 13, 13, 0, 2, 12)
    ]
    passed_df = verdicts.filter("kept AND NOT base_failed AND distance IS NULL").select(
        "doc_id"
    )
    assert to_sorted_rows(passed_df) == to_sorted_rows(
        zip([8, 8, 9, -10, 2**62, None, 21, 22])
    )


def test_outliers_are_detected_per_peer_group(spark):
    rows = [(n, generate_text(60 + 5 * n, n), "en", None) for n in range(80)]
    rows += [
        (100 + n, generate_text(80, n).replace(" ", " | "), "en", "tables")
        for n in range(50)
    ]
    rows += [
        (200, generate_text(80, 200).replace(" ", " | "), "en", None),
        (201, generate_text(80, 201).upper(), "en", "rare"),
        (202, generate_text(80, 202), "en", "rare"),
        (203, generate_text(80, 203).replace(" ", "### "), None, "rare"),
        (204, generate_text(20_000, 204), None, "rare"),
    ]
    verdicts = {
        row.doc_id: row
        for row in evaluate_quality(make_documents_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in verdicts.items() if not row.kept} == {
        200,
        201,
        203,
    }
    peer_groups = [verdicts[doc_id].peers for doc_id in (100, 200, 201, 203)]
    assert peer_groups == ['["en","tables"]', '["en",null]', '["en"]', "[]"]


def test_filter_preserves_all_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (9, "too short")])
    )
    expected_df = df.filter(
        "coalesce(doc_id, 8) IN (8, 9, -10, pow(2, 62)) AND text != 'too short'"
    )
    assert to_sorted_rows(filter_by_quality(df)) == to_sorted_rows(expected_df)


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_query_matches_generated_quality_labels(spark, medium_folder):
    verdicts = queries.quality_verdicts(spark, medium_folder)
    labels = dict(read_generated_rows(medium_folder, "labels", "doc_id", "quality"))
    texts = read_generated_rows(medium_folder, "documents", "doc_id", "text")
    assert to_sorted_rows(verdicts.select(COUNT_COLUMNS)) == to_sorted_rows(
        (row[0], *brute_force.text_counts(row[1])) for row in texts
    )
    evaluated_rows = [
        row
        for row in verdicts.collect()
        if not row.base_failed and row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in evaluated_rows]) > 0.99
