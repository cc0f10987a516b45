"""Tests for the rule ensemble on known ground truth and for the classifier's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import quality_classifier, queries
from offerlens.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_rows,
    generate_text,
    read_generated_rows,
    make_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_lasso_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    rule_matches = rng.random((60, 2000)) < 0.3
    labels = (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3 * rule_matches[0] + 2 * rule_matches[1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(rule_matches, labels, 0.01)
    residuals = (1 / (1 + np.exp(-intercept - weights @ rule_matches)) - labels) / 2000
    gradient = rule_matches @ residuals
    active = weights != 0
    assert weights[0] > 1.5 and weights[1] < -1 and active.sum() < 10
    assert residuals.sum() == pytest.approx(0, abs=1e-4)
    assert gradient[active] == pytest.approx(-0.01 * np.sign(weights[active]), abs=1e-4)
    assert np.abs(gradient[~active]).max() <= 0.0101


def test_compiled_rules_learn_an_interaction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def get_true_labels(sample):
        return (sample["a"] > 0.3) & (sample["b"] <= 0.6) | (sample["c"] > 0.9)

    model = RuleEnsemble.fit(
        train, (get_true_labels(train) ^ (rng.random(3000) < 0.05)).astype(float)
    )
    scores = (
        spark.createDataFrame(pa.table(test))
        .select(model.probability())
        .toArrow()[0]
        .to_numpy()
    )
    assert np.mean((scores > 0.5) == get_true_labels(test)) > 0.98
    assert any(" AND " in rule for rule in model.weights) and len(model.weights) < 60


def test_handles_edge_case_rows_and_invalid_labels(spark):
    good_docs = [(100 + n, generate_text(60 + n, n)) for n in range(30)]
    bad_docs = [
        (200 + n, generate_text(60 + n, n).replace(" ", "$$$ ")) for n in range(30)
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in good_docs[:20] + bad_docs[:20]
    ]
    labels += [(100, 1), (101, None), (102, 7), (None, 0), (999, 0), (1, 0), (1, 1)]
    rows = [*EDGE_CASE_ROWS, *good_docs, *bad_docs]
    scored_rows = quality_classifier.score_quality(
        with_conflicting_columns(make_documents_df(spark, rows)),
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
    ).collect()
    scores = dict(scored_rows)
    assert to_sorted_rows(row[:1] for row in scored_rows) == to_sorted_rows(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] and scores[9] == scores[-10]
    assert all(scores[100 + n] > 0.7 > scores[200 + n] for n in range(20, 30))


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        RuleEnsemble,
        "fit",
        lambda sample, labels, seed: sample_sizes.append(len(labels)),
    )
    features_df = quality_classifier.extract_text_features(
        make_documents_df(spark, [(n, generate_text(5, n)) for n in range(400)])
    )
    quality_classifier.fit_quality_model(
        features_df,
        make_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA),
        max_examples=100,
    )
    assert 80 < sample_sizes[0] <= 100


@pytest.mark.parametrize(
    ("rows", "labels", "expected"),
    [([], [(1, 1)], []), ([(1, "text")], [], [0.5]), ([(1, "text")], [(1, 1)], [0.75])],
)
def test_handles_empty_inputs_and_single_class(spark, rows, labels, expected):
    scored_df = quality_classifier.score_quality(
        make_documents_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)


def test_query_is_accurate_on_held_out_documents(spark, medium_folder):
    labels = dict(read_generated_rows(medium_folder, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
