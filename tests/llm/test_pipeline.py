"""Per-stage and end-to-end tests for the corpus pipeline, using documents with known defects."""

import pytest

import corpus_pipeline
from offerlens.llm import staging
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    to_sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.test_recovery import simulate_executor_loss

PASSAGE = generate_text(51, 500)
CLEAN_DOCS = [
    (100 + n, generate_text(70 + n, 1000 + n), "en", ("books", "news", "web")[n % 3])
    for n in range(70)
]
BAD_DOCS = [
    (200, generate_text(90, 200).replace(" ", "%%% "), "en", "web"),
    (201, CLEAN_DOCS[0][1], "en", "web"),
    (202, replace_words(CLEAN_DOCS[69][1], 1, 0), "en", "web"),
    (203, f"{generate_text(80, 203)}({PASSAGE}", "en", "web"),
    (204, f"{PASSAGE}){generate_text(80, 204)}", "en", "news"),
]


@pytest.fixture(scope="module")
def outputs(spark) -> list:
    """Return the input DataFrame followed by the output of each stage, run in sequence."""
    dfs = [
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_ROWS + CLEAN_DOCS + BAD_DOCS)
        )
    ]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(staging.stage(transform(spark, dfs[-1], ""), "test"))
    return dfs


def test_each_stage_removes_its_defects_and_preserves_clean_documents(outputs):
    raw, filtered, deduplicated, trimmed = (
        dict(df.select("doc_id", "text").collect()) for df in outputs[:4]
    )
    assert raw.keys() - filtered.keys() == {1, 2, 3, 4, 5, 6, 7, 13, 14, 15, 200}
    assert filtered.keys() - deduplicated.keys() == {9, 201, 202} and outputs[
        2
    ].count() == len(deduplicated)
    assert trimmed == deduplicated | {
        203: f"{generate_text(80, 203)}(",
        204: f"){generate_text(80, 204)}",
    }
    assert outputs[3].filter("n_chars != length(text)").isEmpty()
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_mixture_is_sampled_from_cleaned_documents_and_fully_encoded(outputs):
    trimmed, mixed, encoded = (
        to_sorted_rows(df.select("doc_id", "text")) for df in outputs[3:]
    )
    assert set(mixed) < set(trimmed)
    assert max(map(mixed.count, mixed)) == 3
    assert encoded == mixed


def test_output_is_unchanged_by_executor_loss_after_each_write(
    spark, outputs, tmp_path, monkeypatch
):
    outputs[0].repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    write_and_read = staging._write_and_read

    def write_with_executor_loss(*args):
        staged_df = write_and_read(*args)
        simulate_executor_loss(spark)
        return staged_df

    monkeypatch.setattr(staging, "_write_and_read", write_with_executor_loss)
    assert to_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == to_sorted_rows(
        outputs[-1]
    )


@pytest.mark.parametrize(
    "apply", [transform for _, transform in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_input(spark, apply):
    assert apply(spark, make_documents_df(spark, []), "").collect() == []


def test_drops_documents_left_empty_by_passage_removal(spark):
    remaining_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), ""
    )
    assert {row.doc_id for row in remaining_df.collect()} == {
        3,
        4,
        5,
        6,
        7,
        14,
        2**62,
        None,
    }
