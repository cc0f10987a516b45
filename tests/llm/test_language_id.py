"""Tests for language detection with conflicting signals and for held-out accuracy. All pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import queries
from offerlens.llm.language_id import (
    TrigramLanguageModel,
    detect_document_languages,
    detect_page_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_rows,
    read_generated_rows,
    make_df,
    with_conflicting_columns,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SENTENCES = {
    "de": "der kleine hund läuft schnell über die straße und sucht nach seinem freund",
    "en": "the little dog runs quickly across the street and looks for his friend",
    "fr": "le petit chien traverse vite la rue et cherche son ami près de l'église",
}


@pytest.fixture(scope="module")
def model(spark) -> TrigramLanguageModel:
    rows = [(0, text, language, "web") for language, text in SENTENCES.items()]
    rows += [(1, None, "en", "web"), (2, "x", None, "web")]
    return TrigramLanguageModel.fit(
        with_conflicting_columns(make_documents_df(spark, rows))
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    rows = [
        (100 + n, f"http://www.big.test/{n}", f"<html lang=en>{SENTENCES['en']}")
        for n in range(60)
    ]
    rows += [
        (200 + n, f"http://fr.big.test/{n}", f"<html lang='fr'>{SENTENCES['fr']}")
        for n in range(15)
    ]
    rows += [
        (300 + n, f"http://a.klein.test/{n}", f'<html lang="de">{SENTENCES["de"]}')
        for n in range(15)
    ]
    hidden_html = (
        f"<script>'</p>{SENTENCES['en'] * 3}'</script><!-- {SENTENCES['en'] * 3} -->"
    )
    cases = [
        (
            "http://www.big.test/",
            f'<html lang="en">{hidden_html}<p>{SENTENCES["de"]}',
            "de",
        ),
        ("http://new.invalid/", '<HTML xml:lang="FR-ca"></html>', "fr"),
        (
            "http://newer.example/",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
        ),
        ("http://user@FR.big.test:8080/", "", "fr"),
        ("http://unseen.klein.test/", None, "de"),
        ("http://unseen.at/", "<p></p>", "de"),
        ("http://fr.big.test/", '<html lang="xx">', "fr"),
        (None, None, "en"),
        ("no address", "<script" * 20_000, "en"),
        ("http://" + "a." * 20_000, SENTENCES["fr"] * 5000, "fr"),
    ]
    rows += [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)] + [
        rows[0],
        (None, None, None),
    ]
    predictions = detect_page_languages(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), model
    ).collect()
    by_id = {row.page_id: row for row in predictions}

    assert to_sorted_rows(row[:1] for row in predictions) == to_sorted_rows(
        row[:1] for row in rows
    )
    assert [by_id[page_id].language for page_id in range(len(cases))] == [
        language for *_, language in cases
    ]
    assert (
        by_id[0].text_language,
        by_id[0].declared_language,
        by_id[0].host_language,
    ) == ("de", "en", "en")
    assert (by_id[6].text_language, by_id[6].declared_language) == (None, "xx")
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1) for row in predictions
    )


def test_smoothed_prior_matches_hand_computed_values(spark, model):
    # Three French pages with a pseudo-count of 3 give (3 + 1) / 6 at corpus level, then (3 + 2) / 6 at
    # domain suffix level and (3 + 2.5) / 6 at host level.
    rows = [(n, "http://site.test/", SENTENCES["fr"]) for n in range(3)]
    rows += [
        (10, None, ""),
        (11, "http://other.test/", ""),
        (12, "http://site.test/", ""),
    ]
    predictions_df = (
        detect_page_languages(make_df(spark, rows, PAGES_SCHEMA), model, smoothing=3)
        .filter("page_id >= 10")
        .orderBy("page_id")
    )
    assert [
        row.probabilities["fr"] for row in predictions_df.collect()
    ] == pytest.approx([4 / 6, 5 / 6, 5.5 / 6])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        detect_page_languages(make_df(spark, [], PAGES_SCHEMA), model).collect() == []
    )
    predictions_df = detect_page_languages(
        make_df(spark, [(1, None, "text")], PAGES_SCHEMA),
        TrigramLanguageModel.fit(make_documents_df(spark, [])),
    )
    assert to_sorted_rows(predictions_df.select("page_id", "language")) == [(1, "und")]


def test_host_prior_improves_accuracy_on_short_held_out_texts(spark, medium_folder):
    generated_rows = read_generated_rows(
        medium_folder, "documents", "doc_id", "text", "lang", "source"
    )
    model = TrigramLanguageModel.fit(make_documents_df(spark, generated_rows[::2]))
    held_out_rows = generated_rows[1::2]
    labels, rows = {}, []
    for index, (_, text, language, _) in enumerate(held_out_rows):
        host = f"site-{language if index % 10 else 'en'}.test"
        rows += [
            (2 * index, f"http://{host}/", text),
            (2 * index + 1, f"http://{host}/", text.split()[-1][:3]),
        ]
        labels[index] = language
    predictions = detect_page_languages(
        make_df(spark, rows, PAGES_SCHEMA), model
    ).collect()

    def accuracy(column: str, short: bool) -> float:
        return np.mean(
            [
                row[column] == labels[row.page_id // 2]
                for row in predictions
                if row.page_id % 2 == short
            ]
        )

    assert accuracy("language", short=False) > 0.97
    assert accuracy("language", short=True) > max(
        0.9, accuracy("text_language", short=True) + 0.05
    )


def test_document_without_text_falls_back_to_source_language(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, SENTENCES["fr"], None, "journal") for n in range(9)),
        (99, None, None, "journal"),
    ]
    predictions_df = detect_document_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).filter("language IS NOT NULL")
    assert to_sorted_rows(predictions_df.select("doc_id")) == to_sorted_rows(
        row[:1] for row in rows
    )
    assert predictions_df.filter("doc_id = 99").first().language == "fr"


def test_text_languages_query_labels_every_page_and_document(spark, small_folder):
    predictions_df = queries.text_languages(spark, small_folder).filter(
        "language IS NOT NULL AND confidence > 0.25"
    )
    for table_name, id_column in [("pages", "page_id"), ("documents", "doc_id")]:
        assert to_sorted_rows(
            predictions_df.select(id_column).dropna()
        ) == to_sorted_rows(read_generated_rows(small_folder, table_name, id_column))
