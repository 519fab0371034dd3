"""Test the string kernel against a set-based reference, and language identification accuracy on held-out texts."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    generate_text,
)
from tillstone.llm import language
from tillstone.llm.queries import language_report

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"en": "aeioubdglmnprst", "de": "aeiuäöbchknrstz", "fr": "aeéèiouclmnqrst"}


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    languages = list(ALPHABETS) * rows_per_language
    return [
        (seed, generate_text(seed, 10 + seed % 60, ALPHABETS[lang]), lang, "web")
        for seed, lang in enumerate(languages)
    ]


def test_kernel_counts_shared_substrings_of_all_lengths(monkeypatch):
    monkeypatch.setattr(language, "_PAGE_CHARS", 16)
    monkeypatch.setattr(language, "_MATRIX_CELLS", 200)
    texts = ["a", "Été 😀", generate_text(1, 20), generate_text(2, 30)]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {
            text[i : i + size]
            for size in range(1, 5)
            for i in range(len(text) - size + 1)
        }
        for text in padded
    ]
    spectra = list(map(language.spectrum, texts))
    expected = [
        len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets for b in ngram_sets
    ]
    assert language.kernel(spectra, spectra).ravel() == pytest.approx(
        expected, abs=1e-5
    )


def test_report_classifies_held_out_texts_and_handles_edge_cases(spark, tmp_path):
    rows = make_labelled_rows(80)
    edge_cases = [*EDGE_CASE_ROWS, (9100, "12 + 3!", "de", "web")]
    report = language_report(
        spark, write_corpus(spark, tmp_path, rows + edge_cases)
    ).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        row[0] for row in rows + edge_cases
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert {row.doc_id for row in report if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        None,
        9100,
    }
    correct = [
        row.lang_pred == rows[row.doc_id][2]
        for row in report
        if row.held_out and row.doc_id in range(len(rows))
    ]
    assert len(correct) > 40 and sum(correct) >= 0.98 * len(correct)


def test_filter_drops_unknown_scripts_and_excluded_languages(cluster_like):
    model = language.fit_language_model(
        documents(cluster_like, make_labelled_rows(30)), per_language=20, landmarks=30
    )
    docs = documents(
        cluster_like,
        [
            *make_labelled_rows(2),
            (6, "日本語の文章です", "en", "web"),
            (7, None, "en", "web"),
        ],
    )
    filtered_df = language.filter_by_language(
        docs, model, min_score=0.7, languages=["en", "fr"]
    )
    assert filtered_df.columns == docs.columns
    assert count_row_values(filtered_df, "doc_id") == Counter([(0,), (2,), (3,), (5,)])


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = language.fit_language_model(documents(spark, []))
    assert language.identify_languages(
        documents(spark, make_labelled_rows(1)[:1]), model
    ).collect() == [(0, "und", 0.0)]
    assert language.identify_languages(documents(spark, []), model).collect() == []
