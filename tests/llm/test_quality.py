"""Tests for quality counts against a reference implementation, and for thresholds per language and source."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    make_document_rows,
    generate_text,
)
from tillstone.llm import quality
from tillstone.llm.queries import quality_report


def expected_quality_counts(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(byte in b"#*$%&|<>" for byte in data)
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_implementation(spark, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n \n \nx\r\n#|<",
        "go on " * 20_000,
        generate_text(1, 400, "ab"),
    ]
    rows = (
        make_document_rows(
            [
                *texts,
                f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
                generate_text(4, 49),
                generate_text(4, 50),
            ]
        )
        + EDGE_CASE_ROWS
    )
    report = quality_report(spark, write_corpus(spark, tmp_path, rows))
    expected = Counter((row[0], *expected_quality_counts(row[1])) for row in rows)
    assert (
        count_row_values(report, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert report.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_quality_thresholds_are_computed_per_source(cluster_like):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " #")

    rows = [(seed, generate_text(seed, 80), "en", "news") for seed in range(40)] + [
        (40, generate_markup_text(40), "en", "news")
    ]
    rows += [(seed, generate_markup_text(seed), "en", None) for seed in range(100, 140)]
    docs = documents(cluster_like, rows)
    filtered_docs = quality.filter_by_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert count_row_values(filtered_docs, "doc_id") == Counter(
        (row[0],) for row in rows if row[0] != 40
    )


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    rows = make_document_rows(
        " ".join(
            f"{'x' * (seed // 5)}{word}" for word in generate_text(seed, 60).split()
        )
        for seed in range(100)
    )
    sketches = [
        quality.sketch(quality.measure(documents(spark, batch)))
        for batch in (rows[:30], rows[30:])
    ]
    thresholds = (
        quality.compute_thresholds(sketches[0].union(sketches[1]), fence=0.0)
        .first()
        .fences["word_length"]
    )
    mean_word_lengths = [expected_quality_counts(row[1])[1] / 60 for row in rows]
    assert tuple(thresholds) == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.0101
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
