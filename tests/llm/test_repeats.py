"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import itertools
import random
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
    replace_words,
)
from tillstone.llm import repeats
from tillstone.llm.queries import repeat_report
from tillstone.llm.suffixes import HASH_BASE, sort_suffixes


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, size in bytes, number of removed spans and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        span_count = sum(not flag for flag, _ in itertools.groupby(keep_mask))
        results.append(
            (row[0], len(text), span_count, bytes(itertools.compress(text, keep_mask)))
        )
    return results


def test_report_matches_brute_force(spark, tmp_path):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 300)
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(seed + 50, 20)}"
        for seed in range(10, 30)
    ]
    texts += [
        base_text,
        replace_words(base_text, 50, 70, 200),
        f"{generate_text(3, 50)}|{generate_text(3, 50)}",
    ]
    texts += ["é" * 100, "z" * 200, "y" * 201]
    texts += [
        f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
        for size in (199, 200)
        for delimiter in "<>"
    ]
    rows = (
        make_document_rows([*texts, EDGE_CASE_ROWS[-2][1][65_400:65_700]])
        + EDGE_CASE_ROWS
    )
    assert count_row_values(
        repeat_report(spark, write_corpus(spark, tmp_path, rows))
    ) == Counter(
        (
            doc_id,
            size,
            size - len(remainder),
            span_count,
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, size, span_count, remainder in brute_force_repeats(rows, 200)
    )


def test_skewed_buckets_are_split_without_changing_result(cluster_like, monkeypatch):
    rng = random.Random(5)
    max_bucket_sizes = []
    original_sort = repeats._unique_by_sorting

    def generate_noise(size: int) -> str:
        return "".join(rng.choices("a\0", k=size))

    def sort_spy(segments, length):
        max_bucket_sizes.append(
            segments.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_sort(segments, length)

    monkeypatch.setattr(repeats, "_unique_by_sorting", sort_spy)
    passage = generate_noise(33)
    rows = make_document_rows(
        generate_noise(rng.randint(0, 30))
        + passage
        + generate_noise(rng.randint(0, 30))
        for _ in range(120)
    )
    actual = repeats.find_repeats(
        documents(cluster_like, rows), length=42, bucket_segments=4
    ).collect()
    assert sorted(
        (row.doc_id, row.n_bytes, len(row.spans), row.remainder) for row in actual
    ) == brute_force_repeats(rows, 42)
    assert max_bucket_sizes[0] <= 4


def test_sort_detects_hash_collision_and_retries():
    text = bytes(random.Random(3).choices(b"ab", k=400))
    args = np.frombuffer(text, np.uint8), np.arange(390), np.array([1, 2, 387]), 10
    # With base 1 the hash is a plain sum, so all anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(*args, bases=[1])
    sorted_starts, is_repeat = sort_suffixes(*args, bases=[1, HASH_BASE])
    prefixes = [text[start : start + 10] for start in sorted_starts[3:]]
    assert prefixes == sorted(text[start : start + 10] for start in range(3, 390))
    assert is_repeat[3:].sum() == len(prefixes) - len(set(prefixes))


def test_remove_repeats_rewrites_text_and_preserves_columns(spark):
    docs = documents(
        spark, make_document_rows(["one:0123456789", "0123456789;two", None])
    )
    cleaned = repeats.remove_repeats(docs, length=10)
    assert cleaned.columns == docs.columns
    assert count_row_values(cleaned, "text") == Counter([("one:",), (";two",), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).collect() == []
