"""Test SimHash fingerprints and search against brute force, and contamination detection on synthetic documents."""

import random
from collections import Counter

from pyspark.sql.functions import array_join, col, explode

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    make_document_rows,
    generate_text,
    replace_words,
)
from tillstone.llm import contamination, simhash
from tillstone.workspace import create_literal_table


def benchmark(spark, texts):
    return create_literal_table(
        spark, enumerate(texts), "item_id long, text string"
    ).coalesce(1)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(width)] for width in range(1, 61)
    ] + [[-1] * 60, [0] * 60]
    windows_df = create_literal_table(
        spark, [[window] for window in windows], "window array<long>"
    )
    for window, actual in windows_df.select(
        "window", simhash.fingerprint("window", 60)
    ).collect():
        assert actual == sum(
            (2 * sum(value >> bit & 1 for value in window) > len(window)) << bit
            for bit in range(60)
        )


def test_window_fits_within_item_and_covers_most_of_it(spark):
    for size, (width, stride) in (
        spark.range(1, 100).select("id", simhash.window_shape(col("id"))).collect()
    ):
        assert 0.6 * size <= width <= size - stride + 1


def test_join_finds_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(2)
    item_fingerprints = [rng.getrandbits(60) for _ in range(20)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(60), num_flips))
        for num_flips in [*range(8, 15)] * 100
    ]
    probes = [rng.choice(item_fingerprints) ^ mask for mask in masks]
    windows_df = create_literal_table(spark, zip(probes), "fingerprint long")
    matches_df = contamination.join_within_radius(
        windows_df,
        create_literal_table(spark, zip(item_fingerprints), "item_fingerprint long"),
        11,
    )
    assert set(count_row_values(matches_df)) == {
        (probe, fp)
        for probe in probes
        for fp in item_fingerprints
        if (probe ^ fp).bit_count() <= 11
    }


def test_detects_contamination_at_every_offset_without_false_positives(spark):
    items = [generate_text(length, length) for length in (5, 14, 33, 58, 200)]
    contaminated = [
        (item_id, f"{generate_text(7, offset)} {item} {generate_text(8, offset % 3)}")
        for item_id, item in enumerate(items)
        for offset in range(21)
    ]
    contaminated += [(2, items[2].upper().replace(" ", "!! "))]
    contaminated += [
        (3, replace_words(items[3], 30)),
        (4, replace_words(items[4], 9, 99)),
    ]
    clean_texts = [
        " ".join(items[3].split()[:35]),
        " ".join(reversed(items[2].split())),
        "too short to count",
    ]
    rows = (
        make_document_rows([text for _, text in contaminated] + clean_texts)
        + EDGE_CASE_ROWS
    )
    result_df = contamination.find_contamination(
        documents(spark, rows), benchmark(spark, [*items, None, "", clean_texts[-1]])
    )
    expected = {
        doc_id: str(item_id) for doc_id, (item_id, _) in enumerate(contaminated)
    }
    assert count_row_values(
        result_df.withColumn("items", array_join("item_ids", ",")),
        "doc_id",
        "contaminated",
        "items",
    ) == Counter((row[0], row[0] in expected, expected.get(row[0], "")) for row in rows)


def test_detects_long_item_with_sentence_edited_at_any_position(spark):
    # Synthetic data: quotations of 300-word items, each with a span of words deliberately replaced.
    def make_edited_quote(item: str, start: int, count: int) -> str:
        return f"{generate_text(7, 13)} {replace_words(item, *range(start, start + count))} {generate_text(8, 5)}"

    items = [generate_text(seed, 300) for seed in range(100, 110)]
    contaminated = [
        (item_id, make_edited_quote(item, start, 20))
        for item_id, item in enumerate(items)
        for start in (0, 140, 280)
    ]
    dissimilar_text = make_edited_quote(items[0], 100, 100)
    docs = documents(
        spark,
        make_document_rows([*[text for _, text in contaminated], dissimilar_text]),
    )
    benchmark_df = benchmark(spark, items)
    matches_df = contamination.find_contamination(docs, benchmark_df).select(
        "doc_id", explode("item_ids")
    )
    assert count_row_values(matches_df) == Counter(
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(contaminated)
    )
    assert count_row_values(
        contamination.drop_contaminated(docs, benchmark_df), "text"
    ) == Counter([(dissimilar_text,)])


def test_benchmark_exceeding_index_capacity_is_searched_in_chunks(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(contamination, "INDEX_ENTRIES", 4000)
    items = [generate_text(seed, 14) for seed in range(4)]
    docs = documents(
        cluster_like,
        [
            *make_document_rows(items),
            (3, generate_text(9, 20), None, None),
            (4, None, None, None),
        ],
    )
    clean_df = contamination.drop_contaminated(docs, benchmark(cluster_like, items))
    assert clean_df.columns == docs.columns
    assert count_row_values(clean_df, "doc_id", "text") == Counter(
        [(3, generate_text(9, 20)), (4, None)]
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert (
        contamination.find_contamination(
            documents(spark, []), benchmark(spark, [generate_text(1, 9)])
        ).collect()
        == []
    )
    assert (
        contamination.drop_contaminated(
            documents(spark, make_document_rows(["a b c"])), benchmark(spark, [])
        ).count()
        == 1
    )
