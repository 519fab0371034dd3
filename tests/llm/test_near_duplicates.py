"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    make_document_rows,
    generate_text,
    replace_words,
)
from tillstone.llm import near_duplicates
from tillstone.llm.parity import Similarity


def brute_force_components(rows: list[tuple]) -> Counter:
    word_lists = [(row[1] or "").encode().lower().split() for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        for words in word_lists
    ]
    components = [{row_index} for row_index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for row_index in (merged := components[a] | components[b]):
                components[row_index] = merged
    return Counter(
        (
            row[0],
            len(shingles),
            min((rows[i][0] for i in members if rows[i][0] is not None), default=None),
            len(members),
        )
        for row, shingles, members in zip(rows, shingle_sets, components, strict=True)
    )


def test_sketch_distance_never_exceeds_symmetric_difference():
    similarity, rng = Similarity(), random.Random(1)
    for seed in range(200):
        text = generate_text(seed, size := rng.randint(1, 400))
        left, right = (
            similarity.hashes(variant.encode())
            for variant in (text, replace_words(text, rng.randrange(size)))
        )
        difference = len(np.setxor1d(left, right))
        band = similarity.bands(len(left))[-1]
        assert len(left) == len(similarity.shingles(text.encode()))
        assert (
            similarity.blocks(left, band)[0] != similarity.blocks(right, band)[0]
        ).sum() <= difference
        differing_bits = similarity.folded(left, band) ^ similarity.folded(right, band)
        assert np.unpackbits(differing_bits.view(np.uint8)).sum() <= difference


def test_clusters_match_brute_force(spark):
    texts = [
        "a b",
        "A  b",
        "a b c",
        "É b",
        "é b",
        "x " * 40,
        "x " * 6,
        replace_words(EDGE_CASE_ROWS[-2][1], 5, 9000),
    ]
    # Prefixes exactly at the similarity threshold and just below it, within and across size bands.
    for seed, size in enumerate([4, 8, 12, 28, 52, 60, 104, 500]):
        texts += [generate_text(seed, size + 4), generate_text(seed, size * 5 // 4 + 4)]
        texts += [
            generate_text(seed + 20, size + 4),
            generate_text(seed + 20, size * 5 // 4 + 5),
        ]
    words = generate_text(50, 400).split()
    rows = (
        make_document_rows(
            texts
            + [" ".join(words[start : start + 100]) for start in range(200, 0, -10)]
        )
        + EDGE_CASE_ROWS
    )
    rows += [(9100, EDGE_CASE_ROWS[3][1], "en", "web")]
    assert count_row_values(
        near_duplicates.find_near_duplicates(documents(spark, rows))
    ) == brute_force_components(rows)


def test_large_cluster_of_borderline_duplicates_stays_connected(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_PARTNERS", 1)
    rng = random.Random(2)
    base_text = generate_text(1, 70)
    edits = [rng.sample(range(0, 70, 4), rng.randint(2, 4)) for _ in range(250)]
    rows = make_document_rows(
        replace_words(base_text, *positions) for positions in edits
    )
    expected = brute_force_components(rows)
    assert 10 < len({row[2] for row in expected}) < 200
    assert (
        count_row_values(
            near_duplicates.find_near_duplicates(
                documents(cluster_like, rows), tile_side=16
            )
        )
        == expected
    )


def test_finds_all_near_duplicate_pairs_among_distinct_texts(spark):
    words = generate_text(3, 200).split()
    rows = make_document_rows(
        [" ".join(words[start : start + 100]) for start in (*range(0, 50, 5), 0)]
        + [None]
    )
    pairs_df = near_duplicates.find_near_duplicate_pairs(documents(spark, rows))
    assert count_row_values(pairs_df) == Counter(
        (a, b) for a, b in itertools.combinations(range(10), 2) if b - a <= 2
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark,
        make_document_rows(
            [
                generate_text(1, 90),
                generate_text(2, 90),
                replace_words(generate_text(1, 90), 40),
            ]
        )
        + EDGE_CASE_ROWS[:9],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_row_values(docs, "doc_id") - count_row_values(
        deduplicated_df, "doc_id"
    ) == Counter([(2,), (9004,)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).collect() == []
