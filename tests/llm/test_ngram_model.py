"""Test Elias-Fano sequences against plain arrays, and the sharded n-gram model against an in-memory reference."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    make_document_rows,
)
from tillstone.llm import elias_fano, ngram_model, ngram_trie, token_blocks
from tillstone.llm.frames import stage
from tillstone.llm.ngram_model import load_ngram_model, score_texts, train_ngram_model
from tillstone.llm.ngram_trie import (
    PRIOR,
    BACKOFF_CODEBOOK,
    PROBABILITY_CODEBOOK,
    TRUST,
    distinct_rows,
)
from tillstone.llm.queries import likelihood_report


def sequence(text: str | None) -> tuple[bytes, ...]:
    return (b"", *(text or "").encode().lower().split(), b"")


def brute_force_scores(
    train_texts: list[str | None], rows: list[tuple], order: int
) -> list[tuple]:
    """Return each row's ID, token count, known token count and both scores, using the model's quantization."""
    positions = [
        (words, end)
        for words in map(sequence, train_texts)
        for end in range(2, len(words) + 1)
    ]
    counts = Counter(
        words[end - size : end]
        for words, end in positions
        for size in range(1, min(order, end) + 1)
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    results = []
    for doc_id, text, *_ in rows:
        words, base_score, score = sequence(text), 0.0, 0.0
        for end in range(2, len(words) + 1):
            probability = (counts[words[end - 1 : end]] + 0.5) / (
                len(positions) + 0.5 * (vocab_size + 1)
            )
            base_score += math.log10(probability)
            for size in range(2, min(order, end) + 1):
                ngram_count = counts[words[end - size : end]]
                context_count = counts[words[end - size : end - 1]]
                discounted_prob = (
                    PROBABILITY_CODEBOOK[
                        1
                        + round(
                            -20
                            * math.log10(TRUST * ngram_count / (context_count + PRIOR))
                        )
                    ]
                    if ngram_count
                    else 0
                )
                context_weight = context_count / (context_count + PRIOR)
                probability = discounted_prob + probability * (
                    1 - TRUST * context_weight
                    if size == 2
                    else BACKOFF_CODEBOOK[round(255 * context_weight)]
                )
            score += math.log10(probability)
        results.append(
            (
                doc_id,
                len(words) - 1,
                sum(counts[word,] > 0 for word in words[1:]),
                base_score,
                score,
            )
        )
    return results


def assert_scores(actual_df, expected: list[tuple]) -> None:
    actual = actual_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    sorted_results = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3] == pytest.approx(expected_row[3], rel=1e-9)
        assert row[4] == pytest.approx(expected_row[4], rel=1e-3)


def chatter(seed: int) -> str:
    """Generate text by sampling from fixed phrases, a third of which start with the same bigram."""
    rng = random.Random(seed)
    phrases = [f"Of the t{n}" for n in range(100)] + [
        f"a{n} b{n} c{n}" for n in range(200)
    ]
    return " ".join(rng.choices(phrases, k=rng.randint(1, 40)))


@pytest.mark.parametrize("largest", [0, 5, 3000, 2**45])
@pytest.mark.parametrize("count", [0, 1, 700])
def test_elias_fano_supports_random_access_and_successor_queries(count, largest):
    rng = np.random.default_rng(count)
    values = np.sort((rng.random(count) ** 4 * largest).astype(np.int64))
    encoded = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    targets = np.concatenate(
        [values, values + 1, rng.integers(0, 2 * largest + 2, 300)]
    )
    indices, found = encoded.successor(targets)
    assert np.array_equal(encoded[np.arange(count)], values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(found, np.isin(targets, values))


@pytest.mark.parametrize("scale", [0, 1, 2**22, 2**60])
@pytest.mark.parametrize("count", [0, 1, 512])
def test_distinct_rows_returns_sorted_rows_and_inverse_indices_for_any_bit_width(
    count, scale
):
    rows = np.random.default_rng(count).integers(0, 5, (count, 4)) * scale
    (distinct, inverse_indices), expected = distinct_rows(list(rows.T)), np.unique(
        rows, axis=0
    )
    assert np.array_equal(np.transpose(distinct), expected)
    assert np.array_equal(expected[inverse_indices], rows)


def test_report_matches_brute_force_and_beats_unigram_baseline_on_held_out_text(
    spark, tmp_path
):
    rows = make_document_rows(map(chatter, range(150))) + EDGE_CASE_ROWS
    held_out_ids = {
        row[0]
        for row in rows
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1
    }
    report_df = likelihood_report(spark, write_corpus(spark, tmp_path, rows)).cache()
    train_texts = [row[1] for row in rows if row[0] not in held_out_ids]
    assert_scores(report_df, brute_force_scores(train_texts, rows, 3))
    assert report_df.first().train_tokens == sum(
        len(sequence(text)) - 1 for text in train_texts
    )
    held_out_rows = report_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        sum(
            row.score - 0.6 * row.base_score
            for row in held_out_rows
            if 0 <= row.doc_id < 150
        )
        > 0
    )


@pytest.mark.parametrize("order", [2, 4])
def test_reloaded_sharded_model_with_hot_bigram_matches_brute_force(
    cluster_like, tmp_path, order
):
    train_rows = make_document_rows(map(chatter, range(80)))
    rows = make_document_rows(
        [*map(chatter, range(70, 100)), "of the unknown", "of the", None]
    )
    train_ngram_model(
        documents(cluster_like, train_rows),
        order,
        shard_tokens=100,
        folder=f"{tmp_path}/my model",
    )
    model = load_ngram_model(cluster_like, f"{tmp_path}/my model")
    assert model.files.count() > 20
    assert order == 2 or model.layout.value.hot[3].max() > 10
    expected = brute_force_scores([row[1] for row in train_rows], rows, order)
    assert_scores(score_texts(documents(cluster_like, rows), model), expected)


@pytest.mark.parametrize("learned_rows", [0, 60, 80])
def test_train_and_score_only_looks_up_held_out_texts(
    cluster_like, monkeypatch, learned_rows
):
    rows = make_document_rows(map(chatter, range(80)))
    original_lookup = ngram_model._answers
    lookups = []
    monkeypatch.setattr(
        ngram_model,
        "_answers",
        lambda *args: lookups.append(original_lookup(*args)) or lookups[-1],
    )
    docs = documents(cluster_like, rows)
    is_train = col("doc_id") < learned_rows
    _, scores_df = ngram_model.train_and_score(docs, is_train, shard_tokens=300)
    expected = brute_force_scores([row[1] for row in rows[:learned_rows]], rows, 3)
    assert_scores(scores_df, expected)
    _, sizes = token_blocks.unpack(lookups[0].toArrow()["codes"], 3, 1)
    assert sizes.sum() <= sum(n_tokens for _, n_tokens, *_ in expected[learned_rows:])


def test_sorted_trie_lookup_matches_random_lookup_without_binary_search(monkeypatch):
    rng = np.random.default_rng(0)
    paths, _ = distinct_rows(
        list((2 ** (22 * rng.random((3, 60_000)))).astype(np.uint32))
    )
    in_trie = rng.random(len(paths[0])) < 0.8
    trie_bytes = ngram_trie.build(
        [word_ids[in_trie] for word_ids in paths],
        rng.integers(1, 9, in_trie.sum()),
        -1,
        lambda _, x: x,
    )
    trie = ngram_trie.Trie(np.frombuffer(trie_bytes, np.uint8))
    sample_indices = rng.integers(0, len(in_trie), 500)
    expected = trie.look_up([word_ids[sample_indices] for word_ids in paths])
    monkeypatch.setattr(elias_fano.EliasFano, "_search", None)
    codes = np.array(trie.look_up(paths))
    assert np.array_equal(codes[:, sample_indices], expected)
    assert np.array_equal(codes[2] > 0, in_trie)


def test_layout_returns_counts_for_frequent_and_rare_words_in_large_vocabulary():
    first_ids = np.array([0, 1, 65_536, 70_000])
    counts = np.array([0, 3, 2, 1])
    layout = ngram_model.ModelLayout(
        3, 1, 1, 90_000, 225_534, first_ids, counts, np.empty((4, 0), np.int64)
    )
    word_ids = np.array([0, 1, 65_535, 65_536, 69_999, 70_000, 90_000], np.uint32)
    assert layout.count_of(word_ids).tolist() == [0, 3, 3, 2, 2, 1, 1]


def test_word_and_block_shuffles_are_staged_separately_with_packed_ids(
    cluster_like, monkeypatch
):
    words = [f"w{i:04}" for i in range(3000)]
    blocks_df = token_blocks.split_into_blocks(
        documents(cluster_like, make_document_rows([" ".join(words)])), lit(True)
    )
    vocabulary_df = stage(token_blocks.build_vocabulary(blocks_df))
    stage_calls = []

    def stage_and_record(df):
        staged_df = stage(df)
        stage_calls.append(
            (
                set(re.findall(r"hashpartitioning\((\w+)", get_physical_plan(df))),
                staged_df.count(),
            )
        )
        return staged_df

    monkeypatch.setattr(token_blocks, "stage", stage_and_record)
    (tokens,), _ = token_blocks.unpack(
        token_blocks.assign_word_ids(blocks_df, vocabulary_df, 2).toArrow()["tokens"],
        1,
        2,
    )
    assert tokens.tolist() == [*range(2, 3002), 1]
    assert stage_calls == [({"word"}, 3), ({"block", "owner"}, 1)]


def test_blocks_are_filled_across_arrow_batches(spark):
    docs = spark.range(900, numPartitions=1).select(
        col("id").alias("doc_id"), lit("word " * 2000).alias("text")
    )
    blocks = (
        token_blocks.split_into_blocks(docs, lit(True))
        .orderBy("block")
        .select("doc_ids")
        .collect()
    )
    assert len(blocks) == 2
    assert blocks[0].doc_ids + blocks[1].doc_ids == list(range(900))


def test_empty_input_returns_empty_model_and_no_scores(spark):
    model = train_ngram_model(documents(spark, []))
    assert score_texts(
        documents(spark, make_document_rows(["a b"])), model
    ).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert score_texts(documents(spark, []), model).collect() == []
