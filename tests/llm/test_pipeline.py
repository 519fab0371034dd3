"""Tests that every corpus pipeline stage is applied. The email address in the corpus is synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    make_document_rows,
    generate_text,
    replace_words,
)
from tillstone.llm.queries import default_tokenizer

BENCHMARK_ITEM = generate_text(500, 30)


def test_tokenizes_only_clean_deduplicated_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 80) for seed in range(5)]
    dirty_texts = [
        clean_texts[0],
        replace_words(clean_texts[1], 40),
        f"{generate_text(6, 40)} {BENCHMARK_ITEM}",
        "12345 !!!",
    ]
    dirty_texts += [f"{generate_text(7, 20)} ann@example.com"]
    rows = make_document_rows(clean_texts + dirty_texts) + EDGE_CASE_ROWS
    token_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, BENCHMARK_ITEM)])
    ).collect()
    expected_docs = {*enumerate(clean_texts), (9, f"{generate_text(7, 20)} [EMAIL]")}
    expected_docs |= {row[:2] for row in EDGE_CASE_ROWS if (row[1] or "").strip()}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist())
        for row in token_rows
    )
    assert actual == Counter(
        (doc_id, *tokenizer.encode(text).ids) for doc_id, text in expected_docs
    )


def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [(None, BENCHMARK_ITEM)])
    docs = documents(spark, EDGE_CASE_ROWS[:10])
    for _, apply_stage in corpus_pipeline.STAGES[2:]:
        assert count_row_values(
            apply_stage(spark, docs, corpus_dir), "doc_id"
        ) == count_row_values(docs, "doc_id")


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    corpus_pipeline.main([write_corpus(spark, tmp_path, []), f"{tmp_path}/tokens"])
    assert spark.read.parquet(f"{tmp_path}/tokens").collect() == []
