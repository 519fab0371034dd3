"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    make_document_rows,
    generate_text,
)
from tillstone.llm.license_texts import NAMED_LICENSES
from tillstone.llm.licenses import find_license_blocks, scan_licenses
from tillstone.llm.queries import license_report


def expected_license_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in NAMED_LICENSES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for name, label in phrases
        if words[i : i + len(name)] == name
    ]
    offsets = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        ",".join(labels),
    )


def test_reports_named_licenses_and_notices(spark, tmp_path):
    bsd_notice = (
        "Redistribution and use in source and binary\nforms, with or without changes,"
    )
    bsd_notice += " are permitted\nprovided that"
    texts = [
        "The MIT-License, the mit.\n\nLICENSE and the General_Public license",
        "apache licenses; ÉMIT license; mit",
        f"{generate_text(1, 30)}.\n{bsd_notice} the following conditions are met:",
        "Apache License. All rights reserved.",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    report_df = license_report(spark, write_corpus(spark, tmp_path, rows))
    assert count_row_values(report_df.drop("labels", "score")) == Counter(
        (row[0], *expected_license_mentions(row[1])) for row in rows
    )
    labelled = {
        row.doc_id: (row.labels, row.score)
        for row in report_df.filter("labels != '' OR score > 0").collect()
    }
    assert labelled == {
        0: ("gpl,mit", 1.0),
        2: ("bsd", 18 / 19),
        3: ("all-rights-reserved,apache", 1.0),
    }


@pytest.mark.parametrize("percent", [50, 80])
def test_block_template_join_matches_brute_force(cluster_like, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(24)]
    templates = [rng.sample(vocabulary, size) for size in (2, 4, 5, 5, 10, 15)]
    doc_blocks = [
        [rng.choices(vocabulary, range(1, 25), k=rng.randint(1, 35)) for _ in range(4)]
        for _ in range(60)
    ]
    docs = documents(
        cluster_like,
        make_document_rows("\n\n".join(map(" ".join, blocks)) for blocks in doc_blocks),
    )
    matches_df = find_license_blocks(
        docs, [("any", " ".join(words)) for words in [*templates, []]], percent
    )
    assert count_row_values(matches_df, "doc_id", "block", "template") == Counter(
        (doc_id, block_index, template_index)
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, block in enumerate(blocks)
        for template_index, template in enumerate(templates)
        if 100 * len(set(block) & set(template)) >= percent * len(template)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
