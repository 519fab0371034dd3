"""PII detection tests with a regex reference implementation. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    make_document_rows,
)
from tillstone.llm.label_model import estimate_reliabilities
from tillstone.llm.personal_data import find_personal_data, redact_personal_data
from tillstone.llm.queries import personal_data_report


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in value if digit.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_base_digest(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = Counter(rank for _, rank, _ in spans)
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return *(counts[rank] for rank in range(4)), digest


def test_base_spans_match_regex_reference(spark, tmp_path):
    fragments = [
        *"a_@.-+ (😀\n07",
        "a@b.c",
        "1.2.3.",
        "255",
        "256",
        "0009",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(400)
    ]
    rows = (
        make_document_rows(
            [
                *texts,
                "a@b.c_d@e.f",
                "1 " * 50_000,
                "a@b" + ".c" * 50_000,
                "a@b.c " * 5000,
            ]
        )
        + EDGE_CASE_ROWS
    )
    rows += [(None, "a@b.c", None, None)] * 2
    report = personal_data_report(spark, write_corpus(spark, tmp_path, rows))
    assert count_row_values(report.drop("spans")) == Counter(
        (row[0], *expected_base_digest(row[1])) for row in rows
    )


def test_voting_redacts_additional_spans_without_false_positives(cluster_like):
    hex_string = "0123456789abcdef" * 2
    expected_redactions = {
        "é😀 ann@example.com, 10.1.2.3!": "é😀 [EMAIL], [IP]!",
        "call +1 (555) 555-0199 now": "call [PHONE] now",
        "tel (555) 555-0199": "tel [LOCAL_PHONE]",
        f'token = "{hex_string}"': 'token = "[SECRET]"',
        "Yesterday Maria Example met Dr. Nobody at 12 Sample Street.": "Yesterday [NAME] met [NAME] at [STREET].",
        "ssn: 123-45-6789, iban GB82 WEST 1234 5698 7654 32": "ssn: [SSN], iban [IBAN]",
        "1.2.3.4@example.com": "[EMAIL]",
    }
    unchanged = [
        f"commit {hex_string}",
        "order 123456789",
        "New York is far. Blue Whales sing.",
        "1984, call 911",
        "",
        None,
    ]
    docs = documents(
        cluster_like, make_document_rows([*expected_redactions, *unchanged])
    )
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        *expected_redactions.values(),
        *unchanged,
    ]


@pytest.mark.parametrize(
    ("usual_word", "is_redacted"), [("token", True), ("checksum", False)]
)
def test_span_without_votes_is_classified_from_similar_spans_in_corpus(
    spark, usual_word, is_redacted
):
    hex_string = "0a1b2c3d4e5f" * 3
    texts = [
        f'x = "{hex_string}"',
        f"see {hex_string}",
        *[f'{usual_word} = "{hex_string}"', f"commit {hex_string}"] * 30,
    ]
    assignment_row, prose_row = (
        redact_personal_data(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .take(2)
    )
    assert (assignment_row.text, prose_row.text) == (
        'x = "[SECRET]"' if is_redacted else texts[0],
        texts[1],
    )


def test_reliabilities_are_estimated_from_vote_agreement_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.05)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
