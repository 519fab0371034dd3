"""Test BPE encoding against the ``tokenizers`` package and verify a lossless round trip."""

import hashlib
import json
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_row_values,
    write_corpus,
    documents,
    make_document_rows,
)
from tillstone.llm import bpe
from tillstone.llm.queries import default_tokenizer, token_report

# Deliberately garbled text: contractions, special tokens, combining marks, unusual whitespace and non-Latin scripts.
TEXT_FRAGMENTS = [
    *"aAeΣİß'st12.!<|> \n\t\x1c\x85  ́‍😀語½",
    "'ll",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
    "the",
]
ROWS = (
    make_document_rows(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60))
        for seed in range(200)
    )
    + EDGE_CASE_ROWS
)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merges = {(1, 2): (0, 7), (0, 1): (1, 8), (0, 0): (2, 9), (9, 7): (3, 5)}
    assert bpe.merge_symbols([0, 0, 0], merges) == [9, 0]
    assert bpe.merge_symbols([0, 0, 1, 2, 0, 1], merges) == [5, 8]
    assert bpe.merge_symbols([], merges) == []


def test_token_report_matches_tokenizers_package(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        ] += 1
    assert (
        count_row_values(token_report(spark, write_corpus(spark, tmp_path, ROWS)))
        == expected
    )


@pytest.mark.parametrize("room", [0, 20_000, 2**24])
def test_token_ids_are_independent_of_encoder_cache(monkeypatch, room):
    monkeypatch.setattr(bpe, "CACHED_STRETCH_BYTES", room)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder = bpe.Encoder(json.loads(Path(default_tokenizer()).read_bytes()))
    for start in (0, 0, 20, 100, 10, 165):
        texts = [row[1] or "" for row in ROWS[start : start + 40]]
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_byte_level_vocabulary_round_trips_text(spark):
    path = Path(default_tokenizer()).with_name("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter(
        (row[0], pack_token_ids(tokenizer.encode(row[1] or "").ids), row[1] or "")
        for row in ROWS
    )
    assert (
        count_row_values(
            bpe.decode_tokens(bpe.encode_texts(documents(spark, ROWS), path), path)
        )
        == expected
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    path = tmp_path / "dropout.json"
    path.write_text(
        json.dumps(
            {
                "model": {"type": "BPE", "dropout": 0.1},
                "added_tokens": [],
                "decoder": None,
            }
        )
    )
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_texts(documents(spark, []), path)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_report(spark, write_corpus(spark, tmp_path, [])).collect() == []
