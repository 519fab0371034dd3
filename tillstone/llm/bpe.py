"""Byte-pair encoding (BPE) and decoding with a pretrained tokenizer file.

Each word starts as a doubly linked list of symbols. A min-heap orders adjacent pairs by merge rank, and
stale entries are skipped when popped, so a word of n symbols takes O(n log n) regardless of its length.
The ``tokenizers`` package is only used to normalise and pre-tokenize text that the Latin fast path cannot
handle, because the result depends on the version of its Unicode tables.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tillstone.llm.expressions import text_or_empty
from tillstone.llm.frames import Batches, map_batches, lengths_to_offsets, slice_batches

CACHED_WORDS = 80_000
LONGEST_CACHED_WORD = 48
CACHED_STRETCH_BYTES = 24 * 2**20

_ENCODE_BYTES, _DECODE_BYTES = 2 * 2**20, 2**20
_ENCODED = "doc_id long, token_ids binary"
_DECODED = f"{_ENCODED}, text string"
_GONE = -1
_BEYOND_LATIN = re.compile(r"[^\t-\r\x20-\u017F]")

Merges = dict[tuple[int, int], tuple[int, int]]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties. ``merges`` maps an id pair to (rank, merged id)."""
    # The trailing sentinel never merges. At index -1, it also serves as the first symbol's left neighbour.
    symbols = [*symbols, _GONE]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    pair_merges = map(merges.get, zip(symbols, symbols[1:], strict=False))
    heap = [(merge, i) for i, merge in enumerate(pair_merges) if merge]
    heapq.heapify(heap)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        merged_id = merge[1]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merged_id, _GONE
        next_index[left], prev_index[after] = after, left
        if merge := merges.get((symbols[before], merged_id)):
            heapq.heappush(heap, (merge, before))
        if merge := merges.get((merged_id, symbols[after])):
            heapq.heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _GONE]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes are unchanged; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip")
        if any(token[flag] for token in added_tokens)
    ]
    decoder_type = (spec["decoder"] or {}).get("type")
    is_byte_level = "ByteLevel" in str(spec.get("pre_tokenizer")) and decoder_type in (
        None,
        "ByteLevel",
    )
    if model["type"] != "BPE" or unsupported or not is_byte_level:
        raise ValueError(
            f"Only plain BPE over bytes is supported; options in use: {unsupported}"
        )


def _build_pre_tokenizer(spec: dict) -> Callable[[str], list[bytes]]:
    """Build a function that normalises and pre-tokenizes a text, returning each word as bytes."""
    empty_vocab_spec = {
        "model": spec["model"] | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    char_to_byte = _build_char_to_byte_map()

    def pre_tokenize(text: str) -> list[bytes]:
        words = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        return [bytes(map(char_to_byte.__getitem__, word)) for word, _ in words]

    # Fast path for Latin text: lower-case it and apply the file's regex. Used only if both paths agree on a sample.
    first_step = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
    find_words = regex.compile(
        first_step.get("pattern", {}).get("Regex", "(?!)")
    ).findall
    latin_chars = [
        chr(code) for code in range(0x180) if not _BEYOND_LATIN.match(chr(code))
    ]
    sample = "".join(f"{char}a{char}1{char}'s{char} {char}" for char in latin_chars)

    def pre_tokenize_fast(text: str) -> list[bytes]:
        return (
            pre_tokenize(text)
            if _BEYOND_LATIN.search(text)
            else [word.encode() for word in find_words(text.lower())]
        )

    return (
        pre_tokenize_fast
        if pre_tokenize_fast(sample) == pre_tokenize(sample)
        else pre_tokenize
    )


class _WordTokenCache(dict):
    """Bounded cache of packed token ids per word. There is no eviction, since frequent words tend to appear early."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        alphabet = sorted(
            char_to_byte := _build_char_to_byte_map(), key=char_to_byte.get
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._inner = [vocab[char] for char in alphabet]
        self._last = [vocab[char + suffix] for char in alphabet]

    def __missing__(self, word: bytes) -> bytes:
        ids = merge_symbols(
            [*map(self._inner.__getitem__, word[:-1]), self._last[word[-1]]],
            self._merges,
        )
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED_WORD:
            self[word] = packed
        return packed


class Encoder:
    """Encodes texts into token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: dict) -> None:
        self._cut = _build_pre_tokenizer(spec)
        self._ids_of = _WordTokenCache(spec["model"]).__getitem__
        self._added = {
            token["content"]: struct.pack("<I", token["id"])
            for token in spec["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._drops_spaces = self._cut("a \t\n\v\f\rb") == [b"a", b"b"]
        # Workers retain this cache after the job, so use two Arrow arrays, which take a fifth of a dict's memory.
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def _encode(self, text: str) -> bytes:
        first, *rest = self._split_at_added(text)
        packed = b"".join(map(self._ids_of, self._cut(first)))
        return (
            b"".join(
                [
                    packed,
                    *(self._added.get(part) or self._encode(part) for part in rest),
                ]
            )
            if rest
            else packed
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        """Return the packed ids of distinct text segments, caching new ones up to a fixed byte limit."""
        indices = pc.index_in(segments, self._known)
        uncached = segments.filter(indices.is_null())
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(map(self._encode, uncached.to_pylist()), pa.binary()),
            ]
        )
        new_indices = pa.array(np.arange(len(self._known), len(ids)), indices.type)
        if self._known.nbytes + uncached.nbytes + ids.nbytes <= CACHED_STRETCH_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(pc.replace_with_mask(indices, indices.is_null(), new_indices))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed ids. Special tokens in the text are recognised, but none are inserted."""
        if not self._drops_spaces:
            return pa.array(map(self._encode, texts.to_pylist()), pa.binary())
        # Whitespace produces no tokens, so split on it and encode each distinct segment once.
        segments = pc.ascii_split_whitespace(texts)
        dict_encoded = segments.values.dictionary_encode()
        packed = self._encode_stretches(dict_encoded.dictionary.cast(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                segments.offsets, packed.take(dict_encoded.indices)
            ),
            b"",
        )


class Decoder:
    """Decodes packed ids by concatenating their tokens, space-separated if the tokenizer file has no decoder."""

    def __init__(self, spec: dict) -> None:
        char_to_byte = _build_char_to_byte_map()
        to_bytes = (
            (lambda token: bytes(map(char_to_byte.__getitem__, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode each sequence of packed ids to text. An out-of-range id raises an error."""
        tokens = self._strings.take(np.frombuffer(b"".join(packed), "<u4"))
        sequences = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets([len(ids) // 4 for ids in packed]), pa.int32()),
            tokens,
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(sequences, self._separator).to_pylist()
        ]


@functools.lru_cache(1)
def _get_encoder(tokenizer_json: bytes) -> Encoder:
    """Return this Python worker's shared encoder, so that later tasks reuse its word cache."""
    return Encoder(json.loads(tokenizer_json))


def _broadcast_tokenizer(
    rows: DataFrame, tokenizer_file: str | Path
) -> Broadcast[bytes]:
    """Read and validate the tokenizer file on the driver, then broadcast it. Its size is independent of the data."""
    tokenizer_json = Path(tokenizer_file).read_bytes()
    _check_supported(json.loads(tokenizer_json))
    return rows.sparkSession.sparkContext.broadcast(tokenizer_json)


def _encode_batches(batches: Batches, tokenizer_json: bytes) -> Batches:
    for batch in slice_batches(batches, "text", _ENCODE_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": _get_encoder(tokenizer_json).encode(batch["text"]),
            }
        )


def _decode_batches(batches: Batches, tokenizer_json: bytes) -> Batches:
    decoder = Decoder(json.loads(tokenizer_json))
    for batch in slice_batches(batches, "token_ids", _DECODE_BYTES):
        texts = decoder.decode(batch["token_ids"].fill_null(b"").to_pylist())
        yield batch.append_column("text", pa.array(texts, pa.string()))


def encode_texts(
    docs: DataFrame, tokenizer_file: str | Path, *, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id`` and ``token_ids`` (little-endian uint32 packed as binary).

    This is the layout that training data loaders memory-map. There is no truncation or padding, so texts of any
    length are encoded in full, and a null or empty text has no tokens. Duplicate rows and null ids are encoded
    normally, other columns are ignored, and empty input gives an empty result. Set ``and_decode`` to get the
    output of :func:`decode_tokens` without a second Python worker per task.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_file)

    def encode_partition(batches: Batches) -> Batches:
        encoded = _encode_batches(batches, tokenizer_bc.value)
        return _decode_batches(encoded, tokenizer_bc.value) if and_decode else encoded

    texts_df = docs.select(
        docs["doc_id"].cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(texts_df, encode_partition, _DECODED if and_decode else _ENCODED)


def decode_tokens(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add the decoded ``text`` to the two columns of :func:`encode_texts`. Null ``token_ids`` give an empty string."""
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer_file)
    tokens_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "token_ids")
    return map_batches(
        tokens_df,
        lambda batches: _decode_batches(batches, tokenizer_bc.value),
        _DECODED,
    )
