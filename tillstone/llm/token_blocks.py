"""Encode a corpus as blocks of word ids, and build the vocabulary that maps words to ids.

A block holds a few megabytes of whole documents. Only its distinct words are joined with the vocabulary, so a frequent
word costs one row per block, and the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from tillstone.llm.expressions import text_or_empty
from tillstone.llm.frames import (
    Batches,
    delete_staged,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    stage,
)
from tillstone.workspace import create_literal_table

BLOCK_BYTES = 6 * 2**20

# Words are never empty, so the empty string can serve as the end-of-text marker.
END = b""

_CODE_BYTES = 4


def pack(columns: Sequence[np.ndarray], sizes: np.ndarray, width: int) -> pa.Array:
    """Split integer columns into chunks of ``sizes`` rows and pack each as a binary with ``width`` bytes per value.

    Within a binary, bytes of equal significance are stored contiguously for better compression.
    """
    planes = np.empty((len(columns) * width, len(columns[0])), np.uint8)
    for col_idx, column in enumerate(columns):
        for byte_idx in range(width):
            planes[col_idx * width + byte_idx] = column >> 8 * byte_idx
    return pa.array(
        [
            planes[:, start:end].copy().tobytes()
            for start, end in pairwise(lengths_to_offsets(sizes))
        ],
        pa.binary(),
    )


def unpack(
    binaries: pa.Array | pa.ChunkedArray, columns: int, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Recover the columns and sizes passed to :func:`pack`. Values of up to four bytes are returned as ``uint32``."""
    chunks = [
        np.frombuffer(binary, np.uint8).reshape(columns * width, -1)
        for binary in (b"", *binaries.to_pylist())
    ]
    sizes = np.array([chunk.shape[1] for chunk in chunks[1:]], np.int64)
    planes = np.hstack(chunks).reshape(columns, width, -1)
    values = planes[:, -1].astype(np.uint32 if width <= 4 else np.int64)
    for byte_idx in reversed(range(width - 1)):
        values <<= 8
        values |= planes[:, byte_idx]
    return list(values), sizes


def byte_width(largest: int) -> int:
    return max(1, -(-largest.bit_length() // 8))


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    # Leading or trailing whitespace produces an empty token. Dropping its code is cheaper than copying all words.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    token_codes = encoded.indices.to_numpy()
    empty_code = len(is_word) if is_word.all() else int(is_word.argmin())
    words = pa.concat_arrays([encoded.dictionary.filter(is_word), pa.array([END])])
    offsets = tokens.offsets.to_numpy()
    is_nonempty = token_codes != empty_code
    n_words = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets))
    codes = np.insert(
        (token_codes - (token_codes > empty_code))[is_nonempty],
        np.cumsum(n_words),
        len(words) - 1,
    )
    train_codes = codes[
        np.repeat(docs["learn"].to_numpy(zero_copy_only=False), n_words + 1)
    ]
    counts = np.bincount(train_codes, minlength=len(words))
    array_cols = dict(
        doc_ids=docs["doc_id"],
        learn=docs["learn"],
        lengths=n_words + 1,
        words=words,
        counts=counts,
    )
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in array_cols.items()
    }
    return pa.record_batch(
        row | {"codes": pack([codes], np.array([len(codes)]), byte_width(len(words)))}
    )


def _rebatch_to_block_size(batches: Batches) -> Batches:
    """Resize batches to about ``BLOCK_BYTES``. Smaller batches would duplicate more words across blocks."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", BLOCK_BYTES // 8):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_into_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Tokenize all documents into blocks, each with its own ``words`` and their ``counts`` where ``learn`` is true."""

    def build_blocks(batches: Batches) -> Batches:
        return map(_build_block, _rebatch_to_block_size(batches))

    text = text_or_empty().alias("text")
    input_df = docs.select(
        col("doc_id").cast("long"), learn.eqNullSafe(True).alias("learn"), text
    )
    array_fields = "doc_ids array<long>, learn array<boolean>, lengths array<long>, words array<binary>, counts array<long>"
    blocks_df = map_batches(input_df, build_blocks, f"{array_fields}, codes binary")
    return stage(blocks_df.withColumn("block", monotonically_increasing_id()))


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each ``word`` in the training data with its ``count`` and a 1-based ``id`` in descending count order."""
    entries = blocks.select(inline(arrays_zip("words", "counts"))).filter("counts > 0")
    counts_df = stage(
        entries.groupBy(col("words").alias("word")).agg(F.sum("counts").alias("count"))
    )
    sort_keys = [desc("count"), "word"]
    position_cols = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_df = stage(
        counts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_cols)
    )
    delete_staged(counts_df)
    # Collect one row per partition to convert positions within the sorted partitions to consecutive ids.
    partition_stats = sorted(
        sorted_df.groupBy("slice").agg(F.min("place"), count("*")).collect()
    )
    first_ids = accumulate((size for *_, size in partition_stats), initial=1)
    id_offsets = [
        (partition_id, first_id - min_pos)
        for (partition_id, min_pos, _), first_id in zip(
            partition_stats, first_ids, strict=False
        )
    ]
    joined_df = sorted_df.join(
        broadcast(
            create_literal_table(
                blocks.sparkSession, id_offsets, "slice int, shift long"
            )
        ),
        "slice",
    )
    return joined_df.select("word", "count", expr("place + shift AS id"))


def _lookup_word_ids(blocks: DataFrame, vocabulary: DataFrame, width: int) -> DataFrame:
    """Return packed block-local word ``codes`` and their vocabulary ``ids``, with the block id in ``owner``."""

    def pack_by_block(batches: Batches) -> Batches:
        for batch in batches:
            block_ids, codes, ids = (column.to_numpy() for column in batch.columns)
            order, (unique_block_ids, sizes) = np.argsort(
                block_ids, kind="stable"
            ), np.unique(block_ids, return_counts=True)
            packed = {
                "codes": pack([codes[order]], sizes, _CODE_BYTES),
                "ids": pack([ids[order]], sizes, width),
            }
            yield pa.record_batch({"owner": unique_block_ids, **packed})

    entries = blocks.select(
        col("block").alias("owner"), posexplode("words").alias("code", "word")
    )
    matched_df = entries.join(vocabulary.hint("shuffle_hash"), "word").select(
        "owner", "code", "id"
    )
    return map_batches(
        matched_df, pack_by_block, "owner long, codes binary, ids binary"
    )


def assign_word_ids(blocks: DataFrame, vocabulary: DataFrame, width: int) -> DataFrame:
    """Replace block-local codes with packed vocabulary ids in ``tokens``. Out-of-vocabulary words map to 0."""

    def remap_codes(block: pa.Table, lookup: pa.Table) -> pa.Table:
        (known_codes,), _ = unpack(lookup["codes"], 1, _CODE_BYTES)
        (known_ids,), _ = unpack(lookup["ids"], 1, width)
        ids = np.zeros(block["n_words"][0].as_py(), np.int64)
        ids[known_codes] = known_ids
        (codes,), sizes = unpack(block["codes"], 1, byte_width(len(ids)))
        return block.drop_columns(["codes", "n_words"]).append_column(
            "tokens", pack([ids[codes]], sizes, width)
        )

    # Stage the lookup so the word shuffle is freed before the block shuffle is written.
    lookup_df = stage(_lookup_word_ids(blocks, vocabulary, width))
    encoded_df = blocks.select(
        "block",
        "doc_ids",
        "learn",
        "lengths",
        "codes",
        F.size("words").alias("n_words"),
    )
    schema = "block long, doc_ids array<long>, learn array<boolean>, lengths array<long>, tokens binary"
    tokens_df = stage(
        encoded_df.groupBy("block")
        .cogroup(lookup_df.groupBy("owner"))
        .applyInArrow(remap_codes, schema)
    )
    delete_staged(lookup_df)
    return tokens_df
