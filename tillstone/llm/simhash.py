"""SimHash fingerprints of sliding windows, and the keys of a multi-index Hamming search, as built-in expressions.

A window's features are its pairs of neighbouring words. Bit b of its 60-bit fingerprint is set if that bit is set in
the hashes of most features (Charikar, 2002). The counters are packed into longs, so one addition serves many bits.
For the search see Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillstone.llm.expressions import bind

BLOCKS, BLOCK_BITS = 4, 15

# Texts are classed by their number of features, in steps of about a quarter.
_SIZE_CLASSES = (1, 2, 3, 4, 6, 8, 10, 13, 16, 20, 25, 31, 39, 49, 62, 79)

_ONE_PER_NIBBLE = 0x0111111111111111
_LOW_NIBBLES = 0x0F0F0F0F0F0F0F0F
_ONE_PER_BYTE = 0x0101010101010101


def features(words: Column) -> Column:
    """The hash of each pair of neighbouring words."""

    def pairs(own: Column) -> Column:
        count = greatest(F.size(own) - 1, lit(0))
        return zip_with(
            F.slice(own, 1, count),
            F.slice(own, 2, count),
            lambda left, right: xxhash64(left, right),
        )

    return bind(words, pairs)


def _shape(width: int, stride: int) -> Column:
    return struct(lit(width).alias("width"), lit(stride).alias("stride"))


def window_shape(size: Column) -> Column:
    """A ``width`` and ``stride`` of windows such that any ``size`` consecutive features contain a whole window."""
    strides = {least: -(-least // 4) for least in reversed(_SIZE_CLASSES)}
    return coalesce(
        *[
            when(size >= least, _shape(least - stride + 1, stride))
            for least, stride in strides.items()
        ]
    )


def fingerprint(window: str, max_width: int) -> Column:
    """The SimHash of the array of hashes in the column ``window``, which has at most ``max_width`` elements."""
    hashes = [f"coalesce(get({window}, {place}), 0L)" for place in range(max_width)]

    def count_by_nibble(group: Sequence[str], bit: int) -> str:
        return " + ".join(
            f"(shiftright({code}, {bit}) & {_ONE_PER_NIBBLE}L)" for code in group
        )

    def majority(bit: int) -> str:
        groups = (count_by_nibble(group, bit % 4) for group in batched(hashes, 15))
        by_byte = " + ".join(
            f"(shiftright({counts}, {bit // 4 * 4}) & {_LOW_NIBBLES}L)"
            for counts in groups
        )
        # With this bias, a byte reaches 64 exactly when more than half of the features have added to it.
        biased = f"{by_byte} + (63 - shiftright(size({window}), 1)) * {_ONE_PER_BYTE}L"
        return f"shiftleft(shiftright({biased}, 6) & {_ONE_PER_BYTE}L, {bit})"

    # Declared non-null, or a later join would infer a null check that computes it all again.
    return expr(f"coalesce({' | '.join(map(majority, range(8)))}, 0L)")


def fingerprint_windows(
    rows: DataFrame, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Repeat each row for every window of its ``features``, with the window's ``start``, ``width`` and ``fingerprint``.

    Whatever reads the result should use no higher-order function until it has dropped the row's arrays: within one
    stage of generated code they are shared by all windows and not copied.
    """
    last_start = F.size("features") - col("width")
    shaped = rows.select(
        "*", inline(array(*[_shape(*shape) for shape in shapes]))
    ).filter(last_start >= 0)
    placed = shaped.withColumn("start", explode(sequence(lit(0), last_start, "stride")))
    cut = placed.withColumn(
        "window", F.slice("features", col("start") + 1, col("width"))
    )
    return cut.select(
        *rows.columns,
        "start",
        "width",
        fingerprint("window", max(shapes)[0]).alias("fingerprint"),
    )


def block_keys(code: Column) -> Column:
    """One key per block of a fingerprint: the block's bits under its number."""
    blocks = [
        shiftright(code, block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(BLOCKS)
    ]
    return array(
        *[bits.bitwiseOR(block << BLOCK_BITS) for block, bits in enumerate(blocks)]
    )


def block_flip_masks(radius: int) -> list[int]:
    """The differences to allow within a block. Fingerprints within ``radius`` differ by one of them in some block."""
    choices = (
        bits
        for count in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in choices]
