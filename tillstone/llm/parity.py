"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its hash in a sketch of 2 ** 64 bits. A shingle common to two sets flips the
same bit in both, so the Hamming distance of their sketches is at most the size of their symmetric difference. The
full sketch is never materialized. It is compressed in two ways, both using XOR, which can only lower that distance:

* into *blocks*, each reduced to the XOR of the positions of its set bits. Sets that differ in at most d shingles
  differ in at most d blocks, so by the pigeonhole principle they match on at least one of any d + 1 blocks;
* *folded* into a few 64-bit words, whose Hamming distance prunes most candidate pairs without comparing their texts.

The number of blocks and bits depends on the size band: band b holds sets of 2 ** b to 2 ** (b + 1) - 1 shingles.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_FOLDED_WORDS = 512


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(32)
def _block_seeds(band: int, num_blocks: int) -> np.ndarray:
    """Return a seed for each block, so that values only match within the same block of the same band."""
    return _mix_hash(
        _mix_hash(np.arange(num_blocks, dtype=np.uint64) + np.uint64((band + 1) << 48))
    )


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the threshold must be 1 to 100 percent: {self}"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased shingles of a UTF-8 text. Fewer than ``width`` words form a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(self.width, len(words)))),
                strict=False,
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of the :meth:`shingles`."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.width, len(words))):
            hashes = _mix_hash(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(_mix_hash(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def bands(self, size: int) -> range:
        """Return the bands of a set and its possible larger matches, as pairs are joined in the larger set's band."""
        return (
            range(size.bit_length() - 1, (100 * size // self.percent).bit_length())
            if size
            else range(0)
        )

    def max_difference(self, size: int, band: int) -> int:
        """Return the maximum size of the symmetric difference between a set and any match in ``band``."""
        max_match_size = min(100 * size // self.percent, 2 ** (band + 1) - 1)
        return (100 - self.percent) * (size + max_match_size) // (100 + self.percent)

    def may_link(self, size, other_size, distance):
        """Return whether sets of these sizes differing in ``distance`` shingles match. Accepts arrays or columns."""
        is_close = (100 + self.percent) * distance <= (100 - self.percent) * (
            size + other_size
        )
        return (
            is_close
            & (100 * size >= self.percent * other_size)
            & (100 * other_size >= self.percent * size)
        )

    def blocks(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's XOR value and shingle count. Extra blocks are included so callers can pick a subset."""
        num_blocks = 7 * self.max_difference(2 ** (band + 1) - 1, band) // 4 + 1
        block_ids = (
            (hashes >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
        ).view(np.int64)
        values = _block_seeds(band, num_blocks).copy()
        np.bitwise_xor.at(values, block_ids, hashes)
        return values.view(np.int64), np.bincount(block_ids, minlength=num_blocks)

    @staticmethod
    def folded(hashes: np.ndarray, band: int) -> np.ndarray:
        """Fold the sketch into 64-bit words, using four to ten bits per shingle up to a fixed maximum size."""
        num_bits = 64 * min(max(1, 2**band // 8), _MAX_FOLDED_WORDS)
        return np.packbits(
            np.bincount(hashes.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
        ).view(np.int64)
