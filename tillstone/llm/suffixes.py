"""Sort suffixes of a byte buffer by comparing polynomial hashes of their prefixes."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstone.llm.frames import segment_positions

HASH_BASE = 0x9E3779B97F4A7C15
_MODULUS = 2**64


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class PrefixHashes:
    """Prefix sums of ``data[i] * base ** (i + 1)`` modulo 2 ** 64, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self._base = base
        self._powers = _powers(base, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._sums[1:])

    def of_windows(self, length: int) -> np.ndarray:
        """Return the position-independent hash of every substring of ``length`` bytes."""
        sums = self._sums[length:] - self._sums[:-length]
        return (
            sums
            * _powers(pow(self._base, -1, _MODULUS), len(sums))
            * np.uint64(self._base)
        )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limit`` bytes.

        A hash collision can overestimate the length.
        """
        sums = self._sums
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        lcp = np.full(len(left), limit)
        mismatched = np.flatnonzero(
            sums[left + limit] * left_scale - sums[right + limit] * right_scale
            != start_diff
        )
        left = left[mismatched]
        right = right[mismatched]
        start_diff = start_diff[mismatched]
        left_scale = left_scale[mismatched]
        right_scale = right_scale[mismatched]
        match_len = np.zeros(len(mismatched), np.int64)
        for bit in reversed(range(limit.bit_length())):
            probe_len = np.minimum(match_len + 2**bit, limit - 1)
            is_match = (
                sums[left + probe_len] * left_scale
                - sums[right + probe_len] * right_scale
                == start_diff
            )
            match_len = np.where(is_match, probe_len, match_len)
        lcp[mismatched] = match_len
        return lcp


def _mergesort(
    data: np.ndarray,
    hashes: PrefixHashes,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Mergesort all groups at once, bottom-up, ranking each left-run suffix by binary search in the right run."""
    positions = segment_positions(sizes)
    group_size = np.repeat(sizes, sizes)
    for width in (2**level for level in range(int(sizes.max() - 1).bit_length())):
        is_left = (positions & width) == 0
        left = np.flatnonzero(is_left)
        right_start = left - (positions[left] & (width - 1)) + width
        low = right_start.copy()
        high = np.minimum(
            right_start + width, left - positions[left] + group_size[left]
        )
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            left_suffix = starts[left[active]]
            right_suffix = starts[middle]
            compare_offset = np.minimum(
                hashes.common_extension(left_suffix, right_suffix, depth), depth - 1
            )
            is_smaller = (
                data[right_suffix + compare_offset] < data[left_suffix + compare_offset]
            )
            low[active[is_smaller]], high[active[~is_smaller]] = (
                middle[is_smaller] + 1,
                middle[~is_smaller],
            )
            active = active[low[active] < high[active]]
        from_left = np.zeros(len(starts), bool)
        from_left[left + low - right_start] = True
        if np.count_nonzero(from_left) < len(left):
            # Only a hash collision can map two suffixes to the same position. Verification will catch the bad order.
            break
        merged = np.empty_like(starts)
        merged[from_left], merged[~from_left] = starts[is_left], starts[~is_left]
        starts = merged
    return starts


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each group by their first ``depth`` bytes, and flag those equal to their predecessor.

    ``starts`` holds the concatenated groups, with the given ``sizes``. The order is verified by comparing the bytes
    of adjacent suffixes. If a hash collision misplaces a suffix, the sort is retried with the next base in ``bases``.
    """
    has_previous = segment_positions(sizes)[1:] > 0
    for base in bases or (
        pow(HASH_BASE, power, _MODULUS) for power in itertools.count(1, 2)
    ):
        sorted_starts = _mergesort(data, PrefixHashes(data, base), starts, sizes, depth)
        prefixes = (
            sliding_window_view(data, depth)[sorted_starts].view(f"S{depth}").ravel()
        )
        if not (has_previous & (prefixes[1:] < prefixes[:-1])).any():
            return sorted_starts, np.append(
                False, has_previous & (prefixes[1:] == prefixes[:-1])
            )
    raise ArithmeticError("The hashes collided under every base")
