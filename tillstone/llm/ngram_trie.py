"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, "Efficient Data Structures for
Massive N-Gram Datasets", 2017).

Level d stores the last word of each d-gram, grouped by its (d - 1)-gram prefix. Monotone *pointers* give the start
offset of each group. A word is encoded relative to its context, as its id plus the last value of the previous group,
so each level is a single increasing sequence and a child is found by a successor search.

Smoothing has two stages (Zhai and Lafferty, 2002): a Dirichlet prior, then fixed-weight interpolation with the
lower-order model.

    P(w | h) = prob(h w) + backoff(h) P(w | h without its first word)
    prob(h w) = TRUST c(h w) / (c(h) + PRIOR)        backoff(h) = 1 - TRUST c(h) / (c(h) + PRIOR)

Each node stores its discounted probability ``prob`` and, except on the last level, its ``backoff`` weight, quantized
to one byte each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from tillstone.llm import elias_fano
from tillstone.llm.frames import lengths_to_offsets, flag_run_starts

TRUST, PRIOR = 0.4, 4.0

# Sentinel id for out-of-vocabulary words and for padding after the end of a text. It never appears in an n-gram.
NO_WORD = 0

# Codebooks for the one-byte codes: probabilities in 12% steps, backoff weights in linear steps. Code 0 means unseen.
_STEPS_PER_DECADE = 20
PROBABILITY_CODEBOOK = np.append(0.0, 10.0 ** (-np.arange(255) / _STEPS_PER_DECADE))
BACKOFF_CODEBOOK = 1 - TRUST * np.arange(256) / 255

# Rows per chunk, sized so that the working set fits in the CPU cache.
_CHUNK_ROWS = 2**14

Columns = Sequence[np.ndarray]


def apply_in_chunks(
    func: Callable[[Columns], Columns], columns: Columns
) -> list[np.ndarray]:
    """Apply ``func`` to ``columns`` in cache-sized chunks. ``func`` must process each row independently."""
    num_rows, results = len(columns[0]), []
    for start in range(0, max(1, num_rows), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        parts = func([column[chunk] for column in columns])
        results = results or [np.empty(num_rows, part.dtype) for part in parts]
        for result, part in zip(results, parts, strict=True):
            result[chunk] = part
    return results


def backoff_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return the probability mass that each context reserves for the lower-order model."""
    return 1 - TRUST * context_counts / (context_counts + PRIOR)


def _sort_keys(
    columns: Columns, column_bits: Sequence[int], shift: int
) -> list[np.ndarray]:
    """Bit-pack each row into sort keys, leaving the low ``shift`` bits of each key free. A column may span keys."""
    keys, free_bits = [np.int64(0)], 63 - shift
    for column, bits in zip(columns, column_bits, strict=True):
        while bits > free_bits:
            bits -= free_bits
            keys[-1:] = keys[-1] << free_bits | column >> bits, np.int64(0)
            column = column & ((1 << bits) - 1)
            free_bits = 63 - shift
        keys[-1], free_bits = keys[-1] << bits | column, free_bits - bits
    return [key << shift for key in keys]


def factorize_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, in lexicographic row order, and the inverse indices.

    Column values must be non-negative.
    """
    shift = len(columns[0]).bit_length()
    column_bits = [int(column.max(initial=0)).bit_length() for column in columns]
    indices, order, sorted_keys = (
        np.arange(len(columns[0]), dtype=np.int32 if shift < 32 else np.int64),
        slice(None),
        [],
    )
    # With the row index in the low bits, a plain sort is stable and several times faster than an argsort.
    for key in reversed(
        apply_in_chunks(lambda chunk: _sort_keys(chunk, column_bits, shift), columns)
    ):
        indexed_key = key[order]
        indexed_key |= indices
        indexed_key.sort()
        sorted_keys = [
            *[
                previous_key[indexed_key & ((1 << shift) - 1)]
                for previous_key in sorted_keys
            ],
            indexed_key,
        ]
        order = sorted_keys[0] & ((1 << shift) - 1)
    is_first = flag_run_starts(
        *[np.right_shift(key, shift, out=key) for key in sorted_keys]
    )
    ranks = np.empty_like(indices)
    ranks[order] = np.cumsum(is_first, dtype=ranks.dtype)
    return order.compress(is_first), np.subtract(ranks, 1, dtype=np.int64)


def distinct_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of non-negative columns in lexicographic order, and the inverse indices."""
    first_indices, inverse = factorize_rows(columns)
    return [column[first_indices] for column in columns], inverse


def _quantize_probabilities(counts: Columns) -> Columns:
    probabilities = TRUST * counts[0] / (counts[1] + PRIOR)
    return [
        np.minimum(
            np.rint(-np.log10(probabilities) * _STEPS_PER_DECADE) + 1, 255
        ).astype(np.uint8)
    ]


def _quantize_backoff_weights(counts: Columns) -> Columns:
    return [np.rint((1 - backoff_weight(counts[0])) * 255 / TRUST).astype(np.uint8)]


def build(
    paths: Columns,
    counts: np.ndarray,
    end_id: int,
    corpus_counts: Callable[[Columns, np.ndarray], np.ndarray],
) -> bytes:
    """Build a serialized trie from sorted, distinct ``paths``, which are padded with ``NO_WORD`` after ``end_id``.

    ``corpus_counts`` converts n-gram counts within these paths to corpus-wide counts.
    """
    is_new = is_node = flag_run_starts(paths[0])
    nodes, cum_counts = np.flatnonzero(is_node), lengths_to_offsets(counts)
    context_counts = corpus_counts(
        [paths[0][nodes]], np.diff(cum_counts[nodes], append=cum_counts[-1])
    )
    parts = [elias_fano.encode(paths[0][nodes])]
    for depth in range(1, len(paths)):
        parent_ranks = np.cumsum(is_node)
        is_new = is_new | flag_run_starts(paths[depth])
        is_node = is_new & (paths[depth] != NO_WORD)
        nodes, run_starts = np.flatnonzero(is_node), np.flatnonzero(is_new)
        ngrams = [column[nodes] for column in paths[: depth + 1]]
        parents = parent_ranks[nodes] - 1
        ngram_counts = corpus_counts(
            ngrams,
            np.diff(cum_counts[run_starts], append=cum_counts[-1])[is_node[run_starts]],
        )

        deltas = ngrams[-1] - np.roll(ngrams[-1], 1) * ~flag_run_starts(parents)
        pointers = lengths_to_offsets(
            np.bincount(parents, minlength=len(context_counts))
        )
        (prob_codes,) = apply_in_chunks(
            _quantize_probabilities, [ngram_counts, context_counts[parents]]
        )
        parts += [
            elias_fano.encode(pointers),
            elias_fano.encode(lengths_to_offsets(deltas)),
            prob_codes.tobytes(),
            b"",
        ]
        if depth + 1 < len(paths):
            context_counts = ngram_counts * (ngrams[-1] != end_id)
            parts[-1] = apply_in_chunks(_quantize_backoff_weights, [context_counts])[
                0
            ].tobytes()
    return np.array([len(parts), *map(len, parts)], "<i8").tobytes() + b"".join(parts)


class Trie:
    """A view over a trie serialized by :func:`build`."""

    def __init__(self, data: np.ndarray) -> None:
        header_size = 8 * (1 + int(data[:8].view("<i8")[0]))
        roots, *parts = np.split(
            data[header_size:], np.cumsum(data[8:header_size].view("<i8"))[:-1]
        )
        self._roots = elias_fano.EliasFano(roots)
        sequences = (map(elias_fano.EliasFano, parts[offset::4]) for offset in (0, 1))
        self._levels = list(zip(*sequences, parts[2::4], parts[3::4], strict=True))

    def look_up(self, paths: Columns) -> list[np.ndarray]:
        """Return the codes along each path: bigram probability, bigram backoff, trigram probability, and so on.

        Paths may be in any order, but lookups are several times faster on sorted input.
        """
        return apply_in_chunks(self._walk, paths)

    def _walk(self, paths: Columns) -> list[np.ndarray]:
        is_first = flag_run_starts(paths[0])
        root_index = np.cumsum(is_first) - 1
        nodes, found = (
            result[root_index]
            for result in self._roots.successor(paths[0][is_first].astype(np.int64))
        )
        rows = np.flatnonzero(found)
        nodes = nodes[found]
        results = []
        for words, (pointers, values, *codes) in zip(
            paths[1:], self._levels, strict=True
        ):
            # Each level's values have a leading 0, so a group's base is always the value just before the group.
            is_first = flag_run_starts(nodes)
            parent_index = np.cumsum(is_first) - 1
            parents = nodes.compress(is_first)
            target_ids = words[rows]
            base = values[pointers[parents]][parent_index]
            end = pointers[parents + 1][parent_index]
            positions, found = values.successor(base + target_ids)
            found = np.flatnonzero(found & (positions <= end) & (target_ids != NO_WORD))
            rows, nodes = rows[found], positions[found] - 1
            for level_codes in codes[: 2 * len(self._levels) - 1 - len(results)]:
                results.append(np.zeros(len(words), np.uint8))
                results[-1][rows] = level_codes[nodes]
        return results
