"""Remove every byte covered by a long substring that also occurs elsewhere in the corpus.

This is the exact-substring deduplication of Lee et al. (2022), with the suffix array partitioned into buckets. A
*window* is the first ``length`` bytes of a suffix. Its bucket key is its *anchor* (minimizer): the substring of a
third of that length with the smallest hash. Equal windows have the same anchor at the same offset, so they share a
bucket. Consecutive windows usually share an anchor, so they are shuffled as one *segment* of text. Each bucket's
suffixes are then sorted.

All steps output the *unique* windows. A unique window belongs to exactly one document, so even a passage repeated
in a third of the corpus is aggregated before each shuffle and is never joined back to its duplicates.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillstone.llm.expressions import bind, text_or_empty
from tillstone.llm.frames import (
    ROW_KEY_COLUMNS,
    Batches,
    map_batches,
    lengths_to_offsets,
    segment_positions,
    row_key,
    find_run_bounds,
    slice_batches,
    stage,
    flag_run_starts,
    align_batches_to_groups,
)
from tillstone.llm.suffixes import PrefixHashes, sort_suffixes
from tillstone.operators.joins import skew_safe_join

MIN_LENGTH = 200
BUCKET_SEGMENTS = 256

_PAGE_BYTES = 2**16
_PLACE_MASK = np.uint64(2**20 - 1)
_SUFFIXES_PER_SORT = 2**16
_SEGMENTS = "bucket long, lead long, bytes binary, copies long, key_id long, key_hash long, start long"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, which starts ``lead`` bytes after ``offset`` in ``buffer``."""

    buffer: bytes
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    owner: dict[str, np.ndarray]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_length(length: int) -> int:
    return max(1, length // 3)


def _anchor_runs(chunks: list[tuple[int, int, int, bytes]], length: int) -> _AnchorRuns:
    """Compute the anchor runs of text chunks, each given with its document key and start offset."""
    *location_cols, texts = zip(*chunks, strict=True)
    buffer = b"".join(texts)
    chunk_offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = PrefixHashes(np.frombuffer(buffer, np.uint8)).of_windows(
        _anchor_length(length)
    )
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    packed = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed, length - _anchor_length(length) + 1)

    chunk_end = chunk_offsets[1:] - length + 1
    is_start = np.append(flag_run_starts(minimizers), True)
    is_start[chunk_offsets[:-1]] = is_start[chunk_end] = True
    bounds = np.flatnonzero(is_start)
    chunk_idx = np.searchsorted(chunk_offsets, bounds[:-1], "right") - 1
    in_chunk = bounds[:-1] < chunk_end[chunk_idx]
    offset, chunk_idx = bounds[:-1][in_chunk], chunk_idx[in_chunk]
    anchor_pos = (minimizers[offset] & _PLACE_MASK).astype(np.int64)
    key_id, key_hash, start = (
        np.array(column, np.int64)[chunk_idx] for column in location_cols
    )
    locations = {
        "key_id": key_id,
        "key_hash": key_hash,
        "start": start + offset - chunk_offsets[chunk_idx],
    }
    return _AnchorRuns(
        buffer,
        offset,
        np.diff(bounds)[in_chunk],
        hashes[anchor_pos].view(np.int64),
        anchor_pos - offset,
        locations,
    )


def _iter_unresolved_runs(batches: Batches, length: int) -> Iterator[_AnchorRuns]:
    """Yield anchor runs, one page at a time, for the windows that each text's ``edges`` do not yet mark as unique."""
    chunks, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", 16 * _PAGE_BYTES):
        for key_id, key_hash, text, edges in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            bounds = [0, *(edges or ()), len(text) - length + 1]
            for gap_start, gap_end in zip(bounds[::2], bounds[1::2], strict=True):
                for start in range(gap_start, gap_end, _PAGE_BYTES):
                    chunks.append(
                        (
                            key_id,
                            key_hash,
                            start,
                            text[
                                start : min(gap_end, start + _PAGE_BYTES) + length - 1
                            ],
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(chunks[-1][-1])
                    ) >= _PAGE_BYTES:
                        yield _anchor_runs(chunks, length)
                        chunks, buffered_bytes = [], 0
    if chunks:
        yield _anchor_runs(chunks, length)


def _edges(ranges: DataFrame) -> DataFrame:
    """Merge each document's disjoint window ranges into ``edges``, an array of alternating start and end offsets."""
    starts = collect_list("start")
    ends = collect_list("end")
    edges = sort_array(concat(array_except(starts, ends), array_except(ends, starts)))
    return stage(
        ranges.repartition(*ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(edges.alias("edges"))
    )


def _unique_by_anchor(texts: DataFrame, length: int) -> DataFrame:
    """Find the windows that are unique because their bucket has a single run, without shuffling any text."""

    def extract_anchors(batches: Batches) -> Batches:
        for runs in _iter_unresolved_runs(batches, length):
            yield pa.record_batch(
                {"anchor": runs.anchor, **runs.owner, "windows": runs.windows}
            )

    unresolved_df = texts.withColumn("edges", lit(None).cast("array<long>"))
    runs = map_batches(
        unresolved_df,
        extract_anchors,
        "anchor long, key_id long, key_hash long, start long, windows long",
    )
    run_aggs = [
        F.min(name).alias(name) for name in (*ROW_KEY_COLUMNS, "start", "windows")
    ]
    buckets = runs.groupBy("anchor").agg(count("*").alias("runs"), *run_aggs)
    return _edges(
        buckets.filter("runs = 1").select(
            *ROW_KEY_COLUMNS, "start", expr("start + windows AS end")
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment. The document key and ``start`` are only valid when ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY_COLUMNS, "start")]
    return stage(
        segments.groupBy("bucket", "lead", "bytes").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _build_segments(unresolved_df: DataFrame, length: int) -> DataFrame:
    def extract_segments(batches: Batches) -> Batches:
        for runs in _iter_unresolved_runs(batches, length):
            spans = zip(
                runs.offset.tolist(),
                (runs.offset + runs.windows + length - 1).tolist(),
                strict=True,
            )
            texts = pa.array(
                [runs.buffer[start:end] for start, end in spans], pa.binary()
            ).dictionary_encode()
            _, first_idx, copies = np.unique(
                texts.indices.to_numpy(), return_index=True, return_counts=True
            )
            segment_cols = dict(
                bucket=runs.anchor[first_idx],
                lead=runs.lead[first_idx],
                bytes=texts.dictionary,
                copies=copies,
            )
            yield pa.record_batch(
                segment_cols
                | {name: values[first_idx] for name, values in runs.owner.items()}
            )

    return _deduplicate_segments(
        map_batches(unresolved_df, extract_segments, _SEGMENTS)
    )


def _split_segments(segments: DataFrame, length: int, step: int) -> DataFrame:
    """Split segments into anchor-aligned parts of ``step`` windows, and bucket each by the bytes its windows share."""
    lead = col("lead")
    n_windows = octet_length("bytes") - (length - 1)
    part_numbers = sequence(floor((lead - n_windows + 1) / step), floor(lead / step))
    parts = segments.withColumn("part", explode(part_numbers))
    min_lead = col("part") * step
    max_lead = col("part") * step + (step - 1)
    first_lead = least(lead, max_lead)
    last_lead = greatest(lead - n_windows + 1, min_lead)
    shared_bytes = substr(
        "bytes", (lead - min_lead + 1).cast("int"), lit(length - step + 1)
    )
    return parts.select(
        xxhash64("part", shared_bytes).alias("bucket"),
        first_lead.alias("lead"),
        substr(
            "bytes",
            (lead - first_lead + 1).cast("int"),
            (first_lead - last_lead + length).cast("int"),
        ).alias("bytes"),
        "copies",
        *ROW_KEY_COLUMNS,
        (col("start") + lead - first_lead).alias("start"),
    )


def _split_oversized_buckets(
    segments: DataFrame, length: int, max_segments: int
) -> DataFrame:
    """Split oversized buckets until none remain. In the worst case, a bucket shrinks to one window and its copies."""
    finished_dfs, step = [], length
    while step > 1:
        oversized_df = stage(
            segments.groupBy("bucket").count().filter(col("count") > max_segments)
        )
        if oversized_df.isEmpty():
            break
        step = max(1, step // 6)
        finished_dfs.append(
            skew_safe_join(segments, oversized_df, ["bucket"], "left_anti")
        )
        segments = _deduplicate_segments(
            _split_segments(
                skew_safe_join(segments, oversized_df, ["bucket"], "left_semi"),
                length,
                step,
            )
        )
    return functools.reduce(DataFrame.unionByName, finished_dfs, segments)


def _find_unique_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the ranges of windows that differ from both neighbours."""
    sizes = pc.binary_length(segments["bytes"]).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(segments["bytes"].to_pylist()), np.uint8)
    offsets = lengths_to_offsets(sizes)
    n_windows = sizes - length + 1
    positions = segment_positions(n_windows)
    starts = np.repeat(offsets[:-1], n_windows) + positions
    unique_mask = np.zeros(len(data) + 1, bool)
    unique_mask[starts] = np.repeat(segments["copies"].to_numpy() == 1, n_windows)

    # Only suffixes at the same offset from the same anchor can be equal.
    bucket_ids = np.cumsum(flag_run_starts(segments["bucket"].to_numpy()))
    group_ids = (
        np.repeat(bucket_ids * length + segments["lead"].to_numpy(), n_windows)
        - positions
    )
    group_sizes = np.bincount(group_ids)
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    if len(candidates):
        grouped_starts = starts[candidates[np.argsort(group_ids[candidates])]]
        sorted_starts, equals_previous = sort_suffixes(
            data, grouped_starts, group_sizes[group_sizes > 1], length
        )
        unique_mask[sorted_starts[equals_previous | np.roll(equals_previous, -1)]] = (
            False
        )

    segment_idx = np.repeat(np.arange(len(sizes)), n_windows)
    is_unique = unique_mask[starts]
    run_starts = np.flatnonzero(flag_run_starts(segment_idx, is_unique))
    run_lengths = np.diff(run_starts, append=len(starts))[is_unique[run_starts]]
    run_starts = run_starts[is_unique[run_starts]]
    locations = segments.select([*ROW_KEY_COLUMNS, "start"]).take(
        segment_idx[run_starts]
    )
    start = locations["start"].to_numpy() + positions[run_starts]
    return pa.record_batch(
        {
            **{name: locations[name] for name in ROW_KEY_COLUMNS},
            "start": start,
            "end": start + run_lengths,
        }
    )


def _unique_by_sorting(segments: DataFrame, length: int) -> DataFrame:
    def find_unique_ranges(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "bucket"):
            n_windows = pc.binary_length(batch["bytes"]).to_numpy() - (length - 1)
            bucket_offsets = np.where(
                flag_run_starts(batch["bucket"].to_numpy()),
                lengths_to_offsets(n_windows)[:-1],
                0,
            )
            for start, end in find_run_bounds(
                np.maximum.accumulate(bucket_offsets) // _SUFFIXES_PER_SORT
            ):
                yield _find_unique_windows(batch.slice(start, end - start), length)

    sorted_df = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_df,
        find_unique_ranges,
        "key_id long, key_hash long, start long, end long",
    )


def _edges_to_ranges(edges: Column) -> Column:
    """Convert alternating start and end offsets to an array of ``(start, end)`` structs."""
    starts = F.filter(edges, lambda _, idx: idx % 2 == 0)
    ends = F.filter(edges, lambda _, idx: idx % 2 == 1)
    return arrays_zip(starts, ends).cast("array<struct<start: long, end: long>>")


def _with_kept_ranges(docs: DataFrame, length: int, bucket_segments: int) -> DataFrame:
    """Return ``doc``, its ``text`` as bytes, and the ``kept`` byte ranges not covered by any duplicate window."""
    if not 1 <= length <= _PAGE_BYTES:
        raise ValueError(
            f"The length of a repeat must be 1 to {_PAGE_BYTES} bytes, not {length}"
        )
    keyed_df = docs.select(
        *row_key(),
        text_or_empty().cast("binary").alias("text"),
        struct("*").alias("doc"),
    )
    texts = keyed_df.drop("doc")
    anchor_unique_df = _unique_by_anchor(texts, length)
    segments = _build_segments(
        texts.join(
            anchor_unique_df.hint("shuffle_hash"), list(ROW_KEY_COLUMNS), "left"
        ),
        length,
    )
    sort_unique_df = _unique_by_sorting(
        _split_oversized_buckets(segments, length, bucket_segments), length
    )
    unique_df = _edges(
        sort_unique_df.union(
            anchor_unique_df.select(
                *ROW_KEY_COLUMNS, inline(_edges_to_ranges(col("edges")))
            )
        )
    )

    n_bytes = octet_length("text").cast("long")

    def to_kept_range(run: Column) -> Column:
        start = when(run.start == 0, run.start).otherwise(run.start + (length - 1))
        end = when(run.end + (length - 1) == n_bytes, n_bytes).otherwise(run.end)
        return struct(start.alias("start"), end.alias("end"))

    ranges = transform(_edges_to_ranges(coalesce("edges", array())), to_kept_range)
    full_range = _edges_to_ranges(array(lit(0), n_bytes))
    kept_ranges = F.filter(
        when(n_bytes < length, full_range).otherwise(ranges),
        lambda run: run.start < run.end,
    )
    return keyed_df.join(
        unique_df.hint("shuffle_hash"), list(ROW_KEY_COLUMNS), "left"
    ).select("doc", "text", kept_ranges.alias("kept"))


def _kept_text() -> Column:
    def concat_ranges(text: Column) -> Column:
        ranges = col("kept").cast("array<struct<start: int, end: int>>")
        substrings = transform(
            ranges, lambda span: substr(text, span.start + 1, span.end - span.start)
        )
        return concat_ws("", substrings.cast("array<string>"))

    return bind(col("text"), concat_ranges)


def find_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal duplicate ``spans`` and the ``remainder`` as bytes for each row.

    A UTF-8 byte is a duplicate if it is part of a ``length``-byte substring that also occurs at any other position,
    including in the same document. All occurrences are removed, so duplicate rows lose all their text unless it is
    shorter than ``length``. A null text is treated as empty. Texts are never truncated, null and duplicate ids are
    reported like any other, other columns are ignored, and an empty input gives an empty result.
    ``bucket_segments`` only limits the work per sort.
    """
    n_bytes = octet_length("text").cast("long")
    kept_edges = flatten(transform("kept", lambda run: array(run.start, run.end)))
    edges = concat(array(lit(0)), kept_edges, array(n_bytes))
    spans = F.filter(_edges_to_ranges(edges), lambda span: span.start < span.end)
    ranges_df = _with_kept_ranges(
        docs.select("doc_id", "text"), length, bucket_segments
    )
    remainder = _kept_text().cast("binary").alias("remainder")
    return ranges_df.select(
        "doc.doc_id", n_bytes.alias("n_bytes"), spans.alias("spans"), remainder
    )


def remove_repeats(docs: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving all rows and columns of ``docs``.

    A null text stays null. If a span splits a multi-byte character, the remaining bytes become U+FFFD.
    """
    text = when(col("doc.text").isNotNull(), make_valid_utf8(_kept_text()))
    ranges_df = _with_kept_ranges(docs, length, BUCKET_SEGMENTS)
    deduplicated_df = ranges_df.select(col("doc").withField("text", text).alias("doc"))
    return deduplicated_df.select("doc.*")
