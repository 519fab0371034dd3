"""Detect benchmark contamination, so that documents quoting a benchmark item can be excluded from training.

Documents are split into sliding windows of roughly each item's size, and each window gets a SimHash. Items
are fingerprinted at every offset, so one window of a verbatim quotation always matches exactly. A multi-index
search finds all pairs within a Hamming radius, and each candidate passage is then verified against the full
item by exact similarity. Words are runs of letters and digits; matching ignores case and punctuation.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    upper,
    xxhash64,
)

from tillstone.llm import simhash
from tillstone.llm.expressions import (
    bind,
    extract_matches,
    shingles,
    text_or_empty,
    total_length,
)
from tillstone.llm.frames import ROW_KEY_COLUMNS, row_key, stage, join_findings
from tillstone.operators.joins import skew_safe_join
from tillstone.operators.ranking import row_numbers

SHINGLE_WORDS = 5
RADIUS = 11
MIN_SIMILARITY = 0.8

# An index holds at most 2 ** 17 keys and this many fingerprint entries, about 40 MB in total. Larger benchmarks
# are searched in multiple shards.
INDEX_ENTRIES = 4_000_000


def _extract_words() -> Column:
    return extract_matches(upper(text_or_empty()), r"[\p{L}\p{N}]+")


def _fingerprint_items(items: DataFrame, max_width: int) -> DataFrame:
    """Fingerprint each item at every window offset, so that any part of the item can produce a match."""
    offsets_df = items.withColumn(
        "offset", explode(sequence(lit(0), size("features") - col("width")))
    )
    windows = offsets_df.withColumn(
        "window", F.slice("features", col("offset") + 1, col("width"))
    )
    fingerprint = simhash.fingerprint("window", max_width).alias("item_fingerprint")
    return windows.select(
        "item", "offset", size("words").alias("length"), "width", fingerprint
    ).distinct()


def join_within_radius(
    windows: DataFrame, fingerprints: DataFrame, radius: int
) -> DataFrame:
    """Join each ``fingerprint`` to every ``item_fingerprint`` within Hamming ``radius``, once per matching block.

    The index is broadcast, so the caller must limit the size of ``fingerprints``.
    """
    block_keys_df = fingerprints.withColumn(
        "own", explode(simhash.block_keys(col("item_fingerprint")))
    )
    flip_masks_df = block_keys_df.withColumn(
        "flip", explode(lit(simhash.block_flip_masks(radius)))
    )
    entries_df = flip_masks_df.select(
        expr("own ^ flip AS key"), "item_fingerprint"
    ).repartition("key")
    index_df = entries_df.groupBy("key").agg(
        collect_list("item_fingerprint").alias("listed")
    )
    probe_df = windows.withColumn(
        "key", explode(simhash.block_keys(col("fingerprint")))
    )
    joined_df = probe_df.join(broadcast(index_df), "key")
    pairs_df = joined_df.select(
        *windows.columns, explode("listed").alias("item_fingerprint")
    )
    return pairs_df.filter(bit_count(expr("fingerprint ^ item_fingerprint")) <= radius)


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return the passage aligned with an item wherever document and item windows match within ``radius``."""
    shapes = items.select("width", "stride").distinct().collect() or [(1, 1)]
    parsed = bind(
        _extract_words(),
        lambda words: struct(
            words.alias("words"), simhash.features(words).alias("features")
        ),
    )
    windows = simhash.fingerprint_windows(
        docs.select(*row_key(), inline(array(parsed))), shapes
    )

    def search_shard(shard_df: DataFrame) -> DataFrame:
        matches_df = join_within_radius(windows, shard_df, radius).join(
            broadcast(shard_df), ["item_fingerprint", "width"]
        )
        start = col("start") - col("offset")
        passage = F.slice(
            "words", greatest(start, lit(0)) + 1, col("length") + least(start, lit(0))
        )
        return stage(
            matches_df.select(
                *ROW_KEY_COLUMNS, "item", passage.alias("passage")
            ).distinct()
        )

    fingerprints = stage(_fingerprint_items(items, max(shapes)[0]))
    shard_size = max(
        1,
        INDEX_ENTRIES
        // max(16, simhash.BLOCKS * len(simhash.block_flip_masks(radius))),
    )
    num_shards = -(-fingerprints.count() // shard_size)
    if num_shards <= 1:
        return search_shard(fingerprints)
    numbered_df = stage(
        row_numbers(fingerprints, [], fingerprints.columns, few_groups=True)
    )
    shard_results = [
        search_shard(numbered_df.filter(col("row_number") % num_shards == i))
        for i in range(num_shards)
    ]
    return functools.reduce(DataFrame.union, shard_results)


def weighted_jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the weighted Jaccard similarity between the shingles of two word arrays.

    Shingles are weighted by character count, so runs of short, common words contribute less.
    """

    def jaccard(sets: Column) -> Column:
        return total_length(array_intersect(sets[0], sets[1])) / total_length(
            array_union(sets[0], sets[1])
        )

    return bind(
        array(shingles(left, SHINGLE_WORDS), shingles(right, SHINGLE_WORDS)), jaccard
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, radius: int, min_similarity: float
) -> DataFrame:
    words_df = (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(size("words") >= SHINGLE_WORDS)
        .distinct()
    )
    hashed_df = words_df.withColumns(
        {"item": xxhash64("words"), "features": simhash.features(col("words"))}
    )
    items = stage(
        hashed_df.select("*", inline(array(simhash.window_shape(size("features")))))
    )
    candidates_df = skew_safe_join(
        _find_candidate_passages(docs, items, radius), items, ["item"], "inner"
    )
    scored_df = candidates_df.withColumn(
        "similarity", weighted_jaccard_similarity(col("passage"), col("words"))
    )
    agg_exprs = [
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    ]
    return join_findings(
        docs,
        stage(
            scored_df.filter(col("similarity") >= min_similarity)
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(*agg_exprs)
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and the highest ``similarity`` (or 0) per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items with fewer than five words never match. Items
    with a null id can match but are omitted from ``item_ids``. The ``min_similarity`` threshold is inclusive.
    Null and empty texts are never flagged, and an empty benchmark flags nothing. Texts of any length are searched
    in full, duplicate rows and null ids are reported normally, other columns are ignored, and empty input gives
    an empty result.
    """
    return _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, radius, min_similarity
    ).select(
        "doc.doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    return (
        _with_benchmark_matches(docs, benchmark, radius, min_similarity)
        .filter(col("similarity").isNull())
        .select("doc.*")
    )
