"""Group near duplicates by an exact Jaccard join of their word shingles.

Two texts are candidates if their parity sketches (see :mod:`tillstone.llm.parity`) agree on a block. If all texts use
the same block order, two that differ in at most d blocks share one among the first d + 1 of each. This prefix filter
is applied twice:

1. With the fullest blocks first, one pre-aggregated shuffle of hashes rules out the documents that share no block.
2. The rest are deduplicated exactly and ordered with the rarest blocks first, so boilerplate forms no buckets.

Buckets are never expanded into all pairs. Each member is first verified against one central member. Only if a bucket
still spans several components are its outsiders (members outside the bucket's most common component) compared with
all its members, using folded sketches in tiles of bounded size. Pairs within one component are not verified, since
they cannot change the result; no other edge is skipped.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillstone.llm.expressions import positions, text_or_empty
from tillstone.llm.frames import (
    ROW_KEY_COLUMNS,
    Batches,
    delete_staged,
    map_batches,
    row_key,
    find_run_bounds,
    slice_batches,
    stage,
    align_batches_to_groups,
    join_findings,
)
from tillstone.llm.parity import Similarity
from tillstone.operators.components import connected_components
from tillstone.operators.joins import skew_safe_join, fits_broadcast

DEFAULT_SIMILARITY = Similarity()
TILE_SIDE = 256

_BROADCAST_ALLOWANCE = 1 / 8
_FIRST_PARTNERS = 16
_LINKS_PER_TASK = 1_000_000
_SLICE_BYTES = 2**21


def _text_as_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted join, broadcasting ``lookup_df`` only if it is very small.

    The broadcast limit is reduced because these tables grow with the corpus and many are in use at once.
    """
    return skew_safe_join(
        rows, lookup_df, on, how, fits=fits_broadcast(lookup_df, _BROADCAST_ALLOWANCE)
    )


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle count and its fullest blocks in each of its bands."""

    def profile_text(text: bytes) -> tuple[int, np.ndarray]:
        hashes = similarity.hashes(text)
        prefixes = [np.empty(0, np.int64)]
        for band in similarity.bands(len(hashes)):
            values, loads = similarity.blocks(hashes, band)
            prefixes.append(
                values[
                    np.argsort(-loads, kind="stable")[
                        : similarity.max_difference(len(hashes), band) + 1
                    ]
                ]
            )
        return len(hashes), np.concatenate(prefixes)

    def profile_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_counts, blocks = zip(
                *map(profile_text, batch["text"].to_pylist()), strict=True
            )
            batch_with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts, pa.int64())
            )
            yield batch_with_counts.append_column(
                "blocks", pa.array(blocks, pa.list_(pa.int64()))
            )

    schema = (
        "doc_id long, key_id long, key_hash long, n_shingles long, blocks array<long>"
    )
    return stage(
        map_batches(
            docs.select(col("doc_id").cast("long"), *row_key(), _text_as_bytes()),
            profile_batches,
            schema,
        )
    )


def _find_candidate_ids(profiles: DataFrame) -> DataFrame:
    """Return the ids that have at least one shared block.

    Unshared blocks are subtracted from each id's block count, which avoids joining the shared blocks back.
    """
    entries = profiles.select("key_id", explode("blocks").alias("block"))
    block_counts = entries.groupBy("block").agg(
        F.min("key_id").alias("key_id"), count("*").alias("owners")
    )
    unshared_blocks = block_counts.filter("owners = 1")
    count_deltas = profiles.select("key_id", F.size("blocks").alias("blocks")).union(
        unshared_blocks.select("key_id", lit(-1))
    )
    return stage(
        count_deltas.groupBy("key_id")
        .agg(F.sum("blocks").alias("shared"))
        .filter("shared > 0")
        .select("key_id")
    )


def _build_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one sketch per text and band. Empty blocks sort last and are included only if the prefix needs them."""
    list_fields = {name: pa.list_(pa.int64()) for name in ("folded", "blocks")}
    arrow_schema = pa.schema(
        {name: pa.int64() for name in ("node", "band", "size", "needed", "filled")}
        | list_fields
    )

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            rows = []
            for node, text in zip(
                batch["node"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                hashes = similarity.hashes(text)
                for band in similarity.bands(len(hashes)):
                    values, loads = similarity.blocks(hashes, band)
                    prefix_length = similarity.max_difference(len(hashes), band) + 1
                    non_empty = values[loads > 0]
                    blocks = (
                        non_empty
                        if len(non_empty) >= prefix_length
                        else np.concatenate([non_empty, values[loads == 0]])
                    )
                    rows.append(
                        (
                            node,
                            band,
                            len(hashes),
                            prefix_length,
                            len(non_empty),
                            similarity.folded(hashes, band),
                            blocks,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    schema = "node long, band long, size long, needed long, filled long, folded array<long>, blocks array<long>"
    return stage(map_batches(texts.select("node", "text"), sketch_batches, schema))


def _build_postings(sketches: DataFrame) -> DataFrame:
    """Index the shared blocks in each text's rarest-first prefix. ``own`` counts the blocks unique to the text."""
    entries = sketches.select(
        "node", "band", "needed", "filled", posexplode("blocks").alias("place", "block")
    )
    shared_blocks = stage(
        entries.groupBy("block").agg(count("*").alias("owners")).filter("owners > 1")
    )
    is_empty = col("place") >= col("filled")
    sketch_window = Window.partitionBy("node", "band")
    n_unique = col("filled") - count_if(~is_empty).over(sketch_window)
    shared_rank = row_number().over(sketch_window.orderBy(is_empty, "owners", "block"))
    ranked_df = _salted_join(entries, shared_blocks, ["block"], "inner").withColumns(
        {"own": n_unique, "rank": n_unique + shared_rank}
    )
    return stage(
        ranked_df.filter("rank <= needed").select("block", "node", "band", "own")
    )


def _pairs_with_centres(
    postings: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each bucket's members with the one that has the fewest unique blocks, pruning by sketch distance."""
    centre_sort_key = shiftleft("own", 32) + F.hash("node")
    centres = stage(
        postings.groupBy("block").agg(min_by("node", centre_sort_key).alias("other"))
    )
    centre_pairs = _salted_join(postings, centres, ["block"]).filter("node != other")
    distinct_pairs = stage(centre_pairs.select("band", "node", "other").distinct())
    node_sketches = sketches.select("band", "node", "size", "folded")
    other_sketches = node_sketches.toDF("band", "other", "other_size", "other_folded")
    joined_df = _salted_join(distinct_pairs, other_sketches, ["band", "other"]).join(
        node_sketches, ["band", "node"]
    )
    bit_differences = zip_with(
        "folded", "other_folded", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(bit_differences, lit(0), lambda acc, x: acc + x)
    return joined_df.filter(
        similarity.may_link(col("size"), col("other_size"), hamming_distance)
    ).select("node", "other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity over word shingles meets the threshold."""

    def verify(batches: Batches) -> Batches:
        get_shingles = functools.lru_cache(2)(similarity.shingles)

        def meets_threshold(text: bytes, other_text: bytes) -> bool:
            shingles = get_shingles(text)
            other_shingles = get_shingles(other_text)
            overlap = len(shingles & other_shingles)
            return 100 * overlap >= similarity.percent * (
                len(shingles) + len(other_shingles) - overlap
            )

        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            match_mask = map(
                meets_threshold,
                batch["text"].to_pylist(),
                batch["other_text"].to_pylist(),
            )
            yield batch.select(["node", "other"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    node_texts = texts.select("node", "text")
    distinct_pairs = stage(pairs.select("node", "other").distinct())
    with_other_text_df = _salted_join(
        distinct_pairs, node_texts.toDF("other", "other_text"), ["other"]
    )
    return stage(
        map_batches(
            with_other_text_df.join(node_texts, "node"), verify, "node long, other long"
        )
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return _salted_join(rows, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _build_tiles(
    postings: DataFrame, components: DataFrame, sketches: DataFrame, tile_side: int
) -> DataFrame:
    """Partition multi-component buckets into tiles of about ``tile_side`` outsiders by ``tile_side`` members."""
    labelled_df = _assign_components(postings, components)
    component_counts = labelled_df.groupBy("block", "component").count()
    aggregations = [
        max_by("component", "count"),
        F.sum("count"),
        F.sum("count") - F.max("count"),
    ]
    buckets = (
        component_counts.groupBy("block")
        .agg(*aggregations)
        .toDF("block", "main", "members", "outsiders")
    )
    mixed_buckets = stage(buckets.filter("outsiders > 0"))

    n_rows, n_columns = (
        ceil(col(name) / tile_side).cast("int") for name in ("outsiders", "members")
    )
    is_outsider = col("component") != col("main")

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("block", row, column).alias("tile"), lit(is_probe).alias("asks")
        )

    probe_row = pmod(F.hash("node"), n_rows)
    n_probe_columns = when(is_outsider, n_columns).otherwise(0)
    probe_tiles = transform(
        positions(n_probe_columns), lambda i: assign_tile(probe_row, i, True)
    )
    target_tiles = transform(
        positions(n_rows),
        lambda i: assign_tile(i, pmod(F.hash("node"), n_columns), False),
    )
    folded_sketches = sketches.select("node", "band", "size", "folded")
    members = _salted_join(labelled_df, mixed_buckets, ["block"], "inner").join(
        folded_sketches, ["node", "band"]
    )
    tile_assignments = inline(concat(probe_tiles, target_tiles))
    tiled_df = members.select(
        "node",
        "component",
        "size",
        "folded",
        is_outsider.alias("is_outsider"),
        tile_assignments,
    )
    return tiled_df.repartition("tile").sortWithinPartitions("tile")


def _pairs_across_groups(
    tiles: DataFrame, similarity: Similarity, max_candidates: int
) -> DataFrame:
    """Pair each outsider with up to ``max_candidates`` of its nearest candidates from other components, per tile.

    ``more`` is true if the outsider's candidate list was truncated.
    """

    def compare(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "tile"):
            names = ("node", "component", "size", "is_outsider", "asks")
            node, component, size, is_outsider, is_probe = (
                batch[name].to_numpy(zero_copy_only=False) for name in names
            )
            folded = batch["folded"].to_numpy(zero_copy_only=False)
            has_more_by_pair = {}
            for start, end in find_run_bounds(batch["tile"].to_numpy()):
                targets = start + np.flatnonzero(~is_probe[start:end])
                if not len(targets):
                    continue
                target_bits = np.stack(folded[targets])
                for row in start + np.flatnonzero(is_probe[start:end]):
                    distance = np.bitwise_count(
                        (target_bits ^ folded[row]).view(np.uint64)
                    ).sum(axis=1, dtype=np.int64)
                    close_indices = np.flatnonzero(
                        similarity.may_link(size[row], size[targets], distance)
                    )
                    candidates = targets[
                        close_indices[np.argsort(distance[close_indices])]
                    ]
                    # Two outsiders are compared in both directions, so keep only one direction.
                    is_canonical = ~is_outsider[candidates] | (
                        node[candidates] < node[row]
                    )
                    candidates = candidates[
                        is_canonical & (component[candidates] != component[row])
                    ]
                    for other in node[candidates[:max_candidates]]:
                        has_more_by_pair[node[row], other] = (
                            has_more_by_pair.get((node[row], other), False)
                            or len(candidates) > max_candidates
                        )
            endpoints = np.array(list(has_more_by_pair), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [*endpoints.T, pa.array(has_more_by_pair.values(), pa.bool_())],
                ["node", "other", "more"],
            )

    return stage(map_batches(tiles, compare, "node long, other long, more boolean"))


def _connect_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of staged edges. Coalescing more edges into each task saves later passes."""
    return connected_components(edges.coalesce(edges.count() // _LINKS_PER_TASK + 1))


def _find_components(
    texts: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    sketches = _build_sketches(texts, similarity)
    postings = _build_postings(sketches)
    components = _connect_components(
        _verify_pairs(
            _pairs_with_centres(postings, sketches, similarity), texts, similarity
        )
    )
    # Two large components that should merge would emit their full cross product. To avoid that, cap the candidates
    # in each pass and repeat on the merged components with a higher cap until no candidate list is truncated.
    max_candidates, has_more = _FIRST_PARTNERS, True
    while has_more:
        pairs = _pairs_across_groups(
            _build_tiles(postings, components, sketches, tile_side),
            similarity,
            max_candidates,
        )
        has_more = pairs.agg(F.max("more")).first()[0]
        max_candidates = 8 * max_candidates
        if has_more is not None:
            components = _connect_components(
                components.union(_verify_pairs(pairs, texts, similarity))
            )
    delete_staged(sketches)
    return components


def _screen_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with ``n_shingles``, the candidate rows, and the distinct candidate texts with ``node`` ids.

    ``digest`` is the join key between the last two.
    """
    profiles = _build_profiles(docs, similarity)
    shingle_counts = stage(profiles.drop("blocks"))
    candidate_ids = _find_candidate_ids(profiles)
    delete_staged(profiles)
    filtered_df = _salted_join(
        docs.select(col("doc_id").cast("long"), *row_key(), _text_as_bytes()),
        candidate_ids,
        ["key_id"],
        "left_semi",
    )
    candidates = stage(filtered_df.withColumn("digest", unhex(sha2("text", 256))))
    distinct_texts = candidates.select("digest", "text").distinct()
    return (
        shingle_counts,
        candidates,
        stage(distinct_texts.withColumn("node", monotonically_increasing_id())),
    )


def _build_duplicate_groups(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """Return the ``component_id`` and size for each row key in a multi-row group, flagging the one key to keep."""
    nodes = stage(
        _assign_components(
            texts.select("digest", "node"),
            _find_components(texts, similarity, tile_side),
        )
    )
    delete_staged(texts)

    deduplicated_df = candidates.groupBy(*ROW_KEY_COLUMNS, "digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    assigned_df = stage(_salted_join(deduplicated_df, nodes, ["digest"]).drop("digest"))
    representative = F.min(
        struct(col("doc_id").isNull(), *ROW_KEY_COLUMNS, "doc_id")
    ).alias("first")
    component_stats = assigned_df.groupBy("component").agg(
        representative, F.sum("copies").alias("component_size")
    )
    duplicate_groups = stage(component_stats.filter("component_size > 1"))
    is_keeper = expr("first.key_id = key_id AND first.key_hash = key_hash AS is_keeper")
    grouped_df = _salted_join(assigned_df, duplicate_groups, ["component"], "inner")
    component_id = col("first.doc_id").alias("component_id")
    return stage(
        grouped_df.select(
            *ROW_KEY_COLUMNS, component_id, "component_size", "copies", is_keeper
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows with null ids match
    normally, but ``component_id`` is null only if the component has no other id. Pairs exactly at the threshold match,
    as do duplicate rows. A text that is null or has no words matches nothing. Texts are never truncated, other columns
    are ignored, and empty input returns an empty result. ``tile_side`` only bounds the work per comparison tile.
    """
    shingle_counts, candidates, texts = _screen_candidates(docs, similarity)
    grouped_df = _salted_join(
        shingle_counts,
        _build_duplicate_groups(candidates, texts, similarity, tile_side),
        ROW_KEY_COLUMNS,
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return grouped_df.fillna(1, "component_size").select(
        "doc_id", "n_shingles", component_id, "component_size"
    )


def find_near_duplicate_pairs(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return every near-duplicate pair of distinct texts as ``doc_id`` and ``other_id``.

    Exact duplicates are represented by their smallest id. Unlike the groups, this result grows quadratically with
    the number of similar texts.
    """
    _, candidates, texts = _screen_candidates(docs, similarity)
    sketches = _build_sketches(texts, similarity)
    singletons = texts.selectExpr("node", "node AS component")
    pairs = _pairs_across_groups(
        _build_tiles(_build_postings(sketches), singletons, sketches, TILE_SIDE),
        similarity,
        sys.maxsize,
    )
    min_doc_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    node_doc_ids = stage(texts.join(min_doc_ids, "digest").select("node", "doc_id"))
    canonical_pairs = pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    edges = _salted_join(
        _verify_pairs(canonical_pairs, texts, similarity), node_doc_ids, ["node"]
    )
    edges = _salted_join(edges, node_doc_ids.toDF("other", "other_id"), ["other"])
    sorted_ids = sort_array(array("doc_id", "other_id"))
    return edges.select(sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`find_near_duplicates` group, preserving all columns."""
    _, candidates, texts = _screen_candidates(docs, similarity)
    groups = _build_duplicate_groups(candidates, texts, similarity, TILE_SIDE)
    joined_df = join_findings(docs, groups)
    is_duplicated_keeper = "is_keeper AND copies > 1"
    deduplicated_df = joined_df.filter(
        "is_keeper IS NULL OR (is_keeper AND copies = 1)"
    )
    if not groups.filter(is_duplicated_keeper).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            joined_df.filter(is_duplicated_keeper).dropDuplicates(list(ROW_KEY_COLUMNS))
        )
    return deduplicated_df.select("doc.*")
