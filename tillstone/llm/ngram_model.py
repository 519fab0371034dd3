"""Train an n-gram language model on a whole corpus, without pruning, and score texts with it.

The model grows with the corpus, so it is partitioned into shards, each an Elias-Fano trie file on shared storage.
Every token position starts a *path* of ``order`` words, and paths are hash-partitioned by their leading bigram. Each
block of documents shuffles its distinct paths to the shards for counting or lookup, so a task only needs one shard at
a time. To limit skew, hot bigrams are salted across several shards by the third word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, isnull, least, lit

from tillstone.llm import ngram_trie
from tillstone.llm.frames import (
    Batches,
    delete_staged,
    map_batches,
    lengths_to_offsets,
    find_run_bounds,
    slice_batches,
    stage,
    flag_run_starts,
)
from tillstone.llm.ngram_trie import (
    NO_WORD,
    BACKOFF_CODEBOOK,
    PROBABILITY_CODEBOOK,
    Columns,
    distinct_rows,
    apply_in_chunks,
    factorize_rows,
)
from tillstone.llm.token_blocks import (
    END,
    byte_width,
    build_vocabulary,
    assign_word_ids,
    pack,
    split_into_blocks,
    unpack,
)
from tillstone.sources.files import qualify_path
from tillstone.workspace import create_literal_table, create_scratch_folder

ORDER = 3
SHARD_TOKENS = 1_000_000

# Minimum fraction of all tokens for a bigram to be salted. This bounds the size of the hot bigram list.
_LEAST_HOT_SHARE = 1e-6
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOOKUP_BYTES = 2**21
_ANSWER_SCHEMA = "shard long, owner long, codes binary"
_LAYOUT_SCHEMA = (
    "order long, shards long, end long, words long, tokens long, "
    "first_ids array<long>, counts array<long>, hot array<array<long>>"
)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first.astype(np.uint64) * _MIX + second.astype(np.uint64)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)).view(np.int64)


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata that is broadcast to every task.

    Word ids are assigned in descending order of count, so a word's count can be derived from ``first_ids``, the first
    id for each value in ``counts``. N tokens have fewer than sqrt(2 N) distinct counts. ``hot`` has one column per hot
    bigram and four rows: first word, second word, count and number of shards.
    """

    order: int
    shards: int
    end: int
    words: int
    tokens: int
    first_ids: np.ndarray
    counts: np.ndarray
    hot: np.ndarray

    @property
    def width(self) -> int:
        return byte_width(self.words)

    @cached_property
    def _top_counts(self) -> np.ndarray:
        """Counts of the most frequent words, indexed by id, to avoid a binary search for most tokens."""
        return self.counts[
            np.searchsorted(self.first_ids, np.arange(2**16), "right") - 1
        ]

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._top_counts.take(ids, mode="clip")
        rare_rows = np.flatnonzero(ids >= len(self._top_counts))
        counts[rare_rows] = self.counts[
            np.searchsorted(self.first_ids, ids[rare_rows], "right") - 1
        ]
        return counts

    @cached_property
    def _hot_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the hot bigrams, and a bitmap of their low bits that rejects most bigrams without a search."""
        hot_hashes = np.append(_pair_hash(*self.hot[:2]), -1)
        prefilter = np.zeros(2**16, bool)
        prefilter[hot_hashes & 0xFFFF] = True
        return hot_hashes, prefilter

    def _hot_rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot bigrams in ``hashes`` and the matching columns of ``hot``."""
        hot_hashes, prefilter = self._hot_hashes
        rows = np.flatnonzero(prefilter[hashes & 0xFFFF])
        positions = np.searchsorted(hot_hashes[:-1], hashes[rows])
        is_hot = hot_hashes[positions] == hashes[rows]
        return rows[is_hot], self.hot[:, positions[is_hot]]

    def shard_of(self, paths: Columns) -> np.ndarray:
        def assign_shards(chunk: Columns) -> Columns:
            hashes = _pair_hash(*chunk[:2])
            shards, (rows, (*_, num_salts)) = (
                hashes - hashes // self.shards * self.shards,
                self._hot_rows(hashes),
            )
            if self.order > 2:
                shards[rows] = (shards[rows] + chunk[2][rows] % num_salts) % self.shards
            return [shards.astype(np.min_scalar_type(self.shards))]

        return apply_in_chunks(assign_shards, paths)[0]

    def corpus_counts(self, ngrams: Columns, shard_counts: np.ndarray) -> np.ndarray:
        """Convert shard-local counts to corpus-wide counts. Only unigrams and hot bigrams span multiple shards."""
        if len(ngrams) == 1:
            return self.count_of(ngrams[0])
        if len(ngrams) == 2:
            rows, (_, _, counts, _) = self._hot_rows(_pair_hash(*ngrams))
            shard_counts[rows] = counts
        return shard_counts

    def hot_paths(self, shard: int) -> list[np.ndarray]:
        """Return the hot bigrams that a shard must store, even if none of their paths were routed to it."""
        first, second, _, num_salts = self.hot
        in_shard = (shard - _pair_hash(first, second)) % self.shards < num_salts
        return [
            first[in_shard],
            second[in_shard],
            *[np.full(in_shard.sum(), NO_WORD)] * (self.order - 2),
        ]


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the ``vocabulary`` table, a table mapping each ``shard`` to its ``file``, and the layout."""

    vocabulary: DataFrame
    files: DataFrame
    layout: Broadcast[ModelLayout]


def _build_paths(
    block: pa.RecordBatch | pa.Table, layout: ModelLayout
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one path per token in a block, starting at the preceding word, and the document lengths.

    The end-of-text token also serves as the context for a document's first word.
    """
    (tokens,), _ = unpack(block["tokens"], 1, layout.width)
    lengths = block["lengths"][0].values.to_numpy()
    paths = [np.roll(tokens, 1), tokens]
    end_positions = np.cumsum(lengths) - 1
    while len(paths) < layout.order:
        paths.append(np.roll(paths[-1], -1))
        paths[-1][end_positions] = NO_WORD
    return paths, lengths


def _training_mask(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a boolean mask of the tokens in a block that belong to training documents."""
    return np.repeat(
        block["learn"][0].values.to_numpy(zero_copy_only=False),
        block["lengths"][0].values.to_numpy(),
    )


def _iter_blocks(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _select_paths(
    batches: Batches, layout: ModelLayout, *, learned: bool
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each block's id and the paths of its training documents if ``learned``, otherwise of its held-out ones."""
    for block in _iter_blocks(batches):
        mask = _training_mask(block) == learned
        yield block["block"][0].as_py(), [
            column[mask] for column in _build_paths(block, layout)[0]
        ]


def _route_to_shards(
    owner: int, paths: Columns, layout: ModelLayout
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Deduplicate a block's paths into one row per shard. Return the rows, their sizes and the inverse indices."""
    (shards, *distinct_paths), inverse = distinct_rows([layout.shard_of(paths), *paths])
    starts = np.flatnonzero(flag_run_starts(shards))
    sizes = np.diff(starts, append=len(shards))
    columns = {
        "shard": shards[starts].astype(np.int64),
        "owner": np.full(len(starts), owner),
    }
    return (
        pa.record_batch(columns | {"paths": pack(distinct_paths, sizes, layout.width)}),
        sizes,
        inverse,
    )


def _plan_layout(vocabulary: DataFrame, order: int, shard_tokens: int) -> ModelLayout:
    by_count = (
        vocabulary.groupBy("count")
        .agg(F.min("id").alias("first"), count("*").alias("words"))
        .toArrow()
    )
    counts, first_ids, words = (
        np.append(0, column.to_numpy()) for column in by_count.sort_by("first").columns
    )
    end = vocabulary.filter(col("word") == lit(END)).first()
    tokens = int(counts @ words)
    shards = max(1, -(-tokens // shard_tokens))
    empty_hot = np.empty((4, 0), np.int64)
    return ModelLayout(
        order,
        shards,
        end.id if end else NO_WORD,
        int(words.sum()),
        tokens,
        first_ids,
        counts,
        empty_hot,
    )


def _with_hot_pairs(blocks: DataFrame, layout: ModelLayout) -> ModelLayout:
    """Count the bigrams of frequent words and mark as hot those that would exceed a quarter of a shard."""
    threshold = max(layout.tokens / layout.shards / 4, layout.tokens * _LEAST_HOT_SHARE)
    first_rare_id = layout.first_ids[1:][layout.counts[1:] <= threshold].min(
        initial=layout.words + 1
    )
    if layout.order == 2 or layout.shards == 1 or first_rare_id == 1:
        return layout

    def count_pairs(batches: Batches) -> Batches:
        for _, (first, second) in _select_paths(
            batches, replace(layout, order=2), learned=True
        ):
            frequent_rows = np.flatnonzero(np.maximum(first, second) < first_rare_id)
            pairs, inverse = distinct_rows(
                [words[frequent_rows].astype(np.int64) for words in (first, second)]
            )
            yield pa.record_batch(
                [*pairs, np.bincount(inverse)], ["first", "second", "count"]
            )

    pairs = map_batches(blocks, count_pairs, "first long, second long, count long")
    hot_pairs = (
        pairs.groupBy("first", "second")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > threshold)
    )
    salt_plan = hot_pairs.withColumn(
        "shards", least(ceil(col("count") / threshold), lit(layout.shards))
    )
    hot = np.array(
        [column.to_numpy() for column in salt_plan.toArrow().columns], np.int64
    )
    return replace(layout, hot=hot[:, np.argsort(_pair_hash(*hot[:2]))])


def _write_shards(
    blocks: DataFrame, layout_bc: Broadcast[ModelLayout], folder: str, and_answer: bool
) -> DataFrame:
    """Write one trie per shard. Each task attempt writes its own file; the row with a null owner names the one to use.

    With ``and_answer``, each task also looks up its paths in the new trie, which avoids a second sort and shuffle.
    """

    def emit_path_counts(batches: Batches) -> Batches:
        for owner, paths in _select_paths(batches, layout_bc.value, learned=True):
            rows, sizes, inverse = _route_to_shards(owner, paths, layout_bc.value)
            yield rows.append_column(
                "counts", pack([np.bincount(inverse).astype(np.uint32)], sizes, 4)
            )

    def build_shard(group: pa.Table) -> pa.Table:
        layout = layout_bc.value
        shard = group["shard"][0].as_py()
        paths, sizes = unpack(group["paths"], layout.order, layout.width)
        (counts,), _ = unpack(group["counts"], 1, 4)
        hot_paths = [
            column.astype(paths[0].dtype) for column in layout.hot_paths(shard)
        ]
        paths, inverse = distinct_rows(list(map(np.append, paths, hot_paths)))
        inverse = inverse[: len(counts)]
        totals = np.bincount(inverse, counts, len(paths[0])).astype(np.int64)
        file = quote(f"{folder}/tries/{shard}-{uuid.uuid4().hex}", safe="/:@")
        file_system, path = pyarrow.fs.FileSystem.from_uri(file)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as out:
            out.write(ngram_trie.build(paths, totals, layout.end, layout.corpus_counts))
        codes = (
            _lookup_codes(_load_shard(file), paths, inverse, sizes)
            if and_answer
            else pa.nulls(len(sizes), pa.binary())
        )
        columns = {"shard": group["shard"], "owner": group["owner"]}
        return pa.table(columns | {"codes": codes, "file": [file] * len(sizes)})

    path_counts = map_batches(
        blocks, emit_path_counts, "shard long, owner long, paths binary, counts binary"
    )
    all_shards = blocks.sparkSession.range(layout_bc.value.shards).select(
        "id", lit(None), lit(b""), lit(b"")
    )
    return stage(
        path_counts.union(all_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, f"{_ANSWER_SCHEMA}, file string")
    )


def _load_shard(file: str) -> ngram_trie.Trie:
    """Memory-map a local shard file. On other file systems, read the whole file, which is a few megabytes."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(file)
    with (
        pa.memory_map(path)
        if file_system.type_name == "local"
        else file_system.open_input_file(path)
    ) as source:
        return ngram_trie.Trie(np.frombuffer(source.read_buffer(), np.uint8))


def _lookup_codes(
    trie: ngram_trie.Trie,
    distinct_paths: Columns,
    inverse: np.ndarray,
    sizes: np.ndarray,
) -> pa.Array:
    """Look up each distinct path once and pack the codes in the original request order."""
    return pack([codes[inverse] for codes in trie.look_up(distinct_paths)], sizes, 1)


def _answers(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Look up the codes for the distinct paths of held-out documents, returning one row per block and shard."""
    layout_bc = model.layout

    def build_requests(batches: Batches) -> Batches:
        for owner, paths in _select_paths(batches, layout_bc.value, learned=False):
            yield _route_to_shards(owner, paths, layout_bc.value)[0]

    def run_lookups(batches: Batches) -> Batches:
        loaded_file, trie = None, None
        for batch in slice_batches(batches, "paths", _LOOKUP_BYTES):
            for start, end in find_run_bounds(batch["shard"].to_numpy()):
                shard_requests = batch.slice(start, end - start)
                if (file := shard_requests["file"][0].as_py()) != loaded_file:
                    loaded_file, trie = file, _load_shard(file)
                paths, sizes = unpack(
                    shard_requests["paths"],
                    layout_bc.value.order,
                    layout_bc.value.width,
                )
                codes = _lookup_codes(trie, *distinct_rows(paths), sizes)
                yield shard_requests.select(["shard", "owner"]).append_column(
                    "codes", codes
                )

    requests = map_batches(
        blocks, build_requests, "shard long, owner long, paths binary"
    )
    requests_with_files = requests.repartition("shard").join(
        model.files.hint("shuffle_hash"), "shard"
    )
    sorted_requests = requests_with_files.sortWithinPartitions("shard")
    return stage(map_batches(sorted_requests, run_lookups, _ANSWER_SCHEMA))


def _token_scores(
    layout: ModelLayout,
    counts: np.ndarray,
    previous_counts: np.ndarray,
    *codes: np.ndarray,
) -> Columns:
    """Return each token's in-vocabulary flag, unigram log10 probability and smoothed n-gram log10 probability."""
    unigram = (counts + 0.5) / (layout.tokens + 0.5 * (layout.words + 1))
    smoothed = (
        PROBABILITY_CODEBOOK.take(codes[0])
        + ngram_trie.backoff_weight(previous_counts) * unigram
    )
    for backoff_codes, prob_codes in zip(codes[1::2], codes[2::2], strict=True):
        smoothed = (
            PROBABILITY_CODEBOOK.take(prob_codes)
            + BACKOFF_CODEBOOK.take(backoff_codes) * smoothed
        )
    return np.sign(counts), np.log10(unigram), np.log10(smoothed)


def _score_blocks(
    blocks: DataFrame, model: NgramModel, training_lookups: DataFrame | None = None
) -> DataFrame:
    """Score all blocks. ``training_lookups`` holds the precomputed lookup results for the training documents."""
    layout_bc = model.layout

    def score_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        layout = layout_bc.value
        paths, lengths = _build_paths(block, layout)
        _, inverse = factorize_rows(
            [_training_mask(block).view(np.uint8), layout.shard_of(paths), *paths]
        )
        ordered = lookups.sort_by([("learned", "ascending"), ("shard", "ascending")])
        codes = [
            column.astype(np.uint8)[inverse]
            for column in unpack(ordered["codes"], 2 * layout.order - 3, 1)[0]
        ]
        (counts,) = apply_in_chunks(lambda chunk: [layout.count_of(chunk[1])], paths)
        # The n-gram that ends at a token is on the path that starts n - 1 words before it.
        aligned = [
            np.roll(column, (index + 1) // 2) for index, column in enumerate(codes)
        ]
        per_token = apply_in_chunks(
            lambda chunk: _token_scores(layout, *chunk),
            [counts, np.roll(counts, 1), *aligned],
        )
        totals = (
            np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for values in per_token
        )
        metrics = dict(zip(("n_known", "base_score", "score"), totals, strict=True))
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths, **metrics}
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    lookups = _answers(blocks, model).withColumn("learned", lit(False))
    if training_lookups is not None:
        lookups = lookups.union(training_lookups.withColumn("learned", lit(True)))
    return (
        blocks.groupBy("block")
        .cogroup(lookups.groupBy("owner"))
        .applyInArrow(score_block, schema)
    )


def _train(
    docs: DataFrame,
    learn: Column,
    order: int,
    shard_tokens: int,
    folder: str,
    *,
    and_answer: bool = False,
) -> tuple[NgramModel, DataFrame, DataFrame]:
    """Return the trained model, the word id blocks and the lookup results (with null codes unless ``and_answer``)."""
    if order < 2:
        raise ValueError(f"The order must be at least 2, not {order}")
    spark = docs.sparkSession
    tokenized = split_into_blocks(docs, learn)
    vocabulary = build_vocabulary(tokenized)
    layout = _plan_layout(vocabulary, order, shard_tokens)
    blocks = assign_word_ids(tokenized, vocabulary, layout.width)
    delete_staged(tokenized)
    layout_bc = spark.sparkContext.broadcast(_with_hot_pairs(blocks, layout))
    shard_results = _write_shards(
        blocks, layout_bc, qualify_path(spark, folder), and_answer
    )
    model = NgramModel(
        vocabulary,
        shard_results.filter(isnull("owner")).select("shard", "file"),
        layout_bc,
    )
    return model, blocks, shard_results.filter(isnotnull("owner")).drop("file")


def train_ngram_model(
    docs: DataFrame,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    folder: str | None = None,
) -> NgramModel:
    """Train a model on every n-gram in ``docs``. Duplicate rows are counted each time they occur.

    By default the model only lasts as long as the Spark application. Pass a new ``folder`` to persist it for
    :func:`load_ngram_model`.
    """
    spark = docs.sparkSession
    model, blocks, _ = _train(
        docs,
        lit(True),
        order,
        shard_tokens,
        folder or create_scratch_folder(spark, "ngrams"),
    )
    delete_staged(blocks)
    if folder:
        layout_row = [
            np.asarray(value).tolist() for value in astuple(model.layout.value)
        ]
        model.vocabulary.write.parquet(f"{folder}/vocabulary")
        model.files.write.parquet(f"{folder}/files")
        create_literal_table(spark, [layout_row], _LAYOUT_SCHEMA).write.parquet(
            f"{folder}/layout"
        )
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model saved in ``folder``. The folder must not have been moved since training."""
    vocabulary, files, metadata = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("vocabulary", "files", "layout")
    )
    layout = ModelLayout(
        *[
            np.array(value, np.int64) if isinstance(value, list) else value
            for value in metadata.first()
        ]
    )
    return NgramModel(vocabulary, files, spark.sparkContext.broadcast(layout))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token, so a null or empty text
    has one token. ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram model with
    add-half smoothing. Both are 0 for a model trained on no data. Texts are never truncated, duplicate rows and null
    ids are scored like any other row, extra columns are ignored, and empty input gives an empty result.
    """
    tokenized = split_into_blocks(docs, lit(False))
    blocks = assign_word_ids(tokenized, model.vocabulary, model.layout.value.width)
    delete_staged(tokenized)
    return _score_blocks(blocks, model)


def train_and_score(
    docs: DataFrame, learn: Column, order: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows where ``learn`` is true and score all rows as in :func:`score_texts`, tokenizing only once."""
    folder = create_scratch_folder(docs.sparkSession, "ngrams")
    model, blocks, training_lookups = _train(
        docs, learn, order, shard_tokens, folder, and_answer=True
    )
    return model, _score_blocks(blocks, model, training_lookups)
