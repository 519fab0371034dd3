"""Predefined jobs that each apply one corpus operator to the tables in a directory and report on every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tillstone.llm.bpe import decode_tokens, encode_texts
from tillstone.llm.contamination import find_contamination
from tillstone.llm.language import fit_language_model, identify_languages
from tillstone.llm.licenses import scan_licenses
from tillstone.llm.near_duplicates import find_near_duplicates
from tillstone.llm.ngram_model import train_and_score
from tillstone.llm.personal_data import find_personal_data
from tillstone.llm.personal_kinds import BASE_KINDS
from tillstone.llm.quality import evaluate_quality
from tillstone.llm.repeats import find_repeats
from tillstone.sources.files import escape_glob, size_of

TOKENIZER_FILE = "word_bpe_49k.json"

_BYTES_PER_TASK = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, repartitioning a table too small to give every core an input split."""
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(escape_glob(path))
    size_bytes = size_of(spark, path)
    cores = spark.sparkContext.defaultParallelism
    if (
        size_bytes < 2 * _BYTES_PER_TASK
        or size_bytes > cores * _MIN_SPLIT_BYTES
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(min(cores, size_bytes // _BYTES_PER_TASK))


def default_tokenizer() -> str:
    """Return the path of the word-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on a checksum of its id. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_corpus(spark, data_dir)).withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions, their first and last positions, and the license notices it contains."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").cast("long").alias("first_word"),
        array_max("named.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, matching items and similarity."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    items_csv = array_join(col("item_ids").cast("array<string>"), ",").alias("items")
    n_items = size("item_ids").cast("long").alias("n_items")
    return contamination_df.select(
        "doc_id", "contaminated", n_items, "similarity", items_csv
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    return find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under trigram and unigram models. A fifth is held out from training."""
    held_out = _in_fold(1, 5)
    model, scores = train_and_score(read_corpus(spark, data_dir), learn=~held_out)
    train_tokens = lit(model.layout.value.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. A quarter of the documents is held out from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    return encode_texts(
        read_corpus(spark, data_dir), default_tokenizer(), and_decode=True
    ).select(
        "doc_id",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data (PII) spans, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    span_cols = [
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id", *map(count_spans, BASE_KINDS), *span_cols
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and near-duplicate cluster, at a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_corpus(spark, data_dir))
