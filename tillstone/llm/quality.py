"""Quality rules with quartile-based thresholds per language and source, subject to a fixed minimum margin.

Each signal's distribution is stored as a histogram with logarithmic buckets (Masson et al., "DDSketch", 2019).
These sketches merge by adding counts, so the thresholds do not depend on how the rows are partitioned, and
sketches from separate crawls can be stored and combined. A document fails if a signal lies beyond
Tukey's outer fences: three interquartile ranges (IQR) outside the quartiles of its language and source.
The IQR is floored at the rule's ``least_spread``, which commonly applies in a homogeneous source.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillstone.llm.expressions import (
    WORD_PATTERN,
    bind,
    extract_matches,
    phrase_at,
    text_or_empty,
    total_length,
)
from tillstone.llm.frames import ROW_KEY_COLUMNS, row_key, stage
from tillstone.operators.joins import skew_safe_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELATIVE_ERROR = 0.01

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SMALLEST_VALUE = 1e-6
_GROUP_COLUMNS = ("lang_key", "source_key")


class Rule(NamedTuple):
    """A quality signal defined as a ratio of two counts. ``least_spread`` floors the IQR when most values are equal."""

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "capitals": Rule("n_capitals", "word_chars", 0.08),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.1),
}


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key_fn`` value as an adjacent element."""

    def find_duplicates(array: Column) -> Column:
        shifted = F.slice(array, 2, size(array))
        pairs = zip_with(
            array,
            shifted,
            lambda left, right: when(
                key_fn(left) == key_fn(right), F.array(left, right)
            ),
        )
        return flatten(array_compact(pairs))

    return bind(sorted_array, find_duplicates)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. The first sort uses longs (hash in the high bits, start index in the low
    bits) to narrow down the candidates for the second, which compares the actual words.
    """
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*[F.slice(words, start, n_trigrams) for start in (1, 2, 3)])
    hashed = transform(
        trigrams,
        lambda trigram, start: shiftleft(xxhash64(trigram), 32).bitwiseOR(start),
    )
    candidates = array_distinct(
        _filter_adjacent_duplicates(
            sort_array(hashed), lambda packed: shiftright(packed, 32)
        )
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    phrases = transform(
        starts,
        lambda start: struct(
            phrase_at(words, start, 3).alias("text"), start.alias("at")
        ),
    )
    repeated = _filter_adjacent_duplicates(
        sort_array(phrases), lambda trigram: trigram.text
    )
    return size(
        array_distinct(
            flatten(transform(repeated.at, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. ``text`` must be non-null."""

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": total_length(parts.words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(parts.words),
            "n_lines": size(parts.lines),
            "n_capitals": total_length(extract_matches(text, r"\p{Lu}+")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        struct(
            extract_matches(text, WORD_PATTERN).alias("words"), lines.alias("lines")
        ),
        build_counts,
    )


def _group_keys() -> list[Column]:
    """Build null-safe join keys for language and source. Values are prefixed so the empty string can represent null."""
    labels = [concat(lit("="), col(name).cast("string")) for name in ("lang", "source")]
    return [
        coalesce(label, lit("")).alias(key)
        for label, key in zip(labels, _GROUP_COLUMNS, strict=True)
    ]


def measure(docs: DataFrame) -> DataFrame:
    """Compute each document's counts and set ``base_failed`` if it is too short or too repetitive."""
    counts_df = docs.select(
        "doc_id",
        *row_key(),
        *_group_keys(),
        inline(F.array(text_counts(text_or_empty()))),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(metrics_df: DataFrame) -> DataFrame:
    """Build one quantile sketch per language, source and rule, as rows of ``bucket`` and ``docs``.

    Documents that fail the base rules are excluded. A sketch has about a thousand buckets at most.
    """
    signals = create_map(
        *[part for name, rule in RULES.items() for part in (lit(name), rule.signal())]
    )
    values_df = metrics_df.filter(~col("base_failed")).select(
        *_GROUP_COLUMNS, explode(signals).alias("rule", "value")
    )
    bucket = ceil(
        log(greatest("value", lit(_SMALLEST_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return values_df.groupBy(*_GROUP_COLUMNS, "rule", bucket.alias("bucket")).agg(
        count("*").alias("docs")
    )


def _compute_quartiles(
    sketches: DataFrame, keys: tuple[str, ...], output_col: str
) -> DataFrame:
    """Merge sketches by ``keys`` and rule, returning the document count and quartiles in the struct ``output_col``."""
    group_window = Window.partitionBy(*keys, "rule")
    merged_df = sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum(F.sum("docs")).over(group_window.orderBy("bucket")).alias("so_far"),
        F.sum(F.sum("docs")).over(group_window).alias("docs"),
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(when(col("so_far") >= probability * col("docs"), col("bucket")))
        return (
            2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) / (_BUCKET_GROWTH_FACTOR + 1)
        )

    summary = struct(
        F.max("docs").alias("docs"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
    )
    return merged_df.groupBy(*keys, "rule").agg(summary.alias(output_col))


def compute_thresholds(
    sketches: DataFrame, fence: float = 3.0, min_docs: int = 30
) -> DataFrame:
    """Compute ``fences`` per language and source: a map from each rule to its inclusive ``low`` and ``high`` bounds.

    ``sketches`` may be the union of several results of :func:`sketch`. A source with fewer than ``min_docs``
    documents falls back to the language-level quartiles.
    """
    source_df = _compute_quartiles(sketches, _GROUP_COLUMNS, "own")
    language_df = _compute_quartiles(sketches, _GROUP_COLUMNS[:1], "language")
    quartiles = when(col("own.docs") >= min_docs, col("own")).otherwise(col("language"))
    min_iqr = coalesce(
        *[when(col("rule") == name, rule.least_spread) for name, rule in RULES.items()]
    )
    margin = fence * greatest(quartiles.upper - quartiles.lower, min_iqr)
    fences = struct(
        (quartiles.lower - margin).alias("low"),
        (quartiles.upper + margin).alias("high"),
    )
    fences_by_rule = map_from_entries(collect_list(struct("rule", fences)))
    return (
        skew_safe_join(source_df, stage(language_df), ["lang_key", "rule"])
        .groupBy(*_GROUP_COLUMNS)
        .agg(fences_by_rule.alias("fences"))
    )


def _apply_quality_rules(docs: DataFrame, fence: float, min_docs: int) -> DataFrame:
    def flag_violation(name: str, rule: Rule) -> Column:
        fences = col("fences")[name]
        return when(
            (rule.signal() > fences.high)
            | (lit(rule.two_sided) & (rule.signal() < fences.low)),
            name,
        )

    metrics_df = stage(measure(docs))
    thresholds_df = stage(
        compute_thresholds(stage(sketch(metrics_df)), fence, min_docs)
    )
    failed_rules = array_compact(
        F.array(*[flag_violation(name, rule) for name, rule in RULES.items()])
    )
    result_cols = {
        "kept": ~col("base_failed") & (size(failed_rules) == 0),
        "failed_rules": failed_rules,
    }
    return skew_safe_join(metrics_df, thresholds_df, _GROUP_COLUMNS).withColumns(
        result_cols
    )


def evaluate_quality(
    docs: DataFrame, fence: float = 3.0, min_docs: int = 30
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``failed_rules`` for each row of ``docs``.

    A null or empty text has no words and fails the base rules. A null ``lang`` or ``source`` forms its own
    group. Duplicate rows are each counted and get the same result, and thresholds are inclusive. Texts are
    never truncated, other columns are ignored, and an empty input gives an empty result.
    """
    return _apply_quality_rules(docs, fence, min_docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, fence: float = 3.0, min_docs: int = 30
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    join_keys = [*ROW_KEY_COLUMNS, *_GROUP_COLUMNS]
    rejected_df = stage(
        _apply_quality_rules(docs, fence, min_docs)
        .filter(~col("kept"))
        .select(join_keys)
        .distinct()
    )
    keyed_df = docs.select(struct("*").alias("doc"), *row_key(), *_group_keys())
    return skew_safe_join(keyed_df, rejected_df, join_keys, "left_anti").select("doc.*")
