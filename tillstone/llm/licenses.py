"""Find license notices by an exact set-containment join of text blocks with templates.

A block matches a template if it contains at least a given fraction of the template's distinct words. Words are
ordered by ascending corpus frequency. Only blocks and templates that share one of their rarest words become
candidate pairs (prefix filtering), and length and positional filters prune those pairs before the overlap is
counted (Xiao et al., "Efficient Similarity Joins for Near-Duplicate Detection", 2008). The filters never
discard a true match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstone.llm.expressions import (
    bind,
    lower_ascii,
    extract_matches,
    phrase_at,
    positions,
    text_or_empty,
)
from tillstone.llm.frames import ROW_KEY_COLUMNS, row_key, stage
from tillstone.llm.license_texts import NAMED_LICENSES, TEMPLATES
from tillstone.operators.joins import skew_safe_join
from tillstone.workspace import create_literal_table

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}0-9]+"

# A block ends at a blank line, or at a line break after a sentence, so hard-wrapped notices are not split.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[\x20\t\r]*+\n)"


def _find_license_mentions(words: Column) -> Column:
    """Return the ``start`` position and ``label`` of each mention of a license name."""

    def find_phrase(phrase: str, label: str) -> Column:
        first, *rest = phrase.split()
        candidate_starts = F.filter(
            positions(size(words)), lambda start: words[start] == first
        )
        match_starts = F.filter(
            candidate_starts,
            lambda start: phrase_at(words, start, 1 + len(rest)) == phrase,
        )
        mentions = transform(
            match_starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(array_contains(words, first), mentions)

    return flatten(
        array_compact(
            array(
                *[
                    find_phrase(phrase, label)
                    for phrase, label in NAMED_LICENSES.items()
                ]
            )
        )
    )


def _extract_blocks(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract word counts, license mentions and blocks in a single pass over the texts.

    Each block keeps only template words, since no other word contributes to an overlap.
    """

    def summarize_blocks(blocks: Column) -> Column:
        filtered_blocks = transform(
            blocks,
            lambda words: array_distinct(
                F.filter(words, lambda word: word.isin(vocabulary))
            ),
        )
        words = flatten(blocks)
        mentions = bind(words, _find_license_mentions)
        return struct(
            size(words).alias("n_words"),
            mentions.alias("named"),
            filtered_blocks.alias("blocks"),
        )

    blocks = transform(
        split(lower_ascii(text_or_empty()), BLOCK_BREAK_PATTERN),
        lambda block: extract_matches(block, WORD_PATTERN),
    )
    return docs.select(
        "doc_id", *row_key(), inline(array(bind(blocks, summarize_blocks)))
    )


def _order_words_by_frequency(
    scanned_df: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template words by the number of corpus blocks that contain them, rarest first."""
    counts = dict(
        scanned_df.select(explode(flatten("blocks")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _match_blocks_to_templates(
    scanned_df: DataFrame,
    word_sets: Sequence[tuple],
    word_order: list[str],
    percent: int,
) -> DataFrame:
    """Return one row per matching ``block`` and ``template`` pair."""
    rank_by_word = {word: rank for rank, word in enumerate(word_order, 1)}
    prefix_rows = []
    for template_id, (label, words) in enumerate(word_sets):
        ranks, required_overlap = sorted(rank_by_word[word] for word in words), -(
            -percent * len(words) // 100
        )
        prefix = ranks[: len(ranks) - required_overlap + 1]
        prefix_rows += [
            (rank, len(ranks) - i, template_id, label, ranks, required_overlap)
            for i, rank in enumerate(prefix)
        ]
    schema = "rank long, template_rest int, template int, label string, template_ranks array<long>, needed int"
    prefix_index_df = create_literal_table(scanned_df.sparkSession, prefix_rows, schema)
    min_overlap = min(
        (required_overlap for *_, required_overlap in prefix_rows), default=1
    )

    word_array = lit(word_order).cast("array<string>")
    ranks = sort_array(
        transform("words", lambda word: array_position(word_array, word))
    )
    blocks = scanned_df.select(
        "doc_id", *ROW_KEY_COLUMNS, posexplode("blocks").alias("block", "words")
    )
    prefix_words = sorted({word_order[rank - 1] for rank, *_ in prefix_rows})
    is_candidate = (size("words") >= min_overlap) & exists(
        "words", lambda word: word.isin(prefix_words)
    )
    ranked_df = blocks.filter(is_candidate).withColumn("ranks", explode(array(ranks)))
    block_size = size("ranks")
    probes = ranked_df.select(
        "*",
        posexplode(F.slice("ranks", 1, block_size - min_overlap + 1)).alias(
            "place", "rank"
        ),
    )

    length_filter = block_size >= col("needed")
    positional_filter = least(block_size - col("place"), "template_rest") >= col(
        "needed"
    )
    shared_ranks = array_intersect("ranks", "template_ranks")
    # A pair can share several prefix words, so deduplicate by keeping only the row for the rarest one.
    is_verified = (array_min(shared_ranks) == col("rank")) & (
        size(shared_ranks) >= col("needed")
    )
    matches = skew_safe_join(probes, prefix_index_df, ["rank"], "inner").filter(
        length_filter & positional_filter & is_verified
    )
    containment = size(shared_ranks) / size("template_ranks")
    return matches.select(
        "doc_id",
        *ROW_KEY_COLUMNS,
        "block",
        "template",
        "label",
        containment.alias("containment"),
    )


def _scan(
    docs: DataFrame, templates: Sequence[tuple[str, str]], percent: int
) -> tuple[DataFrame, DataFrame]:
    if not 0 < percent <= 100:
        raise ValueError(
            f"The containment threshold must be 1 to 100 percent, not {percent}"
        )
    templates_df = create_literal_table(
        docs.sparkSession, templates, "label string, text string"
    )
    word_sets = templates_df.select(
        "label",
        array_distinct(extract_matches(lower_ascii(text_or_empty()), WORD_PATTERN)),
    ).collect()
    vocabulary = sorted({word for _, words in word_sets for word in words})
    scanned_df = stage(_extract_blocks(docs, vocabulary))
    return scanned_df, _match_blocks_to_templates(
        scanned_df,
        word_sets,
        _order_words_by_frequency(scanned_df, vocabulary),
        percent,
    )


def find_license_blocks(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 85
) -> DataFrame:
    """Return each match's ``doc_id``, zero-based ``block`` and ``template`` indices, ``label`` and ``containment``.

    ``templates`` are (label, text) pairs; a template with no words matches nothing. A block matches if it contains
    at least ``percent`` percent of a template's words. Duplicate documents produce duplicate rows.
    """
    return _scan(docs, templates, percent)[1].drop(*ROW_KEY_COLUMNS)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 85
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license mentions (``named``), ``labels`` and a ``score`` for each row.

    The labels come from the licenses that the text mentions by name and the templates that its blocks match. The
    score is the highest containment among those templates, 1 if a license is named, and 0 if there are no labels, as
    for a null or empty text. Texts are never truncated, duplicate rows and null ids are reported normally, other
    columns are ignored, and empty input returns an empty result.
    """
    scanned_df, matches = _scan(docs, templates, percent)
    doc_matches = stage(
        matches.groupBy(*ROW_KEY_COLUMNS).agg(
            collect_set("label").alias("met"), F.max("containment").alias("best")
        )
    )
    labels = sort_array(array_union(col("named.label"), coalesce("met", array())))
    score = when(size("named") > 0, 1.0).otherwise(coalesce("best", lit(0.0)))
    report_df = skew_safe_join(scanned_df.drop("blocks"), doc_matches, ROW_KEY_COLUMNS)
    return report_df.select(
        "doc_id",
        col("n_words").cast("long"),
        "named",
        labels.alias("labels"),
        score.alias("score"),
    )
