"""Find and redact personal data by weak supervision.

Patterns propose spans. Regex, gazetteer and context labelers vote on each; expectation-maximisation
estimates from their agreement over the whole corpus how reliable they are; and the resulting soft labels
train a classifier on each span's kind, shape and context. It decides the spans on which the labelers are
silent or tied. The texts are only ever touched by built-in expressions.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    greatest,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tillstone.llm.expressions import bind, extract_matches
from tillstone.llm.frames import ROW_KEY_COLUMNS, row_key, stage, join_findings
from tillstone.llm.label_model import (
    estimate_reliabilities,
    fit_soft_logistic,
    log_odds,
)
from tillstone.llm.personal_kinds import (
    BASE_KINDS,
    COUNTER_CUES,
    KINDS,
    PersonalDataKind,
)

LABELERS = ("format", "boundary", "gazetteer", "stoplist", "cue", "counter_cue")
CONTEXT_CHARS = 32

# The log odds of a candidate that no labeler speaks for.
UNSUPPORTED_LOG_ODDS = -4.0


class SpanModel(NamedTuple):
    """The estimated reliability of each labeler, and the weight of each vote and trait in a span's log odds."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def _pieces(text: Column, kind: PersonalDataKind) -> Column:
    """Each match with its context, and the distance from the end of the match before to its own end."""

    def with_gaps(values: Column, gaps: Column) -> Column:
        def piece(value: Column, place: Column) -> Column:
            return struct(
                value.alias("value"),
                right(gaps[place], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[place + 1], lit(2)).alias("after"),
                (length(gaps[place]) + length(value)).alias("chars"),
                (octet_length(gaps[place]) + octet_length(value)).alias("bytes"),
            )

        return transform(values, piece)

    def located(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind(split(text, kind.pattern), lambda gaps: with_gaps(values, gaps)),
        )

    possible = functools.reduce(
        operator.or_, [text.contains(character) for character in kind.needs]
    )
    return when(possible, bind(extract_matches(text, kind.pattern), located))


def _by_kind(rule: Callable[[PersonalDataKind], Column]) -> Column:
    return coalesce(
        *[when(col("kind") == name, rule(kind)) for name, kind in KINDS.items()]
    )


def _labeler_votes() -> list[Column]:
    """The vote of each of the labelers: 1 for personal data, -1 against, and 0 to abstain."""
    value = col("value")
    before = col("before")
    after = col("after")

    def announced_by(words: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^\n]{{0,16}}\z")

    inside_a_token = before.rlike(r"(?:[\p{L}\p{N}]|[0-9][.,])\z") | after.rlike(
        r"\A(?:[\p{L}\p{N}]|[.,][0-9])"
    )
    votes = (
        2 * _by_kind(lambda kind: kind.well_formed(value)).cast("int") - 1,
        when(inside_a_token, -1),
        when(_by_kind(lambda kind: value.rlike(kind.known)), 1),
        when(_by_kind(lambda kind: value.rlike(kind.harmless)), -1),
        when(_by_kind(lambda kind: announced_by(kind.cues)) & (length(value) > 6), 1),
        when(announced_by(COUNTER_CUES), -1),
    )
    return [
        coalesce(vote, lit(0)).alias(name)
        for name, vote in zip(LABELERS, votes, strict=True)
    ]


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Each distinct document's candidate spans, in code points and in bytes, with their votes and shape."""
    found = create_map(
        *[
            part
            for name, kind in KINDS.items()
            for part in (lit(name), _pieces(docs["text"], kind))
        ]
    )
    by_kind = docs.select(*row_key(), explode(found).alias("kind", "pieces"))
    pieces = (
        by_kind.select(*ROW_KEY_COLUMNS, "kind", posexplode("pieces"))
        .select(*ROW_KEY_COLUMNS, "kind", "pos", "col.*")
        .distinct()
    )
    so_far = (
        Window.partitionBy(*ROW_KEY_COLUMNS, "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("chars").over(so_far)
    byte_end = F.sum("bytes").over(so_far)
    return pieces.select(
        *ROW_KEY_COLUMNS,
        "kind",
        (end - length("value")).alias("start"),
        end.alias("end"),
        (byte_end - octet_length("value")).alias("byte_start"),
        byte_end.alias("byte_end"),
        *_labeler_votes(),
        (length("value") >= 12).alias("is_long"),
        (col("value").rlike("[0-9]") & col("value").rlike(r"\p{L}")).alias("is_mixed"),
        col("before").rlike(r"""[:=]\x20?["']?\z""").alias("is_assigned"),
    )


def _classifier_features() -> dict[str, Column]:
    """What the classifier sees of a candidate. Given the votes too, it would only repeat the label model."""
    traits = {name: col(name) for name in ("is_long", "is_mixed", "is_assigned")}
    traits |= {f"is_{name}": col("kind") == name for name in KINDS}
    return {name: trait.cast("int") for name, trait in traits.items()}


def _log_odds_terms() -> dict[str, Column]:
    """The terms of a candidate's log odds: its votes, and its traits where the votes are absent or tied."""
    undecided = (sum(map(col, LABELERS)) == 0).cast("int")
    features = {name: col(name) for name in LABELERS}
    features["unsupported"] = (greatest(*LABELERS) <= 0).cast("int") * (1 - undecided)
    return features | {
        name: trait * undecided for name, trait in _classifier_features().items()
    }


def fit_span_model(voted: DataFrame) -> SpanModel:
    """Fit the label model and the classifier on all rows of :func:`candidates`, by the counts of their patterns."""
    traits = _classifier_features()
    patterns = (
        voted.groupBy(*LABELERS, *[trait.alias(name) for name, trait in traits.items()])
        .count()
        .collect()
    )
    table = np.array(sorted(patterns), float).reshape(
        -1, len(LABELERS) + len(traits) + 1
    )
    votes = table[:, : len(LABELERS)]
    values = table[:, len(LABELERS) : -1]
    counts = table[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = votes @ log_odds(reliabilities) + UNSUPPORTED_LOG_ODDS * (
        votes.max(axis=1) <= 0
    )
    learned = fit_soft_logistic(values, soft_labels, counts, np.zeros(len(traits)))
    weights = [
        *log_odds(reliabilities).tolist(),
        UNSUPPORTED_LOG_ODDS,
        *learned.tolist(),
    ]
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)),
        dict(zip(_log_odds_terms(), weights, strict=True)),
    )


def _with_spans(
    docs: DataFrame, model: SpanModel | None, min_probability: float
) -> DataFrame:
    """``doc`` and its ``spans`` in order; ``covered`` is the byte up to which the spans before reach."""
    voted = stage(find_candidate_spans(docs))
    weights = (model or fit_span_model(voted)).weights
    odds = sum(weights[name] * feature for name, feature in _log_odds_terms().items())
    is_base = col("kind").isin(*BASE_KINDS) & (col("format") > 0)
    accepted = voted.withColumn("is_base", is_base).filter(
        is_base | (odds >= float(log_odds(min_probability)))
    )

    rank = array_position(lit(list(KINDS)), col("kind"))
    earlier = Window.partitionBy(*ROW_KEY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_reach = F.max(when(col("is_base"), col("end"))).over(
        earlier.orderBy("start", desc("is_base"), rank)
    )
    own = accepted.withColumn("inside_base", base_reach >= col("end")).filter(
        "is_base OR inside_base IS NOT TRUE"
    )
    covered = coalesce(F.max("byte_end").over(earlier.orderBy("start", rank)), lit(0))
    span = struct(
        "start",
        rank.alias("rank"),
        "kind",
        "end",
        "is_base",
        "byte_start",
        "byte_end",
        "covered",
    )
    listed = (
        own.withColumn("covered", covered)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return join_findings(docs, stage(listed))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.55
) -> DataFrame:
    """For each row of ``docs``: ``doc_id`` and ``spans`` of ``kind``, ``start``, exclusive ``end`` and ``is_base``.

    Offsets count code points; spans that start together are in the order of their kinds. Base spans are the
    well-formed emails, IP addresses, cards and international phone numbers. The model, which is fitted on
    ``docs`` unless one is given, adds others, except inside a base span. A null or empty text has no spans.
    Texts of any length are searched whole, repeated rows and null ids are reported like any other, other
    columns are ignored, and an empty table gives an empty result.
    """

    def public(span: Column) -> Column:
        return struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "is_base")]
        )

    found = _with_spans(docs.select("doc_id", "text"), model, min_probability)
    return found.select(
        "doc.doc_id", coalesce(transform("spans", public), array()).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, min_probability: float = 0.55
) -> DataFrame:
    """All rows and columns of ``docs``, with each span of :func:`find_personal_data` replaced, as in ``[EMAIL]``.

    Overlapping spans give one placeholder, that of the first. A text without spans, null included, is unchanged.
    """

    def rewrite(encoded: Column) -> Column:
        def up_to(span: Column) -> Column:
            gap = substr(
                encoded,
                (span.covered + 1).cast("int"),
                (span.byte_start - span.covered).cast("int"),
            )
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.byte_start >= span.covered, concat(gap.cast("string"), placeholder)
            )

        rest = substr(encoded, (array_max("spans.byte_end") + 1).cast("int"))
        return concat_ws("", transform("spans", up_to), rest.cast("string"))

    text = col("doc.text")
    redacted = when(col("spans").isNull(), text).otherwise(
        bind(text.cast("binary"), rewrite)
    )
    rows = _with_spans(docs, model, min_probability)
    return rows.select(col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )
