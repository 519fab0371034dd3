"""Column expressions for strings and arrays, all evaluated in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# In Java regexes this excludes only ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def phrase_at(words: Column, start: Column, width: int) -> Column:
    """Join up to ``width`` words from ``start`` with spaces. In a lambda, ``slice`` would copy the whole array."""
    return concat_ws(" ", *[get(words, start + offset) for offset in range(width)])


def shingles(words: Column, width: int) -> Column:
    """Return all space-joined n-grams of ``width`` words, preserving order and duplicates."""

    def build_ngrams(tokens: Column) -> Column:
        return transform(
            positions(size(tokens) - (width - 1)),
            lambda start: phrase_at(tokens, start, width),
        )

    return bind(words, build_ngrams)


def total_length(texts: Column) -> Column:
    """Return the total number of code points in an array of strings."""
    return length(concat_ws("", texts))
