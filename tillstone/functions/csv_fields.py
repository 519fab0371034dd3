"""Column expressions for splitting CSV lines and parsing fields into typed values.

Spark's CSV parser silently repairs unclosed quotes and applies one header to all files. Exports
are parsed here instead because their column order varies and malformed records must be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    try_to_timestamp,
    unix_micros,
    when,
)

# Field values treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Use possessive quantifiers so that matching long fields takes linear time and constant stack space.
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'\G({_QUOTED_FIELD_PREFIX}"|(?!{_QUOTED_FIELD_PREFIX}\z)[^,]*+),'
_INTEGER = r"\A *[+-]?\d+ *\z"
_NUMBER = r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *\z"
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping before a field with an unclosed quote."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def has_unclosed_quote(line: Column, fields: Column) -> Column:
    """Check whether :func:`split_fields` stopped before the end of the line, indicating an unclosed quote."""
    return octet_length(array_join(fields, ",")) < octet_length(line)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes. Other quotes are literal."""
    is_quoted = field.startswith('"') & field.rlike(rf'\A{_QUOTED_FIELD_PREFIX}"\z')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_integer(text: Column) -> Column:
    """Parse a string as a long, returning null if it is invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid. A plain cast would accept Java literals such as ``2f``."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_time(text: Column, pattern: str = ISO_PATTERN) -> Column:
    """Parse a string as ``timestamp_ntz`` using the Spark datetime ``pattern``, returning null if it is invalid."""
    if pattern == ISO_PATTERN:
        return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    # Parse as UTC to preserve timestamps that fall in a DST gap of the session time zone.
    utc_ts = try_to_timestamp(concat(text, lit(" UTC")), lit(f"{pattern} VV"))
    return expr("TIMESTAMP_NTZ '1970-01-01'") + unix_micros(utc_ts) * expr(
        "INTERVAL 1 MICROSECOND"
    )
