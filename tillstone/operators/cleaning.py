"""Cleaning rules that turn raw invoice lines into valid purchases."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    format_string,
    isnotnull,
    lit,
    month,
    when,
    year,
)

from tillstone.functions.numbers import is_finite
from tillstone.schema import LINE_COLUMNS

KEPT = "kept"


def is_cancellation() -> Column:
    """Return whether the invoice starts with an upper-case C. False for a null invoice."""
    return isnotnull("invoice") & col("invoice").startswith("C")


def has_customer() -> Column:
    """Return whether a raw line has a valid customer id. Guests have a null, NaN or infinite id."""
    return is_finite(col("customer_id").cast("double"))


def customer_key(numeric_id: Column | None = None) -> Column:
    """Truncate a numeric id (default ``customer_id``) to an integer string: 10234.9 gives "10234". Null for guests."""
    raw_id = (col("customer_id") if numeric_id is None else numeric_id).cast("double")
    id_string = coalesce(
        raw_id.try_cast("long").cast("string"), format_string("%.0f", raw_id)
    )
    return when(is_finite(raw_id), id_string)


def _purchase_rules() -> dict[str, Column]:
    """Return the validation rules for a purchase in evaluation order, keyed by rejection reason."""
    price = col("price")
    return {
        "cancelled": ~is_cancellation(),
        "no_customer": has_customer(),
        "bad_quantity": col("quantity") > 0,
        "bad_price": (price > 0) & is_finite(price),
    }


def is_purchase() -> Column:
    """Return true if a raw line passes every validation rule, and false or null otherwise."""
    return reduce(operator.and_, _purchase_rules().values())


def cleaning_outcome() -> Column:
    """Return the rejection reason for the first rule that a raw line fails, or "kept"."""
    failures = [
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in _purchase_rules().items()
    ]
    return coalesce(*failures, lit(KEPT))


def clean_transactions(raw_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop cancellations, guests and non-positive amounts; add revenue and date part columns.

    Lines are not deduplicated and strings are not trimmed. ``keep`` lists extra columns to pass through.
    """
    return raw_lines.filter(is_purchase()).select(
        *keep,
        *[
            customer_key().alias(name) if name == "customer_id" else name
            for name in LINE_COLUMNS
        ],
        (col("quantity") * col("price")).alias("revenue"),
        year("invoice_ts").alias("invoice_year"),
        month("invoice_ts").alias("invoice_month"),
        dayofmonth("invoice_ts").alias("invoice_day"),
    )
