"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    extract,
    get,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
    weekday,
    when,
)

Snapshot = datetime | date | str | None

_SNAPSHOT_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", re.ASCII
)


def parse_snapshot(snapshot: Snapshot) -> datetime | None:
    """Parse a snapshot argument as a datetime, returning None if it is missing or empty.

    Dates resolve to 00:00 on that day. Strings must be a valid ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss``; any other string raises ``ValueError``.
    """
    if not snapshot:
        return None
    if isinstance(snapshot, datetime):
        return snapshot
    if isinstance(snapshot, date):
        return datetime.combine(snapshot, time.min)
    message = f"Snapshot {snapshot!r} is not a real yyyy-MM-dd or yyyy-MM-dd HH:mm:ss"
    if not _SNAPSHOT_PATTERN.fullmatch(snapshot):
        raise ValueError(message)
    try:
        return datetime.fromisoformat(snapshot)
    except ValueError as error:
        raise ValueError(message) from error


def month_starts(first_month: str, last_month: str) -> list[datetime]:
    """Return 00:00 on the first day of each month in an inclusive range, with both bounds given as ``yyyy-MM``."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    if end < start:
        raise ValueError(
            f"The last month, {last_month}, precedes the first, {first_month}"
        )
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [datetime(index // 12, index % 12 + 1, 1) for index in month_indices]


def moment_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(moment.isoformat(sep=" ") if moment else None).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding down: 2 hours gives 0 and -10 hours gives -1."""
    elapsed = end - start
    truncated_days = extract(lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < make_dt_interval(truncated_days)).cast("int")
    ).cast("long")


def is_weekend(moment: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(moment) >= 5


def epoch_day(moment: Column) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(moment.cast("date"))


def month_start(moment: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def next_cutoff_index(moment: Column, cutoffs: Sequence[datetime]) -> Column:
    """Return the index of the first cutoff at or after ``moment``, or null if none exists. ``cutoffs`` must be ascending."""
    index = when(moment <= moment_literal(cutoffs[0]), 0)
    for position, cutoff in enumerate(cutoffs[1:], start=1):
        index = index.when(moment <= moment_literal(cutoff), position)
    return index


def timestamp_at_index(index: Column, timestamps: Sequence[datetime | None]) -> Column:
    """Return the element of ``timestamps`` at a zero-based index."""
    return get(array(*map(moment_literal, timestamps)), index)
