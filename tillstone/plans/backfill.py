"""Backfill the store with monthly point-in-time snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame

from tillstone.functions.dates import month_starts
from tillstone.operators.views import feature_history
from tillstone.schema import FEATURES_VIEW
from tillstone.sources.store import SnapshotNotFoundError, SnapshotStore

MONTHS_PER_PASS = 12

# Distinguishes a fully backfilled month from a regular build of the same date, which may include later purchases.
POINT_IN_TIME = "POINT_IN_TIME"

log = logging.getLogger(__name__)


def publish_as_of(
    lines: DataFrame, store: SnapshotStore, snapshots: Sequence[datetime]
) -> None:
    """Write features as of the given ascending snapshots and mark each one as point-in-time."""
    dates = [snapshot.date() for snapshot in snapshots]
    store.write_dates(FEATURES_VIEW, feature_history(lines, snapshots), dates)
    for snapshot_date in dates:
        store.mark(FEATURES_VIEW, snapshot_date, POINT_IN_TIME)
    log.info("Stored point-in-time features from %s to %s", dates[0], dates[-1])


def read_as_of(store: SnapshotStore, snapshot_date: date) -> DataFrame:
    """Read a point-in-time snapshot that is safe for training. Snapshots from regular builds are rejected."""
    if snapshot_date not in store.dates(FEATURES_VIEW, POINT_IN_TIME):
        raise SnapshotNotFoundError(
            f"{store.root} has no point-in-time snapshot of {snapshot_date}; backfill it first"
        )
    return store.read(FEATURES_VIEW, snapshot_date)


def backfill(
    lines: DataFrame,
    store: SnapshotStore,
    first_month: str,
    last_month: str,
    *,
    replace: bool = False,
    months_per_pass: int = MONTHS_PER_PASS,
) -> list[date]:
    """Write the features as of 00:00 on the first day of each month, and return the dates written.

    Months are given as ``yyyy-MM``, both inclusive. Completed months are skipped unless ``replace``
    is set, so an interrupted backfill can resume. Other dates are not modified.
    """
    completed_dates = [] if replace else store.dates(FEATURES_VIEW, POINT_IN_TIME)
    pending_months = [
        month
        for month in month_starts(first_month, last_month)
        if month.date() not in completed_dates
    ]
    for months in batched(pending_months, months_per_pass):
        publish_as_of(lines, store, months)
    return [month.date() for month in pending_months]
