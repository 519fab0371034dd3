"""Build the three feature views from invoice lines and write them to the store by snapshot date."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillstone.functions.dates import Snapshot, parse_snapshot
from tillstone.operators.reports import segment_distribution
from tillstone.operators.totals import customer_totals
from tillstone.operators.views import features_from_totals, latest_purchase
from tillstone.plans.ingest import ingest_exports, read_purchases
from tillstone.plans.refresh_state import SEED, RefreshState
from tillstone.schema import (
    FEATURES_VIEW,
    RFM_VIEW,
    SCORED_RFM_COLUMNS,
    STATS_COLUMNS,
    STATS_VIEW,
)
from tillstone.sources.exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import run_concurrently

PARTIAL_VIEWS = {RFM_VIEW: SCORED_RFM_COLUMNS, STATS_VIEW: STATS_COLUMNS}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Summary of the feature view written by a build. Segment shares are percentages of all customers."""

    snapshot_date: date | None
    customers: int
    columns: int
    segment_shares: dict[str, float]


def publish_totals(
    totals: DataFrame,
    store: SnapshotStore,
    snapshot: Snapshot = None,
    *,
    merged_only: bool = False,
) -> date | None:
    """Score stored totals, write the views under the snapshot date, and return that date.

    The snapshot defaults to the latest purchase. If no line has a timestamp, the views are written without a date.
    """
    snapshot_ts = parse_snapshot(snapshot) or latest_purchase(totals)
    snapshot_date = snapshot_ts.date() if snapshot_ts else None
    features = features_from_totals(totals, snapshot_ts)
    if not merged_only:
        view_dfs = {
            view: features.select(*columns) for view, columns in PARTIAL_VIEWS.items()
        }
        run_concurrently(
            store.spark,
            *[
                partial(store.write, view, df, snapshot_date)
                for view, df in view_dfs.items()
            ],
        )
    # Write the merged view last: lookups read only that view, so they never see a partial build.
    # Sorting within files lets a lookup skip all but one page per file.
    store.write(
        FEATURES_VIEW, features.sortWithinPartitions("customer_id"), snapshot_date
    )
    return snapshot_date


def build_views(
    lines: DataFrame,
    store: SnapshotStore,
    snapshot: Snapshot = None,
    *,
    merged_only: bool = False,
    refreshable: bool = False,
) -> date | None:
    """Build the views from clean lines. Each write overwrites its date partition, so a failed build is safe to rerun.

    ``snapshot`` is validated up front. It sets the snapshot date and recency but does not filter lines.
    Only a ``refreshable`` build persists the state needed to merge later loads incrementally.
    """
    snapshot_ts = parse_snapshot(snapshot)
    state = RefreshState.start_anew(store)
    if refreshable:
        state.merge(lines, SEED)
    totals = state.totals.read() if refreshable else customer_totals(lines)
    return publish_totals(totals, store, snapshot_ts, merged_only=merged_only)


def report_build(store: SnapshotStore, snapshot_date: date | None) -> BuildReport:
    """Log and return a summary of a stored feature view snapshot."""
    features = store.read(FEATURES_VIEW, snapshot_date)
    segments = segment_distribution(features).collect()
    row_count = segments[0].total_customers if segments else features.count()
    report = BuildReport(
        snapshot_date,
        row_count,
        len(features.columns),
        {row.segment: row.pct for row in segments},
    )
    log.info("Built %s: %s", store.root, report)
    return report


def build_store(
    csv_path: str,
    store: SnapshotStore,
    snapshot: Snapshot = None,
    *,
    strict: bool = False,
    form: ExportFormat = DEFAULT_EXPORT_FORMAT,
    refreshable: bool = False,
) -> BuildReport:
    """Load CSV exports and build all three views from them."""
    snapshot_ts = parse_snapshot(snapshot)
    ingest_exports(csv_path, store, strict=strict, form=form)
    return report_build(
        store,
        build_views(read_purchases(store), store, snapshot_ts, refreshable=refreshable),
    )
