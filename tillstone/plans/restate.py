"""Restate published monthly frequency and spend to account for late-arriving lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, greatest, lit

from tillstone.functions.dates import (
    next_cutoff_index,
    timestamp_at_index,
    moment_literal,
)
from tillstone.operators.joins import prefilter_by_keys
from tillstone.operators.totals import RFM_COUNTERS, STEP, totals_by_step
from tillstone.operators.views import as_of, monetary_of
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize

MONTHLY_SPEND = "monthly_spend"
PUBLICATION_DELAY = timedelta(hours=24)

_KEY = ["snapshot_date", "customer_id"]


def _first_snapshot_by_event_time(snapshots: Sequence[datetime]) -> Column:
    return next_cutoff_index(F.col("invoice_ts"), snapshots)


def _first_snapshot_by_load_time(snapshots: Sequence[datetime]) -> Column:
    """Return the index of the first snapshot published at or after a line's load time, or ``len(snapshots)``."""
    publish_times = [snapshot + PUBLICATION_DELAY for snapshot in snapshots]
    return next_cutoff_index(F.col("loaded_at"), publish_times).otherwise(
        len(snapshots)
    )


def _spend_by_snapshot(
    lines: DataFrame, step: Column, snapshots: Sequence[datetime]
) -> DataFrame:
    return totals_by_step(lines, step, len(snapshots), RFM_COUNTERS).select(
        timestamp_at_index(F.col(STEP), snapshots).cast("date").alias("snapshot_date"),
        "customer_id",
        "line_count",
        "frequency",
        monetary_of(F.col("revenue_units")).alias("monetary"),
    )


def publish_as_loaded(
    lines: DataFrame, store: SnapshotStore, snapshots: Sequence[datetime]
) -> None:
    """Write each snapshot from the clean lines dated at or before it and loaded no later than one day after it."""
    loaded_df = as_of(lines, snapshots[-1]).filter(
        F.col("loaded_at") <= moment_literal(snapshots[-1] + PUBLICATION_DELAY)
    )
    spend_df = _spend_by_snapshot(
        loaded_df,
        greatest(
            _first_snapshot_by_event_time(snapshots),
            _first_snapshot_by_load_time(snapshots),
        ),
        snapshots,
    )
    store.write_dates(
        MONTHLY_SPEND, spend_df, [snapshot.date() for snapshot in snapshots]
    )


def restate(
    lines: DataFrame, store: SnapshotStore, snapshots: Sequence[datetime]
) -> DataFrame:
    """Merge late-arriving lines into the stored snapshots, and return each changed row with its previous values.

    Only changed snapshots are rewritten. Rows are compared with the store, so the operation
    is idempotent.
    """
    in_scope_df = as_of(lines, snapshots[-1])
    is_late = _first_snapshot_by_load_time(snapshots) > _first_snapshot_by_event_time(
        snapshots
    )
    [in_scope_df] = prefilter_by_keys(
        in_scope_df.filter(is_late).select("customer_id"), in_scope_df
    )
    recomputed_df = _spend_by_snapshot(
        in_scope_df, _first_snapshot_by_event_time(snapshots), snapshots
    )

    history = store.read_history(MONTHLY_SPEND)
    published_df = history.withColumnsRenamed(
        {col: f"published_{col}" for col in history.columns if col not in _KEY}
    )
    late_line_count = F.col("line_count") - coalesce("published_line_count", lit(0))
    comparison_df = recomputed_df.join(published_df, _KEY, "left").withColumn(
        "late_lines", late_line_count
    )
    restated_df = materialize(comparison_df.filter("late_lines > 0"))

    changed_dates = restated_df.agg(collect_set("snapshot_date")).first()[0]
    if changed_dates:
        unchanged_df = history.filter(F.col("snapshot_date").isin(changed_dates)).join(
            restated_df, _KEY, "left_anti"
        )
        store.write_dates(
            MONTHLY_SPEND,
            unchanged_df.unionByName(restated_df.select(*history.columns)),
            changed_dates,
        )
    return restated_df.select(
        *_KEY,
        "late_lines",
        "published_frequency",
        "published_monetary",
        "frequency",
        "monetary",
    )
