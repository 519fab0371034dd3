"""Rebuild a store from the log of its scheduled builds."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime
from itertools import batched, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tillstone.functions.dates import next_cutoff_index, parse_snapshot
from tillstone.operators.cleaning import clean_transactions
from tillstone.operators.totals import STEP, totals_by_step
from tillstone.operators.views import score_steps, with_stats
from tillstone.plans.build import PARTIAL_VIEWS
from tillstone.plans.refresh_state import RefreshState
from tillstone.schema import FEATURE_COLUMNS, FEATURES_VIEW
from tillstone.sources.store import SNAPSHOT_DATE, SnapshotStore

RUNS_PER_PASS = 32

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """A single build run. Its input is the lines loaded at or before its start time."""

    run_id: int
    started_at: datetime
    snapshot: datetime | None


def valid_runs(build_runs: DataFrame) -> Iterator[Run]:
    """Yield runs by start time without collecting them all. Runs with an invalid snapshot are logged and skipped."""
    for row in build_runs.orderBy("started_at", "run_id").toLocalIterator():
        try:
            yield Run(row.run_id, row.started_at, parse_snapshot(row.snapshot_arg))
        except ValueError as error:
            log.warning("Run %s writes nothing: %s", row.run_id, error)


def replay_builds(
    raw_df: DataFrame,
    build_runs: DataFrame,
    store: SnapshotStore,
    runs_per_pass: int = RUNS_PER_PASS,
    *,
    merged_only: bool = True,
) -> None:
    """Write each run's feature view, or all three views, with its ``run_id``. Later runs overwrite the same date.

    Run inputs are cumulative, so multiple runs share one aggregation of the lines.
    A run with no clean input lines, or no snapshot timestamp, writes nothing.
    """
    lines = clean_transactions(raw_df, keep=["loaded_at"])
    views = ({} if merged_only else PARTIAL_VIEWS) | {FEATURES_VIEW: FEATURE_COLUMNS}
    RefreshState.start_anew(store)
    for runs in batched(valid_runs(build_runs), runs_per_pass):
        _replay_run_batch(lines, runs, store, views)


def _replay_run_batch(
    lines: DataFrame,
    runs: Sequence[Run],
    store: SnapshotStore,
    views: Mapping[str, Sequence[str]],
) -> None:
    first_run_index = next_cutoff_index(
        col("loaded_at"), [run.started_at for run in runs]
    )
    totals = totals_by_step(lines, first_run_index, len(runs))
    latest_ts = dict(totals.groupBy(STEP).agg(F.max("last_purchase")).collect())
    snapshots = [
        (run.snapshot or latest_ts[step]) if step in latest_ts else None
        for step, run in enumerate(runs)
    ]
    run_id = get(lit([run.run_id for run in runs]), STEP).cast("long").alias("run_id")
    features = with_stats(score_steps(totals, snapshots))

    steps_by_date: dict[date, list[int]] = defaultdict(list)
    for step, snapshot in enumerate(snapshots):
        if snapshot:
            steps_by_date[snapshot.date()].append(step)
    # Runs for different dates are independent: write the first run for every date, then the reruns.
    for write_batch in zip_longest(*steps_by_date.values()):
        steps = [step for step in write_batch if step is not None]
        for view, columns in views.items():
            view_df = features.filter(col(STEP).isin(steps)).select(
                *dict.fromkeys([*columns, SNAPSHOT_DATE]), run_id
            )
            store.write_dates(view, view_df, [snapshots[step].date() for step in steps])
