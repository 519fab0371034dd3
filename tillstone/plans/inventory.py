"""Build a catalog of the snapshots in a store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, lag, lit

from tillstone.operators.lookups import feature_names
from tillstone.schema import FEATURES_VIEW, RFM_VIEW, STATS_VIEW
from tillstone.sources.store import SNAPSHOT_DATE, SnapshotStore
from tillstone.workspace import run_concurrently, create_literal_table

_CATALOG = (
    "view_name string, snapshot_date date, run_id long, customers long, feature_count int, previous_date date, "
    "added_customers long, dropped_customers long, is_latest boolean"
)


def _catalog_entries(store: SnapshotStore, view: str) -> list[tuple]:
    """Build one entry per snapshot in a single scan of a view's IDs. Assumes one row per customer per snapshot."""
    dates = [day for day in store.dates(view) if day]
    if not dates:
        return []
    history = store.read_history(view).dropna(subset=SNAPSHOT_DATE)
    date_index = array_position(lit(dates), col(SNAPSHOT_DATE))
    is_retained = (
        lag(date_index).over(Window.partitionBy("customer_id").orderBy(SNAPSHOT_DATE))
        == date_index - 1
    )
    run_id_expr = F.max("run_id") if "run_id" in history.columns else lit(None)
    by_snapshot = history.withColumn("stayed", is_retained).groupBy(SNAPSHOT_DATE)
    summary_df = by_snapshot.agg(run_id_expr, count("*"), count_if("stayed"))
    metrics_by_date = {day: metrics for day, *metrics in summary_df.collect()}
    entries = []
    previous_count = 0
    for previous_day, day in zip([None, *dates], dates, strict=False):
        run_id, customer_count, retained_count = metrics_by_date.get(day, (None, 0, 0))
        feature_count = len(feature_names(store.read(view, day).drop("run_id")))
        changes = (
            previous_day,
            customer_count - retained_count,
            previous_count - retained_count,
        )
        entries.append(
            (
                view,
                day,
                run_id,
                customer_count,
                feature_count,
                *changes,
                day == dates[-1],
            )
        )
        previous_count = customer_count
    return entries


def catalog(
    store: SnapshotStore, views: Sequence[str] = (RFM_VIEW, STATS_VIEW, FEATURES_VIEW)
) -> DataFrame:
    """List each dated snapshot of ``views`` with its run ID (if scheduled), size, and customers added and dropped."""
    entries = run_concurrently(
        store.spark, *[partial(_catalog_entries, store, view) for view in views]
    )
    return create_literal_table(store.spark, chain.from_iterable(entries), _CATALOG)
