"""Serve feature requests from the latest snapshot and maintain the keyed serving table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillstone.operators import leaders, lookups
from tillstone.plans.backfill import POINT_IN_TIME
from tillstone.schema import (
    DATE,
    FEATURE_SCHEMA,
    FEATURES_VIEW,
    CORE_FEATURES,
    STRING,
    TIMESTAMP_NTZ,
    columns,
    get_feature_types,
)
from tillstone.sources.batch_tables import KeyedTable
from tillstone.sources.store import SnapshotNotFoundError, SnapshotStore

INVALID_BATCH_REQUESTS = "invalid_batch_requests"
REJECTED_TOP_REQUESTS = "rejected_top_requests"

SERVED_VALUES = {
    "last_purchase": TIMESTAMP_NTZ,
    **get_feature_types("frequency", "monetary", "rfm_score", "segment"),
}
_SERVING_SCHEMA = columns(
    customer_id=STRING, **SERVED_VALUES, action=STRING, updated_on=DATE
)

log = logging.getLogger(__name__)


def in_declared_order(df: DataFrame) -> DataFrame:
    """Reorder columns to match the feature schema, with extra columns last, and cast ``customer_id`` to string."""
    schema_cols = [name for name in FEATURE_SCHEMA.names if name in df.columns]
    reordered_df = df.select(
        *schema_cols, *[name for name in df.columns if name not in schema_cols]
    )
    return reordered_df.withColumn("customer_id", col("customer_id").cast("string"))


def served_features(
    store: SnapshotStore, snapshot_date: date | None = None
) -> DataFrame:
    """Read the feature snapshot for a date (default: latest). Raises ``SnapshotNotFoundError`` if there is none."""
    return in_declared_order(
        store.read(FEATURES_VIEW, snapshot_date or store.latest_date(FEATURES_VIEW))
    )


def answer_lookups(requests: DataFrame, store: SnapshotStore) -> DataFrame:
    """Deduplicate a log of single-customer requests and look up the features for each."""
    return lookups.lookup(
        lookups.distinct_requests(requests, "customer_id"), served_features(store)
    )


def answer_batches(requests: DataFrame, store: SnapshotStore) -> DataFrame:
    """Serve a log of batch requests and write a report of the invalid ones to the store."""
    features = served_features(store)
    _write_rejected_requests(
        lookups.invalid_batches(requests), store, INVALID_BATCH_REQUESTS
    )
    return lookups.batch_lookup(requests, features)


def answer_top_requests(requests: DataFrame, store: SnapshotStore) -> DataFrame:
    """Serve a log of top-N customer requests and write a report of the rejected ones to the store."""
    features = served_features(store)
    _write_rejected_requests(
        leaders.rejected_requests(requests), store, REJECTED_TOP_REQUESTS
    )
    return leaders.answer_top_requests(requests, features)


def _write_rejected_requests(
    rejected_df: DataFrame, store: SnapshotStore, view: str
) -> None:
    log.info(
        "Requests that were refused are listed in %s", store.write(view, rejected_df)
    )


def replay_lookups(requests: DataFrame, store: SnapshotStore) -> DataFrame:
    """Replay each historical request against the point-in-time snapshot that was current at request time.

    Regular builds are skipped because a backdated build includes purchases made after its snapshot date.
    """
    dates = store.dates(FEATURES_VIEW, POINT_IN_TIME)
    if not dates:
        raise SnapshotNotFoundError(
            f"{store.root} has no point-in-time snapshot; backfill it first"
        )
    history = store.read_history(FEATURES_VIEW).select(
        "snapshot_date", "customer_id", *CORE_FEATURES
    )
    history = history.filter(col("snapshot_date").isin(dates))
    responses = lookups.lookup_as_of(
        lookups.distinct_requests(requests, "customer_id", "requested_at"),
        history,
        dates,
    )
    return responses.select(
        "request_id", "customer_id", "snapshot_date", "found", *CORE_FEATURES
    )


@dataclass(frozen=True)
class ServingTable:
    """Selected features keyed by customer, for export to a key-value store. A merge writes only changed rows."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, _SERVING_SCHEMA, ("customer_id",))

    def merge(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Upsert a snapshot, which must be no older than the last one merged. Rows are never deleted."""
        batch_id = snapshot_date.toordinal()
        values = struct(*SERVED_VALUES)
        previous_df = self._table.read(before=batch_id).select(
            "customer_id", values.alias("earlier")
        )
        changed_df = snapshot.join(previous_df, "customer_id", "left").filter(
            ~values.eqNullSafe(col("earlier"))
        )
        action = when(isnull("earlier"), "inserted").otherwise("updated")
        self._table.upsert(
            changed_df.withColumns(
                {"action": action, "updated_on": lit(snapshot_date)}
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current rows, with ``action`` indicating how the last merge affected each."""
        last_merge_date = date.fromordinal(self._table.changes.last_batch() or 1)
        action = when(col("updated_on") == last_merge_date, col("action")).otherwise(
            "unchanged"
        )
        return self._table.read().withColumn("action", action)

    def change_feed(self) -> DataFrame:
        """Return the rows inserted or updated across all merges."""
        return self._table.changes.read()
