"""Persistent state for merging a new batch into a store's views without rereading earlier batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstone.operators.joins import prefilter_by_keys
from tillstone.operators.totals import (
    members,
    merge_totals,
    aggregate_increments,
    totals_schema,
)
from tillstone.schema import INT, STRING, columns
from tillstone.sources import files
from tillstone.sources.batch_tables import KeyedTable
from tillstone.sources.bucketed import BucketedRowSet
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize

# Batch ID reserved for the lines of a full build. Incremental batch IDs start at 0.
SEED = -1

# Glob patterns for a generation's batch directories, relative to the store root.
TOTAL_BATCHES = "state/generation={generation}/refresh_totals/*/batch=*"
MEMBER_BATCHES = "state/generation={generation}/refresh_members/buckets=*/*/batch=*"

_MEMBER_SCHEMA = columns(customer_id=STRING, counter=INT, member=STRING)


@dataclass(frozen=True)
class RefreshState:
    """Per-customer totals, plus one row for each distinct invoice, product and country seen so far.

    Every full build starts a new ``generation``, so state from a superseded snapshot is never reused.
    """

    store: SnapshotStore
    generation: int

    @staticmethod
    def current(store: SnapshotStore) -> RefreshState:
        """Return the state of the latest build. It is empty if that build did not persist any."""
        generations = files.list_partition_values(
            store.spark, f"{store.root}/state", "generation"
        )
        return RefreshState(store, max(map(int, generations), default=0))

    @staticmethod
    def start_anew(store: SnapshotStore) -> RefreshState:
        """Start a new generation, invalidating the current state before a full build makes it stale."""
        state = RefreshState(store, RefreshState.current(store).generation + 1)
        files.touch(store.spark, f"{state.folder}/_STARTED")
        return state

    @property
    def folder(self) -> str:
        return f"{self.store.root}/state/generation={self.generation}"

    @property
    def totals(self) -> KeyedTable:
        """The totals per customer. A batch counts as applied once it is committed to this table."""
        return KeyedTable(
            self.store.spark,
            f"{self.folder}/refresh_totals",
            totals_schema(),
            ("customer_id",),
        )

    @property
    def members(self) -> BucketedRowSet:
        return BucketedRowSet(
            self.store.spark, f"{self.folder}/refresh_members", _MEMBER_SCHEMA
        )

    def merge(self, lines: DataFrame, batch_id: int) -> None:
        """Merge clean lines, upserting totals for affected customers only. ``batch_id`` must exceed all applied IDs."""
        applied_batches = self.totals.changes.batches()
        updates = aggregate_increments(
            lines, self.members.add(members(lines), batch_id, applied_batches)
        )
        if applied_batches:
            # The aggregate has one row per customer in the batch, which avoids rescanning the lines for their IDs.
            updates = materialize(updates)
            (existing_totals,) = prefilter_by_keys(
                updates.select("customer_id"), self.totals.read()
            )
            updates = merge_totals(existing_totals, updates)
        self.totals.upsert(updates, batch_id)
