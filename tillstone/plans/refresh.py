"""Incrementally refresh the customer views by merging each new batch into stored totals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillstone.plans.build import publish_totals
from tillstone.plans.refresh_state import SEED, RefreshState
from tillstone.schema import FEATURES_VIEW
from tillstone.sources.batch_tables import KeyedTable
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize


class MissingStateError(ValueError):
    """Raised when the store has snapshots but no matching refresh state."""


@dataclass(frozen=True)
class IncrementalRefresh:
    """Applies incremental batches to an empty store, or one whose last build was ``refreshable``."""

    store: SnapshotStore

    @property
    def totals(self) -> KeyedTable:
        """The current totals per customer, with a change log for each batch."""
        return RefreshState.current(self.store).totals

    def apply(self, lines: DataFrame, batch_id: int) -> date | None:
        """Merge a batch of clean lines, rescore all customers, publish all three views and return their date.

        Batch IDs must be increasing. A batch already applied since the last build is not merged
        again, so the call is idempotent and can be retried after a failure.
        """
        if batch_id <= SEED:
            raise ValueError(f"Instalments are numbered from 0, not from {batch_id}")
        state = RefreshState.current(self.store)
        applied_batches = state.totals.changes.batches()
        if not applied_batches and self.store.dates(FEATURES_VIEW):
            raise MissingStateError(
                f"{self.store.root} has snapshots but no state that matches them, so a refresh would serve this "
                "load's customers alone. Run a refreshable build over all earlier lines first"
            )
        if batch_id not in applied_batches:
            if applied_batches and batch_id < applied_batches[-1]:
                raise ValueError(
                    f"Instalment {batch_id} is new, but {applied_batches[-1]} has been applied already"
                )
            state.merge(lines, batch_id)
        return publish_totals(materialize(state.totals.read()), self.store)
