"""Validate stored feature snapshots against the expected schema and data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.operators.monitoring import schema_problems, validate_features
from tillstone.schema import FEATURES_VIEW
from tillstone.sources.store import SnapshotStore


class SchemaMismatchError(ValueError):
    """A declared column is missing from a stored snapshot or has the wrong data type."""


def validate_store(store: SnapshotStore) -> DataFrame:
    """Validate each snapshot's schema, then report data quality violations. No data is modified."""
    schema_errors = [
        f"{snapshot_date or 'undated'}: {error}"
        for snapshot_date in store.dates(FEATURES_VIEW)
        for error in schema_problems(store.read(FEATURES_VIEW, snapshot_date).schema)
    ]
    if schema_errors:
        raise SchemaMismatchError("; ".join(schema_errors))
    return validate_features(store.read_history(FEATURES_VIEW))
