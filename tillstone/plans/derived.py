"""Auxiliary views stored alongside the customer features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators import behaviour, lookups, movements, scoring, sketches
from tillstone.sources.store import SNAPSHOT_DATE, SnapshotStore

PRODUCT_FEATURES = "product_features"
SEGMENT_SPELLS = "segment_spells"
SCORE_EDGES = "score_edges"
DAILY_SUMMARIES = "daily_summaries"
KNOWN_ID_FILTER = "known_id_filter"


def read_latest(store: SnapshotStore, view: str) -> DataFrame:
    """Read the latest snapshot of a view and drop its snapshot date column."""
    return store.read_latest(view).drop(SNAPSHOT_DATE)


def publish_product_features(lines: DataFrame, store: SnapshotStore) -> None:
    """Write the product preference view under the date of the latest purchase."""
    snapshot_date = lines.agg(F.max("invoice_ts").cast("date")).first()[0]
    store.write(PRODUCT_FEATURES, behaviour.product_features(lines), snapshot_date)


def publish_segment_spells(history: DataFrame, store: SnapshotStore) -> None:
    """Overwrite the history table of segment membership intervals."""
    store.write(SEGMENT_SPELLS, movements.segment_spells(history))


def freeze_edges(rfm: DataFrame, store: SnapshotStore, snapshot_date: date) -> None:
    """Persist the quintile bin edges of an RFM view so that later scores stay comparable to this snapshot."""
    edges = [
        (measure, edge_index, value)
        for measure, values in scoring.edge_values(rfm).items()
        for edge_index, value in enumerate(values, start=1)
    ]
    store.write_rows(
        SCORE_EDGES, edges, "measure string, edge int, value double", snapshot_date
    )


def score_with_frozen_edges(
    rfm: DataFrame, store: SnapshotStore, snapshot_date: date
) -> DataFrame:
    """Score an RFM view using the twelve quintile bin edges stored for ``snapshot_date``."""
    edge_rows = store.read(SCORE_EDGES, snapshot_date).collect()
    edges = {
        name: sorted(row.value for row in edge_rows if row.measure == name)
        for name in scoring.RFM_MEASURES
    }
    return scoring.score_by_value(rfm, edges)


def publish_daily_summaries(lines: DataFrame, store: SnapshotStore) -> None:
    """Write one compact sketch of active customers per day."""
    store.write(DAILY_SUMMARIES, sketches.daily_summaries(lines))


def publish_known_id_filter(lines: DataFrame, store: SnapshotStore) -> None:
    """Write a Bloom filter of the served customer IDs."""
    store.write(
        KNOWN_ID_FILTER,
        sketches.known_id_filter(lookups.served_ids(lines)).hint("rebalance"),
    )
