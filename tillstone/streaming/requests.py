"""Streaming jobs over the log of single-customer lookup requests.

Both jobs join inside ``foreachBatch`` rather than in the stream, where a hot key could not be salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from tillstone.operators.joins import fits_broadcast, prefilter_by_keys
from tillstone.operators.lookups import lookup
from tillstone.schema import (
    BOOLEAN,
    CORE_FEATURES,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    UNKNOWN,
    columns,
    get_feature_types,
)
from tillstone.sources.batch_tables import AppendTable, KeyedTable
from tillstone.streaming.job import StreamingJob, deduplicate_stream
from tillstone.workspace import materialize

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

RESPONSE_FEATURES = (*CORE_FEATURES, "snapshot_date")

_RESPONSE_SCHEMA = columns(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    customer_id=STRING,
    found=BOOLEAN,
    **get_feature_types(*RESPONSE_FEATURES),
)
_WINDOW_KEY = ["window_start", "caller"]
_WINDOW_SCHEMA = columns(
    window_start=TIMESTAMP_NTZ, caller=STRING, total=LONG, found=LONG
)


def materialize_features(snapshot_df: DataFrame) -> DataFrame:
    """Checkpoint the columns the streams need, so rebuilding the snapshot cannot delete files they are reading."""
    return materialize(snapshot_df.select("customer_id", *RESPONSE_FEATURES))


@dataclass(frozen=True)
class _LookupJob(StreamingJob):
    """Base class for jobs that join requests to ``features``, a materialized table with one row per served ID."""

    features: DataFrame

    @cached_property
    def _features_fit(self) -> bool:
        return fits_broadcast(self.features)

    def _answer(self, batch_df: DataFrame) -> DataFrame:
        if self._features_fit:
            return lookup(batch_df, self.features, fits=True)
        requests_df = materialize(batch_df)
        [filtered_features_df] = prefilter_by_keys(
            requests_df.select("customer_id"), self.features
        )
        return lookup(requests_df, filtered_features_df, fits=False)


class RequestEnrichment(_LookupJob):
    """Appends one response per request, using the ``features`` captured at startup by :func:`materialize_features`."""

    @property
    def table(self) -> AppendTable:
        """Output table of lookup responses."""
        return self._append_table("answers", _RESPONSE_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            source_df.select("request_id", "requested_at", "customer_id")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self._answer(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class HitRateMonitor(_LookupJob):
    """Tracks the lookup hit rate per caller over sliding 24-hour windows. ``features`` needs only the served IDs."""

    @property
    def table(self) -> KeyedTable:
        """Output table of request and hit counts per window and caller."""
        return self._keyed_table("windows", _WINDOW_SCHEMA, *_WINDOW_KEY)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(source_df).fillna({"caller": UNKNOWN})

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            self._answer(batch_df)
            .groupBy(
                window("requested_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                    "window_start"
                ),
                "caller",
            )
            .agg(count("*").alias("new_total"), count_if("found").alias("new_found"))
        )
        merged_df = batch_counts_df.join(
            self.table.read(before=batch_id), _WINDOW_KEY, "left"
        ).fillna(0, ["total", "found"])
        updated_counts = {
            name: col(name) + col(f"new_{name}") for name in ("total", "found")
        }
        self.table.upsert(merged_df.withColumns(updated_counts), batch_id)

    def read(self) -> DataFrame:
        total, found = col("total"), col("found")
        return self.table.read().withColumns(
            {"not_found": total - found, "hit_rate": found / total}
        )
