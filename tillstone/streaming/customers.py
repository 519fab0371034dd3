"""Per-customer features and segments, updated incrementally from a stream of raw invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null

from tillstone.functions.dates import moment_literal
from tillstone.operators.cleaning import clean_transactions
from tillstone.operators.scoring import rfm_segments
from tillstone.operators.totals import (
    RFM_COUNTERS,
    line_totals,
    member_counts,
    members,
    totals_schema,
)
from tillstone.operators.views import latest_purchase, spend_features, with_rfm
from tillstone.schema import (
    SCORE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    columns,
    get_feature_types,
)
from tillstone.sources.batch_tables import KeyedTable
from tillstone.sources.store import SnapshotStore
from tillstone.streaming.job import StreamingJob, deduplicate_stream
from tillstone.workspace import create_literal_table, materialize

SEGMENTS_VIEW = "customer_segments"

_ONLINE_SCHEMA = columns(
    customer_id=STRING,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
    **get_feature_types(
        "frequency",
        "monetary",
        "avg_order_value",
        "max_order_value",
        "total_items",
        "unique_products",
    ),
)
_SCORED_SCHEMA = columns(
    **get_feature_types("customer_id", "snapshot_date", *SCORE_COLUMNS)
)
_TRANSITION_SCHEMA = columns(
    customer_id=STRING, previous_segment=STRING, segment=STRING
)


def _aggregate_streaming_totals(
    raw_df: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Compute the same per-customer totals as the batch build, as a streaming aggregation.

    The state store holds one small entry per customer and one per distinct counted value, so entry size
    does not grow with a customer's history.
    """
    lines_df = clean_transactions(raw_df)
    combined_df = lines_df.unionByName(
        deduplicate_stream(members(lines_df, counters)), allowMissingColumns=True
    )
    return combined_df.groupBy("customer_id").agg(
        *line_totals(), *member_counts(counters)
    )


class OnlineFeatures(StreamingJob):
    """Upserts cumulative features for the customers in each micro-batch into an online table."""

    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        """The online feature table."""
        return self._keyed_table("online_features", _ONLINE_SCHEMA, "customer_id")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return _aggregate_streaming_totals(
            source_df, ["frequency", "unique_products"]
        ).withColumns(spend_features())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveSegments(StreamingJob):
    """Rescores all customers after each micro-batch, publishes the scores, and records segment transitions."""

    output_mode = "update"

    @property
    def moves(self) -> KeyedTable:
        """The latest segment transition per customer. The change feed lists every transition by batch."""
        return self._keyed_table("segment_moves", _TRANSITION_SCHEMA, "customer_id")

    @property
    def _totals(self) -> KeyedTable:
        return self._keyed_table("totals", totals_schema(RFM_COUNTERS), "customer_id")

    @property
    def _store(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.folder)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return _aggregate_streaming_totals(source_df, RFM_COUNTERS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df, batch_id)
        totals_df = materialize(self._totals.read())
        as_of_ts = latest_purchase(totals_df)
        scored_df = rfm_segments(with_rfm(totals_df, moment_literal(as_of_ts))).select(
            *_SCORED_SCHEMA.names
        )
        self._store.write(
            SEGMENTS_VIEW, scored_df, as_of_ts.date() if as_of_ts else None
        )
        previous_df = self.moves.read(before=batch_id).select(
            "customer_id", col("segment").alias("previous_segment")
        )
        joined_df = scored_df.join(previous_df, "customer_id", "left")
        self.moves.upsert(
            joined_df.filter(~equal_null("segment", "previous_segment")), batch_id
        )

    def read(self) -> DataFrame:
        if not self._store.dates(SEGMENTS_VIEW):
            return create_literal_table(self.spark, [], _SCORED_SCHEMA)
        return self._store.read_latest(SEGMENTS_VIEW).select(*_SCORED_SCHEMA.names)
