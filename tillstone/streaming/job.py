"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstone.session import defaults_applied
from tillstone.sources.batch_tables import AppendTable, KeyedTable

# There is no watermark, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, *, by_digest: bool = False) -> DataFrame:
    """Keep the first occurrence of each row. Use ``by_digest`` for wide rows to store only a hash in state.

    Spark's streaming deduplication has no partial aggregation, so all duplicates of a row would go to
    one task. To limit skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    partially_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if not by_digest:
        return partially_deduped_df.dropDuplicates()
    # Cast to string first because to_json would reduce timestamps to millisecond precision.
    row_json = to_json(array(*[col(name).cast("string") for name in stream_df.columns]))
    return (
        partially_deduped_df.withColumn("_digest", unhex(sha2(row_json, 256)))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under ``folder`` on shared storage.

    On restart, Spark replays the uncommitted batch with the same ID and rows. Writes are idempotent:
    every job computes a batch's output from the table state before that batch and writes it under the
    batch ID, so a retry overwrites the previous attempt.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. By default, process all available data and stop."""
        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # The query copies the session config on start, so the original config can be restored immediately.
        with defaults_applied(self.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(source_df).awaitTermination()
        return self.read()

    def _append_table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def _keyed_table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)
