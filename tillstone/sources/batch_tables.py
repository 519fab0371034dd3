"""Parquet tables with exactly-once batch writes, for streaming and incremental jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructField, StructType

from tillstone.schema import LONG
from tillstone.sources import files
from tillstone.workspace import create_literal_table

BATCH_COLUMN = "batch"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class AppendTable:
    """A table with one ``batch=<id>`` partition per batch.

    A batch is visible only once its commit marker exists, so partial writes are never read. Writes
    are idempotent: reusing a batch ID overwrites that batch instead of duplicating it.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, then its commit marker."""
        self._write(df.select(*self.schema.names), self.path(batch_id))
        files.touch(self.spark, f"{self.path(batch_id)}/{_COMPLETE}")

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._newest_first(after, before))[::-1]

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return next(self._newest_first(None, before), None)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH_COLUMN, LONG)])
        if not batch_ids:
            return create_literal_table(self.spark, [], schema)
        paths = [files.escape_glob(self.path(batch_id)) for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def size_of(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            files.size_of(self.spark, self.path(batch_id)) for batch_id in batch_ids
        )

    def path(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def _newest_first(self, after: int | None, before: int | None) -> Iterator[int]:
        for batch_id in sorted(
            map(
                int, files.list_partition_values(self.spark, self.folder, BATCH_COLUMN)
            ),
            reverse=True,
        ):
            in_range = (after is None or batch_id > after) and (
                before is None or batch_id < before
            )
            if in_range and files.find_first_file(
                self.spark, self.path(batch_id), _COMPLETE
            ):
                yield batch_id


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only the changed rows.

    The batches also serve as the change feed. Reads merge the latest compacted snapshot with the delta
    batches after it. Every ``compact_every`` batches, the table is compacted if the deltas have reached
    half the size of that snapshot, which keeps compaction cost proportional to the changes. Batches
    never modify earlier ones, so the table stays readable if a writer is interrupted.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: tuple[str, ...]
    compact_every: int = 16

    @property
    def changes(self) -> AppendTable:
        """The change feed: the rows that each batch inserted or updated."""
        return AppendTable(self.spark, f"{self.folder}/changes", self.schema)

    @property
    def _compacted(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/compacted", self.schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Only the latest batch may be replayed."""
        if self.changes.batches(after=batch_id):
            raise ValueError(
                f"{self.folder} already holds a batch later than {batch_id}"
            )
        base_ids, delta_ids = self._parts(before=batch_id)
        is_compaction_due = delta_ids and len(delta_ids) % self.compact_every == 0
        if is_compaction_due and 2 * self.changes.size_of(
            delta_ids
        ) >= self._compacted.size_of(base_ids):
            self._compacted.append(self.read(before=batch_id), delta_ids[-1])
        self.changes.append(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, considering only batches earlier than ``before`` if given."""
        base_ids, delta_ids = self._parts(before)
        df = self._read_parts(base_ids, delta_ids)
        if len(base_ids) + len(delta_ids) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(desc(BATCH_COLUMN))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*self.schema.names)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` plus some superseded versions, each with its ``batch``, without a shuffle."""
        return self._read_parts(*self._parts(before))

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest compacted snapshot, if any, and of the deltas after it."""
        base_id = self._compacted.last_batch(before)
        return [] if base_id is None else [base_id], self.changes.batches(
            base_id, before
        )

    def _read_parts(self, base_ids: list[int], delta_ids: list[int]) -> DataFrame:
        changes_df = self.changes.read_batches(delta_ids)
        return (
            changes_df.unionByName(self._compacted.read_batches(base_ids))
            if base_ids
            else changes_df
        )
