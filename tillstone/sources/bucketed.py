"""An append-only row set, bucketed so that new rows can be deduplicated without shuffling the stored ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from tillstone.session import shuffle_partitions
from tillstone.sources import files
from tillstone.sources.batch_tables import AppendTable


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The tables are external, so dropping them keeps the files.
    """
    table_name = f"tillstone_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_path(path: str) -> str:
    return "'{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one batch of a :class:`BucketedRowSet`, with one file per bucket."""
    writer = df.repartition(num_buckets, *df.columns).write.bucketBy(
        num_buckets, *df.columns
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=files.qualify_path(df.sparkSession, path),
        )


@dataclass(frozen=True)
class _BucketedAppendTable(AppendTable):
    buckets: int

    def _write(self, df: DataFrame, path: str) -> None:
        write_buckets(df, path, self.buckets)


@dataclass(frozen=True)
class BucketedRowSet:
    """A set of distinct rows without nulls, appended in batches and bucketed by all columns.

    The bucket count is fixed to the shuffle partition count when the first batch is written. Every ``compact_every``
    batches, all rows are compacted into one file per bucket.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    compact_every: int = 32

    def add(
        self, df: DataFrame, batch_id: int, prior_batch_ids: Sequence[int]
    ) -> DataFrame:
        """Deduplicate ``df`` against itself and the prior batches, then write the new rows as a batch and return them."""
        added_table = self._batches("added")
        compacted_table = self._batches("compacted")
        base_ids, delta_ids = self._parts(prior_batch_ids)
        if len(delta_ids) >= self.compact_every:
            compacted_table.append(
                compacted_table.read_batches(base_ids).union(
                    added_table.read_batches(delta_ids)
                ),
                delta_ids[-1],
            )
        with self.unseen(df, prior_batch_ids) as new_df:
            added_table.append(new_df, batch_id)
        return added_table.read_batches([batch_id]).select(*self.schema.names)

    @contextmanager
    def unseen(
        self, df: DataFrame, prior_batch_ids: Sequence[int]
    ) -> Iterator[DataFrame]:
        """Yield the distinct rows of ``df`` not in the prior batches. The result must be consumed inside the context."""
        join_keys = self.schema.names
        added_table = self._batches("added")
        distinct_df = df.select(*self.schema.names).distinct()
        if not prior_batch_ids:
            yield distinct_df
            return
        base_ids, delta_ids = self._parts(prior_batch_ids)
        paths = [
            *map(self._batches("compacted").path, base_ids),
            *map(added_table.path, delta_ids),
        ]
        root, *partition_paths = (
            _quote_path(files.qualify_path(self.spark, path))
            for path in (self.folder, *paths)
        )
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}, part INT) USING parquet PARTITIONED BY (part) "
                f"CLUSTERED BY ({', '.join(join_keys)}) INTO {added_table.buckets} BUCKETS LOCATION {root}"
            )
            partition_specs = " ".join(
                f"PARTITION (part = {index}) LOCATION {path}"
                for index, path in enumerate(partition_paths)
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
            # Only the incoming rows are shuffled and hashed (build side); the stored rows are the streamed side.
            # This requires an outer join, because an anti join can only use its right side as the build side.
            incoming_df = distinct_df.repartition(added_table.buckets, *join_keys).hint(
                "shuffle_hash"
            )
            yield incoming_df.join(
                self.spark.table(table_name), join_keys, "left"
            ).filter(isnull("part")).drop("part")

    def _batches(self, kind: str) -> _BucketedAppendTable:
        existing_counts = files.list_partition_values(
            self.spark, self.folder, "buckets"
        )
        num_buckets = min(existing_counts, default=shuffle_partitions(self.spark))
        return _BucketedAppendTable(
            self.spark,
            f"{self.folder}/buckets={num_buckets}/{kind}",
            self.schema,
            int(num_buckets),
        )

    def _parts(self, batch_ids: Sequence[int]) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest compacted snapshot of the given batches, if any, and of the deltas after it."""
        base_id = (
            self._batches("compacted").last_batch(before=batch_ids[-1] + 1)
            if batch_ids
            else None
        )
        return (
            ([], list(batch_ids))
            if base_id is None
            else ([base_id], [batch_id for batch_id in batch_ids if batch_id > base_id])
        )
