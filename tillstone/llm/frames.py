"""Shared helpers for corpus operators: row keys, staging tables and size-bounded Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillstone.operators.joins import skew_safe_join
from tillstone.session import defaults_applied
from tillstone.sources.files import remove_temporary_folder
from tillstone.workspace import create_scratch_folder

ROW_KEY_COLUMNS = ("key_id", "key_hash")

Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_BYTES = 2 * 2**20

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python holds several copies of it in memory, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}

# Keep row groups small, even with very large rows, so staged tables stay splittable and readers use little memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_STAGING_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def row_key() -> list[Column]:
    """Return a non-null composite key made of the document id and a hash of its text.

    The id stops a large group of duplicate texts from becoming a hot key; the hash distinguishes rows sharing an id.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(-1)).alias(ROW_KEY_COLUMNS[0]),
        xxhash64("text").alias(ROW_KEY_COLUMNS[1]),
    ]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings`` on the row key, nesting the document columns in a ``doc`` struct.

    ``findings`` must be a staged table with at most one row per :func:`row_key`. The struct prevents column
    name collisions between the two sides.
    """
    return skew_safe_join(
        docs.select(struct("*").alias("doc"), *row_key()), findings, ROW_KEY_COLUMNS
    )


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that executor loss does not trigger recomputation.

    This truncates the lineage, so upstream shuffle files are cleaned up immediately. Python workers receive
    batches of about ``ARROW_BATCH_BYTES``. A DataFrame that is already staged is returned unchanged.
    """
    if df in _STAGING_DIRS:
        return df
    spark = df.sparkSession
    staging_dir = create_scratch_folder(spark, "corpus")
    with defaults_applied(spark, _STAGE_SETTINGS):
        df.write.mode("append").options(**_WRITE_OPTIONS).parquet(staging_dir)
    staged_df = spark.read.schema(df.schema).parquet(staging_dir)
    _STAGING_DIRS[staged_df] = staging_dir
    return staged_df


def delete_staged(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`stage`. It must not be read afterwards."""
    remove_temporary_folder(staged_df.sparkSession, _STAGING_DIRS.pop(staged_df))


def make_importable(spark: SparkSession) -> None:
    """Make this library importable by Python workers in local mode. On a cluster, ship it with ``--py-files``."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run a library function with ``mapInArrow``. Workers are reused, so each task releases unused Arrow memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    make_importable(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slice_batches(batches: Batches, col_name: str, target_bytes: int) -> Batches:
    """Split batches into slices with about ``target_bytes`` of ``col_name`` each. Oversized rows are not split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[col_name]).fill_null(0).to_numpy().astype(np.int64)
            + 1
        )
        for start, end in find_run_bounds(
            (np.cumsum(lengths) - lengths) // target_bytes
        ):
            yield batch.slice(start, end - start)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = [*np.flatnonzero(flag_run_starts(values)).tolist(), len(values)]
    return list(zip(boundaries, boundaries[1:], strict=False))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., length - 1 for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must limit the group size."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = int(
            np.flatnonzero(flag_run_starts(combined[key].to_numpy()))[-1]
        )
        buffered = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from buffered
