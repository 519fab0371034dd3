"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on application exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        if not folder:
            folder = files.make_temporary_folder(
                spark, tempfile.gettempdir(), f"tillstone-{uuid.uuid4().hex}"
            )
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder on shared storage that is deleted on application exit."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet and read them back.

    Useful for wide results, which benefit from column pruning, and in loops: the planner sees the
    table's actual size, whereas a checkpoint keeps a size estimate that is squared by every self-join.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use task slots that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
