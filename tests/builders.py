"""Builders for small test inputs. All values are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstone.operators.cleaning import clean_transactions
from tillstone.operators.joins import BROADCAST_SETTING
from tillstone.schema import INPUT_TABLES
from tillstone.workspace import create_literal_table

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_invoice_line(**overrides: object) -> dict:
    """Build a raw invoice line from valid defaults and ``overrides``. Timestamps may be ISO strings."""
    record = {
        "invoice": "100",
        "stock_code": "A",
        "description": "TRAY",
        "quantity": 1,
        "invoice_ts": "2024-03-05 10:00",
        "price": 2.0,
        "customer_id": 1.0,
        "country": "Aldermark",
        "loaded_at": "2024-03-06 02:00",
        **overrides,
    }
    timestamps = {
        name: at(record[name])
        for name in ("invoice_ts", "loaded_at")
        if isinstance(record[name], str)
    }
    return {**record, **timestamps}


def raw_lines(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return create_literal_table(
        spark, [line.values() for line in lines], INPUT_TABLES["invoice_lines"]
    )


def purchases(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return clean_transactions(raw_lines(spark, lines), keep=["loaded_at"])


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
        path,
    )


def write_export(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode("latin-1"))
    return str(path)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[column] for row in df.orderBy(*order_by or [column]).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stage_metrics += [
        jvm_sc.statusStore().lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    ]


def create_session_without_broadcast(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session with size-based broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session
