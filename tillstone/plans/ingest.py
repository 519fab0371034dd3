"""Ingest raw invoice lines into the store and quarantine rejected records."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tillstone.operators.cleaning import (
    KEPT,
    clean_transactions,
    cleaning_outcome,
    customer_key,
    is_purchase,
)
from tillstone.sources import files
from tillstone.sources.exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    has_incomplete_header,
    read_exports,
    read_layouts,
)
from tillstone.sources.store import SNAPSHOT_DATE, SnapshotStore
from tillstone.workspace import run_concurrently, materialize_table

PURCHASES = "purchases"
MALFORMED_RECORDS = "malformed_records"
REJECTED_LINES = "rejected_lines"

log = logging.getLogger(__name__)


class MalformedRecordError(ValueError):
    """Raised in strict mode when a record cannot be parsed or a file cannot be loaded."""


@dataclass(frozen=True)
class IngestReport:
    """Ingestion metrics for one load. Records that are neither malformed nor clean were dropped by cleaning."""

    raw_lines: int
    malformed: int
    clean_lines: int
    customers: int
    revenue: float
    unusable_files: tuple[str, ...] = ()


def malformed_records(records: DataFrame) -> DataFrame:
    """Select the file name, raw text, defect and layout of malformed records, rebalanced to avoid small files."""
    return (
        records.filter(isnotnull("defect"))
        .select("file_name", "raw_line", "defect", "layout")
        .hint("rebalance")
    )


def _report(records: DataFrame) -> IngestReport:
    is_valid = is_purchase()
    metrics = records.agg(
        count("*"),
        count("defect"),
        count_if(is_valid),
        count_distinct(when(is_valid, customer_key())),
        coalesce(F.sum(when(is_valid, col("quantity") * col("price"))), lit(0.0)),
    )
    return IngestReport(*metrics.first())


def _unusable_files(csv_path: str, layouts: DataFrame) -> tuple[str, ...]:
    """List the files that cannot be loaded, each with a reason, including those that Spark silently skips."""
    ignored_paths = files.list_ignored_paths(layouts.sparkSession, csv_path)
    incomplete = sorted(
        row.file_name
        for row in layouts.filter(has_incomplete_header()).select("file_name").collect()
    )
    return (
        *[
            f"{path}: Spark skips names that start with an underscore"
            for path in ignored_paths
        ],
        *[f"{file_name}: incomplete header" for file_name in incomplete],
    )


def ingest_exports(
    csv_path: str,
    store: SnapshotStore,
    *,
    strict: bool = False,
    form: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> IngestReport:
    """Overwrite the purchases table with the clean lines from the exports, and quarantine malformed records.

    In ``strict`` mode a malformed record, or a file that cannot be loaded, fails the load before anything is
    written. Otherwise such files are listed in the report.
    """
    layouts = read_layouts(store.spark, csv_path)
    unusable_files = _unusable_files(csv_path, layouts)
    if strict and unusable_files:
        raise MalformedRecordError(f"Cannot load {unusable_files[0]}")
    records = materialize_table(read_exports(store.spark, csv_path, form, layouts))
    malformed_df = malformed_records(records)
    if strict and (bad_row := malformed_df.first()):
        raise MalformedRecordError(
            f"Cannot read {bad_row.raw_line!r} in {bad_row.file_name}: {bad_row.defect}"
        )
    report, _, _ = run_concurrently(
        store.spark,
        lambda: _report(records),
        lambda: store.write(MALFORMED_RECORDS, malformed_df),
        lambda: store.write(PURCHASES, clean_transactions(records, keep=["file_name"])),
    )
    report = replace(report, unusable_files=unusable_files)
    log.log(
        logging.WARNING if unusable_files else logging.INFO,
        "Loaded %s: %s",
        csv_path,
        report,
    )
    return report


def read_purchases(store: SnapshotStore) -> DataFrame:
    """Read the clean lines from the latest load, including their source ``file_name``."""
    return store.read(PURCHASES).drop(SNAPSHOT_DATE)


def quarantine_rejected_lines(raw_df: DataFrame, store: SnapshotStore) -> None:
    """Write the raw lines rejected by cleaning, with the rejection reason in ``outcome``."""
    store.write(
        REJECTED_LINES,
        raw_df.withColumn("outcome", cleaning_outcome()).filter(col("outcome") != KEPT),
    )
