"""Jobs that ingest, clean and audit the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillstone.operators import audits, cleaning, point_in_time
from tillstone.plans.ingest import (
    ingest_exports,
    quarantine_rejected_lines,
    read_purchases,
)
from tillstone.plans.recovery import replay_quarantine
from tillstone.queries.inputs import (
    clean_lines,
    create_empty_store,
    export_folder,
    raw_lines,
)
from tillstone.schema import LINE_COLUMNS
from tillstone.sources.exports import ExportFormat, read_exports

# Timestamp formats used by the branches' point-of-sale systems.
TILL_FORMATS = ExportFormat(
    ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm", "M/d/yyyy H:mm")
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed raw lines, flagging malformed records."""
    records = read_exports(spark, export_folder(spark, data_dir))
    return records.select(
        "file_name", *LINE_COLUMNS, isnotnull("defect").alias("malformed")
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the purchase table, quarantining malformed records, and return the table."""
    store = create_empty_store(spark)
    ingest_exports(export_folder(spark, data_dir), store)
    return read_purchases(store)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, then reprocess quarantined records with extra timestamp formats to recover purchases."""
    store = create_empty_store(spark)
    ingest_exports(export_folder(spark, data_dir), store)
    return replay_quarantine(store, TILL_FORMATS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchase lines for known customers, with revenue and date part columns."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of line counts, customers, revenue, date range and countries to sanity-check a load."""
    return audits.ingest_profile(raw_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw lines by load month and cleaning outcome, and quarantine the rejected lines."""
    raw_df = raw_lines(spark, data_dir)
    quarantine_rejected_lines(raw_df, create_empty_store(spark))
    return audits.cleaning_audit(raw_df)


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or dates, which distorts frequency."""
    return audits.invoice_conflicts(clean_lines(spark, data_dir))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate lines, which the build retains, affect each customer's spend and segment."""
    return audits.repeated_line_impact(clean_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to its most likely original purchase."""
    return point_in_time.match_cancellations(raw_lines(spark, data_dir))
