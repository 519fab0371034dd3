"""Input helpers and the reporting calendar shared by the built-in jobs."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstone.functions.dates import moment_literal, month_starts
from tillstone.operators.cleaning import clean_transactions
from tillstone.plans.build import build_views
from tillstone.plans.replay import replay_builds
from tillstone.sources.exports import restore_exports
from tillstone.sources.store import SnapshotStore
from tillstone.sources.tables import read_path, stream_path
from tillstone.workspace import create_scratch_folder

FIRST_MONTH, LAST_MONTH = "2024-01", "2024-12"
MONTHS = month_starts(FIRST_MONTH, LAST_MONTH)
JANUARY, JULY, AUGUST, OCTOBER, DECEMBER = (
    MONTHS[month - 1] for month in (1, 7, 8, 10, 12)
)

KEEP_DIR_CONFIG_KEY = "spark.tillstone.keepDir"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return read_path(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Like :func:`read_table`, but read the table's files as a streaming DataFrame."""
    return stream_path(spark, f"{data_dir}/{table_name}.parquet", table_name)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines, keeping only valid purchases."""
    return clean_transactions(raw_lines(spark, data_dir))


def read_lines_loaded_between(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read the purchases loaded between ``since`` (inclusive) and ``before`` (exclusive)."""
    raw_df = raw_lines(spark, data_dir)
    if since:
        raw_df = raw_df.filter(col("loaded_at") >= moment_literal(since))
    if before:
        raw_df = raw_df.filter(col("loaded_at") < moment_literal(before))
    return clean_transactions(raw_df)


def export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in the ``export_lines`` table to a scratch folder and return its path."""
    folder = f"{create_scratch_folder(spark, 'exports')}/files"
    restore_exports(read_table(spark, data_dir, "export_lines"), folder)
    return folder


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new job output path under ``spark.tillstone.keepDir`` if set, otherwise a scratch folder."""
    keep_dir = spark.conf.get(KEEP_DIR_CONFIG_KEY, None)
    if not keep_dir:
        return create_scratch_folder(spark, prefix)
    folder = f"{keep_dir}/{prefix}-{uuid.uuid4().hex}"
    log.info("Keeping the %s in %s", prefix, folder)
    return folder


def create_empty_store(spark: SparkSession) -> SnapshotStore:
    """Create an empty store in a new folder from :func:`create_output_folder`."""
    return SnapshotStore(spark, create_output_folder(spark, "store"))


def create_serving_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """Create a store containing the feature view built from all invoice lines."""
    store = create_empty_store(spark)
    build_views(clean_lines(spark, data_dir), store, merged_only=True)
    return store


def create_replayed_store(
    spark: SparkSession, data_dir: str, *, merged_only: bool = True
) -> SnapshotStore:
    """Create a store by replaying the scheduled builds in the ``build_runs`` table."""
    store = create_empty_store(spark)
    replay_builds(
        raw_lines(spark, data_dir),
        read_table(spark, data_dir, "build_runs"),
        store,
        merged_only=merged_only,
    )
    return store
