"""Reprocess quarantined CSV records and append the recovered purchases to the purchases table."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    sha2,
    to_json,
    when,
)

from tillstone.operators.cleaning import clean_transactions, customer_key, is_purchase
from tillstone.operators.joins import skew_safe_join, count_up_to
from tillstone.plans.ingest import (
    MALFORMED_RECORDS,
    PURCHASES,
    malformed_records,
    read_purchases,
)
from tillstone.schema import LINE_COLUMNS
from tillstone.sources.exports import ExportFormat, parse_records
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import materialize

REREAD_RECORDS = "reread_records"
RECOVERED_LINES = "recovered_lines"


def _line_key() -> Column:
    serialized = to_json(
        array(*[col(name).cast("string") for name in ("file_name", *LINE_COLUMNS)])
    )
    return sha2(serialized, 256).alias("line_key")


def _with_stored_counts(lines: DataFrame, store: SnapshotStore) -> DataFrame:
    """Add each line's count in the purchases table as ``stored``. ``lines`` must be distinct and materialized."""
    matches = skew_safe_join(
        read_purchases(store).select(_line_key()),
        lines.select("line_key"),
        ["line_key"],
        "left_semi",
    )
    stored_counts = matches.groupBy("line_key").agg(count("*").alias("stored"))
    return lines.join(stored_counts, "line_key", "left").fillna(0, "stored")


def _plan_recovery(store: SnapshotStore, form: ExportFormat) -> None:
    """Stage the reparsed records, and each recovered line with its target row count in the purchases table."""
    store.write(REREAD_RECORDS, parse_records(store.read(MALFORMED_RECORDS), form))
    recovered_df = clean_transactions(store.read(REREAD_RECORDS), keep=["file_name"])
    counts = _with_stored_counts(
        materialize(recovered_df.groupBy(*recovered_df.columns, _line_key()).count()),
        store,
    )
    store.write(
        RECOVERED_LINES,
        counts.withColumn("wanted", col("stored") + col("count")).drop("stored"),
    )


def replay_quarantine(store: SnapshotStore, form: ExportFormat) -> DataFrame:
    """Reprocess the quarantined records from the latest load, and return each record's ``outcome``.

    The outcome is "recovered" for a valid purchase, "dropped" if the record parses but cleaning rejects it, and
    "malformed" if it stays in quarantine. The recovery plan is persisted first and only missing rows are appended,
    so a retry after a failure resumes that plan without losing or duplicating lines.
    """

    def has_marker(marker: str) -> bool:
        return bool(store.dates(PURCHASES, marker))

    replay_id = next(
        f"REPLAY_{index}"
        for index in itertools.count()
        if not has_marker(f"REPLAY_{index}_DONE")
    )
    if has_marker(f"{replay_id}_PLANNED"):
        counts = _with_stored_counts(store.read(RECOVERED_LINES), store)
        plan_df = materialize(counts.withColumn("lacking", expr("wanted - stored")))
    else:
        _plan_recovery(store, form)
        store.mark(PURCHASES, None, f"{replay_id}_PLANNED")
        # No rows from a new plan have been appended yet, so there is no need to recount the table.
        plan_df = store.read(RECOVERED_LINES).withColumnRenamed("count", "lacking")

    missing_df = count_up_to(plan_df, "lacking", "copy")
    missing_df.select(read_purchases(store).columns).write.mode("append").parquet(
        store.path(PURCHASES, None)
    )
    records = store.read(REREAD_RECORDS)
    store.write(MALFORMED_RECORDS, malformed_records(records))
    store.mark(PURCHASES, None, f"{replay_id}_DONE")

    outcome = (
        when(isnotnull("defect"), "malformed")
        .when(is_purchase(), "recovered")
        .otherwise("dropped")
    )
    derived_exprs = {
        "customer_id": customer_key(),
        "revenue": col("quantity") * col("price"),
    }
    detail_columns = ("time_format", "invoice", "customer_id", "invoice_ts", "revenue")
    detail_exprs = [
        when(is_purchase(), derived_exprs.get(name, col(name))).alias(name)
        for name in detail_columns
    ]
    return records.select(
        "file_name", "raw_line", outcome.alias("outcome"), *detail_exprs
    )
