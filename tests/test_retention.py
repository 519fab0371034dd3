"""Test that retention identifies expired customers, purges all their data and preserves all other rows."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    HEADER,
    collect_column,
    make_invoice_line,
    purchases,
    raw_lines,
    stages_run,
    collect_tuples,
    write_export,
)
from tillstone.cli import main
from tillstone.plans.backfill import POINT_IN_TIME, backfill
from tillstone.plans.build import build_store, build_views
from tillstone.plans.ingest import (
    MALFORMED_RECORDS,
    PURCHASES,
    quarantine_rejected_lines,
    read_purchases,
)
from tillstone.plans.refresh import IncrementalRefresh
from tillstone.plans.retention import (
    PurgeReport,
    StalePurchasesError,
    expired_customers,
    purge_expired,
)
from tillstone.schema import FEATURES_VIEW
from tillstone.sources.store import SnapshotNotFoundError, SnapshotStore
from tillstone.workspace import create_literal_table

# Customer 2 is one minute past the 365-day retention period; customer 3 is exactly on the boundary.
LINES = [
    *[make_invoice_line(customer_id=1.0, invoice_ts="2024-02-10 10:00")] * 2,
    make_invoice_line(customer_id=2.0, invoice_ts="2022-12-24 10:00"),
    make_invoice_line(customer_id=2.0, invoice_ts="2023-02-10 09:59"),
    make_invoice_line(customer_id=2.0, invoice_ts=None),
    make_invoice_line(customer_id=3.0, invoice_ts="2023-02-10 10:00"),
    make_invoice_line(customer_id=4.0, invoice_ts=None),
]


def list_data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def collect_stored_customer_ids(store):
    rows = (
        row
        for path in list_data_files(store)
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    return {int(row["customer_id"]) for row in rows if row.get("customer_id")}


def test_only_customers_past_retention_period_expire(spark):
    assert collect_column(
        expired_customers(purchases(spark, LINES)), "customer_id"
    ) == ["2"]
    assert collect_column(
        expired_customers(purchases(spark, LINES), 0), "customer_id"
    ) == ["2", "3"]
    with pytest.raises(ValueError, match="-1 days"):
        expired_customers(purchases(spark, LINES), -1)


def test_purge_interrupted_during_overwrite_resumes_without_data_loss(
    cluster_like, tmp_path
):
    store = SnapshotStore(cluster_like, str(tmp_path / "store"))
    store.write(PURCHASES, purchases(cluster_like, LINES))
    backfill(read_purchases(store), store, "2023-02", "2023-03")
    expected_history = collect_tuples(
        store.read_history(FEATURES_VIEW).filter("customer_id != '2'")
    )

    def delete_files_and_fail(self, view, rows, snapshot_date):
        for path in Path(self.path(view, snapshot_date)).iterdir():
            path.unlink()
        raise OSError("stopped for the test")

    with patch.object(SnapshotStore, "write", delete_files_and_fail), pytest.raises(
        OSError
    ):
        purge_expired(store)
    assert purge_expired(store) == PurgeReport(expired_customers=1, rewritten_parts=1)
    assert collect_tuples(store.read_history(FEATURES_VIEW)) == expected_history
    assert collect_column(read_purchases(store), "customer_id") == ["1", "1", "3", "4"]
    assert store.dates(FEATURES_VIEW, POINT_IN_TIME) == [
        date(2023, 2, 1),
        date(2023, 3, 1),
    ]
    assert collect_stored_customer_ids(store) == {1, 3, 4}

    files_before = list_data_files(store)
    assert purge_expired(store) == PurgeReport(0, 0)
    assert list_data_files(store) == files_before


def test_purge_covers_quarantine_and_refresh_state_and_retains_returning_customers(
    spark, store, tmp_path
):
    # The last two records are intentionally malformed.
    buyers = [
        ("2022-01-05 10:00:00", 7),
        ("2022-01-05 10:00:00", 8),
        ("noon", 7.0),
        ("noon", 8.0),
    ]
    records = [
        f"1,A,TRAY,1,{timestamp},2.0,{customer_id},Aldermark"
        for timestamp, customer_id in buyers
    ]
    build_store(
        write_export(tmp_path / "sales.csv", HEADER, *records), store, refreshable=True
    )
    quarantine_rejected_lines(
        raw_lines(spark, [make_invoice_line(customer_id=7.5, quantity=0)]), store
    )
    refresh = IncrementalRefresh(store)
    refresh.apply(purchases(spark, [make_invoice_line(customer_id=8.0)]), 0)

    assert main(["purge", "--store", store.root, "--retention-days", "400"]) == 0
    assert collect_stored_customer_ids(store) == {8}
    assert collect_column(store.read(MALFORMED_RECORDS), "raw_line") == records[3:]

    refresh.apply(
        purchases(
            spark,
            [make_invoice_line(customer_id=7.0), make_invoice_line(customer_id=8.0)],
        ),
        1,
    )
    served = collect_tuples(
        store.read_latest(FEATURES_VIEW),
        "customer_id",
        "frequency",
        "unique_products",
        "monetary",
    )
    assert served == [("7", 1, 1, 2.0), ("8", 2, 1, 6.0)]


def test_purge_aborts_without_changes_if_purchases_are_missing_or_stale(spark, store):
    build_views(
        purchases(spark, [*LINES, make_invoice_line(customer_id=2.0)]),
        store,
        merged_only=True,
    )
    with pytest.raises(SnapshotNotFoundError):
        purge_expired(store)
    store.write(PURCHASES, purchases(spark, LINES))
    files_before = list_data_files(store)
    with pytest.raises(StalePurchasesError):
        purge_expired(store)
    assert list_data_files(store) == files_before


def make_features_df(spark, *customer_ids):
    return create_literal_table(
        spark,
        [(key, 900) for key in customer_ids],
        "customer_id string, recency_days long",
    )


def test_purge_batches_snapshots_and_avoids_redundant_scans(spark, store):
    months = [date(2024, month, 1) for month in range(1, 7)]
    store.write(PURCHASES, purchases(spark, LINES))
    for month in months:
        store.write(FEATURES_VIEW, make_features_df(spark, "1", "2"), month)
    with stages_run(spark) as stages:
        assert purge_expired(store) == PurgeReport(1, len(months) + 1)
    # Purchases and history are each scanned twice: once to decide what to purge and once to filter.
    # Each rewritten partition is then read back from the journal.
    assert sum(stage.inputRecords() > 0 for stage in stages) == 2 + 2 + len(months) + 1


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_purge_preserves_schema_and_unexpired_rows_of_edge_case_snapshots(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    store = SnapshotStore(spark, str(tmp_path / "store [1]"))
    with_duplicates, all_expired, with_extra_column, unaffected = (
        date(2024, month, 1) for month in (1, 2, 3, 4)
    )
    snapshots = {
        None: make_features_df(spark, "2", "3"),
        with_duplicates: make_features_df(spark, "1", "1", "2", "2", None),
        all_expired: make_features_df(spark, "2"),
        with_extra_column: make_features_df(spark, "1", "2").selectExpr(
            "7 AS run_id", "*"
        ),
        unaffected: make_features_df(spark, "1", None),
    }
    store.write(PURCHASES, purchases(spark, LINES))
    for day, df in snapshots.items():
        store.write(FEATURES_VIEW, df, day)
    unaffected_files = set(store.read(FEATURES_VIEW, unaffected).inputFiles())
    conf_before = spark.conf.getAll

    assert purge_expired(store) == PurgeReport(1, 5)
    for day, df in snapshots.items():
        actual = store.read(FEATURES_VIEW, day).drop("snapshot_date")
        expected = df.filter("NOT customer_id <=> '2'")
        assert (actual.dtypes, collect_tuples(actual)) == (
            expected.dtypes,
            collect_tuples(expected),
        )
    assert set(store.read(FEATURES_VIEW, unaffected).inputFiles()) == unaffected_files
    assert collect_stored_customer_ids(store) == {1, 3, 4}
    assert spark.conf.getAll == conf_before


def test_expired_lines_with_null_customer_id_cause_no_rewrite(spark, store):
    store.write(PURCHASES, purchases(spark, LINES).replace("2", None, "customer_id"))
    files_before = list_data_files(store)
    assert purge_expired(store) == PurgeReport(1, 0)
    assert list_data_files(store) == files_before
