"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

import os
import random

import pytest

from tests.builders import (
    HEADER,
    at,
    collect_column,
    make_invoice_line,
    collect_tuples,
    write_export,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_tables_equal
from tests.faults import stopped_at
from tests.odd_tables import generate_edge_case_tables, write_tables
from tillstone.plans.ingest import ingest_exports, read_purchases
from tillstone.queries import streams_sql
from tillstone.queries.features import customer_features
from tillstone.sources import files
from tillstone.sources.tables import stream_path
from tillstone.streaming.customers import LiveSegments, OnlineFeatures
from tillstone.streaming.exports import ExportLoader, watch_folder
from tillstone.streaming.job import STATE_SETTINGS
from tillstone.streaming.lapses import LapseAlerts
from tillstone.streaming.requests import (
    HitRateMonitor,
    RequestEnrichment,
    materialize_features,
)
from tillstone.streaming.sales import DailyRevenue, LineDeduplicator


@pytest.fixture(scope="module")
def shuffled_tables(tmp_path_factory):
    tables = {
        name: random.Random(2).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("shuffled"), tables, files=3)


def stream_one_file_per_batch(spark, data_dir, table_name="invoice_lines"):
    return stream_path(
        spark, str(data_dir / f"{table_name}.parquet"), table_name, bytes_per_batch=1
    )


def process_next_file(job, data_dir, *lines):
    """Write the invoice lines to a new source file, process it and return the job's result."""
    table_path = data_dir / "invoice_lines.parquet"
    write_table(
        table_path / f"{len(list(table_path.glob('*')))}.parquet",
        "invoice_lines",
        lines,
    )
    return job.catch_up(stream_one_file_per_batch(job.spark, data_dir))


@pytest.mark.parametrize(
    ("job_type", "last_write", "statement"),
    [
        pytest.param(
            OnlineFeatures,
            "online_features/changes",
            streams_sql.STREAM_CUSTOMER_FEATURES,
            id="features",
        ),
        pytest.param(
            LiveSegments,
            "segment_moves/changes",
            streams_sql.STREAM_SEGMENTS,
            id="segments",
        ),
        pytest.param(
            DailyRevenue,
            "daily_revenue/changes",
            streams_sql.STREAM_DAILY_REVENUE,
            id="revenue",
        ),
        pytest.param(
            LineDeduplicator,
            "unique_lines",
            streams_sql.STREAM_UNIQUE_LINES,
            id="unique",
        ),
        pytest.param(
            LapseAlerts, "alerts/changes", streams_sql.STREAM_LAPSE_ALERTS, id="lapses"
        ),
    ],
)
def test_line_streams_match_batch_result_after_restart(
    spark, tmp_path, shuffled_tables, job_type, last_write, statement
):
    job = job_type(spark, str(tmp_path))
    with stopped_at(files, "touch", f"{last_write}/batch=1"):
        job.catch_up(stream_one_file_per_batch(spark, shuffled_tables))
    assert_matches_sql(
        job.catch_up(stream_one_file_per_batch(spark, shuffled_tables)),
        statement,
        shuffled_tables,
    )


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            RequestEnrichment, streams_sql.STREAM_FEATURE_LOOKUP, id="answers"
        ),
        pytest.param(HitRateMonitor, streams_sql.STREAM_LOOKUP_HIT_RATE, id="hit-rate"),
    ],
)
def test_request_streams_recover_from_failure_after_write(
    spark, tmp_path, shuffled_tables, job_type, statement
):
    class FailingJob(job_type):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped for the test")

    features_df = materialize_features(customer_features(spark, str(shuffled_tables)))
    requests_df = stream_one_file_per_batch(spark, shuffled_tables, "lookup_requests")
    with pytest.raises(Exception, match="stopped for the test"):
        FailingJob(spark, str(tmp_path), features_df).catch_up(requests_df)
    assert_matches_sql(
        job_type(spark, str(tmp_path), features_df).catch_up(requests_df),
        statement,
        shuffled_tables,
    )


def test_lapse_alerts_match_batch_result_without_broadcast(
    cluster_like, tmp_path, shuffled_tables
):
    alerts_df = LapseAlerts(cluster_like, str(tmp_path)).catch_up(
        stream_one_file_per_batch(cluster_like, shuffled_tables)
    )
    assert_matches_sql(alerts_df, streams_sql.STREAM_LAPSE_ALERTS, shuffled_tables)


def test_alerts_are_opened_closed_and_withdrawn(spark, tmp_path):
    job = LapseAlerts(spark, str(tmp_path / "job"))
    purchase_ts = at("2024-01-01")
    lapse_ts = at("2024-03-31")
    assert process_next_file(
        job,
        tmp_path,
        make_invoice_line(invoice_ts=purchase_ts),
        make_invoice_line(customer_id=2.0, invoice_ts=lapse_ts),
    ).isEmpty()
    line_after_lapse = make_invoice_line(customer_id=2.0, invoice_ts="2024-04-01")
    assert collect_tuples(process_next_file(job, tmp_path, line_after_lapse)) == [
        ("1", purchase_ts, lapse_ts, None)
    ]
    assert collect_tuples(
        process_next_file(job, tmp_path, make_invoice_line(invoice_ts="2024-05-01"))
    ) == [("1", purchase_ts, lapse_ts, at("2024-05-01"))]
    assert process_next_file(
        job, tmp_path, make_invoice_line(invoice_ts="2024-03-01")
    ).isEmpty()
    assert collect_column(
        job.alerts.changes.read_batches(range(4)), "withdrawn", "batch"
    ) == [False, False, True]


def test_change_feed_includes_segment_changes_caused_by_other_customers(
    spark, tmp_path
):
    job = LiveSegments(spark, str(tmp_path / "job"))
    process_next_file(job, tmp_path, make_invoice_line())
    process_next_file(
        job, tmp_path, make_invoice_line(customer_id=2.0, invoice_ts="2024-06-01")
    )
    assert collect_tuples(job.moves.changes.read_batches([1])) == [
        ("1", "At Risk", "Lost", 1),
        ("2", None, "Champions", 1),
    ]


def test_online_features_upsert_only_batch_customers_and_preserve_session_config(
    spark, tmp_path
):
    job = OnlineFeatures(spark, str(tmp_path / "job"))
    process_next_file(
        job, tmp_path, make_invoice_line(), make_invoice_line(customer_id=2.0)
    )
    process_next_file(job, tmp_path, make_invoice_line())
    assert collect_tuples(
        job.table.changes.read_batches([1]), "customer_id", "frequency", "monetary"
    ) == [("1", 1, 4.0)]
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_each_export_is_loaded_once_regardless_of_modification_time(
    spark, tmp_path, store
):
    landing_dir = tmp_path / "inbox"
    job = ExportLoader(spark, str(tmp_path / "job"))
    sale = "1,A,CRÈME,2,2024-03-05 14:07:00,1.5,7.0,Aldermark"
    # The record with an unclosed quote is synthetic test data.
    write_export(landing_dir / "a [1].csv", HEADER, sale, sale, "C" + sale, '1,"open')
    job.catch_up(watch_folder(spark, str(landing_dir)))
    os.utime(write_export(landing_dir / "b.csv", HEADER, sale), (10**9, 10**9))
    with stopped_at(files, "touch", "ingest_log"):
        job.catch_up(watch_folder(spark, str(landing_dir)))

    ingest_log_df = job.catch_up(watch_folder(spark, str(landing_dir)))
    assert collect_tuples(ingest_log_df) == [
        ("a [1].csv", 4, 1, 1, 2, 6.0),
        ("b.csv", 1, 0, 0, 1, 3.0),
    ]
    assert collect_column(job.quarantine.read(), "raw_line") == ['1,"open']
    ingest_exports(str(landing_dir), store)
    assert_tables_equal(job.purchases.read(), read_purchases(store))


def test_large_amounts_sum_exactly_across_batches(spark, tmp_path):
    job = OnlineFeatures(spark, str(tmp_path / "job"))
    # Synthetic data entry error: a barcode entered as the quantity.
    process_next_file(job, tmp_path, make_invoice_line(quantity=10**12, price=5000.0))
    assert collect_column(
        process_next_file(job, tmp_path, make_invoice_line(price=4096.0)), "monetary"
    ) == [5e15 + 4096]
