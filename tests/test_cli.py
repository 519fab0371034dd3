"""End-to-end tests for the CLI."""

import json
from pathlib import Path

import pytest

from tests.builders import HEADER, at, make_invoice_line, write_export, write_table
from tests.comparison import assert_tables_equal
from tillstone.cli import main
from tillstone.queries.catalog import JOBS
from tillstone.queries.inputs import KEEP_DIR_CONFIG_KEY
from tillstone.schema import FEATURES_VIEW, RFM_VIEW, STATS_VIEW
from tillstone.sources.store import SnapshotStore
from tillstone.streaming.exports import ExportLoader
from tillstone.streaming.sales import DailyRevenue


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its parsed JSON output."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def lines_file(tmp_path):
    path = tmp_path / "tables" / "invoice_lines.parquet"
    write_table(
        path,
        "invoice_lines",
        [
            make_invoice_line(),
            make_invoice_line(customer_id=2.0, invoice="2", price=9.0),
        ],
    )
    return path


def test_build_from_exports_and_query(run, spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_args = ["--store", tmp_path / "store"]
    write_export(
        input_dir / "a.csv", HEADER, "1,A,TRAY,2,2024-03-05 14:07:00,1.5,7.0,Aldermark"
    )
    assert (
        run("ingest", "--csv", input_dir, "--strict", *store_args)[0]["clean_lines"]
        == 1
    )
    assert run(
        "build", "--csv", input_dir, "--snapshot", "2024-03-08", *store_args
    ) == [
        {
            "snapshot_date": "2024-03-08",
            "customers": 1,
            "columns": 20,
            "segment_shares": {"At Risk": 100.0},
        }
    ]
    *results, coverage = run("lookup", "8", "7", "7", *store_args)
    assert [result["recency_days"] for result in results] == [None, 2, 2]
    assert coverage == {"total": 3, "found": 2, "not_found": 1}
    assert run("top", "--by", "frequency", *store_args) == [
        {"customer_id": "7", "frequency": 1, "segment": "At Risk", "monetary": 3.0}
    ]
    assert run("segments", *store_args) == [
        {"segment": "At Risk", "customers": 1, "pct": 100.0, "total_customers": 1}
    ]
    assert run("summary", *store_args) == [
        {"customers": 1, "feature_count": 18, "snapshot_date": "2024-03-08"}
    ]
    assert [rule["passed"] for rule in run("validate", *store_args)] == [True] * 5
    run("stream", "exports", "--source", input_dir, "--folder", tmp_path / "loader")
    assert ExportLoader(spark, str(tmp_path / "loader")).purchases.read().count() == 1


def test_refresh_backfill_compare_and_stream(run, spark, tmp_path, lines_file):
    store_args = ["--store", tmp_path / "store"]
    assert run("refresh", "--lines", lines_file, "--instalment", 1, *store_args) == [
        {"snapshot_date": "2024-03-05"}
    ]
    month_args = ["--first-month", "2024-04", "--last-month", "2024-05"]
    assert run("backfill", "--lines", lines_file, *month_args, *store_args) == [
        {"written": ["2024-04-01", "2024-05-01"]}
    ]
    run(
        "build",
        "--lines",
        lines_file,
        "--snapshot",
        "2024-05-04",
        "--store",
        tmp_path / "rebuilt",
    )
    differences = run("compare", "--candidate", tmp_path / "rebuilt", *store_args)
    assert [
        (row["feature"], row["largest_change"]) for row in differences if row["changed"]
    ] == [("recency_days", 3)]

    run(
        "stream",
        "daily-revenue",
        "--source",
        lines_file.parent,
        "--folder",
        tmp_path / "days",
    )
    assert DailyRevenue(spark, str(tmp_path / "days")).read().first().revenue == 11.0
    request = {"request_id": 1, "requested_at": at("2024-06-01"), "customer_id": "2"}
    write_table(tmp_path / "requests" / "0.parquet", "lookup_requests", [request])
    run(
        "stream",
        "answers",
        "--source",
        tmp_path / "requests",
        "--folder",
        tmp_path / "job",
        *store_args,
    )
    assert spark.read.parquet(str(tmp_path / "job" / "answers")).first().monetary == 9.0


def test_screen_and_predict_from_backfilled_store(run, spark, tmp_path, data_root):
    store_args = ["--store", tmp_path]
    lines_args = ["--lines", data_root / "sf0.001" / "invoice_lines.parquet"]
    run(
        "backfill",
        "--first-month",
        "2024-07",
        "--last-month",
        "2024-10",
        *lines_args,
        *store_args,
    )
    [report] = run(
        "predict",
        "churn",
        "--learn-at",
        "2024-07-01",
        "--score-at",
        "2024-10-01",
        *lines_args,
        *store_args,
    )
    customer_count = run("summary", *store_args)[0]["customers"]
    assert spark.read.parquet(report["written"]).count() == customer_count
    [report] = run("screen", *store_args)
    assert 0 < spark.read.parquet(report["written"]).count() < customer_count / 10


def test_run_predefined_job_and_retain_store(run, spark, tmp_path, lines_file, request):
    request.addfinalizer(lambda: spark.conf.unset(KEEP_DIR_CONFIG_KEY))
    run(
        "run",
        "product_features",
        "--data-dir",
        lines_file.parent,
        "--output",
        tmp_path / "out",
        "--keep",
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert list(
        tmp_path.glob("store-*/product_features/snapshot_date=2024-03-05/*.parquet")
    )


def test_user_errors_are_reported_on_one_line(spark, capsys, tmp_path):
    assert main(["summary", "--store", str(tmp_path)]) == 1
    assert (
        main(
            ["build", "--csv", "unused", "--store", str(tmp_path), "--snapshot", "soon"]
        )
        == 1
    )
    missing_store_error, invalid_snapshot_error = capsys.readouterr().err.splitlines()
    assert (
        "build it first" in missing_store_error
        and "'soon' is not a real" in invalid_snapshot_error
    )


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_incremental_refresh_matches_full_rebuild_in_all_views(
    run, spark, tmp_path, lines_file
):
    new_lines = [
        make_invoice_line(stock_code="B", invoice_ts="2024-04-01 09:00"),
        make_invoice_line(customer_id=3.0, invoice="3"),
    ]
    write_table(tmp_path / "load.parquet", "invoice_lines", new_lines)
    write_table(lines_file.with_name("load.parquet"), "invoice_lines", new_lines)
    refreshed_store, rebuilt_store = (
        SnapshotStore(spark, str(tmp_path / name)) for name in ("it's kept", "rebuilt")
    )
    run("build", "--lines", lines_file, "--store", refreshed_store.root)
    run(
        "refresh",
        "--lines",
        tmp_path / "load.parquet",
        "--instalment",
        1,
        "--store",
        refreshed_store.root,
    )
    run(
        "build",
        "--lines",
        lines_file.parent,
        "--no-state",
        "--store",
        rebuilt_store.root,
    )
    for view in (RFM_VIEW, STATS_VIEW, FEATURES_VIEW):
        assert_tables_equal(
            refreshed_store.read_latest(view), rebuilt_store.read_latest(view)
        )

    old_snapshot_args = ["--date", "2024-03-05", "--store", refreshed_store.root]
    assert (
        len(run("history", "--view", STATS_VIEW, "--store", refreshed_store.root)) == 5
    )
    assert (
        len(run("history", *old_snapshot_args))
        == run("summary", *old_snapshot_args)[0]["customers"]
        == 2
    )
    assert [
        entry["added_customers"]
        for entry in run("catalog", "--store", refreshed_store.root)
    ] == [2, 1] * 3
    assert (
        main(["history", "--date", "2020-01-01", "--store", refreshed_store.root]) == 1
    )


def test_refresh_fails_after_build_without_state(run, capsys, tmp_path, lines_file):
    args = ["--lines", str(lines_file), "--store", str(tmp_path / "store")]
    run("refresh", "--instalment", 1, *args)
    run("build", "--no-state", *args)
    assert main(["refresh", "--instalment", "2", *args]) == 1
    assert "no state that matches" in capsys.readouterr().err
