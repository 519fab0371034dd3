"""Test batch job outputs, failure recovery and idempotent reruns."""

from datetime import date

import pytest

from tests.builders import (
    HEADER,
    at,
    collect_column,
    make_invoice_line,
    get_physical_plan,
    purchases,
    raw_lines,
    stages_run,
    collect_tuples,
    write_export,
)
from tests.comparison import assert_tables_equal
from tests.faults import stopped_at
from tests.odd_tables import generate_edge_case_lines
from tillstone.functions.dates import month_starts
from tillstone.operators.views import customer_features
from tillstone.plans import restate
from tillstone.plans.backfill import backfill
from tillstone.plans.build import BuildReport, build_store, build_views
from tillstone.plans.refresh import IncrementalRefresh
from tillstone.plans.replay import replay_builds, valid_runs
from tillstone.plans.serving import SERVED_VALUES, ServingTable, served_features
from tillstone.plans.validate import SchemaMismatchError, validate_store
from tillstone.queries.inputs import clean_lines
from tillstone.schema import (
    FEATURES_VIEW,
    INPUT_TABLES,
    LONG,
    RFM_VIEW,
    STATS_VIEW,
    STRING,
    columns,
)
from tillstone.sources import files
from tillstone.sources.bucketed import BucketedRowSet
from tillstone.sources.store import SnapshotStore
from tillstone.workspace import create_literal_table

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def export(tmp_path):
    records = [
        "1,A,TRAY,2,2024-03-05 14:07:00,1.5,7.0,Aldermark",
        "2,B,CUP,1,2024-04-01 09:00:00,9,8,Brevonia",
    ]
    return write_export(tmp_path / "sales.csv", HEADER, *records)


def test_interrupted_build_serves_nothing_and_rerun_completes_all_views(store, export):
    with stopped_at(SnapshotStore, "write", STATS_VIEW):
        build_store(export, store)
    assert store.dates(FEATURES_VIEW) == []

    assert build_store(export, store) == BuildReport(
        APRIL, 2, 20, {"Champions": 50.0, "Lost": 50.0}
    )
    merged = store.read_history(FEATURES_VIEW)
    for view, num_columns in ((RFM_VIEW, 14), (STATS_VIEW, 8)):
        stored = store.read_history(view)
        assert len(stored.columns) == num_columns
        assert_tables_equal(stored, merged.select(stored.columns))


def test_served_view_is_sorted_by_id_within_each_file(spark, store):
    build_views(purchases(spark, generate_edge_case_lines()), store, merged_only=True)
    for path in served_features(store).inputFiles():
        ids = [row.customer_id for row in spark.read.parquet(path).collect()]
        assert ids == sorted(ids)


def test_invalid_snapshot_date_is_rejected_before_any_write(store, export, tmp_path):
    with pytest.raises(ValueError, match="2024-06-31"):
        build_store(export, store, "2024-06-31")
    assert not (tmp_path / "store").exists()


def test_replayed_runs_overwrite_their_date_partition_across_passes(spark, store):
    raw = raw_lines(
        spark,
        [
            make_invoice_line(loaded_at="2024-01-01"),
            make_invoice_line(customer_id=2.0, loaded_at="2024-01-03"),
        ],
    )
    runs = [
        (5, at("2023-12-01"), "2023-12-01"),
        (4, at("2024-01-01"), "2024-02-01"),
        (3, at("2024-01-02"), "2024-01-01"),
        (2, at("2024-01-03"), "2024-02-01 12:00:00"),
        (1, at("2024-01-04"), "tomorrow"),
    ]
    replay_builds(
        raw,
        create_literal_table(spark, runs, INPUT_TABLES["build_runs"]),
        store,
        runs_per_pass=3,
    )
    stored = collect_tuples(
        store.read_history(FEATURES_VIEW), "snapshot_date", "run_id", "customer_id"
    )
    assert stored == [(JANUARY, 3, "1"), (FEBRUARY, 2, "1"), (FEBRUARY, 2, "2")]


def test_backfill_resumes_and_preserves_other_dates(spark, store):
    lines = purchases(
        spark,
        [
            make_invoice_line(invoice_ts="2024-01-15"),
            make_invoice_line(invoice="2", invoice_ts="2024-03-15"),
        ],
    )
    for snapshot in (MARCH, APRIL):
        build_views(lines, store, snapshot, merged_only=True)
    with stopped_at(SnapshotStore, "write_dates", repr(MARCH)):
        backfill(lines, store, "2024-01", "2024-03", months_per_pass=2)

    assert backfill(lines, store, "2024-01", "2024-03") == [MARCH]
    assert backfill(lines, store, "2024-01", "2024-03") == []
    assert store.dates(FEATURES_VIEW) == [JANUARY, FEBRUARY, MARCH, APRIL]
    stored = collect_tuples(
        store.read_history(FEATURES_VIEW), "snapshot_date", "frequency"
    )
    assert stored == [(FEBRUARY, 1), (MARCH, 1), (APRIL, 2)]
    assert backfill(lines, store, "2024-02", "2024-02", replace=True) == [FEBRUARY]


def test_refresh_matches_full_rebuild_despite_failures_retries_and_empty_batches(
    spark, store
):
    lines = generate_edge_case_lines()
    refresh = IncrementalRefresh(store)
    first_batch = purchases(spark, lines[::2])
    second_batch = purchases(spark, lines[1::2])
    refresh.apply(first_batch, 10)
    refresh.apply(purchases(spark, []), 20)
    with stopped_at(files, "touch", "refresh_totals"):
        refresh.apply(second_batch, 30)
    with stopped_at(SnapshotStore, "write", FEATURES_VIEW):
        refresh.apply(second_batch, 30)
    refresh.apply(second_batch, 30)
    refresh.apply(first_batch, 10)
    assert_tables_equal(
        served_features(store), customer_features(purchases(spark, lines))
    )
    with pytest.raises(ValueError, match="Instalment 25 is new"):
        refresh.apply(first_batch, 25)


def test_refresh_writes_totals_only_for_customers_in_batch(spark, store):
    refresh = IncrementalRefresh(store)
    refresh.apply(
        purchases(spark, [make_invoice_line(), make_invoice_line(customer_id=2.0)]), 1
    )
    assert (
        refresh.apply(
            purchases(
                spark,
                [make_invoice_line(customer_id=2.0, invoice_ts="2024-04-01 10:00")],
            ),
            2,
        )
        == APRIL
    )
    assert collect_tuples(
        refresh.totals.changes.read_batches([2]),
        "customer_id",
        "line_count",
        "frequency",
    ) == [("2", 2, 1)]
    assert collect_tuples(served_features(store), "customer_id", "recency_days") == [
        ("1", 27),
        ("2", 0),
    ]
    assert store.dates(FEATURES_VIEW) == [date(2024, 3, 5), APRIL]


def test_refresh_scans_batch_only_for_members_and_totals(spark, store, tmp_path):
    batch_size = 1000
    refresh = IncrementalRefresh(store)
    purchases(spark, [make_invoice_line()] * batch_size).write.parquet(
        str(tmp_path / "load")
    )
    refresh.apply(purchases(spark, [make_invoice_line()]), 0)
    with stages_run(spark) as stages:
        refresh.apply(spark.read.parquet(str(tmp_path / "load")), 1)
    assert sum(stage.inputRecords() for stage in stages) // batch_size == 2
    assert collect_tuples(served_features(store), "frequency", "total_items") == [
        (1, batch_size + 1)
    ]


def test_refresh_counts_duplicate_lines_and_lines_with_null_fields(
    cluster_like, tmp_path
):
    refresh = IncrementalRefresh(SnapshotStore(cluster_like, str(tmp_path / "store")))
    null_line = make_invoice_line(
        customer_id=2.0, invoice=None, stock_code=None, country=None, invoice_ts=None
    )
    refresh.apply(
        purchases(
            cluster_like,
            [make_invoice_line(), null_line, make_invoice_line(customer_id=3.0)],
        ),
        0,
    )
    refresh.apply(
        purchases(
            cluster_like,
            [
                make_invoice_line(),
                make_invoice_line(),
                make_invoice_line(invoice=""),
                null_line,
                make_invoice_line(customer_id=None),
            ],
        ),
        1,
    )
    totals = collect_tuples(
        refresh.totals.read(),
        "customer_id",
        "line_count",
        "frequency",
        "unique_products",
    )
    assert totals == [("1", 4, 2, 1), ("2", 2, 0, 0), ("3", 1, 1, 1)]


def test_restatement_rewrites_only_snapshots_with_late_arriving_lines(spark, store):
    months = month_starts("2024-01", "2024-03")
    on_time = [
        make_invoice_line(
            customer_id=key, invoice_ts="2023-12-31", loaded_at="2024-01-02 00:00"
        )
        for key in (1.0, 2.0)
    ]
    lines = purchases(
        spark,
        [
            *on_time,
            make_invoice_line(
                invoice="2", invoice_ts="2024-01-20", loaded_at="2024-02-02 00:01"
            ),
        ],
    )
    restate.publish_as_loaded(lines, store, months)
    published_files = set(store.read_history(restate.MONTHLY_SPEND).inputFiles())

    assert collect_tuples(restate.restate(lines, store, months)) == [
        (FEBRUARY, "1", 1, 1, 2.0, 2, 4.0)
    ]
    assert collect_tuples(
        store.read(restate.MONTHLY_SPEND, FEBRUARY), "customer_id", "monetary"
    ) == [("1", 4.0), ("2", 2.0)]
    rewritten_files = published_files ^ set(
        store.read_history(restate.MONTHLY_SPEND).inputFiles()
    )
    assert all(str(FEBRUARY) in path for path in rewritten_files)
    assert restate.restate(lines, store, months).isEmpty()


def test_serving_table_upserts_only_changes_and_recovers_from_interrupted_merge(
    spark, tmp_path
):
    def make_snapshot(**segments):
        rows = [
            (key, at("2024-01-01"), 1, 2.0, None, segment)
            for key, segment in segments.items()
        ]
        return create_literal_table(
            spark, rows, columns(customer_id=STRING, **SERVED_VALUES)
        )

    table = ServingTable(spark, str(tmp_path))
    new_snapshot = make_snapshot(same=None, moved="Lost", joined="Loyal")
    table.merge(make_snapshot(same=None, moved=None, absent="Loyal"), JANUARY)
    with stopped_at(files, "touch", str(FEBRUARY.toordinal())):
        table.merge(new_snapshot, FEBRUARY)
    assert (
        collect_tuples(table.read(), "action", "updated_on")
        == [("inserted", JANUARY)] * 3
    )

    for _ in range(2):
        table.merge(new_snapshot, FEBRUARY)
        assert collect_tuples(table.read(), "customer_id", "action", "updated_on") == [
            ("absent", "unchanged", JANUARY),
            ("joined", "inserted", FEBRUARY),
            ("moved", "updated", FEBRUARY),
            ("same", "unchanged", JANUARY),
        ]
    assert (
        collect_column(table.change_feed(), "updated_on")
        == [JANUARY] * 3 + [FEBRUARY] * 2
    )


def test_validation_reports_duplicate_customers_and_rejects_schema_mismatch(
    spark, store
):
    features = customer_features(
        purchases(spark, [make_invoice_line(), make_invoice_line(customer_id=2.0)])
    )
    store.write(
        FEATURES_VIEW,
        features.unionByName(features.filter("customer_id = '2'")),
        JANUARY,
    )
    failed_checks = validate_store(store).filter("NOT passed")
    assert collect_tuples(failed_checks) == [
        (JANUARY, "one_row_per_customer", 3, 2, False, "2")
    ]

    store.write(
        FEATURES_VIEW,
        features.drop("segment").withColumn("monetary", features.frequency),
        FEBRUARY,
    )
    with pytest.raises(
        SchemaMismatchError,
        match="02-01: monetary is bigint, not double.*segment is missing",
    ):
        validate_store(store)


def test_stored_members_are_compacted_and_never_shuffled(cluster_like, tmp_path):
    members = BucketedRowSet(
        cluster_like, str(tmp_path / "members"), columns(id=LONG), compact_every=2
    )
    for batch_id in range(4):
        inserted = members.add(
            cluster_like.range(100 * (batch_id + 1)), batch_id, range(batch_id)
        )
        assert collect_column(inserted, "id") == list(
            range(100 * batch_id, 100 * (batch_id + 1))
        )
    assert (
        len(list(tmp_path.glob("members/buckets=3/compacted/batch=1/*.parquet"))) == 3
    )

    cluster_like.conf.set("spark.sql.shuffle.partitions", "5")
    with members.unseen(cluster_like.range(395, 403), range(4)) as unseen:
        assert collect_column(unseen, "id") == [400, 401, 402]
        plan = get_physical_plan(unseen).splitlines()
    scan_index = next(i for i, node in enumerate(plan) if "FileScan" in node)
    indents = [len(node) - len(node.lstrip(" :+-")) for node in plan]
    ancestors = [
        node
        for i, node in enumerate(plan[:scan_index])
        if indents[i] < min(indents[i + 1 : scan_index + 1])
    ]
    assert "Bucketed: true" in plan[scan_index] and not any(
        "Exchange" in node for node in ancestors
    )


def test_new_members_are_found_by_single_hash_join_built_on_incoming_rows(
    cluster_like, tmp_path
):
    members = BucketedRowSet(cluster_like, str(tmp_path / "members"), columns(id=LONG))
    members.add(cluster_like.range(3), 0, [])
    with members.unseen(
        create_literal_table(cluster_like, [(2,), (3,), (None,)] * 2, "id long"), [0]
    ) as unseen:
        plan = get_physical_plan(unseen)
        assert collect_tuples(unseen) == [(None,), (3,)]
    (join_node,) = [node for node in plan.splitlines() if "Join" in node]
    assert "ShuffledHashJoin" in join_node and "LeftOuter, BuildLeft" in join_node


def test_large_amounts_sum_correctly_in_build_and_refresh(spark, store):
    # Simulate a barcode entered as a quantity.
    lines = [
        make_invoice_line(quantity=10**12, price=5000.0),
        make_invoice_line(price=4096.0),
    ]
    for batch_id, line in enumerate(lines):
        IncrementalRefresh(store).apply(purchases(spark, [line]), batch_id)
    for features in (
        served_features(store),
        customer_features(purchases(spark, lines)),
    ):
        assert collect_column(features, "monetary") == [5e15 + 4096]


def test_valid_runs_handles_large_schedules(spark):
    started_at_expr = (
        "TIMESTAMP_NTZ '2024-01-01' - id * INTERVAL 1 MINUTE AS started_at"
    )
    schedule = spark.range(100_500).selectExpr(
        "id AS run_id", started_at_expr, "'' AS snapshot_arg"
    )
    assert [run.run_id for run in valid_runs(schedule)] == list(
        reversed(range(100_500))
    )


def test_reading_table_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    conf_before = session.conf.getAll
    clean_lines(session, str(data_root / "sf0.001"))
    assert session.conf.getAll == conf_before
