"""Test lookups, top-N queries and reports on the served snapshot."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    at,
    collect_column,
    make_invoice_line,
    get_physical_plan,
    purchases,
    collect_tuples,
)
from tests.comparison import assert_tables_equal
from tillstone.operators import leaders, lookups, reports
from tillstone.operators.joins import BROADCAST_SETTING
from tillstone.plans import serving
from tillstone.plans.backfill import backfill
from tillstone.plans.build import build_views
from tillstone.schema import FEATURES_VIEW, INPUT_TABLES
from tillstone.sources.store import SnapshotNotFoundError
from tillstone.workspace import create_literal_table


@pytest.fixture
def features(spark):
    rows = [
        ("9", 2, 50.0, 3, 12, "Champions"),
        ("10", 2, 70.0, 40, 5, "Lost"),
        ("11", 1, 60.0, None, None, None),
    ]
    schema = "customer_id string, frequency long, monetary double, recency_days long, rfm_score int, segment string"
    return create_literal_table(spark, rows, schema)


def log(spark, table_name, *payloads):
    """Create a request log in which every request appears twice."""
    rows = [
        (request_id, at("2024-01-01"), "web", *payload)
        for request_id, payload in enumerate(payloads)
    ]
    return create_literal_table(spark, rows * 2, INPUT_TABLES[table_name])


def test_lookup_preserves_order_duplicates_and_unmatched_ids(features):
    results = lookups.lookup_ids(features, ["9", " 9", "10", "9"]).collect()
    actual = [(row.customer_id, row.found, row.monetary) for row in results]
    assert actual == [
        ("9", True, 50.0),
        (" 9", False, None),
        ("10", True, 70.0),
        ("9", True, 50.0),
    ]
    assert lookups.lookup_ids(features, []).isEmpty()


def test_single_id_lookup_uses_predicate_pushdown(features, store):
    store.write(FEATURES_VIEW, features)
    assert "EqualTo(customer_id,9)" in get_physical_plan(
        lookups.lookup_ids(serving.served_features(store), ["9"])
    )


@pytest.mark.parametrize(
    ("metric", "order"),
    [
        ("monetary", ["10", "11", "9"]),
        ("frequency", ["10", "9", "11"]),
        ("recency_days", ["9", "10", "11"]),
        ("rfm_score", ["9", "10", "11"]),
    ],
)
def test_top_n_breaks_ties_by_id_and_sorts_nulls_last(features, metric, order):
    assert [
        row.customer_id for row in leaders.top_customers(features, by=metric).collect()
    ] == order


def test_top_n_clamps_limit_and_rejects_unsupported_metric(features):
    assert [
        leaders.top_customers(features, n).count() for n in (-1, 0, 2, 10**9)
    ] == [0, 0, 2, 3]
    with pytest.raises(ValueError, match="Cannot rank by 'total_items'"):
        leaders.top_customers(features, by="total_items")


def test_large_and_small_top_n_strategies_match(spark, features):
    requests = log(
        spark,
        "top_requests",
        (2, "frequency"),
        (None, None),
        (99, "recency_days"),
        (0, "rfm_score"),
    )
    results = leaders.answer_top_requests(requests, features)
    assert collect_column(results, "request_id") == [0, 0, 1, 1, 1, 2, 2, 2]
    assert_tables_equal(
        leaders.answer_top_requests(requests, features, max_merged_rows=1), results
    )


def test_rejected_requests_are_reported(spark, features, store):
    store.write(FEATURES_VIEW, features, date(2024, 1, 1))
    results = serving.answer_batches(
        log(spark, "batch_requests", [None], [["9", None]], [[]], [["9"]]), store
    )
    assert collect_tuples(results, "request_id", "found") == [(3, True)]
    invalid_requests = store.read(serving.INVALID_BATCH_REQUESTS)
    assert collect_tuples(invalid_requests, "request_id", "reason") == [
        (0, "no list"),
        (1, "null id"),
    ]

    assert serving.answer_top_requests(
        log(spark, "top_requests", (3, "Monetary")), store
    ).isEmpty()
    assert collect_column(store.read(serving.REJECTED_TOP_REQUESTS), "reason") == [
        "unknown metric 'Monetary'"
    ]


def test_serving_requires_snapshot(spark, store):
    with pytest.raises(SnapshotNotFoundError, match="build it first"):
        serving.answer_lookups(log(spark, "lookup_requests", ["9"]), store)


def test_customers_with_null_segment_count_only_in_total(features):
    assert collect_tuples(reports.segment_distribution(features)) == [
        ("Champions", 1, 33.3, 3),
        ("Lost", 1, 33.3, 3),
    ]
    with pytest.raises(ValueError, match="no segment column"):
        reports.segment_distribution(features.drop("segment"))


def test_summary_derives_feature_count_from_snapshot(features):
    assert collect_tuples(reports.store_summary(features)) == [(3, 5, "unknown")]


def test_large_top_n_spans_partitions_and_small_top_n_skips_full_sort(
    cluster_like, monkeypatch
):
    sorted_metrics = []
    original_row_numbers = leaders.row_numbers

    def spy_row_numbers(df, *args, **kwargs):
        sorted_metrics.append(df.first().ranked_by)
        return original_row_numbers(df, *args, **kwargs)

    monkeypatch.setattr(leaders, "row_numbers", spy_row_numbers)
    cluster_like.conf.unset(BROADCAST_SETTING)
    select_exprs = [
        "string(id) customer_id",
        "id frequency",
        "id / 2 monetary",
        "'' segment",
    ]
    customers = cluster_like.range(30_000).selectExpr(*select_exprs)
    requests = [(1, 2_000_000, "monetary"), (2, 3, "frequency")]
    request_log = create_literal_table(
        cluster_like, requests, "request_id long, top_n int, metric string"
    )
    results = leaders.answer_top_requests(request_log.coalesce(1), customers)
    partition_sizes = collect_column(
        results.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 30_003 and max(partition_sizes) < 20_000
    assert sorted_metrics == ["monetary"]


def test_replayed_lookups_never_use_backdated_builds(spark, store):
    lines = purchases(
        spark,
        [
            make_invoice_line(),
            make_invoice_line(invoice="2", invoice_ts="2024-09-01 10:00"),
        ],
    )
    schema = "request_id long, requested_at timestamp_ntz, customer_id string"
    requests = create_literal_table(spark, [(1, at("2024-07-15"), "1")], schema)
    build_views(lines, store, "2024-07-01", merged_only=True)
    with pytest.raises(SnapshotNotFoundError, match="backfill"):
        serving.replay_lookups(requests, store)
    backfill(lines, store, "2024-06", "2024-06")
    assert collect_tuples(
        serving.replay_lookups(requests, store), "snapshot_date", "frequency"
    ) == [(date(2024, 6, 1), 1)]
