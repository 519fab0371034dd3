"""Tests for the customer views, covering manually verified results and invariants."""

from datetime import date

import pytest

from tests.builders import (
    at,
    collect_column,
    make_invoice_line,
    purchases,
    raw_lines,
    collect_tuples,
)
from tests.comparison import assert_tables_equal
from tests.odd_tables import generate_edge_case_lines
from tillstone.operators import views
from tillstone.operators.behaviour import (
    net_spend,
    order_features,
    trailing_window_features,
)
from tillstone.schema import FEATURE_SCHEMA
from tillstone.workspace import create_literal_table, materialize


def test_customer_features_match_expected_schema_and_values(spark):
    lines = [
        ("INV001", "A001", 10, at("2021-01-01"), 2.5, "C001", "UK", 25.0),
        ("INV001", "A002", 5, at("2021-01-01"), 5.0, "C001", "UK", 25.0),
        ("INV002", "A001", 3, at("2021-02-15"), 2.5, "C001", "UK", 7.5),
        ("INV003", "A003", 8, at("2021-03-01"), 3.0, "C002", "Germany", 24.0),
        ("INV003", "A001", 2, at("2021-03-01"), 2.5, "C002", "Germany", 5.0),
        ("INV004", "A002", 6, at("2021-04-10"), 5.0, "C002", "Germany", 30.0),
    ]
    schema = """invoice string, stock_code string, quantity long, invoice_ts timestamp_ntz, price double,
        customer_id string, country string, revenue double"""
    features_df = views.customer_features(create_literal_table(spark, lines, schema))
    snapshot_date = date(2021, 4, 10)
    assert features_df.schema.simpleString() == FEATURE_SCHEMA.simpleString()
    assert collect_tuples(features_df) == [
        (
            "C001",
            2,
            57.5,
            10.1,
            25.0,
            54,
            28.75,
            45,
            snapshot_date,
            1,
            1,
            1,
            3,
            "Lost",
            18,
            2,
            3.33,
            1,
            9.0,
            0.0,
        ),
        (
            "C002",
            2,
            59.0,
            13.05,
            30.0,
            0,
            29.5,
            40,
            snapshot_date,
            5,
            5,
            5,
            15,
            "Champions",
            16,
            3,
            3.5,
            1,
            8.0,
            0.5,
        ),
    ]


def test_single_line_has_zero_stddev_and_purchase_span(spark):
    rfm_df = views.customer_rfm(purchases(spark, [make_invoice_line()]))
    assert collect_tuples(
        rfm_df, "std_order_value", "purchase_span_days", "recency_days"
    ) == [(0.0, 0, 0)]


def test_line_features_differ_from_order_features(spark):
    saturday_order_df = purchases(
        spark, [make_invoice_line(invoice_ts="2024-03-09 12:00")] * 3
    )
    assert collect_tuples(
        views.unscored_features(saturday_order_df),
        "max_order_value",
        "weekend_purchase_rate",
    ) == [(2.0, 3.0)]
    assert collect_tuples(
        order_features(saturday_order_df), "max_order_total", "weekend_order_share"
    ) == [(6.0, 1.0)]


def test_avg_unit_price_is_not_weighted_by_quantity(spark):
    stats_df = views.customer_stats(
        purchases(spark, [make_invoice_line(price=10.0), make_invoice_line(quantity=9)])
    )
    assert collect_column(stats_df, "avg_unit_price") == [6.0]


def test_null_invoice_or_timestamp_produces_null_features(spark):
    features_df = views.customer_features(
        purchases(
            spark,
            [
                make_invoice_line(invoice=None),
                make_invoice_line(customer_id=2.0, invoice_ts=None),
            ],
        )
    )
    assert collect_tuples(
        features_df,
        "frequency",
        "avg_order_value",
        "avg_basket_size",
        "recency_days",
        "segment",
    ) == [
        (0, None, None, 0, "At Risk"),
        (1, 2.0, 1.0, None, None),
    ]


def test_snapshot_shifts_recency_but_only_as_of_view_filters_rows(spark):
    lines_df = purchases(spark, [make_invoice_line(invoice_ts="2024-03-05 10:00")])
    assert collect_tuples(
        views.customer_rfm(lines_df, "2024-03-05"), "recency_days", "snapshot_date"
    ) == [(-1, date(2024, 3, 5))]
    assert views.features_as_of(lines_df, "2024-03-05").isEmpty()
    with pytest.raises(ValueError, match="needs a snapshot"):
        views.features_as_of(lines_df, None)


def test_features_ignore_row_order_partitioning_and_time_zone(spark, cluster_like):
    shuffled_df = purchases(cluster_like, generate_edge_case_lines()[::-1]).repartition(
        7
    )
    assert collect_tuples(views.customer_features(shuffled_df)) == collect_tuples(
        views.customer_features(purchases(spark, generate_edge_case_lines()))
    )


def test_feature_history_matches_as_of_builds_without_future_leakage(spark):
    snapshots = [at("2023-07-01"), at("2024-03-10 02:30"), at("2024-07-01")]
    future_lines = [
        make_invoice_line(
            customer_id=float(n), invoice_ts="2024-07-01 00:00:01", price=1e6
        )
        for n in range(30)
    ]
    history_df = materialize(
        views.feature_history(
            purchases(spark, generate_edge_case_lines() + future_lines), snapshots
        )
    )
    for snapshot in snapshots:
        expected_df = views.features_as_of(
            purchases(spark, generate_edge_case_lines()), snapshot
        )
        assert_tables_equal(
            history_df.filter(history_df.snapshot_date == snapshot.date()), expected_df
        )


def test_merged_stddev_is_numerically_stable_for_large_amounts(spark):
    months = [at(f"2024-0{month}-01") for month in (1, 2, 3)]
    lines = [
        make_invoice_line(invoice_ts=month, price=9e8 + cents / 100)
        for cents, month in enumerate(months)
    ]
    history_df = views.unscored_history(purchases(spark, lines), months)
    assert collect_column(history_df, "std_order_value", "snapshot_date") == [
        0.0,
        0.01,
        0.01,
    ]


def test_trailing_window_counts_invoice_on_its_earliest_date(spark):
    lines = [
        make_invoice_line(invoice_ts=ts)
        for ts in ("2024-01-01 23:59", "2024-01-30 08:00", "2024-01-31 00:00")
    ]
    windows_df = trailing_window_features(purchases(spark, lines), spans=[30])
    assert [row[2:] for row in collect_tuples(windows_df)] == [
        (1, 2.0),
        (1, 4.0),
        (0, 4.0),
    ]


def test_refund_is_capped_at_spend_per_product(spark):
    purchase_lines = [
        make_invoice_line(stock_code="A", quantity=5),
        make_invoice_line(stock_code="B"),
    ]
    return_lines = [
        make_invoice_line(invoice="C1", stock_code=code, quantity=-2) for code in "ABC"
    ]
    assert collect_tuples(
        net_spend(raw_lines(spark, purchase_lines + return_lines))
    ) == [("1", 12.0, 6.0, 6.0)]
