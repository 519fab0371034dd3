"""Tests for the cleaning rules that filter raw invoice lines to valid purchases."""

import math

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import lit

from tests.builders import (
    collect_column,
    make_invoice_line,
    get_physical_plan,
    raw_lines,
    collect_tuples,
)
from tillstone.operators.cleaning import clean_transactions, cleaning_outcome
from tillstone.plans.ingest import REJECTED_LINES, quarantine_rejected_lines
from tillstone.queries.inputs import clean_lines
from tillstone.schema import PURCHASE_SCHEMA


@pytest.mark.parametrize(
    ("name", "values", "outcome"),
    [
        ("invoice", ["C100", "C"], "cancelled"),
        ("invoice", ["c100", "A100", " C1", "", None], "kept"),
        ("customer_id", [None, math.nan, math.inf, -math.inf], "no_customer"),
        ("quantity", [0, -1, None], "bad_quantity"),
        ("price", [0.0, -1.0, None, math.nan, math.inf], "bad_price"),
        ("invoice_ts", [None], "kept"),
    ],
)
def test_assigns_cleaning_outcome_and_filters_rejected_lines(
    spark, name, values, outcome
):
    raw_df = raw_lines(spark, [make_invoice_line(**{name: value}) for value in values])
    assert collect_tuples(raw_df.select(cleaning_outcome().alias("outcome"))) == [
        (outcome,)
    ] * len(values)
    assert clean_transactions(raw_df).count() == (
        len(values) if outcome == "kept" else 0
    )


def test_customer_ids_are_truncated_to_integer_strings(spark):
    raw_df = raw_lines(
        spark,
        [
            make_invoice_line(customer_id=value)
            for value in (13085.0, 13085.9, 9876543210.0, -0.5, 1e20)
        ],
    )
    assert collect_column(clean_transactions(raw_df), "customer_id") == [
        "0",
        "1" + "0" * 20,
        "13085",
        "13085",
        "9876543210",
    ]


def test_non_numeric_customer_id_raises(spark):
    with pytest.raises(NumberFormatException):
        clean_transactions(
            raw_lines(spark, [make_invoice_line()]).withColumn(
                "customer_id", lit("C001")
            )
        ).collect()


def test_preserves_duplicates_and_adds_revenue_and_date_parts(spark):
    clean_df = clean_transactions(
        raw_lines(spark, [make_invoice_line(quantity=3, price=0.1)] * 2)
    )
    assert clean_df.schema.simpleString() == PURCHASE_SCHEMA.simpleString()
    assert (
        collect_tuples(
            clean_df, "revenue", "invoice_year", "invoice_month", "invoice_day"
        )
        == [(3 * 0.1, 2024, 3, 5)] * 2
    )


def test_rejected_lines_are_quarantined_with_first_failed_rule(spark, store):
    quarantine_rejected_lines(
        raw_lines(
            spark,
            [
                make_invoice_line(),
                make_invoice_line(invoice="C1", price=0.0),
                make_invoice_line(price=0.0),
            ],
        ),
        store,
    )
    assert collect_column(store.read(REJECTED_LINES), "outcome") == [
        "bad_price",
        "cancelled",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        clean_lines(session, str(data_root / "sf0.001")).select(
            "customer_id", "revenue"
        )
    )
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(price,0.0)" in plan
    assert "description" not in plan
