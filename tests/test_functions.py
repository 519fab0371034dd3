"""Tests for rounding, date arithmetic and snapshot argument parsing."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import at
from tillstone.functions.dates import (
    elapsed_days,
    next_cutoff_index,
    moment_literal,
    month_starts,
    parse_snapshot,
)
from tillstone.functions.numbers import exact_sum, percent, round_to


def evaluate(spark, *expressions) -> tuple:
    return tuple(spark.range(1).select(*expressions).first())


def test_round_to_scales_as_double_and_rounds_half_even(spark):
    assert evaluate(
        spark, *[round_to(lit(value), 2) for value in (0.125, 1.015, 0.545)]
    ) == (0.12, 1.01, 0.55)


@pytest.mark.parametrize("whole", [16, 2000, 4000, 14991])
def test_percent_matches_python_rounding(spark, whole):
    rows = spark.range(whole + 1).select("id", percent(col("id"), lit(whole))).collect()
    assert [pct for _, pct in rows] == [
        round(part / whole * 100, 1) for part, _ in rows
    ]


def test_exact_sum_avoids_floating_point_error(spark):
    assert (
        spark.range(1000, numPartitions=7)
        .withColumn("x", lit(0.1))
        .agg(exact_sum("x"))
        .first()[0]
        == 100.0
    )


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 23:00", "2024-01-02 01:00", 0),
        ("2024-01-01 10:00", "2024-01-01 00:00", -1),
        ("2024-01-02 00:00", "2024-01-01 00:00", -1),
        ("2024-01-02 00:00:00.000001", "2024-01-01 00:00", -2),
        ("2024-03-09 02:45", "2024-03-10 02:30", 0),
        ("2024-03-10 02:30", "2024-03-11 02:30", 1),
        (None, "2024-01-01", None),
    ],
)
def test_elapsed_days_are_floored_and_ignore_dst(cluster_like, start, end, days):
    assert evaluate(
        cluster_like, elapsed_days(moment_literal(at(start)), moment_literal(at(end)))
    ) == (days,)


def test_next_cutoff_index_treats_cutoff_as_inclusive(spark):
    timestamps = ["2023-05-05", "2024-01-01", "2024-01-01 00:00:01", "2024-02-02", None]
    cutoff_indices = [
        next_cutoff_index(moment_literal(at(ts)), month_starts("2024-01", "2024-02"))
        for ts in timestamps
    ]
    assert evaluate(spark, *cutoff_indices) == (0, 0, 1, None, None)


def test_parse_snapshot_accepts_valid_arguments():
    assert (
        parse_snapshot("2024-07-01")
        == parse_snapshot(date(2024, 7, 1))
        == at("2024-07-01 00:00")
    )
    assert parse_snapshot("2024-07-01 18:30:05") == at("2024-07-01 18:30:05")
    assert parse_snapshot("") is parse_snapshot(None) is None


@pytest.mark.parametrize(
    "text",
    ["2024-06-31", " 2024-07-01", "2024-7-1", "20240701", "2024-07-01 24:00:00", "now"],
)
def test_parse_snapshot_rejects_invalid_arguments(text):
    with pytest.raises(ValueError, match="not a real"):
        parse_snapshot(text)


def test_month_starts_crosses_year_boundary_and_rejects_reversed_range():
    assert month_starts("2023-12", "2024-01") == [at("2023-12-01"), at("2024-01-01")]
    with pytest.raises(ValueError, match="precedes"):
        month_starts("2024-02", "2024-01")
