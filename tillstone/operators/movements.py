"""Customer segment transitions over a history of monthly snapshots.

The history has one row per customer and snapshot, so the size of a per-customer window is bounded
by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    equal_null,
    explode,
    lag,
    lead,
    row_number,
    try_divide,
    when,
)

from tillstone.functions.dates import moment_literal
from tillstone.operators.scoring import SEGMENTS
from tillstone.workspace import create_literal_table

NEW = "New"
PROJECTED_MONTHS = 12


def _monthly_transition_counts(history: DataFrame) -> DataFrame:
    """Count customers by snapshot, previous month's segment ("New" if absent) and current segment."""
    date_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    in_previous_month = lag("snapshot_date").over(date_window) == add_months(
        "snapshot_date", -1
    )
    transitions = history.select(
        "snapshot_date",
        when(in_previous_month, lag("segment").over(date_window))
        .otherwise(NEW)
        .alias("from_segment"),
        col("segment").alias("to_segment"),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customers")
    )


def segment_transitions(history: DataFrame, first_snapshot: date) -> DataFrame:
    """Return the customer count and share of each transition, for every snapshot after the first."""
    from_segment_size = F.sum("customers").over(
        Window.partitionBy("snapshot_date", "from_segment")
    )
    transitions = _monthly_transition_counts(history).filter(
        col("snapshot_date") > first_snapshot
    )
    return transitions.withColumn("share", col("customers") / from_segment_size)


def segment_spells(history: DataFrame) -> DataFrame:
    """Compact segment history into SCD Type 2 intervals. ``valid_to`` is exclusive, and null for the latest."""
    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy("snapshot_date")
    interval_starts = history.select(
        "customer_id",
        "snapshot_date",
        "segment",
        row_number().over(date_window).alias("place"),
        (F.count("*").over(customer_window) + 1).alias("end_place"),
        lag("segment").over(date_window).alias("previous"),
    ).filter((col("place") == 1) | ~equal_null("segment", "previous"))
    return interval_starts.select(
        "customer_id",
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(date_window).alias("valid_to"),
        "segment",
        (coalesce(lead("place").over(date_window), "end_place") - col("place"))
        .cast("int")
        .alias("snapshots"),
    )


def segment_projection(
    history: DataFrame, last_snapshot: date, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Forecast segment sizes from the last snapshot with a Markov chain, assuming no new customers.

    At most twenty rows, one per transition type, are collected to the driver. A segment with no
    observed outgoing transitions or self-transitions is treated as an absorbing state.
    """
    latest_customers = when(
        col("snapshot_date") == last_snapshot, col("customers")
    ).otherwise(0)
    grouped = (
        _monthly_transition_counts(history)
        .dropna()
        .groupBy("from_segment", "to_segment")
    )
    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    sizes = np.zeros(len(SEGMENTS))
    for source, target, count, latest_count in grouped.agg(
        F.sum("customers"), F.sum(latest_customers)
    ).collect():
        sizes[SEGMENTS.index(target)] += latest_count
        if source != NEW:
            transition_counts[SEGMENTS.index(source), SEGMENTS.index(target)] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    projected = [
        (horizon, segment, float(expected))
        for horizon in range(months + 1)
        for segment, expected in zip(
            SEGMENTS,
            sizes @ np.linalg.matrix_power(transition_matrix, horizon),
            strict=True,
        )
    ]
    return create_literal_table(
        history.sparkSession,
        projected,
        "months_ahead int, segment string, expected_customers double",
    )


def segment_backtest(
    history: DataFrame, lines: DataFrame, snapshots: Sequence[datetime], days: int = 90
) -> DataFrame:
    """Compute each segment's buy rate, lift, revenue and revenue share over the ``days`` after each snapshot.

    Snapshots whose evaluation window is not fully covered by ``lines`` are excluded.
    """
    invoice_ts = col("invoice_ts")
    max_ts = lines.agg(F.max("invoice_ts")).first()[0]
    window_ends = {start: start + timedelta(days) for start in snapshots}
    window_ends = {
        start: end for start, end in window_ends.items() if max_ts and end <= max_ts
    }
    window_matches = [
        when(
            (invoice_ts > moment_literal(start)) & (invoice_ts <= moment_literal(end)),
            start.date(),
        )
        for start, end in window_ends.items()
    ]
    snapshot_dates = array(*window_matches).cast("array<date>")
    window_lines = lines.withColumn("snapshot_date", explode(snapshot_dates)).dropna(
        subset="snapshot_date"
    )
    spend = window_lines.groupBy("snapshot_date", "customer_id").agg(
        F.sum("revenue").alias("spent")
    )
    segment_stats = (
        history.filter(
            col("snapshot_date").isin([start.date() for start in window_ends])
        )
        .join(spend, ["snapshot_date", "customer_id"], "left")
        .groupBy("snapshot_date", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("spent").alias("buyers"),
            F.sum("spent").alias("next_revenue"),
        )
        .fillna(0, "next_revenue")
    )
    overall = {
        name: F.sum(name).over(Window.partitionBy("snapshot_date"))
        for name in segment_stats.columns[2:]
    }
    buy_rate = col("buyers") / col("customers")
    return segment_stats.select(
        "*",
        buy_rate.alias("buy_rate"),
        try_divide(buy_rate, overall["buyers"] / overall["customers"]).alias("lift"),
        try_divide("next_revenue", overall["next_revenue"]).alias("revenue_share"),
    )
