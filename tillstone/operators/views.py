"""Customer feature views: RFM, basket statistics and the combined view.

Three features have order-level names but are defined on invoice *lines*, and consumers
depend on that: ``std_order_value`` and ``max_order_value`` describe line revenue, and
``weekend_purchase_rate`` divides weekend lines by invoices, so it can exceed 1. The true order-level
metrics are in :func:`tillstone.operators.behaviour.order_features`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide

from tillstone.functions.dates import (
    Snapshot,
    elapsed_days,
    next_cutoff_index,
    timestamp_at_index,
    moment_literal,
    parse_snapshot,
)
from tillstone.functions.numbers import from_units, round_to
from tillstone.operators.scoring import rfm_segments, rfm_segments_within
from tillstone.operators.totals import (
    ALL_COUNTERS,
    RFM_COUNTERS,
    STEP,
    customer_totals,
    totals_by_step,
)
from tillstone.schema import FEATURE_COLUMNS, RFM_COLUMNS, STATS_COLUMNS


def monetary_of(revenue_units: Column) -> Column:
    """Convert revenue units to total spend, rounded to cents."""
    return round_to(from_units(revenue_units), 2)


def spend_features() -> dict[str, Column]:
    """Return total, average and maximum spend expressions over totals. The average uses the unrounded total."""
    units = col("revenue_units")
    return {
        "monetary": monetary_of(units),
        "avg_order_value": round_to(try_divide(from_units(units), "frequency"), 2),
        "max_order_value": round_to(col("max_revenue"), 2),
    }


def timing_features(snapshot: Column) -> dict[str, Column]:
    """Return recency and purchase span expressions over totals."""
    last_purchase = col("last_purchase")
    return {
        "recency_days": elapsed_days(last_purchase, snapshot),
        "purchase_span_days": elapsed_days(col("first_purchase"), last_purchase),
    }


def with_rfm(totals: DataFrame, snapshot: Column) -> DataFrame:
    """Add the columns of the RFM view to per-customer totals."""
    line_count = col("line_count")
    sample_stddev = sqrt(
        col("revenue_variance") * line_count / greatest(line_count - 1, lit(1))
    )
    return totals.withColumns(
        {
            **spend_features(),
            **timing_features(snapshot),
            # Round to eight decimals first so floating-point error in the variance cannot flip a half-cent tie.
            "std_order_value": round_to(round_to(sample_stddev, 8), 2),
            "snapshot_date": snapshot.cast("date"),
        }
    )


def with_stats(totals: DataFrame) -> DataFrame:
    """Add the columns of the stats view to per-customer totals. The mean price is not weighted by quantity."""
    return totals.withColumns(
        {
            "avg_unit_price": round_to(
                from_units(col("price_units")) / col("line_count"), 2
            ),
            "avg_basket_size": round_to(try_divide("total_items", "frequency"), 2),
            "weekend_purchase_rate": round_to(
                try_divide("weekend_lines", "frequency"), 4
            ),
        }
    )


def latest_purchase(totals: DataFrame) -> datetime | None:
    """Return the latest purchase timestamp across all customers, used as the default snapshot."""
    return totals.agg(F.max("last_purchase")).first()[0]


def features_from_totals(totals: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Build the feature table from stored or materialized totals. Both views share rows, so no join is needed."""
    return rfm_segments(with_stats(with_rfm(totals, moment_literal(snapshot)))).select(
        *FEATURE_COLUMNS
    )


def customer_rfm(lines: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Compute recency, frequency and spend per customer, as a view that is cheap to read repeatedly.

    ``snapshot`` defaults to the latest purchase. It sets the snapshot date and recency but does not filter
    rows, so an earlier snapshot gives negative recency values; see :func:`features_as_of`.
    """
    snapshot_ts = parse_snapshot(snapshot)
    totals = customer_totals(lines, RFM_COUNTERS)
    return with_rfm(
        totals, moment_literal(snapshot_ts or latest_purchase(totals))
    ).select(*RFM_COLUMNS)


def customer_stats(lines: DataFrame) -> DataFrame:
    """Compute item totals, distinct counts, mean price, basket size and weekend rate per customer."""
    return with_stats(customer_totals(lines)).select(*STATS_COLUMNS)


def unscored_features(lines: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Compute :func:`customer_features` without RFM scores, avoiding the sort."""
    snapshot_ts = parse_snapshot(snapshot)
    totals = customer_totals(lines)
    return with_stats(
        with_rfm(totals, moment_literal(snapshot_ts or latest_purchase(totals)))
    )


def customer_features(lines: DataFrame, snapshot: Snapshot = None) -> DataFrame:
    """Combine the scored RFM view with the stats view. ``snapshot`` behaves as in :func:`customer_rfm`."""
    return rfm_segments(unscored_features(lines, snapshot)).select(*FEATURE_COLUMNS)


def as_of(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Filter to lines with an invoice timestamp at or before the snapshot."""
    snapshot_ts = parse_snapshot(snapshot)
    if snapshot_ts is None:
        raise ValueError("A point-in-time view needs a snapshot")
    return lines.filter(col("invoice_ts") <= moment_literal(snapshot_ts))


def features_as_of(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute point-in-time features as of the snapshot. Use this for training to avoid data leakage."""
    return customer_features(as_of(lines, snapshot), snapshot)


def score_steps(totals: DataFrame, snapshots: Sequence[datetime | None]) -> DataFrame:
    """Add the scored RFM columns to totals by step. Each step uses its own snapshot and is ranked independently."""
    return rfm_segments_within(
        with_rfm(totals, timestamp_at_index(col(STEP), snapshots)),
        STEP,
        few_groups=True,
    )


def _totals_as_of(
    lines: DataFrame, snapshots: Sequence[datetime], counters: Sequence[str]
) -> DataFrame:
    if list(snapshots) != sorted(snapshots):
        raise ValueError("Snapshots must be given in ascending order")
    step = next_cutoff_index(col("invoice_ts"), snapshots)
    return totals_by_step(as_of(lines, snapshots[-1]), step, len(snapshots), counters)


def feature_history(lines: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """Compute :func:`features_as_of` for multiple ascending snapshots without rescanning the lines for each."""
    totals = _totals_as_of(lines, snapshots, ALL_COUNTERS)
    return with_stats(score_steps(totals, snapshots)).select(*FEATURE_COLUMNS)


def segment_history(lines: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """Compute the scored RFM columns of :func:`feature_history` and the underlying totals, skipping product counts."""
    return score_steps(_totals_as_of(lines, snapshots, RFM_COUNTERS), snapshots)


def unscored_history(lines: DataFrame, snapshots: Sequence[datetime]) -> DataFrame:
    """Compute :func:`feature_history` without RFM scores, avoiding the sort."""
    totals = _totals_as_of(lines, snapshots, ALL_COUNTERS)
    return with_stats(with_rfm(totals, timestamp_at_index(col(STEP), snapshots)))
