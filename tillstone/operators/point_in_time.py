"""Exact point-in-time values, computed without joining each timestamp to its full history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from tillstone.functions.dates import elapsed_days, month_start
from tillstone.operators.cleaning import (
    clean_transactions,
    customer_key,
    is_cancellation,
)
from tillstone.operators.joins import skew_safe_join
from tillstone.operators.ranking import running_totals
from tillstone.operators.totals import STEP, get_merge_function, increments_by_step
from tillstone.operators.views import spend_features, timing_features
from tillstone.workspace import materialize

POINT_IN_TIME_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "max_order_value",
    "purchase_span_days",
    "total_items",
    "unique_products",
)
_COUNTERS = ("frequency", "unique_products")
_TOTALS = (
    "revenue_units",
    "max_revenue",
    "total_items",
    "first_purchase",
    "last_purchase",
    *_COUNTERS,
)


def totals_at(
    events: DataFrame,
    lookups: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each row of ``lookups``, aggregate the ``events`` with the same key at or before its timestamp.

    ``agg_funcs`` maps event columns to ``F.sum``, ``F.min`` or ``F.max``; a total is null if no events
    match. Both inputs should be aggregated to one row per key and timestamp. They are unioned into
    one range-partitioned timeline, so even a hot key is distributed across the cluster.
    """
    timeline = events.unionByName(
        lookups.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    # Nulls sort first, so events precede lookups with the same timestamp.
    totals = running_totals(
        materialize(timeline), keys, [time_col, "_asked"], agg_funcs
    )
    return totals.filter("_asked").select(*lookups.columns, *agg_funcs)


def point_in_time_join(
    lines: DataFrame, entities: DataFrame, time_col: str
) -> DataFrame:
    """Add ``found`` and the customer's features as of ``time_col`` to each row of ``entities``.

    IDs must match exactly. Features are null if the customer has no line item at or before that time.
    """
    increments = increments_by_step(lines, col("invoice_ts"), _COUNTERS).select(
        "customer_id", col(STEP).alias(time_col), *_TOTALS
    )
    lookups = entities.select("customer_id", time_col).dropna().distinct()
    totals = totals_at(
        increments,
        lookups,
        ["customer_id"],
        time_col,
        {name: get_merge_function(name) for name in _TOTALS},
    )
    features = (
        totals.filter(isnotnull("last_purchase"))
        .withColumns({**spend_features(), **timing_features(col(time_col))})
        .select("customer_id", time_col, *POINT_IN_TIME_FEATURES)
    )
    joined = skew_safe_join(entities, materialize(features), ["customer_id", time_col])
    return joined.select(
        *entities.columns,
        isnotnull("recency_days").alias("found"),
        *POINT_IN_TIME_FEATURES,
    )


def serving_skew(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Measure, per month, how far features served from the month-start snapshot lag point-in-time values.

    A request's gap is what its customer bought after the snapshot, up to the request time.
    ``requests`` must be deduplicated. Requests from customers with no purchase yet are excluded.
    """
    dated_lines = lines.filter(isnotnull("invoice_ts")).withColumnRenamed(
        "invoice_ts", "moment"
    )
    invoice_starts = materialize(
        dated_lines.groupBy("customer_id", "invoice").agg(
            F.min("moment").alias("moment")
        )
    )
    month = month_start(col("moment"))
    snapshot_time = col("snapshot_date").cast("timestamp_ntz")
    post_snapshot_events = (
        dated_lines.select("customer_id", "moment", "revenue")
        .unionByName(invoice_starts, allowMissingColumns=True)
        .groupBy("customer_id", "moment")
        .agg(count("invoice").alias("invoices"), F.sum("revenue").alias("revenue"))
        .withColumn("snapshot_date", month)
        .filter(col("moment") > snapshot_time)
    )
    request_counts = (
        requests.dropna(subset="customer_id")
        .groupBy("customer_id", col("requested_at").alias("moment"))
        .agg(count("*").alias("calls"))
        .withColumn("snapshot_date", month)
    )
    agg_funcs = {"invoices": F.sum, "revenue": F.sum}
    gaps = totals_at(
        post_snapshot_events,
        request_counts,
        ["customer_id", "snapshot_date"],
        "moment",
        agg_funcs,
    )

    calls = col("calls")
    customer_months = gaps.groupBy(
        "customer_id", "snapshot_date", isnotnull("revenue").alias("lags")
    ).agg(
        F.sum(calls).alias("calls"),
        F.sum(calls * col("invoices")).alias("invoices"),
        F.sum(calls * col("revenue")).alias("revenue"),
    )
    first_purchases = invoice_starts.groupBy("customer_id").agg(
        F.min("moment").alias("first_purchase")
    )
    is_served = col("first_purchase") <= snapshot_time
    is_stale = col("lags")
    return (
        customer_months.join(first_purchases, "customer_id")
        .filter(is_served | is_stale)
        .fillna(0, ["invoices", "revenue"])
        .groupBy("snapshot_date")
        .agg(
            F.sum(calls).alias("requests"),
            F.sum(when(~is_served, calls).otherwise(0)).alias("unserved"),
            F.sum(when(is_served & is_stale, calls).otherwise(0)).alias("stale"),
            (F.sum("invoices") / F.sum(calls)).alias("mean_frequency_gap"),
            (F.sum("revenue") / F.sum(calls)).alias("mean_monetary_gap"),
        )
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest purchase of that product at or before it.

    Timestamp ties are broken by the greatest invoice. Multiple cancellations may match one purchase.
    """
    product_keys = ["customer_id", "stock_code"]
    event_keys = [*product_keys, "invoice_ts"]
    cancellations = materialize(
        raw.filter(is_cancellation()).select(
            "invoice",
            customer_key().alias("customer_id"),
            "stock_code",
            "quantity",
            "invoice_ts",
        )
    )
    purchases = clean_transactions(raw).select(*event_keys, "invoice").dropna()
    # Cancellations are rare, so the semi join filters out most lines before the timeline is built.
    candidates = skew_safe_join(
        purchases,
        materialize(cancellations.select(*product_keys).distinct()),
        product_keys,
        "left_semi",
    )
    purchase = struct("invoice_ts", F.max("invoice").alias("invoice"))
    events = candidates.groupBy(*event_keys).agg(purchase.alias("purchase"))
    lookups = cancellations.select(*event_keys).dropna().distinct()
    latest_purchases = totals_at(
        events, lookups, product_keys, "invoice_ts", {"purchase": F.max}
    )
    matches = latest_purchases.select(
        *event_keys,
        col("purchase.invoice").alias("purchase_invoice"),
        col("purchase.invoice_ts").alias("purchase_ts"),
    )
    return skew_safe_join(cancellations, materialize(matches), event_keys).select(
        *cancellations.columns,
        "purchase_invoice",
        "purchase_ts",
        elapsed_days(col("purchase_ts"), col("invoice_ts")).alias("days_to_return"),
    )
