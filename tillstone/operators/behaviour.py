"""Customer behaviour features: orders, returns, product preferences, trailing windows and purchase intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    median,
    stddev_samp,
    try_divide,
    when,
)

from tillstone.functions.dates import epoch_day, is_weekend
from tillstone.functions.numbers import exact_sum, is_finite, to_units
from tillstone.operators.cleaning import (
    customer_key,
    has_customer,
    is_cancellation,
    is_purchase,
)
from tillstone.operators.ranking import row_numbers_in_many_groups
from tillstone.operators.views import monetary_of
from tillstone.workspace import materialize

TRAILING_DAYS = (30, 90, 365)


def order_features(lines: DataFrame) -> DataFrame:
    """Compute each customer's maximum order total, standard deviation of totals and weekend order share.

    An order is the set of lines with the same customer and invoice; lines with a null invoice are excluded.
    """
    orders = (
        lines.filter(isnotnull("invoice"))
        .groupBy("customer_id", "invoice")
        .agg(exact_sum("revenue").alias("total"), F.min("invoice_ts").alias("start"))
    )
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.max("total").alias("max_order_total"),
        coalesce(stddev_samp("total"), lit(0.0)).alias("std_order_total"),
        (count_if(is_weekend(col("start"))) / count("*")).alias("weekend_order_share"),
    )


def return_rate(raw_lines: DataFrame) -> DataFrame:
    """Compute the fraction of each known customer's invoices that are cancellations. Requires uncleaned lines."""
    invoices = (
        raw_lines.filter(has_customer())
        .select(customer_key().alias("customer_id"), "invoice")
        .distinct()
    )
    counts = invoices.groupBy("customer_id").agg(
        count("invoice").alias("invoices"),
        count_if(is_cancellation()).alias("cancelled_invoices"),
    )
    return counts.withColumn(
        "return_rate", try_divide("cancelled_invoices", "invoices")
    )


def net_spend(raw_lines: DataFrame) -> DataFrame:
    """Compute each customer's spend net of refunds, which ``monetary`` ignores. Requires uncleaned lines.

    Refunds are capped per product at the customer's spend on it, so returning a product that was
    only bought before the start of the data does not reduce net spend.
    """
    price = col("price")
    is_refund = is_cancellation() & (price > 0) & is_finite(price)
    amount = to_units(F.abs(col("quantity") * price))
    product_totals = (
        raw_lines.filter(has_customer())
        .groupBy(customer_key().alias("customer_id"), "stock_code")
        .agg(
            F.sum(when(is_purchase(), amount)).alias("spent"),
            F.sum(when(is_refund, amount)).alias("claimed"),
        )
        .filter(isnotnull("spent"))
    )
    spent = F.sum("spent")
    refunded = F.sum(least("spent", coalesce("claimed", lit(0))))
    return product_totals.groupBy("customer_id").agg(
        monetary_of(spent).alias("monetary"),
        monetary_of(refunded).alias("refunded"),
        monetary_of(spent - refunded).alias("net_monetary"),
    )


def product_features(lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue and invoices per customer and product, ranked by revenue within each customer."""
    totals = (
        lines.filter(isnotnull("stock_code"))
        .groupBy("customer_id", "stock_code")
        .agg(
            F.sum("quantity").alias("units"),
            exact_sum("revenue").alias("revenue"),
            count_distinct("invoice").alias("invoices"),
        )
    )
    ranked = row_numbers_in_many_groups(
        materialize(totals), ["customer_id"], [desc("revenue"), "stock_code"]
    )
    return ranked.select(
        *totals.columns, col("row_number").cast("int").alias("preference_rank")
    )


def trailing_window_features(
    lines: DataFrame, spans: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute frequency and spend over trailing windows of ``spans`` days, per customer and purchase date.

    An invoice is counted on the date of its earliest line. Lines are pre-aggregated to one row per
    customer and date, so the rolling window's partition size is bounded by the number of days.
    """
    dated_lines = lines.filter(isnotnull("invoice_ts")).withColumn(
        "day", epoch_day(col("invoice_ts"))
    )
    invoice_days = dated_lines.groupBy("customer_id", "invoice", "day").agg(
        F.sum("revenue").alias("revenue")
    )
    first_day = F.min("day").over(Window.partitionBy("customer_id", "invoice"))
    daily_totals = (
        invoice_days.withColumn(
            "opens", isnotnull("invoice") & (col("day") == first_day)
        )
        .groupBy("customer_id", "day")
        .agg(count_if("opens").alias("frequency"), F.sum("revenue").alias("monetary"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    rolling_sums = [
        F.sum(measure)
        .over(customer_window.rangeBetween(1 - span, 0))
        .alias(f"{measure}_{span}d")
        for measure in ("frequency", "monetary")
        for span in spans
    ]
    return daily_totals.select(
        "customer_id", date_from_unix_date("day").alias("purchase_date"), *rolling_sums
    )


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the gaps between each customer's purchase dates, with the ratio of recency to the mean gap."""
    purchase_days = (
        lines.select("customer_id", epoch_day(col("invoice_ts")).alias("day"))
        .dropna()
        .distinct()
    )
    gap = col("day") - lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_stats = materialize(
        purchase_days.withColumn("gap", gap.cast("long"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
    )
    recency_days = gap_stats.agg(F.max("last_day")).scalar() - col("last_day")
    return gap_stats.withColumn(
        "overdue_ratio", recency_days / col("mean_gap_days")
    ).drop("last_day")
