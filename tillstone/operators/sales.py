"""Sales reports by period, cohort and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    months_between,
    row_number,
    struct,
    substring_index,
)

from tillstone.functions.dates import month_start
from tillstone.functions.numbers import from_units, to_units
from tillstone.operators.joins import skew_safe_join
from tillstone.operators.reports import most_frequent
from tillstone.workspace import materialize

TOP_PRODUCTS = 10


def calendar_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Roll up revenue and line, invoice and customer counts by day, month, year and overall.

    Lines with a null timestamp count only in the grand total. All lines are pre-aggregated by day,
    customer and invoice before being exploded to the four grains.
    """
    day = col("day").cast("string")
    periods = {
        "day": day,
        "month": substring_index(day, "-", 2),
        "year": substring_index(day, "-", 1),
        "all": lit("all"),
    }
    grains = [
        struct(period.alias("period"), lit(grain).alias("grain"))
        for grain, period in periods.items()
    ]
    return (
        lines.groupBy(
            col("invoice_ts").cast("date").alias("day"), "customer_id", "invoice"
        )
        .agg(count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
        .select("*", inline(array(*grains)))
        .dropna(subset="period")
        .groupBy("period", "grain")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("invoice").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each monthly acquisition cohort."""
    customer_months = (
        lines.dropna(subset="invoice_ts")
        .groupBy("customer_id", month_start(col("invoice_ts")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_months = customer_months.groupBy(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    # Every customer is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def segment_top_products(
    lines: DataFrame, scored: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each segment's top products by revenue, with their most frequent description and buyer share."""
    segments = materialize(scored.select("customer_id", "segment").dropna())
    customer_products = (
        lines.dropna(subset="stock_code")
        .groupBy("customer_id", "stock_code")
        .agg(F.sum(to_units(col("revenue"))).alias("units"))
    )
    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    position = row_number().over(
        Window.partitionBy("segment").orderBy(desc("units"), "stock_code")
    )
    top_products = materialize(
        skew_safe_join(
            materialize(customer_products), segments, ["customer_id"], "inner"
        )
        .groupBy("segment", "stock_code")
        .agg(F.sum("units").alias("units"), count("*").alias("buyers"))
        .withColumn("position", position)
        .filter(col("position") <= top_n)
    )
    # Each broadcast table has at most ``top_n`` rows for each of the four segments.
    top_product_lines = lines.join(broadcast(top_products), "stock_code", "left_semi")
    descriptions = most_frequent(top_product_lines, "stock_code", "description")
    sizes = segments.groupBy("segment").agg(count("*").alias("segment_size"))
    enriched = top_products.join(broadcast(descriptions), "stock_code", "left").join(
        broadcast(sizes), "segment"
    )
    return enriched.select(
        "segment",
        "position",
        "stock_code",
        "description",
        from_units(col("units")).alias("revenue"),
        "buyers",
        (col("buyers") / col("segment_size")).alias("buyer_share"),
    )
