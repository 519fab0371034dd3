"""Input data quality audits: rows dropped by cleaning, duplicates, invoice conflicts and data leakage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillstone.functions.dates import elapsed_days, moment_literal, month_start
from tillstone.functions.numbers import is_finite, to_units
from tillstone.operators.cleaning import cleaning_outcome, customer_key, is_purchase
from tillstone.operators.scoring import RFM_MEASURES, quintile_edges, score_by_rank
from tillstone.operators.views import latest_purchase, monetary_of
from tillstone.schema import LINE_COLUMNS
from tillstone.workspace import materialize


def ingest_profile(raw: DataFrame) -> DataFrame:
    """Summarize a load in one row: clean lines, customers and revenue, plus raw line count and coverage."""
    is_valid = is_purchase()
    revenue = when(is_valid, col("quantity") * col("price"))
    # Pre-aggregate by customer and country, since the two distinct counts would otherwise expand every input row.
    partial_aggs = raw.groupBy(
        when(is_valid, customer_key()).alias("buyer"), "country"
    ).agg(
        count("*").alias("lines"),
        F.sum(revenue).alias("revenue"),
        F.min("invoice_ts").alias("first"),
        F.max("invoice_ts").alias("last"),
    )
    profile = partial_aggs.agg(
        F.sum("lines").alias("raw_lines"),
        F.sum(when(isnotnull("buyer"), col("lines"))).alias("clean_lines"),
        count_distinct("buyer").alias("customers"),
        F.sum("revenue").alias("total_revenue"),
        F.min("first").alias("first_invoice_ts"),
        F.max("last").alias("last_invoice_ts"),
        count_distinct("country").alias("countries"),
    )
    return profile.fillna(0)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return the count and signed amount of raw lines by load month and cleaning outcome."""
    amount = when(is_finite(col("price")), col("quantity") * col("price"))
    return raw.groupBy(
        month_start(col("loaded_at")).alias("load_month"),
        cleaning_outcome().alias("outcome"),
    ).agg(
        count("*").alias("line_count"),
        coalesce(F.sum(amount), lit(0.0)).alias("amount"),
    )


def invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Return invoices with more than one distinct customer, country or date, ignoring nulls."""
    variants = (
        lines.dropna(subset="invoice")
        .groupBy(
            "invoice",
            "customer_id",
            "country",
            col("invoice_ts").cast("date").alias("day"),
        )
        .count()
    )
    return (
        variants.groupBy("invoice")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("country").alias("countries"),
            count_distinct("day").alias("dates"),
        )
        .filter(greatest("customers", "countries", "dates") > 1)
    )


def repeated_line_impact(lines: DataFrame) -> DataFrame:
    """Compare each customer's spend and segment before and after deduplicating lines."""
    units = to_units(col("quantity") * col("price"))
    occurrences = col("count")
    totals = materialize(
        lines.groupBy(*LINE_COLUMNS)
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(occurrences - 1).alias("extra_lines"),
            monetary_of(F.sum(units * occurrences)).alias("monetary"),
            monetary_of(F.sum(units)).alias("monetary_once"),
            count_distinct("invoice").alias("frequency"),
            F.max("invoice_ts").alias("last_purchase"),
        )
    )
    snapshot_ts = moment_literal(latest_purchase(totals))
    rfm = totals.withColumn(
        "recency_days", elapsed_days(col("last_purchase"), snapshot_ts)
    )
    # Duplicates do not affect recency or frequency, so only spend is ranked twice.
    bin_edges = quintile_edges(rfm, [*RFM_MEASURES, "monetary_once"])
    deduplicated_scores = score_by_rank(
        rfm, bin_edges, ["recency_days", "frequency", "monetary_once"]
    )
    return score_by_rank(
        deduplicated_scores.withColumnRenamed("segment", "segment_once"), bin_edges
    ).select(
        "customer_id",
        "extra_lines",
        "monetary",
        "monetary_once",
        "segment",
        "segment_once",
    )


def leakage_audit(lines: DataFrame, snapshot: datetime) -> DataFrame:
    """Measure future data leaking into an unfiltered build at ``snapshot``, and flag resulting segment changes."""
    snapshot_ts = moment_literal(snapshot)
    invoice_ts = col("invoice_ts")
    is_known = invoice_ts <= snapshot_ts
    is_leaked = invoice_ts > snapshot_ts
    units = to_units(col("revenue"))
    invoices = lines.groupBy("customer_id", "invoice").agg(
        count_if(is_leaked).alias("leaked_lines"),
        F.sum(when(is_leaked, col("revenue")).otherwise(0.0)).alias("leaked_revenue"),
        F.sum(units).alias("units"),
        F.max(invoice_ts).alias("last"),
        F.sum(when(is_known, units)).alias("known_units"),
        F.max(when(is_known, invoice_ts)).alias("known_last"),
    )
    customers = materialize(
        invoices.groupBy("customer_id").agg(
            F.sum("leaked_lines").alias("leaked_lines"),
            F.sum("leaked_revenue").alias("leaked_revenue"),
            elapsed_days(F.max("last"), snapshot_ts).alias("recency_days"),
            count("invoice").alias("frequency"),
            monetary_of(F.sum("units")).alias("monetary"),
            elapsed_days(F.max("known_last"), snapshot_ts).alias("known_recency_days"),
            F.sum(
                when(isnotnull("known_last"), isnotnull("invoice").cast("long"))
            ).alias("known_frequency"),
            monetary_of(F.sum("known_units")).alias("known_monetary"),
        )
    )
    as_of_measures = [f"known_{measure}" for measure in RFM_MEASURES]
    bin_edges = quintile_edges(customers, [*RFM_MEASURES, *as_of_measures])
    unfiltered_scores = score_by_rank(customers, bin_edges).withColumnRenamed(
        "segment", "unfiltered_segment"
    )
    return score_by_rank(unfiltered_scores, bin_edges, as_of_measures).select(
        "customer_id",
        "leaked_lines",
        "leaked_revenue",
        "unfiltered_segment",
        col("segment").alias("as_of_segment"),
        (~equal_null("unfiltered_segment", "segment")).alias("segment_differs"),
    )
