"""Queries that replay logged serving requests and report on serving quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators import leaders, lookups, point_in_time, reports
from tillstone.plans import serving
from tillstone.plans.backfill import backfill
from tillstone.queries.inputs import (
    FIRST_MONTH,
    LAST_MONTH,
    clean_lines,
    create_empty_store,
    raw_lines,
    read_table,
    create_serving_store,
)


def _load_served_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.served_features(create_serving_store(spark, data_dir))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each single-customer request from the latest snapshot, or mark it as not found."""
    return serving.answer_lookups(
        read_table(spark, data_dir, "lookup_requests"),
        create_serving_store(spark, data_dir),
    )


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each valid batch request from the latest snapshot, preserving order, duplicates and unmatched IDs."""
    return serving.answer_batches(
        read_table(spark, data_dir, "batch_requests"),
        create_serving_store(spark, data_dir),
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N customers for each request, ranked by the requested metric."""
    return serving.answer_top_requests(
        read_table(spark, data_dir, "top_requests"),
        create_serving_store(spark, data_dir),
    )


def top_by_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return leaders.top_customers(_load_served_features(spark, data_dir), by="monetary")


def top_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by invoice count."""
    return leaders.top_customers(_load_served_features(spark, data_dir), by="frequency")


def top_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most recent purchases."""
    return leaders.top_customers(
        _load_served_features(spark, data_dir), by="recency_days"
    )


def top_by_rfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by combined RFM score."""
    return leaders.top_customers(_load_served_features(spark, data_dir), by="rfm_score")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of customers per segment in the served snapshot."""
    return reports.segment_distribution(_load_served_features(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, feature count and date of the served snapshot."""
    return reports.store_summary(_load_served_features(spark, data_dir))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and unmatched customer IDs in each valid batch request."""
    served_ids_df = lookups.served_ids(clean_lines(spark, data_dir))
    return lookups.lookup_coverage(
        read_table(spark, data_dir, "batch_requests"), served_ids_df
    )


def lookup_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched customer ID as misformatted, filtered out during cleaning, or unknown."""
    return lookups.miss_reasons(
        read_table(spark, data_dir, "lookup_requests"), raw_lines(spark, data_dir)
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each historical request against the latest monthly snapshot as of the request time."""
    store = create_empty_store(spark)
    backfill(clean_lines(spark, data_dir), store, FIRST_MONTH, LAST_MONTH)
    return serving.replay_lookups(read_table(spark, data_dir, "lookup_requests"), store)


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per month by comparing monthly snapshots with exact point-in-time values."""
    requests_df = lookups.distinct_requests(
        read_table(spark, data_dir, "lookup_requests"), "customer_id", "requested_at"
    )
    return point_in_time.serving_skew(clean_lines(spark, data_dir), requests_df)
