"""Jobs that compute feature views directly from the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators import behaviour, point_in_time, reports, scoring, views
from tillstone.plans import derived
from tillstone.queries.inputs import (
    JULY,
    clean_lines,
    create_empty_store,
    raw_lines,
    read_table,
)
from tillstone.schema import SCORE_COLUMNS
from tillstone.workspace import run_concurrently


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) as of the latest purchase overall."""
    return views.customer_rfm(clean_lines(spark, data_dir))


def customer_rfm_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RFM view dated 1 July 2024. Later purchases are included and result in negative recency."""
    return views.customer_rfm(clean_lines(spark, data_dir), JULY)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total units, distinct counts, mean price, basket size and weekend purchase rate."""
    return views.customer_stats(clean_lines(spark, data_dir))


def customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact rank by frequency, spend and recency."""
    return reports.customer_ranks(customer_rfm(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM view with quintile scores and segments."""
    return scoring.rfm_segments(customer_rfm(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table shared by training and serving."""
    return views.customer_features(clean_lines(spark, data_dir))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time feature table as of the start of 1 July 2024."""
    return views.features_as_of(clean_lines(spark, data_dir), JULY)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to its customer's features as of the time it was sent."""
    offers = read_table(spark, data_dir, "offer_outcomes")
    return point_in_time.point_in_time_join(
        clean_lines(spark, data_dir), offers, "offered_at"
    )


def score_with_frozen_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current customers using the quintile bin edges from 1 July 2024, keeping scores comparable over time."""
    lines = clean_lines(spark, data_dir)
    store = create_empty_store(spark)
    _, current_rfm = run_concurrently(
        spark,
        lambda: derived.freeze_edges(
            views.customer_rfm(views.as_of(lines, JULY), JULY), store, JULY.date()
        ),
        lambda: views.customer_rfm(lines),
    )
    scored_df = derived.score_with_frozen_edges(current_rfm, store, JULY.date())
    return scored_df.select("customer_id", *SCORE_COLUMNS)


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within their home country, so small markets are not ranked against the largest."""
    return reports.rfm_by_country(clean_lines(spark, data_dir))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's maximum order total, standard deviation of order totals and weekend order share."""
    return behaviour.order_features(clean_lines(spark, data_dir))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's invoices that are cancellations."""
    return behaviour.return_rate(raw_lines(spark, data_dir))


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of refunds, to identify those whose gross spend is misleadingly high."""
    return behaviour.net_spend(raw_lines(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return purchase aggregates per customer and product, ranked by spend."""
    store = create_empty_store(spark)
    derived.publish_product_features(clean_lines(spark, data_dir), store)
    return derived.read_latest(store, derived.PRODUCT_FEATURES)


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-, 90- and 365-day frequency and spend per customer and purchase date."""
    return behaviour.trailing_window_features(clean_lines(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase interval statistics and how overdue their next purchase is."""
    return behaviour.purchase_intervals(clean_lines(spark, data_dir))
