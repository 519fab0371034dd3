"""Revenue reports and market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators import baskets, reports, sales, views
from tillstone.queries.inputs import clean_lines


def calendar_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, invoice counts and customer counts by day, month and year, with a grand total."""
    return sales.calendar_revenue_rollup(clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return sales.cohort_retention(clean_lines(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of customers ranked by descending spend."""
    return reports.revenue_concentration(
        views.customer_rfm(clean_lines(spark, data_dir))
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling."""
    return baskets.product_pairs(clean_lines(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of three or more products purchased in a single order."""
    return baskets.product_bundles(clean_lines(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the co-purchase graph as a proxy for product categories."""
    return baskets.product_groups(clean_lines(spark, data_dir))
