"""Reports on customer segments and segment transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators import movements, reports, sales, views
from tillstone.plans import derived
from tillstone.queries.features import rfm_segments
from tillstone.queries.inputs import (
    DECEMBER,
    JANUARY,
    MONTHS,
    clean_lines,
    create_empty_store,
)


def _get_monthly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.segment_history(clean_lines(spark, data_dir), MONTHS)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and mean spend, frequency and recency for each segment."""
    return reports.segment_profile(rfm_segments(spark, data_dir))


def rfm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and spend by R, F and M score, including all subtotals."""
    return reports.rfm_grid(rfm_segments(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each segment."""
    return sales.segment_top_products(
        clean_lines(spark, data_dir), rfm_segments(spark, data_dir)
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each month-over-month segment transition in 2024."""
    return movements.segment_transitions(
        _get_monthly_segments(spark, data_dir), JANUARY.date()
    )


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's 2024 segment history as SCD Type 2 validity intervals."""
    store = create_empty_store(spark)
    derived.publish_segment_spells(_get_monthly_segments(spark, data_dir), store)
    return derived.read_latest(store, derived.SEGMENT_SPELLS)


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes for the twelve months after December 2024 from historical transition probabilities."""
    return movements.segment_projection(
        _get_monthly_segments(spark, data_dir), DECEMBER.date()
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical segments against repeat purchase rate and revenue over the following 90 days."""
    return movements.segment_backtest(
        _get_monthly_segments(spark, data_dir), clean_lines(spark, data_dir), MONTHS
    )
