"""Feature quality and drift monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators import audits, monitoring, views
from tillstone.plans.restate import PUBLICATION_DELAY
from tillstone.plans.validate import validate_store
from tillstone.queries.inputs import (
    JANUARY,
    JULY,
    MONTHS,
    clean_lines,
    read_lines_loaded_between,
    create_replayed_store,
)
from tillstone.workspace import run_concurrently


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot from the scheduled builds against the expected schema, value ranges and labels."""
    return validate_store(create_replayed_store(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quintile boundaries for each numeric feature."""
    return monitoring.feature_statistics(
        views.customer_features(clean_lines(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations between ten features to identify redundant ones."""
    return monitoring.feature_correlations(
        views.unscored_features(clean_lines(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of six features in 2024 against a January baseline."""
    return monitoring.feature_drift(
        views.unscored_history(clean_lines(spark, data_dir), MONTHS), JANUARY.date()
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage and its effect on segments in a build dated 1 July 2024 with no point-in-time filter."""
    return audits.leakage_audit(clean_lines(spark, data_dir), JULY)


def rebuild_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature of the published 1 July 2024 snapshot with a rebuild that includes late-arriving lines."""
    published_df, rebuilt_df = run_concurrently(
        spark,
        lambda: views.features_as_of(
            read_lines_loaded_between(spark, data_dir, before=JULY + PUBLICATION_DELAY),
            JULY,
        ),
        lambda: views.features_as_of(clean_lines(spark, data_dir), JULY),
    )
    return monitoring.compare_snapshots(published_df, rebuilt_df)
