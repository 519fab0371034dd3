"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.lookups import served_ids
from tillstone.plans.serving import served_features
from tillstone.queries.inputs import (
    clean_lines,
    export_folder,
    create_output_folder,
    create_serving_store,
    stream_table,
)
from tillstone.streaming.customers import LiveSegments, OnlineFeatures
from tillstone.streaming.exports import ExportLoader, watch_folder
from tillstone.streaming.job import StreamingJob
from tillstone.streaming.lapses import LapseAlerts
from tillstone.streaming.requests import (
    HitRateMonitor,
    RequestEnrichment,
    materialize_features,
)
from tillstone.streaming.sales import DailyRevenue, LineDeduplicator


def _run_invoice_lines_job(
    job: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(spark, create_output_folder(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "invoice_lines")
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export in a watched directory once and return per-file ingestion statistics."""
    source_dir = export_folder(spark, data_dir)
    return ExportLoader(
        spark, create_output_folder(spark, "stream"), watched=source_dir
    ).catch_up(watch_folder(spark, source_dir))


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer features in an online table as invoice lines arrive."""
    return _run_invoice_lines_job(OnlineFeatures, spark, data_dir)


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all customers as invoice lines arrive and return the latest published scores."""
    return _run_invoice_lines_job(LiveSegments, spark, data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by day and country, updating past days for late-arriving lines."""
    return _run_invoice_lines_job(DailyRevenue, spark, data_dir)


def stream_unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchase lines, which the source may deliver more than once."""
    return _run_invoice_lines_job(LineDeduplicator, spark, data_dir)


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert for each period of over 90 days in which a customer made no purchase."""
    return _run_invoice_lines_job(LapseAlerts, spark, data_dir)


def stream_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of lookup requests and enrich them with features from the latest snapshot."""
    features_df = materialize_features(
        served_features(create_serving_store(spark, data_dir))
    )
    job = RequestEnrichment(spark, create_output_folder(spark, "stream"), features_df)
    return job.catch_up(stream_table(spark, data_dir, "lookup_requests"))


def stream_lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup hit rate per calling service over a one-day sliding window."""
    job = HitRateMonitor(
        spark,
        create_output_folder(spark, "stream"),
        served_ids(clean_lines(spark, data_dir)),
    )
    return job.catch_up(stream_table(spark, data_dir, "lookup_requests"))
