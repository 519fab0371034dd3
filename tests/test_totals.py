"""Tests for the memory usage and temporary Spark settings of the customer totals aggregation."""

from contextlib import ExitStack

import pytest
from pyspark.sql.functions import broadcast, col, count_distinct

from tests.builders import (
    make_invoice_line,
    purchases,
    stages_run,
    collect_tuples,
    write_table,
)
from tillstone.operators import totals
from tillstone.session import SMALL_PARTITION_SETTINGS, defaults_applied

SPLIT_SIZE, PARTITION_SIZE = SMALL_PARTITION_SETTINGS


def peak_memory_per_task(stages: list) -> float:
    return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)


def test_totals_match_single_aggregation_with_less_task_memory(spark):
    # With a single partition, Spark would skip the shuffle and run the partial and final aggregations in one task.
    products_df = spark.range(2_000_000, numPartitions=2).select(
        col("id").cast("string").alias("stock_code")
    )
    lines_df = products_df.crossJoin(
        broadcast(purchases(spark, [make_invoice_line()]).drop("stock_code"))
    )
    distinct_counts = [
        count_distinct(col_name).alias(alias)
        for alias, col_name in totals.COUNTED_COLUMNS.items()
    ]
    with stages_run(spark) as baseline_stages:
        expected = collect_tuples(
            lines_df.groupBy("customer_id").agg(*totals.line_totals(), *distinct_counts)
        )
    with stages_run(spark) as totals_stages:
        assert collect_tuples(totals.customer_totals(lines_df)) == expected
    assert (
        peak_memory_per_task(totals_stages)
        < peak_memory_per_task(baseline_stages) * 2 / 3
    )


def test_totals_use_small_partitions_unless_session_overrides_size(spark, monkeypatch):
    session = spark.newSession()
    original_materialize = totals.materialize
    captured_conf = {}
    session.conf.set(PARTITION_SIZE, "1m")
    original_conf = session.conf.getAll
    monkeypatch.setattr(
        totals,
        "materialize",
        lambda df: captured_conf.update(session.conf.getAll)
        or original_materialize(df),
    )
    totals.customer_totals(purchases(session, [make_invoice_line()]))
    assert (captured_conf[SPLIT_SIZE], captured_conf[PARTITION_SIZE]) == ("16m", "1m")
    assert session.conf.getAll == original_conf


def test_temporary_settings_persist_until_all_overlapping_jobs_finish(spark):
    session = spark.newSession()
    with ExitStack() as longer_job_stack:
        with defaults_applied(session, SMALL_PARTITION_SETTINGS):
            longer_job_stack.enter_context(
                defaults_applied(session, SMALL_PARTITION_SETTINGS)
            )
        assert session.conf.get(SPLIT_SIZE, None) == "16m"
    assert session.conf.get(SPLIT_SIZE, None) is None
