"""Approximate top-k frequent values of a column, in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, inline, lit, spark_partition_id

COUNTERS_PER_RESULT = 10

# The maximum sketch size that Spark supports.
MAX_COUNTERS = 1_000_000

# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def frequent_values(rows: DataFrame, value: Column, count: int) -> DataFrame:
    """Return up to ``count`` rows of ``value``, its estimated ``occurrences`` and the exact non-null ``total``.

    Occurrences are never underestimated, and are overestimated by less than ``total / (3 * count)``
    for a ``count`` of up to 100,000.
    """
    count, num_counters = min(count, MAX_COUNTERS), lit(
        min(COUNTERS_PER_RESULT * count, MAX_COUNTERS)
    )
    sketches = rows.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", value, num_counters).alias("sketch"),
        F.count(value).alias("total"),
    )
    # Group by a constant because a global aggregate fails to serialize an empty partition's sketch in Spark 4.1.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(count))
    return merged.select(inline(estimates).alias("value", "occurrences"), "total")
