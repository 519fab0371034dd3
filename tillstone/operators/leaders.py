"""Top-N customers by a metric. Ties are broken by ascending id in string order, and nulls sort last."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    format_string,
    least,
    lit,
    row_number,
)

from tillstone.operators.joins import skew_safe_join, count_up_to
from tillstone.operators.lookups import distinct_requests
from tillstone.operators.ranking import row_numbers
from tillstone.workspace import materialize

# Supported ranking metrics. Recency is ranked in ascending order, the others in descending order.
METRICS = ("monetary", "frequency", "recency_days", "rfm_score")
DEFAULT_METRIC = "monetary"
DEFAULT_TOP_N = 10

# Up to this N, each task keeps its local top N and one task merges them. A larger N uses distributed ranking.
MAX_MERGED_ROWS = 1000

_ENTRY_COLUMNS = ("ranked_by", "customer_id", "metric_value", "segment", "monetary")


def _leaderboard_entries(features: DataFrame, metric: str) -> DataFrame:
    if metric not in METRICS:
        raise ValueError(
            f"Cannot rank by {metric!r}; choose one of {', '.join(METRICS)}"
        )
    value = col(metric).cast("double")
    sort_key = -value if metric == "recency_days" else value
    columns = {"ranked_by": lit(metric), "metric_value": value, "merit": sort_key}
    return features.withColumns(columns).select(*_ENTRY_COLUMNS, "merit")


def _leaderboards(
    features: DataFrame, lengths: Mapping[str, int], max_merged_rows: int
) -> DataFrame:
    """Return the top ``lengths[metric]`` customers for each metric, with their ``position``."""
    sort_order = [desc_nulls_last("merit"), asc("customer_id")]
    small_limits = {
        metric: max(n, 0) for metric, n in lengths.items() if n <= max_merged_rows
    }
    leaderboards = [
        row_numbers(
            _leaderboard_entries(features, metric), [], sort_order, few_groups=True
        ).filter(col("row_number") <= n)
        for metric, n in lengths.items()
        if metric not in small_limits
    ]
    if small_limits:
        top_dfs = [
            _leaderboard_entries(features, metric).orderBy(*sort_order).limit(n)
            for metric, n in small_limits.items()
        ]
        position = row_number().over(
            Window.partitionBy("ranked_by").orderBy(*sort_order)
        )
        leaderboards.append(
            materialize(reduce(DataFrame.unionByName, top_dfs)).withColumn(
                "row_number", position
            )
        )
    output_cols = [col("row_number").cast("int").alias("position"), *_ENTRY_COLUMNS]
    return reduce(
        DataFrame.unionByName,
        [leaderboard.select(*output_cols) for leaderboard in leaderboards],
    )


def top_customers(
    features: DataFrame, n: int = DEFAULT_TOP_N, by: str = DEFAULT_METRIC
) -> DataFrame:
    """Return the id, metric, segment and spend of the top ``n`` customers, in rank order."""
    leaderboard = _leaderboards(features, {by: n}, MAX_MERGED_ROWS).orderBy("position")
    with_metric = leaderboard.withColumn(
        by, col("metric_value").cast(features.schema[by].dataType)
    )
    return with_metric.select(
        *dict.fromkeys(["customer_id", by, "segment", "monetary"])
    )


def _with_defaults(log: DataFrame) -> DataFrame:
    return log.fillna(
        {"top_n": DEFAULT_TOP_N, "metric": DEFAULT_METRIC}
    ).withColumnRenamed("metric", "ranked_by")


def rejected_requests(log: DataFrame) -> DataFrame:
    """Return the top-N requests with an unknown metric, each with its rejection ``reason``."""
    rejected = _with_defaults(log).filter(~col("ranked_by").isin(*METRICS))
    return rejected.select(
        "request_id", format_string("unknown metric '%s'", "ranked_by").alias("reason")
    ).distinct()


def answer_top_requests(
    log: DataFrame, features: DataFrame, max_merged_rows: int = MAX_MERGED_ROWS
) -> DataFrame:
    """Return the results for a log of top-N requests, with one row per request and position.

    Customers are ranked once per metric, up to the largest N requested for that metric.
    """
    requests = _with_defaults(log).filter(col("ranked_by").isin(*METRICS))
    limits = dict(requests.groupBy("ranked_by").max("top_n").collect())
    ranked = materialize(
        _leaderboards(features, limits or {DEFAULT_METRIC: 0}, max_merged_rows)
    )
    # One cap works for all metrics: a leaderboard is shorter than requested only if it already lists every customer.
    max_position = ranked.agg(F.max("position")).first()[0] or 0
    capped_requests = requests.withColumn("top_n", least("top_n", lit(max_position)))
    exploded = count_up_to(
        distinct_requests(capped_requests, "ranked_by", "top_n"), "top_n", "position"
    )
    results = skew_safe_join(
        exploded, ranked, ["ranked_by", "position"], "inner"
    ).select("request_id", *ranked.columns)
    return results.withColumn("position", col("position").cast("int"))
