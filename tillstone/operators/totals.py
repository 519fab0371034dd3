"""Per-customer totals: the base aggregates from which every feature is derived.

Totals are mergeable, so full builds, backfills, incremental refreshes, point-in-time joins and
streaming share the same aggregates. Distinct counts are made additive by counting each *member*
(a customer's invoice, product or country) only at its first occurrence. Members are stored as rows
rather than collected into sets, so even the largest customer is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    var_pop,
)
from pyspark.sql.types import StructType

from tillstone.functions.dates import is_weekend
from tillstone.functions.numbers import UNITS_TYPE, to_units
from tillstone.schema import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, columns
from tillstone.session import SMALL_PARTITION_SETTINGS, defaults_applied
from tillstone.workspace import materialize

STEP = "step"

# Maps each distinct count to its source column.
COUNTED_COLUMNS = {
    "frequency": "invoice",
    "unique_products": "stock_code",
    "unique_countries": "country",
}
ALL_COUNTERS = tuple(COUNTED_COLUMNS)
RFM_COUNTERS = ("frequency",)

_EXTREMES = {"first_purchase": F.min, "last_purchase": F.max, "max_revenue": F.max}
_SPREAD = ("revenue_mean", "revenue_variance")


def totals_schema(counters: Sequence[str] = ALL_COUNTERS) -> StructType:
    """Return the schema of per-customer totals. ``*_units`` columns hold amounts in ten-thousandths."""
    return columns(
        customer_id=STRING,
        line_count=LONG,
        revenue_units=UNITS_TYPE,
        price_units=UNITS_TYPE,
        total_items=LONG,
        weekend_lines=LONG,
        first_purchase=TIMESTAMP_NTZ,
        last_purchase=TIMESTAMP_NTZ,
        max_revenue=DOUBLE,
        revenue_mean=DOUBLE,
        revenue_variance=DOUBLE,
        **dict.fromkeys(counters, LONG),
    )


def get_merge_function(total: str) -> Callable[[str], Column]:
    """Return the aggregate function that merges partial values of ``total``. Not valid for mean or variance."""
    return _EXTREMES.get(total, F.sum)


def line_totals() -> list[Column]:
    """Return aggregate expressions for cleaned line items. Rows whose line columns are null are ignored."""
    return [
        count("revenue").alias("line_count"),
        F.sum(to_units(col("revenue"))).alias("revenue_units"),
        F.sum(to_units(col("price"))).alias("price_units"),
        F.sum("quantity").alias("total_items"),
        count_if(is_weekend(col("invoice_ts"))).alias("weekend_lines"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
        F.max("revenue").alias("max_revenue"),
        avg("revenue").alias("revenue_mean"),
        var_pop("revenue").alias("revenue_variance"),
    ]


def customer_totals(
    lines: DataFrame, counters: Sequence[str] = ALL_COUNTERS
) -> DataFrame:
    """Compute and materialize per-customer totals. Scans ``lines`` twice.

    Distinct counts are computed separately; in a single aggregation, each member would carry all the other totals.
    """
    with defaults_applied(lines.sparkSession, SMALL_PARTITION_SETTINGS):
        return materialize(
            aggregate_increments(lines, members(lines, counters).distinct(), counters)
        )


def members(
    lines: DataFrame, counters: Sequence[str] = ALL_COUNTERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the counted columns to one ``(customer_id, counter, member)`` row per line and non-null value."""
    member_structs = [
        struct(
            lit(ALL_COUNTERS.index(counter)).alias("counter"),
            col(COUNTED_COLUMNS[counter]).alias("member"),
        )
        for counter in counters
    ]
    return lines.select("customer_id", *keep, inline(array(*member_structs))).filter(
        isnotnull("member")
    )


def member_counts(counters: Sequence[str]) -> list[Column]:
    """Return count expressions for deduplicated :func:`members` rows."""
    return [
        count_if(col("counter") == ALL_COUNTERS.index(counter)).alias(counter)
        for counter in counters
    ]


def aggregate_increments(
    lines: DataFrame,
    new_members: DataFrame,
    counters: Sequence[str] = ALL_COUNTERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``lines`` into per-customer increments, given the ``new_members`` first seen in them."""
    keys = ["customer_id", *by]
    # Both aggregates are already partitioned by the join keys, so the sort-merge join needs no extra shuffle.
    counts = new_members.groupBy(*keys).agg(*member_counts(counters)).hint("merge")
    return (
        lines.groupBy(*keys)
        .agg(*line_totals())
        .join(counts, keys, "left")
        .fillna(0, list(counters))
    )


def increments_by_step(
    lines: DataFrame, step: Column, counters: Sequence[str] = ALL_COUNTERS
) -> DataFrame:
    """Compute increments per customer and ``step``, an orderable value. Null steps are excluded."""
    lines_with_step = lines.withColumn(STEP, step).filter(isnotnull(STEP))
    occurrences = members(lines_with_step, counters, keep=[STEP])
    first_seen = occurrences.groupBy("customer_id", "counter", "member").agg(
        F.min(STEP).alias(STEP)
    )
    return aggregate_increments(lines_with_step, first_seen, counters, by=[STEP])


def _accumulate(increments: DataFrame) -> DataFrame:
    """Convert increments to running totals and add ``next_step``. Assumes few increments per customer."""
    step_window = Window.partitionBy("customer_id").orderBy(STEP)
    running_window = step_window.rowsBetween(Window.unboundedPreceding, 0)
    mergeable_cols = [
        name
        for name in increments.columns
        if name not in ("customer_id", STEP, *_SPREAD)
    ]

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("line_count") * value).over(running_window) / F.sum(
            "line_count"
        ).over(running_window)

    # Shift by the customer's first mean to avoid catastrophic cancellation with large, equal amounts.
    offset = col("revenue_mean") - col("origin")
    variance = (
        weighted_mean(col("revenue_variance") + offset * offset)
        - weighted_mean(offset) ** 2
    )
    return increments.withColumn(
        "origin", first("revenue_mean").over(running_window)
    ).select(
        "customer_id",
        STEP,
        lead(STEP).over(step_window).alias("next_step"),
        *[
            get_merge_function(name)(name).over(running_window).alias(name)
            for name in mergeable_cols
        ],
        (col("origin") + weighted_mean(offset)).alias("revenue_mean"),
        greatest(variance, lit(0.0)).alias("revenue_variance"),
    )


def totals_by_step(
    lines: DataFrame,
    step: Column,
    num_steps: int,
    counters: Sequence[str] = ALL_COUNTERS,
) -> DataFrame:
    """Return running totals for steps 0 to ``num_steps - 1``, starting at each customer's first step.

    Each line is aggregated once, regardless of the number of steps, and totals are forward-filled
    through steps with no activity. The result is cheap to read repeatedly.
    """
    cumulative = materialize(_accumulate(increments_by_step(lines, step, counters)))
    last_valid_step = coalesce("next_step", lit(num_steps)) - 1
    return cumulative.withColumn(STEP, explode(sequence(STEP, last_valid_step))).drop(
        "next_step"
    )


def merge_totals(previous: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge later :func:`aggregate_increments` output into ``previous``, returning only customers in ``increments``."""
    combined = previous.withColumn(STEP, lit(0)).unionByName(
        increments.withColumn(STEP, lit(1))
    )
    return _accumulate(combined).filter(col(STEP) == 1).select(*increments.columns)
