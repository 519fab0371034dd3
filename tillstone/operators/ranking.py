"""Exact ranks and running totals over groups of any size.

A standard window sends each group to one task. These operators range-partition the rows evenly
instead, so a group-wide window processes only one summary row per partition and group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillstone.operators.joins import skew_safe_join
from tillstone.session import shuffle_partitions
from tillstone.workspace import materialize

MAX_WINDOW_ROWS = 100_000

Order = Sequence[Column | str]


def _range_partition_and_sort(rows: DataFrame, sort_cols: Order) -> DataFrame:
    """Sort globally. Range bounds are sampled, so the result is materialized to keep partitions stable."""
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(sorted_rows.withColumns(id_cols))


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    """Repartition by ``_slice`` ID before a window. Hash partitioning would send several IDs to some tasks."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), "_slice")


def _with_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    few_groups: bool,
) -> DataFrame:
    """Add each aggregate's sum over the group's preceding partitions and over the whole group.

    There is at most one summary row per partition plus one per group. With few groups the summary is
    small enough to broadcast. Otherwise the join key includes the partition ID, which avoids skew.
    """
    # Without keys, partition by an always-true expression to suppress Spark's single-partition warning.
    group_window = Window.partitionBy(*keys or [col("_slice") >= 0])
    offsets = partitioned.groupBy(*keys, "_slice").agg(
        F.min("_place").alias("_first_place"),
        *[
            (F.sum(agg).over(group_window.orderBy("_slice")) - agg).alias(
                f"{name}_before"
            )
            for name, agg in aggs.items()
        ],
        *[
            F.sum(agg).over(group_window).alias(f"{name}_total")
            for name, agg in aggs.items()
        ],
    )
    return partitioned.join(
        broadcast(offsets) if few_groups else offsets, [*keys, "_slice"]
    )


def row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Order, *, few_groups: bool
) -> DataFrame:
    """Add a one-based ``row_number`` and ``group_size`` for each group of non-null ``keys``.

    Pass ``few_groups=True`` only if the number of groups does not depend on the data.
    """
    with_offsets = _with_offsets(
        _range_partition_and_sort(rows, [*keys, *order]),
        keys,
        {"_rows": count("*")},
        few_groups,
    )
    row_number = col("_rows_before") + (col("_place") - col("_first_place")) + 1
    return with_offsets.select(
        *rows.columns,
        row_number.alias("row_number"),
        col("_rows_total").alias("group_size"),
    )


def collect_rows_at_positions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    get_positions: Callable[[int], Sequence[int]],
) -> dict[tuple, list[Row]]:
    """Collect exact order statistics: each group's rows at the zero-based ``get_positions(group_size)``.

    Only partition summaries and the selected rows are collected. The number of groups must not depend on the data.
    """
    partitioned = _range_partition_and_sort(rows, [*keys, *order])
    summaries = (
        partitioned.groupBy("_slice", *keys).agg(F.min("_place"), count("*")).collect()
    )
    ranges_by_key: dict[tuple, list[range]] = defaultdict(list)
    for _, *key, first_row_id, row_count in sorted(summaries):
        ranges_by_key[tuple(key)].append(range(first_row_id, first_row_id + row_count))
    if not ranges_by_key:
        return {}

    ids_by_key = {
        key: _resolve_positions(id_ranges, get_positions)
        for key, id_ranges in ranges_by_key.items()
    }
    id_list_sql = ", ".join(
        str(row_id) for row_ids in ids_by_key.values() for row_id in row_ids
    )
    rows_by_id = {
        row["_place"]: row
        for row in partitioned.filter(f"_place IN ({id_list_sql})").collect()
    }
    return {
        key: [rows_by_id[row_id] for row_id in row_ids]
        for key, row_ids in ids_by_key.items()
    }


def _resolve_positions(
    id_ranges: list[range], get_positions: Callable[[int], Sequence[int]]
) -> list[int]:
    *offsets, group_size = accumulate(map(len, id_ranges), initial=0)
    indexed_positions = [
        (bisect_right(offsets, position) - 1, position)
        for position in get_positions(group_size)
    ]
    return [
        id_ranges[index][position - offsets[index]]
        for index, position in indexed_positions
    ]


def cumulative_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sum_cols: Sequence[str],
    *,
    few_groups: bool,
) -> DataFrame:
    """Add the inclusive running sum ``<col>_so_far`` and group total ``<col>_total`` for each of ``sum_cols``."""
    partitioned = _range_partition_and_sort(rows, [*keys, *order])
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = _with_offsets(
        partitioned, keys, {name: F.sum(name) for name in sum_cols}, few_groups
    )
    return _repartition_by_slice(with_offsets).select(
        *rows.columns,
        *[
            (col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ],
        *[f"{name}_total" for name in sum_cols],
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its running ``F.sum``, ``F.min`` or ``F.max`` per group.

    Supports any number of groups. When a group spans multiple partitions, each one after the first
    gets a leading carry-in row with the totals of the preceding partitions.
    """
    partitioned = _range_partition_and_sort(rows, [*keys, *order])
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter("_continues")
    )
    # The carry-in row has a null ``_place``, so it sorts first.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_slice(
            partitioned.unionByName(carry_in_rows, allowMissingColumns=True)
        )
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter(isnotnull("_place"))
        .select(*rows.columns)
    )


def value_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, *, few_groups: bool
) -> DataFrame:
    """Return one row per group and non-null value, with the ``first_rank`` and ``last_rank`` of its ties."""
    histogram = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("ties"))
    )
    return cumulative_sums(
        histogram, keys, [value_col], ["ties"], few_groups=few_groups
    ).select(
        *keys,
        value_col,
        (col("ties_so_far") - col("ties") + 1).alias("first_rank"),
        col("ties_so_far").alias("last_rank"),
        col("ties_total").alias("group_size"),
    )


def row_numbers_in_many_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``row_number`` to a materialized DataFrame with high-cardinality, possibly skewed keys.

    Small groups use a standard window, which needs one shuffle. Only hot keys are range-partitioned.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    hot_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > max_window_rows).drop("count")
    )
    if hot_keys.isEmpty():
        return rows.withColumn("row_number", row_number)
    hot_rows = row_numbers(
        skew_safe_join(rows, hot_keys, keys, "left_semi"), keys, order, few_groups=False
    ).drop("group_size")
    return (
        skew_safe_join(rows, hot_keys, keys, "left_anti")
        .withColumn("row_number", row_number)
        .unionByName(hot_rows)
    )
