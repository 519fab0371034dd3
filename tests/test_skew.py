"""Test that operators return exact results and balanced partitions when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    repeat,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from tests.builders import get_physical_plan, collect_tuples
from tests.comparison import assert_tables_equal
from tillstone.operators import joins, ranking
from tillstone.operators.joins import (
    BROADCAST_SETTING,
    skew_safe_join,
    count_up_to,
    fits_broadcast,
)
from tillstone.operators.point_in_time import totals_at
from tillstone.workspace import create_literal_table

NUM_ROWS = 9000


@pytest.fixture
def skewed(cluster_like):
    """Return a DataFrame with a third of its rows on key 0 and many tied values."""
    cluster_like.conf.set("spark.sql.shuffle.partitions", "12")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return cluster_like.range(NUM_ROWS, numPartitions=5).withColumns(
        {"key": key, "value": pmod(F.hash("id"), lit(7))}
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_null_keys_and_mixed_key_types(skewed, how):
    left = skewed.withColumn("key", when(col("id") % 4 > 0, col("key")))
    right = skewed.sparkSession.range(400).selectExpr(
        "int(id) AS key", "id * 2 AS twice"
    )
    assert_tables_equal(
        skew_safe_join(left, right, ["key"], how),
        left.join(right, left.key == right.key, how).drop(right.key),
    )


def test_salted_join_distributes_hot_key(skewed):
    lookup_df = skewed.sparkSession.range(500).toDF("key")
    assert max_partition_size(skewed.join(lookup_df, "key")) > NUM_ROWS / 3
    assert (
        max_partition_size(skew_safe_join(skewed, lookup_df, ["key"], "inner"))
        < NUM_ROWS / 6
    )


def test_only_tables_measured_below_threshold_are_broadcast(skewed):
    session = skewed.sparkSession
    session.conf.set(BROADCAST_SETTING, "100000")
    narrow = session.range(100).toDF("key")
    wide = narrow.withColumn("text", repeat(lit("x"), 2000))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(skewed, narrow, ["key"])
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew_safe_join(skewed, wide, ["key"])
    )
    assert not fits_broadcast(narrow.withColumn("list", sequence(lit(1), lit(500))))


def test_row_numbers_match_window_function(skewed):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected = skewed.withColumn(
        "row_number", row_number().over(window.orderBy(*order_by)).cast("long")
    )
    actual = ranking.row_numbers(skewed, ["key"], order_by, few_groups=True)
    assert_tables_equal(
        actual, expected.withColumn("group_size", F.count("*").over(window))
    )
    assert max_partition_size(actual) < NUM_ROWS / 6
    assert_tables_equal(
        ranking.row_numbers_in_many_groups(
            skewed, ["key"], order_by, max_window_rows=100
        ),
        expected,
    )


def test_order_statistics_are_found_across_partitions(skewed):
    df = skewed.withColumn("hot", col("key") == 0)
    actual = ranking.collect_rows_at_positions(
        df,
        ["hot"],
        ["value", "id"],
        lambda size: [*range(0, size, 7), size - 1, size - 1],
    )
    for is_hot in (True, False):
        sorted_rows = collect_tuples(df.filter(col("hot") == is_hot), "value", "id")
        assert [(row.value, row.id) for row in actual[(is_hot,)]] == sorted_rows[
            ::7
        ] + sorted_rows[-1:] * 2


def test_cumulative_sums_match_window_function(skewed):
    window = Window.partitionBy("key")
    sums = {
        "id_so_far": F.sum("id").over(window.orderBy("value", "id")),
        "id_total": F.sum("id").over(window),
    }
    actual = ranking.cumulative_sums(
        skewed, ["key"], ["value", "id"], ["id"], few_groups=False
    )
    assert_tables_equal(actual, skewed.withColumns(sums))


def test_value_ranks_return_min_and_max_rank_for_ties(cluster_like):
    values = create_literal_table(
        cluster_like, [(5,), (None,), (5,), (1,), (9,)], "value int"
    )
    ranks = ranking.value_ranks(values, [], "value", few_groups=True)
    assert collect_tuples(ranks) == [(1, 1, 1, 4), (5, 2, 3, 4), (9, 4, 4, 4)]


def test_totals_at_matches_range_join_over_full_history(skewed):
    timestamped = skewed.withColumn(
        "time", expr("TIMESTAMP_NTZ '2024-03-09' + id % 900 * INTERVAL 5 MINUTES")
    )
    events = timestamped.groupBy("key", "time").agg(
        F.sum("value").alias("total"), F.max("id").alias("largest")
    )
    as_of_times = (
        timestamped.filter("id % 11 = 0")
        .select((col("key") % 400).alias("key"), "time")
        .distinct()
    )
    history = events.withColumnsRenamed({"key": "event_key", "time": "event_time"})
    expected = (
        as_of_times.join(
            history, expr("key = event_key AND event_time <= time"), "left"
        )
        .groupBy("key", "time")
        .agg(F.sum("total").alias("total"), F.max("largest").alias("largest"))
    )
    assert_tables_equal(
        totals_at(
            events, as_of_times, ["key"], "time", {"total": F.sum, "largest": F.max}
        ),
        expected,
    )


def test_totals_at_distributes_hot_key_with_all_events_in_one_second(skewed):
    timestamped = skewed.withColumn(
        "time", expr("TIMESTAMP_NTZ '2024-03-09' + id * INTERVAL 1 MICROSECOND")
    )
    totals = totals_at(
        timestamped,
        timestamped.select("key", "time"),
        ["key"],
        "time",
        {"value": F.sum},
    )
    assert max_partition_size(totals) < NUM_ROWS / 6
    assert max_partition_size(totals.filter("key = 0")) < NUM_ROWS / 3 / 3


def test_count_up_to_handles_chunk_boundaries(spark):
    lengths = create_literal_table(
        spark, [(-1,), (0,), (1,), (4096,), (4097,)], "last int"
    )
    sums = (
        count_up_to(lengths, "last", "n").groupBy("last").agg(F.sum("n").alias("sum"))
    )
    assert collect_tuples(sums) == [
        (last, last * (last + 1) // 2) for last in (1, 4096, 4097)
    ]


def test_hot_key_detection_scales_with_shuffle_partitions(skewed, monkeypatch):
    requested_counts = []
    original = joins.frequent_values
    monkeypatch.setattr(
        joins,
        "frequent_values",
        lambda rows, key, count: requested_counts.append(count)
        or original(rows, key, 1),
    )
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 20_000)
    skew_safe_join(skewed, skewed.sparkSession.range(500).toDF("key"), ["key"])
    assert requested_counts[0] >= 40_000
