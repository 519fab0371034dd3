"""Feature monitoring: validation, snapshot comparison, summary statistics, correlation and drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType, StructType

from tillstone.operators.joins import skew_safe_join
from tillstone.operators.lookups import feature_names
from tillstone.operators.ranking import value_ranks
from tillstone.operators.scoring import (
    EDGE_NUMBERS,
    QUINTILES,
    SEGMENTS,
    edge_values,
    quintile_of,
)
from tillstone.schema import FEATURE_SCHEMA
from tillstone.workspace import create_literal_table, materialize

CORRELATED_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "purchase_span_days",
    "total_items",
    "unique_products",
    "avg_unit_price",
    "avg_basket_size",
    "weekend_purchase_rate",
)
DRIFT_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "avg_basket_size",
)

# Lower bound on bucket shares, which keeps the population stability index finite when a bucket is empty.
MIN_BUCKET_SHARE = 0.0001


def schema_problems(
    actual: StructType, expected: StructType = FEATURE_SCHEMA
) -> list[str]:
    """Return an error message for each expected column that is missing or mistyped. Extra columns are allowed."""
    errors = []
    for field in expected:
        if field.name not in actual.names:
            errors.append(f"{field.name} is missing")
        elif (actual_type := actual[field.name].dataType) != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return errors


def validate_features(history: DataFrame) -> DataFrame:
    """Count the violating rows per snapshot and validation rule. A null value counts as a violation."""
    value_rules = {
        "recency_not_negative": col("recency_days") >= 0,
        "weekend_rate_in_range": col("weekend_purchase_rate").between(0, 1),
        "score_in_range": col("rfm_score").between(3, 3 * QUINTILES),
        "known_segment": col("segment").isin(*SEGMENTS),
    }
    row_count = F.count("*")
    violations = {
        name: row_count - count_if(condition) for name, condition in value_rules.items()
    }
    violations["one_row_per_customer"] = when(row_count > 1, row_count).otherwise(0)
    customer_counts = history.groupBy("snapshot_date", "customer_id").agg(
        row_count.alias("rows"),
        *[count.alias(name) for name, count in violations.items()],
    )
    results = [
        struct(
            lit(name).alias("rule_name"),
            F.sum("rows").alias("checked"),
            F.sum(name).alias("violations"),
            (F.sum(name) == 0).alias("passed"),
            F.min(when(col(name) > 0, col("customer_id"))).alias("example_customer_id"),
        )
        for name in violations
    ]
    snapshot_results = customer_counts.groupBy("snapshot_date").agg(
        array(*results).alias("results")
    )
    return snapshot_results.select("snapshot_date", inline("results"))


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the number of changed customers and the maximum absolute change for each feature in both tables.

    Use it before promoting a rebuild, or to check an online table against its batch view. Every
    row also counts the customers present in both tables, only in ``new_df`` and only in ``old_df``.
    """
    common_features = [name for name in feature_names(new_df) if name in old_df.columns]
    old_rows, new_rows = (
        df.select("customer_id", struct(*common_features)) for df in (old_df, new_df)
    )
    joined = old_rows.toDF("customer_id", "was").join(
        new_rows.toDF("customer_id", "now"), "customer_id", "full"
    )
    in_both = isnotnull("was") & isnotnull("now")
    customer_counts = [
        count_if(in_both).alias("compared"),
        count_if(isnull("was")).alias("joined"),
        count_if(isnull("now")).alias("departed"),
    ]

    def summarize_changes(name: str) -> Column:
        before = col(f"was.{name}")
        after = col(f"now.{name}")
        abs_diff = (
            F.abs(after - before)
            if isinstance(new_df.schema[name].dataType, NumericType)
            else lit(None)
        )
        return struct(
            lit(name).alias("feature"),
            *customer_counts,
            count_if(in_both & ~before.eqNullSafe(after)).alias("changed"),
            F.max(abs_diff.cast("double")).alias("largest_change"),
        )

    return joined.agg(
        array(*map(summarize_changes, common_features)).alias("features")
    ).select(inline("features"))


def _unpivot_features(
    features: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per customer and feature; ``index`` is the feature's position in ``names``."""
    values = array(*[col(name).cast("double") for name in names])
    return features.select(*id_cols, posexplode(values).alias("index", "value"))


def _percentile(edge: int) -> Column:
    """Aggregate ranked values to the exact percentile at a quintile edge, interpolating linearly."""
    scaled_position = (col("group_size") - 1) * edge
    position = scaled_position / QUINTILES

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("first_rank") <= index + 1, col("value")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(scaled_position % QUINTILES) / QUINTILES


def feature_statistics(features: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quintiles for every numeric column."""
    names = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    values = _unpivot_features(materialize(features.select(*names)), names)
    percentiles = {
        f"p{100 * edge // QUINTILES}": _percentile(edge) for edge in EDGE_NUMBERS
    }
    quintiles = (
        value_ranks(values, ["index"], "value", few_groups=True)
        .groupBy("index")
        .agg(*[percentile.alias(name) for name, percentile in percentiles.items()])
    )
    summary_stats = values.groupBy("index").agg(
        F.count("value").alias("present"),
        count_if(isnull("value")).alias("missing"),
        avg("value").alias("mean_value"),
        when(F.count("value") == 1, 0.0)
        .otherwise(stddev_samp("value"))
        .alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        create_literal_table(
            features.sparkSession, enumerate(names), "index int, feature string"
        )
        .join(broadcast(summary_stats), "index", "left")
        .join(broadcast(quintiles), "index", "left")
        .fillna(0, ["present", "missing"])
        .select(
            "feature",
            "present",
            "missing",
            "mean_value",
            "std_value",
            "min_value",
            *percentiles,
            "max_value",
        )
    )


def feature_correlations(
    features: DataFrame, names: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute pairwise Spearman correlations, excluding customers who are missing any of the features."""
    names = sorted(names)
    values = _unpivot_features(
        materialize(features.select("customer_id", *names)).dropna(),
        names,
        ["customer_id"],
    )
    # The average rank of tied values minus the middle rank, doubled to give an integer with mean zero.
    centred_rank = (col("first_rank") + col("last_rank") - col("group_size") - 1).cast(
        "double"
    )
    ranks = value_ranks(values, ["index"], "value", few_groups=True).withColumn(
        "rank", centred_rank
    )
    customer_ranks = (
        skew_safe_join(
            values,
            materialize(ranks.select("index", "value", "rank")),
            ["index", "value"],
            "inner",
        )
        .groupBy("customer_id")
        .agg(
            *[
                F.max(when(col("index") == index, col("rank"))).alias(name)
                for index, name in enumerate(names)
            ]
        )
    )
    rank = {name: col(name) for name in names}
    sum_squares = {name: F.sum(rank[name] * rank[name]) for name in names}
    customer_count = F.count("*").alias("customers")
    pairs = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            customer_count,
            try_divide(
                F.sum(rank[a] * rank[b]), sqrt(sum_squares[a] * sum_squares[b])
            ).alias("correlation"),
        )
        for a, b in combinations(names, 2)
    ]
    correlation = col("correlation")
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    correlations = customer_ranks.agg(array(*pairs).alias("pairs")).select(
        inline("pairs")
    )
    return correlations.withColumn("correlation", clamped)


def feature_drift(
    history: DataFrame, baseline: date, names: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and later snapshot, binned by baseline quintiles."""
    snapshot_date = col("snapshot_date")
    edges = edge_values(history.filter(snapshot_date == baseline), names)
    buckets = [
        struct(
            lit(name).alias("feature"),
            quintile_of(col(name), edges[name]).alias("bucket"),
        )
        for name in names
    ]
    shares = [
        greatest(
            count_if(col("bucket") == bucket) / F.count("*"), lit(MIN_BUCKET_SHARE)
        )
        for bucket in range(1, QUINTILES + 1)
    ]
    distributions = (
        history.filter(snapshot_date >= baseline)
        .select(snapshot_date, inline(array(*buckets)))
        .dropna(subset="bucket")
        .groupBy("snapshot_date", "feature")
        .agg(F.count("*").alias("customers"), array(*shares).alias("shares"))
    )
    baseline_shares = F.max(when(snapshot_date == baseline, col("shares"))).over(
        Window.partitionBy("feature")
    )
    terms = zip_with(
        "shares",
        "baseline_shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        distributions.withColumn("baseline_shares", baseline_shares)
        .filter((snapshot_date > baseline) & isnotnull("baseline_shares"))
        .select("snapshot_date", "feature", "customers", psi.alias("psi"))
    )
