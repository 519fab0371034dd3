"""Reports on a single customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tillstone.functions.numbers import exact_sum, from_units, percent, to_units
from tillstone.operators.lookups import feature_names
from tillstone.operators.ranking import cumulative_sums, row_numbers, value_ranks
from tillstone.operators.scoring import RFM_MEASURES, rfm_segments, rfm_segments_within
from tillstone.operators.views import customer_rfm
from tillstone.schema import SCORE_COLUMNS, UNKNOWN
from tillstone.workspace import materialize


def store_summary(features: DataFrame) -> DataFrame:
    """Return a snapshot's customer count, feature count and date (as a string)."""
    snapshot_date = (
        F.max("snapshot_date") if "snapshot_date" in features.columns else lit(None)
    )
    return features.agg(
        count("*").alias("customers"),
        lit(len(feature_names(features))).alias("feature_count"),
        coalesce(snapshot_date.cast("string"), lit(UNKNOWN)).alias("snapshot_date"),
    )


def segment_distribution(features: DataFrame) -> DataFrame:
    """Count customers per segment, largest first. Customers with a null segment count only in the total."""
    if "segment" not in features.columns:
        raise ValueError(
            "The snapshot has no segment column; it was stored without scores"
        )
    customers = col("customers")
    segment_sizes = features.groupBy("segment").agg(count("*").alias("customers"))
    # The collected list is bounded: one entry for each of the four segments, plus one for null.
    sorted_sizes = sort_array(collect_list(struct(-customers, "segment", customers)))
    return (
        segment_sizes.agg(
            sorted_sizes.alias("sizes"), F.sum(customers).alias("total_customers")
        )
        .select(inline("sizes"), "total_customers")
        .dropna(subset="segment")
        .select(
            "segment",
            customers,
            percent(customers, col("total_customers")).alias("pct"),
            "total_customers",
        )
    )


def segment_profile(scored: DataFrame) -> DataFrame:
    """Return each segment's size and mean spend, frequency and recency."""
    return (
        scored.dropna(subset="segment")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            (exact_sum("monetary") / count("*")).alias("mean_monetary"),
            avg("frequency").alias("mean_frequency"),
            avg("recency_days").alias("mean_recency_days"),
        )
    )


def rfm_grid(scored: DataFrame) -> DataFrame:
    """Aggregate customer count, spend and recency over a cube of RFM scores. A score of 0 marks a subtotal."""
    score_cols = ["r_score", "f_score", "m_score"]
    return (
        scored.dropna(subset="r_score")
        .cube(*score_cols)
        .agg(
            count("*").alias("customers"),
            exact_sum("monetary").alias("total_monetary"),
            avg("recency_days").alias("mean_recency_days"),
        )
        .fillna(0, score_cols)
    )


def customer_ranks(rfm: DataFrame) -> DataFrame:
    """Compute exact ascending ranks. Frequency and spend ties are broken by ID; recency ties share the lowest rank."""
    ranked = rfm.select("customer_id", "frequency", "monetary", "recency_days")
    for measure in ("frequency", "monetary"):
        numbered = row_numbers(ranked, [], [measure, "customer_id"], few_groups=True)
        ranked = numbered.select(
            *ranked.columns, col("row_number").alias(f"{measure}_rank")
        )
    # Safe to broadcast: at most one recency value per day in the date range, regardless of customer count.
    recencies = value_ranks(rfm, [], "recency_days", few_groups=True)
    recency_ranks = recencies.select(
        "recency_days", col("first_rank").alias("recency_rank")
    )
    return ranked.join(broadcast(recency_ranks), "recency_days", "left").select(
        *ranked.columns, "recency_rank"
    )


def revenue_concentration(rfm: DataFrame) -> DataFrame:
    """Compute the cumulative share of revenue and customers, in descending order of spend."""
    spend = rfm.select(
        "customer_id",
        "monetary",
        to_units(col("monetary")).alias("units"),
        lit(1).alias("heads"),
    )
    cumulative = cumulative_sums(
        spend,
        [],
        [desc("monetary"), "customer_id"],
        ["units", "heads"],
        few_groups=True,
    )
    return cumulative.select(
        "customer_id",
        "monetary",
        col("heads_so_far").alias("spend_rank"),
        from_units(col("units_so_far")).alias("cumulative_monetary"),
        try_divide("units_so_far", col("units_total").cast("double")).alias(
            "revenue_share"
        ),
        try_divide("heads_so_far", "heads_total").alias("customer_share"),
    )


def most_frequent(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's non-null mode, the smallest on ties, without collecting its values in one task."""
    counts = df.dropna(subset=value_col).groupBy(key_col, value_col).count()
    return counts.groupBy(key_col).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(value_col)
    )


def rfm_by_country(lines: DataFrame) -> DataFrame:
    """Compute scores and segments within each customer's home country, along with the overall segment."""
    home_countries = most_frequent(lines, "customer_id", "country").withColumnRenamed(
        "country", "home_country"
    )
    rfm = customer_rfm(lines).select("customer_id", *RFM_MEASURES)
    with_country = materialize(
        rfm.join(home_countries, "customer_id", "left").fillna(
            {"home_country": UNKNOWN}
        )
    )
    overall = rfm_segments(with_country).select(
        *with_country.columns, col("segment").alias("overall_segment")
    )
    scored = rfm_segments_within(overall, "home_country", few_groups=False)
    return scored.select(
        "customer_id", "home_country", *SCORE_COLUMNS, "overall_segment"
    )
