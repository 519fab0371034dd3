"""Feature lookups by customer id. Matching is exact: " 10234" and "10234.0" do not match "10234"."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from tillstone.operators.cleaning import customer_key, has_customer, is_purchase
from tillstone.operators.joins import skew_safe_join, fits_broadcast
from tillstone.workspace import create_literal_table, materialize

_MAX_PUSHED_IDS = 1000


def feature_names(features: DataFrame) -> list[str]:
    """Return a snapshot's feature column names, excluding the key and the snapshot date."""
    return [
        name
        for name in features.columns
        if name not in ("customer_id", "snapshot_date")
    ]


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` from a request log and deduplicate. Assumes duplicates are exact copies."""
    return log.select("request_id", *columns).distinct()


def lookup(
    requests: DataFrame,
    features: DataFrame,
    on: Sequence[str] = ("customer_id",),
    *,
    fits: bool | None = None,
) -> DataFrame:
    """Add a ``found`` flag and the feature values to every request. A miss returns nulls rather than an error."""
    fits = fits_broadcast(features) if fits is None else fits
    # A snapshot too large to broadcast needs a salted join, which reads the requests twice.
    requests = requests if fits else materialize(requests)
    joined = skew_safe_join(
        requests, features.withColumn("found", lit(True)), on, fits=fits
    )
    request_cols = [name for name in requests.columns if name not in features.columns]
    return joined.select(
        *request_cols, isnotnull("found").alias("found"), *features.columns
    )


def lookup_ids(features: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Look up a list of ids, preserving order, duplicates and misses. Short lists use predicate pushdown."""
    ids_df = create_literal_table(
        features.sparkSession,
        enumerate(customer_ids),
        "request_pos long, customer_id string",
    )
    if len(customer_ids) <= _MAX_PUSHED_IDS:
        features = features.filter(col("customer_id").isin(list(customer_ids)))
    return lookup(ids_df, features).orderBy("request_pos")


def _invalid_batch_reason() -> Column:
    return when(isnull("customer_ids"), "no list").when(
        exists("customer_ids", isnull), "null id"
    )


def invalid_batches(requests: DataFrame) -> DataFrame:
    """Return the invalid batch requests, each with its rejection ``reason``."""
    return (
        requests.select("request_id", _invalid_batch_reason().alias("reason"))
        .dropna()
        .distinct()
    )


def _valid_batches(requests: DataFrame) -> DataFrame:
    return distinct_requests(
        requests.filter(_invalid_batch_reason().isNull()), "customer_ids"
    )


def batch_lookup(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return one result per entry of each valid batch request; ``request_pos`` is the entry's zero-based index."""
    entry = posexplode("customer_ids").alias("request_pos", "customer_id")
    entries = _valid_batches(requests).select("request_id", entry)
    return lookup(
        entries.withColumn("request_pos", col("request_pos").cast("long")), features
    )


def served_ids(lines: DataFrame) -> DataFrame:
    """Return the customer ids that a snapshot built from these cleaned lines would contain."""
    return materialize(lines.select("customer_id").distinct())


def lookup_coverage(requests: DataFrame, served_customers: DataFrame) -> DataFrame:
    """Count the hits and misses of each valid batch request against ``served_customers``."""
    entries = _valid_batches(requests).select(
        "request_id", explode_outer("customer_ids").alias("customer_id")
    )
    counts = (
        lookup(entries, served_customers.select("customer_id"))
        .groupBy("request_id")
        .agg(count("customer_id").alias("total"), count_if("found").alias("found"))
    )
    return counts.withColumn("not_found", col("total") - col("found"))


def lookup_as_of(
    requests: DataFrame, history: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Run a point-in-time lookup for each request, using the latest snapshot at or before ``requested_at``.

    The snapshot date is resolved from the short ``snapshot_dates`` list alone, so this is a plain equi-join.
    """
    day = col("requested_at").cast("date")
    dates_desc = sorted(snapshot_dates, reverse=True)
    as_of_date = coalesce(
        *[when(day >= snapshot, snapshot) for snapshot in dates_desc],
        lit(None).cast("date"),
    )
    return lookup(
        requests.withColumn("snapshot_date", as_of_date),
        history,
        ["snapshot_date", "customer_id"],
    )


def requests_per_id(log: DataFrame) -> DataFrame:
    """Count the distinct requests for each requested customer id."""
    return (
        log.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(count_distinct("request_id").alias("requests"))
    )


def miss_reasons(log: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Classify each unmatched id as "misformatted", "cleaned_away" or "unknown".

    Ids are normalized by removing surrounding spaces and tabs, one trailing ".0" and leading zeros.
    """
    customers = materialize(
        raw_lines.filter(has_customer())
        .groupBy(customer_key().alias("intended_id"))
        .agg((count_if(is_purchase()) > 0).alias("served"))
    )
    served = customers.filter("served").select(col("intended_id").alias("customer_id"))
    normalized_id = regexp_replace(btrim("customer_id", lit(" \t")), r"\A0+|\.0\z", "")
    misses = (
        requests_per_id(log)
        .join(served, "customer_id", "left_anti")
        .withColumn("intended_id", normalized_id)
    )
    reason = (
        when(isnull("served"), "unknown")
        .when(col("served"), "misformatted")
        .otherwise("cleaned_away")
    )
    return misses.join(customers, "intended_id", "left").select(
        "customer_id",
        "requests",
        reason.alias("reason"),
        when(isnotnull("served"), col("intended_id")).alias("intended_id"),
    )
