"""Purge customers inactive beyond the retention period from a store, leaving all other rows unchanged.

The store is rewritten per partition (``part``): a view snapshot or a refresh state batch. Each partition is overwritten
in place, so its retained rows are first staged in a journal, which lets a later call finish an interrupted overwrite.
The partitions used to determine expiry are purged last, so the store never has to persist a list of purged customers.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, lit
from pyspark.sql.types import StructField, StructType

from tillstone.functions.dates import moment_literal
from tillstone.operators.cleaning import customer_key
from tillstone.operators.joins import skew_safe_join, fits_broadcast
from tillstone.operators.views import latest_purchase
from tillstone.plans.ingest import PURCHASES
from tillstone.plans.refresh_state import MEMBER_BATCHES, TOTAL_BATCHES, RefreshState
from tillstone.schema import DATE, DOUBLE, FEATURES_VIEW
from tillstone.session import defaults_applied
from tillstone.sources import files
from tillstone.sources.bucketed import write_buckets
from tillstone.sources.exports import extract_customer_id
from tillstone.sources.store import (
    SNAPSHOT_DATE,
    SnapshotNotFoundError,
    SnapshotStore,
    parse_partition_date,
)
from tillstone.workspace import run_concurrently, create_literal_table, materialize

RETENTION_DAYS = 365

_JOURNAL = "_purge"
_PARTITION_GLOBS = (
    f"*/{SNAPSHOT_DATE}=*",
    TOTAL_BATCHES.format(generation="*"),
    MEMBER_BATCHES.format(generation="*"),
)
_MAX_CONCURRENT_PARTITIONS = 8

# Allow more concurrent writers than snapshots per job, so tasks do not have to sort their rows by date.
_UNSORTED_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_CONCURRENT_PARTITIONS + 1)
}

log = logging.getLogger(__name__)


class StalePurchasesError(ValueError):
    """A snapshot reflects purchases missing from the store, so a purge could delete an active customer."""


@dataclass(frozen=True)
class PurgeReport:
    """Counts of expired customers and rewritten partitions (snapshots and batches) for one purge."""

    expired_customers: int
    rewritten_parts: int


def _read_partitions(
    store: SnapshotStore, *parts: str, schema: StructType | None = None
) -> DataFrame:
    paths = [files.escape_glob(f"{store.root}/{part}") for part in parts]
    return store.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)


def _parts(store: SnapshotStore, *patterns: str) -> list[str]:
    folders = [
        folder
        for pattern in patterns
        for folder in files.list_matching_paths(store.spark, store.root, pattern)
    ]
    return [
        folder
        for folder in folders
        if files.find_first_file(store.spark, f"{store.root}/{folder}", "*.parquet")
    ]


def _journal_store(store: SnapshotStore) -> SnapshotStore:
    return SnapshotStore(store.spark, f"{store.root}/{_JOURNAL}")


def _commit_marker(journal: SnapshotStore, part: str) -> str:
    """Return the commit marker name. It includes the file count, so a partly written or cleared journal won't match."""
    return f"_files_{len(files.list_matching_paths(journal.spark, f'{journal.root}/{part}', '*.parquet'))}"


def _find_pending_partitions(store: SnapshotStore) -> list[str]:
    journal = _journal_store(store)
    markers = {
        part: _commit_marker(journal, part)
        for part in _parts(journal, *_PARTITION_GLOBS)
    }
    return [
        part
        for part, marker in markers.items()
        if files.find_first_file(store.spark, f"{journal.root}/{part}", marker)
    ]


def _map_concurrently(
    store: SnapshotStore, func: Callable, parts: Iterable[str]
) -> list:
    task_batches = batched(
        [partial(func, store, part) for part in parts], _MAX_CONCURRENT_PARTITIONS
    )
    return [
        result
        for tasks in task_batches
        for result in run_concurrently(store.spark, *tasks)
    ]


def expired_customers(
    purchases: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return customers whose ``last_purchase`` is more than ``retention_days`` before the latest purchase overall.

    Null timestamps are ignored, so a customer with only null timestamps never expires.
    """
    if retention_days < 0:
        raise ValueError(f"The retention period cannot be {retention_days} days")
    last_purchases = materialize(
        purchases.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_purchase"))
    )
    inactive_duration = moment_literal(latest_purchase(last_purchases)) - col(
        "last_purchase"
    )
    return last_purchases.filter(
        inactive_duration > lit(timedelta(days=retention_days))
    )


def _affected_snapshots(
    store: SnapshotStore, expired_df: DataFrame, fits: bool
) -> dict[date | None, bool | None]:
    """Map each feature snapshot date with expired customers to whether it shows a later purchase by any of them."""
    if not store.dates(FEATURES_VIEW):
        return {}
    history = store.read_history(FEATURES_VIEW).select(
        "customer_id", SNAPSHOT_DATE, "recency_days"
    )
    last_purchase_lower_bound = date_sub(
        SNAPSHOT_DATE, col("recency_days").cast("int") + 1
    )
    has_later_purchase = col("last_purchase").cast("date") < last_purchase_lower_bound
    expired_history = skew_safe_join(
        history, expired_df, ["customer_id"], "inner", fits=fits
    )
    return dict(
        expired_history.groupBy(SNAPSHOT_DATE)
        .agg(bool_or(has_later_purchase))
        .collect()
    )


def _raise_if_stale(
    store: SnapshotStore, affected_snapshots: Mapping[date | None, bool | None]
) -> None:
    if conflicting_dates := [
        day
        for day, has_later_purchase in affected_snapshots.items()
        if has_later_purchase
    ]:
        raise StalePurchasesError(
            f"The snapshot of {max(conflicting_dates)} holds later purchases than {store.root} has kept. Load all lines first"
        )


def _owner(df: DataFrame) -> Column | None:
    """Return the customer key expression, if any. Rejected lines have a raw ID; quarantined records only raw text."""
    if {"raw_line", "layout"} <= set(df.columns):
        return customer_key(extract_customer_id())
    if "customer_id" not in df.columns:
        return None
    return (
        customer_key()
        if df.schema["customer_id"].dataType == DOUBLE
        else col("customer_id").cast("string")
    )


def _copy_marker_files(source: SnapshotStore, target: SnapshotStore, part: str) -> None:
    for marker in files.list_matching_paths(
        source.spark, f"{source.root}/{part}", "_[A-Z]*"
    ):
        files.touch(target.spark, f"{target.root}/{part}/{marker}")


def _replace_from_journal(
    store: SnapshotStore, part: str, schema: StructType | None = None
) -> None:
    """Overwrite a partition with its staged rows and marker files, then clear its journal."""
    journal = _journal_store(store)
    retained_df, (table, _, partition_name) = _read_partitions(
        journal, part, schema=schema
    ), part.rpartition("/")
    if partition_name.startswith(SNAPSHOT_DATE):
        output_df = (
            retained_df.sortWithinPartitions("customer_id")
            if table == FEATURES_VIEW
            else retained_df
        )
        store.write(table, output_df, parse_partition_date(partition_name))
    elif bucket_match := re.search(r"/buckets=(\d+)/", part):
        write_buckets(retained_df, f"{store.root}/{part}", int(bucket_match[1]))
    else:
        retained_df.write.mode("overwrite").parquet(f"{store.root}/{part}")
    _copy_marker_files(journal, store, part)
    create_literal_table(store.spark, [], "customer_id string").write.mode(
        "overwrite"
    ).parquet(f"{journal.root}/{part}")


def _commit_and_replace(store: SnapshotStore, part: str, schema: StructType) -> None:
    """Commit the journal of a freshly staged partition, then overwrite the partition from it."""
    journal = _journal_store(store)
    _copy_marker_files(store, journal, part)
    files.touch(store.spark, f"{journal.root}/{part}/{_commit_marker(journal, part)}")
    _replace_from_journal(store, part, schema)


def _exclude_customers(df: DataFrame, owners: DataFrame, fits: bool) -> DataFrame:
    return skew_safe_join(
        df.withColumn("_owner", _owner(df)), owners, ["_owner"], "left_anti", fits=fits
    ).drop("_owner")


def _purge_partition(
    store: SnapshotStore,
    part: str,
    *,
    owners: DataFrame,
    fits: bool,
    has_owners: bool = False,
) -> bool:
    """Delete the customers in ``owners`` from a partition and return whether it was rewritten.

    Set ``has_owners`` to skip the existence check when the partition is known to contain some of them.
    """
    df = _read_partitions(store, part)
    if (key_col := _owner(df)) is None:
        return False
    customer_keys = df.select(key_col.alias("_owner")).distinct()
    if (
        not has_owners
        and skew_safe_join(
            customer_keys, owners, ["_owner"], "left_semi", fits=fits
        ).isEmpty()
    ):
        return False
    _exclude_customers(df, owners, fits).write.mode("overwrite").parquet(
        f"{_journal_store(store).root}/{part}"
    )
    _commit_and_replace(store, part, df.schema)
    return True


def _purge_feature_snapshots(
    store: SnapshotStore, dates: Sequence[date | None], *, owners: DataFrame, fits: bool
) -> None:
    """Delete the customers in ``owners`` from the given feature snapshots, using one join per distinct schema."""
    date_by_part = {
        store.path(FEATURES_VIEW, day).removeprefix(f"{store.root}/"): day
        for day in dates
    }
    parts_by_schema = defaultdict(list)
    for part, df in zip(
        date_by_part,
        _map_concurrently(store, _read_partitions, date_by_part),
        strict=True,
    ):
        parts_by_schema[df.schema].append(part)
    for schema, parts in parts_by_schema.items():
        reader = store.spark.read.schema(
            StructType([*schema, StructField(SNAPSHOT_DATE, DATE)])
        )
        paths = [files.escape_glob(f"{store.root}/{part}") for part in parts]
        retained_df = _exclude_customers(
            reader.option("basePath", f"{store.root}/{FEATURES_VIEW}").parquet(*paths),
            owners,
            fits,
        )
        with defaults_applied(store.spark, _UNSORTED_WRITES):
            _journal_store(store).write_dates(
                FEATURES_VIEW, retained_df, [date_by_part[part] for part in parts]
            )
        _map_concurrently(store, partial(_commit_and_replace, schema=schema), parts)


def purge_expired(
    store: SnapshotStore, retention_days: int = RETENTION_DAYS
) -> PurgeReport:
    """Delete :func:`expired_customers` from the purchases, quarantine tables, all snapshots and the refresh state.

    Activity is determined from the purchase table and the loads merged since the last build. Scores are not recomputed.
    Partitions without expired customers are left untouched, as are models and sketches, which hold no customer IDs.
    If interrupted, rerun the purge before anything else writes to the store.
    """
    _map_concurrently(store, _replace_from_journal, _find_pending_partitions(store))

    purchase_parts = _parts(store, f"{PURCHASES}/{SNAPSHOT_DATE}=*")
    totals_parts = _parts(
        store, TOTAL_BATCHES.format(generation=RefreshState.current(store).generation)
    )
    sources = ((purchase_parts, "invoice_ts"), (totals_parts, "last_purchase"))
    activity_dfs = [
        _read_partitions(store, *parts).select("customer_id", ts_col)
        for parts, ts_col in sources
        if parts
    ]
    if not activity_dfs:
        raise SnapshotNotFoundError(
            f"{store.root} holds neither purchases nor totals to tell who is inactive"
        )
    expired_df = expired_customers(
        reduce(DataFrame.union, activity_dfs).toDF("customer_id", "invoice_ts"),
        retention_days,
    )
    expired_count, non_null_id_count = expired_df.agg(
        count("*"), count("customer_id")
    ).first()
    if not expired_count:
        return PurgeReport(0, 0)

    fits = fits_broadcast(expired_df)
    activity_parts = [*totals_parts, *purchase_parts]
    affected_snapshots = _affected_snapshots(store, expired_df, fits)
    _raise_if_stale(store, affected_snapshots)
    owners = expired_df.select(col("customer_id").alias("_owner"))
    for dates in batched(affected_snapshots, _MAX_CONCURRENT_PARTITIONS):
        _purge_feature_snapshots(store, dates, owners=owners, fits=fits)

    purge = partial(_purge_partition, owners=owners, fits=fits)
    non_feature_parts = [
        part
        for part in _parts(store, *_PARTITION_GLOBS)
        if not part.startswith(f"{FEATURES_VIEW}/")
    ]
    rewritten = _map_concurrently(
        store, purge, [part for part in non_feature_parts if part not in activity_parts]
    )
    # Skip the existence check if all expired customers came from a single partition.
    rewritten += _map_concurrently(
        store,
        partial(purge, has_owners=non_null_id_count > 0 and len(activity_parts) == 1),
        activity_parts,
    )
    report = PurgeReport(expired_count, len(affected_snapshots) + sum(rewritten))
    log.info("Purged %s: %s", store.root, report)
    return report
