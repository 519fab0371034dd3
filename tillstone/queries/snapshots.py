"""Jobs that write snapshots and return the resulting feature store contents."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillstone.operators import scoring, views
from tillstone.operators.cleaning import clean_transactions
from tillstone.plans import build, inventory, restate, retention
from tillstone.plans.backfill import backfill
from tillstone.plans.ingest import PURCHASES, read_purchases
from tillstone.plans.refresh import IncrementalRefresh
from tillstone.plans.serving import ServingTable, in_declared_order, served_features
from tillstone.queries.inputs import (
    AUGUST,
    DECEMBER,
    FIRST_MONTH,
    JANUARY,
    JULY,
    LAST_MONTH,
    MONTHS,
    clean_lines,
    create_empty_store,
    export_folder,
    read_lines_loaded_between,
    create_output_folder,
    raw_lines,
    create_replayed_store,
)
from tillstone.schema import FEATURES_VIEW, RFM_VIEW, STATS_COLUMNS, STATS_VIEW


def build_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three views from the CSV exports and return the stored feature view."""
    store = create_empty_store(spark)
    build.build_store(export_folder(spark, data_dir), store)
    return served_features(store)


def build_store_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three views with snapshot date 1 July 2024, which affects recency but does not filter the input."""
    store = create_empty_store(spark)
    build.build_views(clean_lines(spark, data_dir), store, "2024-07-01")
    return served_features(store)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled builds and return every stored snapshot with its run ID."""
    return in_declared_order(
        create_replayed_store(spark, data_dir).read_history(FEATURES_VIEW)
    )


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled builds and return the latest snapshot by snapshot date."""
    return served_features(create_replayed_store(spark, data_dir)).drop("run_id")


def store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled builds and list each view's snapshots with run ID, size and customers added or dropped."""
    return inventory.catalog(create_replayed_store(spark, data_dir, merged_only=False))


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write January and July stats from lines loaded by each date, then overwrite July to add late-arriving lines."""
    store = create_empty_store(spark)
    for snapshot in (JANUARY, JULY):
        as_of_lines_df = views.as_of(
            read_lines_loaded_between(spark, data_dir, before=snapshot), snapshot
        )
        store.write(STATS_VIEW, views.customer_stats(as_of_lines_df), snapshot.date())
    store.write(
        STATS_VIEW,
        views.customer_stats(views.as_of(clean_lines(spark, data_dir), JULY)),
        JULY.date(),
    )
    return store.read_history(STATS_VIEW)


def snapshot_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undated and dated snapshots of the stats view; ``is_latest`` flags the one served to readers."""
    store = create_empty_store(spark)
    for loaded_before, snapshot_date in (
        (JANUARY, None),
        (JULY, JULY.date()),
        (None, None),
    ):
        lines_df = read_lines_loaded_between(spark, data_dir, before=loaded_before)
        store.write(STATS_VIEW, views.customer_stats(lines_df), snapshot_date)
    snapshot_date_col = col("snapshot_date")
    return store.read_history(STATS_VIEW).select(
        coalesce(snapshot_date_col.cast("string"), lit("undated")).alias("slot"),
        *STATS_COLUMNS,
        snapshot_date_col.eqNullSafe(store.latest_date(STATS_VIEW)).alias("is_latest"),
    )


def snapshot_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RFM view without scores in January and with scores in July, then read both with a merged schema."""
    store = create_empty_store(spark)
    january_df, july_df = (
        views.customer_rfm(
            read_lines_loaded_between(spark, data_dir, before=snapshot), snapshot
        )
        for snapshot in (JANUARY, JULY)
    )
    store.write(RFM_VIEW, january_df, JANUARY.date())
    store.write(RFM_VIEW, scoring.rfm_segments(july_df), JULY.date())
    return in_declared_order(store.read_history(RFM_VIEW))


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return point-in-time features for the first day of each month of 2024."""
    store = create_empty_store(spark)
    backfill(clean_lines(spark, data_dir), store, FIRST_MONTH, LAST_MONTH)
    return in_declared_order(store.read_history(FEATURES_VIEW))


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases and monthly snapshots, purge customers inactive for over a year, and return feature history."""
    store = create_empty_store(spark)
    store.write(PURCHASES, clean_lines(spark, data_dir))
    backfill(read_purchases(store), store, FIRST_MONTH, LAST_MONTH)
    retention.purge_expired(store)
    return in_declared_order(store.read_history(FEATURES_VIEW))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge invoice lines into stored state in four batches split by load time, and return the latest snapshot."""
    refresh = IncrementalRefresh(create_empty_store(spark))
    for batch_id, (since, before) in enumerate(
        pairwise([None, JANUARY, JULY, DECEMBER, None])
    ):
        refresh.apply(
            read_lines_loaded_between(spark, data_dir, since, before), batch_id
        )
    return served_features(refresh.store)


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly frequency and spend with a one-day publication delay, then restate for late-arriving lines."""
    lines_df = clean_transactions(raw_lines(spark, data_dir), keep=["loaded_at"])
    store = create_empty_store(spark)
    restate.publish_as_loaded(lines_df, store, MONTHS)
    return restate.restate(lines_df, store, MONTHS)


def serving_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load July's snapshot into the serving table, upsert August's, and return each row with its merge action."""
    history_df = views.segment_history(clean_lines(spark, data_dir), [JULY, AUGUST])
    table = ServingTable(spark, create_output_folder(spark, "serving"))
    for snapshot_date in (JULY.date(), AUGUST.date()):
        table.merge(
            history_df.filter(col("snapshot_date") == snapshot_date), snapshot_date
        )
    return table.read()
