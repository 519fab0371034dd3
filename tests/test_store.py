"""Tests for snapshots, batch tables and the shared scratch folder."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import collect_column, collect_tuples
from tillstone.schema import INT, STRING, columns
from tillstone.sources.batch_tables import AppendTable, KeyedTable
from tillstone.sources.store import SnapshotNotFoundError, SnapshotStore
from tillstone.workspace import (
    CHECKPOINT_SETTING,
    create_literal_table,
    create_scratch_folder,
    get_shared_folder,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
KEY_VALUE_SCHEMA = columns(key=STRING, value=INT)


def pairs(spark, **values):
    return create_literal_table(spark, values.items(), KEY_VALUE_SCHEMA)


def test_read_latest_scans_only_the_most_recent_snapshot_date(spark, store):
    store.write("view", pairs(spark, a=2), FEBRUARY)
    store.write("view", pairs(spark, a=1), JANUARY)
    store.write("view", pairs(spark, a=0))
    latest_df = store.read_latest("view")
    assert collect_tuples(latest_df) == [("a", 2, FEBRUARY)]
    assert all(str(FEBRUARY) in path for path in latest_df.inputFiles())
    assert collect_tuples(store.read_history("view")) == [
        ("a", 0, None),
        ("a", 1, JANUARY),
        ("a", 2, FEBRUARY),
    ]


def test_read_latest_falls_back_to_undated_snapshot(spark, store):
    store.write("view", pairs(spark, a=0))
    store.write("view", pairs(spark, b=1))
    assert (
        collect_tuples(store.read_latest("view"))
        == collect_tuples(store.read_history("view"))
        == [("b", 1, None)]
    )
    assert dict(store.read_history("view").dtypes)["snapshot_date"] == "date"


def test_write_overwrites_date_partition_even_with_empty_input(spark, store):
    for snapshot_date in (JANUARY, FEBRUARY):
        store.write("view", pairs(spark, a=1, b=1), snapshot_date)
    store.write("view", pairs(spark, c=2), JANUARY)
    assert collect_column(
        store.read_history("view"), "key", "snapshot_date", "key"
    ) == ["c", "a", "b"]
    store.write("view", pairs(spark), FEBRUARY)
    assert store.dates("view") == [JANUARY, FEBRUARY]
    assert collect_tuples(store.read_history("view")) == [("c", 2, JANUARY)]


def test_failed_write_preserves_existing_snapshot(spark, store):
    store.write("view", spark.range(2), JANUARY)
    failing_df = spark.range(50).select(
        when(col("id") < 49, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    for snapshot_date in (JANUARY, FEBRUARY):
        with pytest.raises(PySparkException, match="lost"):
            store.write("view", failing_df, snapshot_date)
    assert collect_tuples(store.read_history("view")) == [(0, JANUARY), (1, JANUARY)]


def test_read_history_unions_columns_by_name(spark, store):
    store.write(
        "view",
        pairs(spark, a=2).select(lit(True).alias("added"), "value", "key"),
        FEBRUARY,
    )
    store.write("view", pairs(spark, a=1), JANUARY)
    assert collect_tuples(store.read_history("view"), "key", "value", "added") == [
        ("a", 1, None),
        ("a", 2, True),
    ]


def test_missing_snapshot_raises_descriptive_error(spark, store):
    for read in (store.read_latest, store.read_history):
        with pytest.raises(FileNotFoundError, match="no snapshot of view"):
            read("view")
    store.write("view", pairs(spark, a=1), JANUARY)
    with pytest.raises(SnapshotNotFoundError, match=str(FEBRUARY)):
        store.read("view", FEBRUARY)


def test_glob_characters_in_store_path_are_treated_literally(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "team [a] {1}"))
    store.write("view", pairs(spark, a=1), JANUARY)
    assert (
        collect_tuples(store.read_latest("view"))
        == collect_tuples(store.read_history("view"))
        == [("a", 1, JANUARY)]
    )


def test_append_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(pairs(spark, a=1), 0)
    table.append(pairs(spark, a=1), 0)
    pairs(spark, half_written=9).write.parquet(str(tmp_path / "batch=1"))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(pairs(spark, b=2), 1)
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",), compact_every=2
    )
    for batch_id, updates in enumerate(
        [{"a": 0, "b": 0}, {"a": 1}, {"c": 2}, {}, {"a": 4}]
    ):
        table.upsert(pairs(spark, **updates), batch_id)
    table.upsert(pairs(spark, c=4), 4)
    assert collect_tuples(table.read()) == [("a", 1), ("b", 0), ("c", 4)]
    assert collect_tuples(table.read(before=1)) == [("a", 0), ("b", 0)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="later than 3"):
        table.upsert(pairs(spark), 3)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared"
    get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
