"""Spark session configuration. The library works with any session; the CLI uses :func:`build_session`."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Streaming jobs checkpoint in every micro-batch; without cleanup, the files accumulate until the application exits.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs rerun the same stages for each snapshot or increment; the default cache evicts their generated code too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller sets them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Invoice lines compress to about ten bytes each, so even small files and partitions justify their own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# For jobs that materialize each step: delete shuffle files when the step ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For workloads with per-line state in memory. Spark's default sizes assign over ten million invoice lines to a task.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily :func:`apply_defaults`, unsetting each one when the last overlapping context using it exits."""
    with _REF_COUNTS_LOCK:
        applied_keys = apply_defaults(spark, settings)
        acquired_keys = [
            key
            for key in settings
            if key in applied_keys or (spark, key) in _SETTING_REF_COUNTS
        ]
        _SETTING_REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def build_session(
    app_name: str = "tillstone", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    apply_defaults(spark, DEFAULT_SETTINGS)
    return spark
