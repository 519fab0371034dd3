"""The offline feature store: one Parquet table per view, partitioned by snapshot date."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstone.sources import files
from tillstone.workspace import create_literal_table

SNAPSHOT_DATE = "snapshot_date"

# Spark's directory name for a null partition value, used here for a view's undated snapshot.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_GLOB = "*.parquet"


class SnapshotNotFoundError(FileNotFoundError):
    """Raised when the requested view or snapshot does not exist in the store."""


def parse_partition_date(partition_name: str) -> date | None:
    """Parse the snapshot date from a partition directory name. Return None for the null partition."""
    value = partition_name.removeprefix(f"{SNAPSHOT_DATE}=")
    return None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)


def _with_snapshot_date(df: DataFrame, snapshot_date: date | None) -> DataFrame:
    return df.withColumn(SNAPSHOT_DATE, lit(snapshot_date).cast("date"))


@dataclass(frozen=True)
class SnapshotStore:
    """Stores views under ``<root>/<view>/snapshot_date=<date>``. A date of None refers to the undated snapshot.

    Writes use dynamic partition overwrite. Spark stages the new files and replaces a partition only
    after the whole job succeeds, so a failed or cancelled job leaves every snapshot unchanged.
    """

    spark: SparkSession
    root: str

    def path(self, view: str, snapshot_date: date | None) -> str:
        """Return the partition directory of a snapshot."""
        return f"{self.root}/{view}/{SNAPSHOT_DATE}={snapshot_date or _NULL_PARTITION_VALUE}"

    def write(self, view: str, df: DataFrame, snapshot_date: date | None = None) -> str:
        """Overwrite one snapshot of a view and return its path. Other snapshots are unchanged."""
        self.write_dates(view, _with_snapshot_date(df, snapshot_date), [snapshot_date])
        return self.path(view, snapshot_date)

    def write_rows(
        self,
        view: str,
        rows: Iterable[Sequence],
        schema: str,
        snapshot_date: date | None = None,
    ) -> None:
        """Write a few local rows, such as model parameters, as a single-file snapshot."""
        self.write(
            view,
            create_literal_table(self.spark, rows, schema).coalesce(1),
            snapshot_date,
        )

    def write_dates(
        self, view: str, df: DataFrame, snapshot_dates: Collection[date | None]
    ) -> None:
        """Overwrite several snapshots in one job. Every row's ``snapshot_date`` must be in ``snapshot_dates``."""
        partition_dirs = [
            self.path(view, snapshot_date) for snapshot_date in snapshot_dates
        ]
        previous_files = {
            path: files.find_first_file(self.spark, path, _DATA_FILE_GLOB)
            for path in partition_dirs
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(SNAPSHOT_DATE).parquet(f"{self.root}/{view}")
        # File names are unique per job, so an unchanged name means the date had no rows and dynamic
        # overwrite skipped its partition. Write an empty snapshot for that date.
        for path in partition_dirs:
            if (
                files.find_first_file(self.spark, path, _DATA_FILE_GLOB)
                == previous_files[path]
            ):
                df.drop(SNAPSHOT_DATE).limit(0).write.mode("overwrite").parquet(path)

    def mark(self, view: str, snapshot_date: date | None, marker: str) -> None:
        """Add a marker file to a snapshot. ``marker`` should be uppercase; overwriting the snapshot removes it."""
        files.touch(self.spark, f"{self.path(view, snapshot_date)}/_{marker}")

    def dates(self, view: str, marker: str | None = None) -> list[date | None]:
        """List snapshot dates in ascending order, optionally filtered by marker. The undated snapshot sorts first."""
        return list(
            self._newest_first(view, f"_{marker}" if marker else _DATA_FILE_GLOB)
        )[::-1]

    def latest_date(self, view: str) -> date | None:
        """Return the latest snapshot date regardless of write order, or None if only the undated snapshot exists."""
        for snapshot_date in self._newest_first(view, _DATA_FILE_GLOB):
            return snapshot_date
        raise SnapshotNotFoundError(
            f"The store at {self.root} has no snapshot of {view}; build it first"
        )

    def read(self, view: str, snapshot_date: date | None = None) -> DataFrame:
        """Read one snapshot with its own schema plus ``snapshot_date``, without scanning other partitions."""
        partition_dir = self.path(view, snapshot_date)
        if not files.find_first_file(self.spark, partition_dir, _DATA_FILE_GLOB):
            raise SnapshotNotFoundError(f"There is no snapshot at {partition_dir}")
        return _with_snapshot_date(
            self.spark.read.parquet(files.escape_glob(partition_dir)), snapshot_date
        )

    def read_latest(self, view: str) -> DataFrame:
        """Read the snapshot for :meth:`latest_date`."""
        return self.read(view, self.latest_date(view))

    def read_history(self, view: str) -> DataFrame:
        """Read all snapshots, merging schemas by column name. Columns missing from a snapshot are null."""
        view_dir, _, _ = self.path(view, self.latest_date(view)).rpartition("/")
        history_df = self.spark.read.option("mergeSchema", True).parquet(
            files.escape_glob(view_dir)
        )
        return history_df.withColumn(SNAPSHOT_DATE, col(SNAPSHOT_DATE).cast("date"))

    def _newest_first(self, view: str, file_pattern: str) -> Iterator[date | None]:
        partition_values = files.list_partition_values(
            self.spark, f"{self.root}/{view}", SNAPSHOT_DATE
        )
        candidates = [
            *sorted(
                map(date.fromisoformat, partition_values - {_NULL_PARTITION_VALUE}),
                reverse=True,
            ),
            None,
        ]
        return (
            day
            for day in candidates
            if files.find_first_file(self.spark, self.path(view, day), file_pattern)
        )
