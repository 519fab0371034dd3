"""Ingest CSV exports as they arrive in a landing directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from tillstone.operators.cleaning import clean_transactions, is_purchase
from tillstone.plans.ingest import MALFORMED_RECORDS, PURCHASES, malformed_records
from tillstone.schema import DOUBLE, LONG, PURCHASE_SCHEMA, STRING, columns
from tillstone.sources.batch_tables import AppendTable
from tillstone.sources.exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    read_exports,
    read_layouts,
)
from tillstone.sources.files import escape_glob
from tillstone.sources.tables import UNLIMITED_FILE_AGE
from tillstone.streaming.job import StreamingJob
from tillstone.workspace import run_concurrently, materialize_table

FILES_PER_BATCH = 10_000

_LOG_SCHEMA = columns(
    file_name=STRING,
    records=LONG,
    malformed=LONG,
    dropped=LONG,
    clean_lines=LONG,
    revenue=DOUBLE,
)


def watch_folder(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files that arrive under ``landing_dir``. Files must be fully written before they are moved in."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(landing_dir)


def _summarize_file_outcomes(records_df: DataFrame) -> DataFrame:
    is_clean = is_purchase()
    return records_df.groupBy("file_name").agg(
        count("*").alias("records"),
        count("defect").alias("malformed"),
        (count("*") - count("defect") - count_if(is_clean)).alias("dropped"),
        count_if(is_clean).alias("clean_lines"),
        F.sum(when(is_clean, col("quantity") * col("price")).otherwise(0.0)).alias(
            "revenue"
        ),
    )


@dataclass(frozen=True)
class ExportLoader(StreamingJob):
    """Appends each new file's clean lines to the purchase table exactly once and quarantines its malformed records.

    Headers vary by file, so the stream carries only paths and each micro-batch is loaded with the batch
    reader, which splits large files across tasks. File names are relative to the ``watched``
    directory.
    """

    form: ExportFormat = DEFAULT_EXPORT_FORMAT
    watched: str | None = None

    @property
    def purchases(self) -> AppendTable:
        """The table of clean purchase lines, each with its source ``file_name``."""
        return self._append_table(
            PURCHASES, StructType([*columns(file_name=STRING), *PURCHASE_SCHEMA])
        )

    @property
    def quarantine(self) -> AppendTable:
        """The table of records that failed to parse."""
        return self._append_table(
            MALFORMED_RECORDS, columns(file_name=STRING, raw_line=STRING, defect=STRING)
        )

    @property
    def _log(self) -> AppendTable:
        return self._append_table("ingest_log", _LOG_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("path")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        if not paths:
            return
        layouts_df = read_layouts(self.spark, paths, self.watched)
        records_df = materialize_table(
            read_exports(self.spark, paths, self.form, layouts_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.purchases.append(
                clean_transactions(records_df, keep=["file_name"]), batch_id
            ),
            lambda: self.quarantine.append(malformed_records(records_df), batch_id),
            lambda: self._log.append(_summarize_file_outcomes(records_df), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the ingest log aggregated per export, since an export's parts may span batches."""
        return (
            self._log.read()
            .groupBy("file_name")
            .agg(*[F.sum(name).alias(name) for name in _LOG_SCHEMA.names[1:]])
        )
