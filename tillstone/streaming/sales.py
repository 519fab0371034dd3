"""Invoice line streaming jobs that are not keyed by customer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillstone.operators.cleaning import clean_transactions
from tillstone.schema import (
    DATE,
    DOUBLE,
    LINE_COLUMNS,
    LONG,
    PURCHASE_SCHEMA,
    STRING,
    UNKNOWN,
    columns,
)
from tillstone.sources.batch_tables import AppendTable, KeyedTable
from tillstone.streaming.job import StreamingJob, deduplicate_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

_DAILY_REVENUE_SCHEMA = columns(
    sale_date=DATE,
    country=STRING,
    line_count=LONG,
    units=LONG,
    revenue=DOUBLE,
    late_lines=LONG,
)


class DailyRevenue(StreamingJob):
    """Aggregates revenue by sale date and country. Late-arriving lines update their sale date, however old it is."""

    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        """Output table of daily totals per country."""
        return self._keyed_table(
            "daily_revenue", _DAILY_REVENUE_SCHEMA, "sale_date", "country"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            clean_transactions(source_df, keep=["loaded_at"])
            .dropna(subset="invoice_ts")
            .fillna({"country": UNKNOWN})
            .groupBy(col("invoice_ts").cast("date").alias("sale_date"), "country")
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.sum("revenue").alias("revenue"),
                count_if(
                    col("loaded_at") - col("invoice_ts") > lit(LATE_ARRIVAL_THRESHOLD)
                ).alias("late_lines"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class LineDeduplicator(StreamingJob):
    """Appends each distinct cleaned invoice line once, no matter how late its duplicates arrive."""

    @property
    def table(self) -> AppendTable:
        """Output table of deduplicated invoice lines."""
        return self._append_table("unique_lines", PURCHASE_SCHEMA[: len(LINE_COLUMNS)])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            clean_transactions(source_df).select(*LINE_COLUMNS), by_digest=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
