"""Alerts for customers who have stopped buying."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, floor, isnull, lead, lit

from tillstone.functions.dates import epoch_day, moment_literal
from tillstone.operators.cleaning import clean_transactions
from tillstone.operators.joins import prefilter_by_keys
from tillstone.operators.views import latest_purchase
from tillstone.schema import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, columns
from tillstone.sources.batch_tables import BATCH_COLUMN, KeyedTable
from tillstone.streaming.job import StreamingJob

LAPSE_THRESHOLD = timedelta(days=90)

_PERIOD_SCHEMA = columns(
    customer_id=STRING,
    period=LONG,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
)
_ALERT_SCHEMA = columns(
    customer_id=STRING,
    last_purchase=TIMESTAMP_NTZ,
    lapsed_at=TIMESTAMP_NTZ,
    returned_at=TIMESTAMP_NTZ,
    withdrawn=BOOLEAN,
)


def _detect_lapses(periods_df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return purchases where the gap to the next purchase (or ``as_of``, if none) exceeds the lapse threshold."""
    next_purchase = lead("first_purchase").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    return periods_df.select(
        "customer_id",
        "last_purchase",
        (col("last_purchase") + lit(LAPSE_THRESHOLD)).alias("lapsed_at"),
        next_purchase.alias("returned_at"),
    ).filter(coalesce("returned_at", moment_literal(as_of)) > col("lapsed_at"))


class LapseAlerts(StreamingJob):
    """Opens an alert after 90 days without a purchase and closes it on the next one. Late data can withdraw it.

    Lapses are evaluated as of the latest purchase seen. A lapse cannot fit within a period of 90 calendar
    days, so the state keeps only each customer's first and last purchase per period.
    """

    output_mode = "update"

    @property
    def alerts(self) -> KeyedTable:
        """All alerts, including withdrawn ones. The change feed lists what each batch opened, closed or withdrew."""
        return self._keyed_table(
            "alerts", _ALERT_SCHEMA, "customer_id", "last_purchase"
        )

    @property
    def _periods(self) -> KeyedTable:
        return self._keyed_table("periods", _PERIOD_SCHEMA, "customer_id", "period")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            clean_transactions(source_df)
            .dropna(subset="invoice_ts")
            .groupBy(
                "customer_id",
                floor(epoch_day(col("invoice_ts")) / LAPSE_THRESHOLD.days).alias(
                    "period"
                ),
            )
            .agg(
                F.min("invoice_ts").alias("first_purchase"),
                F.max("invoice_ts").alias("last_purchase"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._periods.upsert(batch_df, batch_id)
        as_of = latest_purchase(self._periods.versions())
        periods_df = self._periods.read()
        existing_alerts_df = self.alerts.read(before=batch_id).filter("NOT withdrawn")
        if previous_as_of := latest_purchase(self._periods.versions(before=batch_id)):
            affected_customers_df = self._affected_customers(
                batch_id, previous_as_of, as_of
            )
            periods_df, existing_alerts_df = prefilter_by_keys(
                affected_customers_df, periods_df, existing_alerts_df
            )

        joined_df = (
            _detect_lapses(periods_df, as_of)
            .withColumn("holds", lit(True))
            .join(
                existing_alerts_df.withColumnRenamed("returned_at", "was_returned_at"),
                _ALERT_SCHEMA.names[:3],
                "full",
            )
        )
        is_new = isnull("withdrawn")
        is_withdrawn = isnull("holds")
        changed_df = joined_df.filter(
            is_new | is_withdrawn | ~equal_null("returned_at", "was_returned_at")
        )
        self.alerts.upsert(changed_df.withColumn("withdrawn", is_withdrawn), batch_id)

    def _affected_customers(
        self, batch_id: int, previous_as_of: datetime, as_of: datetime
    ) -> DataFrame:
        """Return customers with a purchase in this batch or one that just reached the lapse threshold."""
        reached_threshold = col("last_purchase").between(
            moment_literal(previous_as_of - LAPSE_THRESHOLD),
            moment_literal(as_of - LAPSE_THRESHOLD),
        )
        return (
            self._periods.versions()
            .filter((col(BATCH_COLUMN) == batch_id) | reached_threshold)
            .select("customer_id")
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter("NOT withdrawn").drop("withdrawn")
