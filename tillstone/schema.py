"""Schema definitions for the input tables and feature views."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_RAW_LINE_TYPES = {
    "invoice": STRING,
    "stock_code": STRING,
    "description": STRING,
    "quantity": LONG,
    "invoice_ts": TIMESTAMP_NTZ,
    "price": DOUBLE,
    "customer_id": DOUBLE,
    "country": STRING,
}

# Point-of-sale columns of an invoice line. Lines that match on all of them are duplicates.
LINE_COLUMNS = tuple(_RAW_LINE_TYPES)

PURCHASE_SCHEMA = columns(
    **{**_RAW_LINE_TYPES, "customer_id": STRING},
    revenue=DOUBLE,
    invoice_year=INT,
    invoice_month=INT,
    invoice_day=INT,
)

INPUT_TABLES = {
    "invoice_lines": columns(**_RAW_LINE_TYPES, loaded_at=TIMESTAMP_NTZ),
    "export_lines": columns(file_name=STRING, line_no=LONG, raw_line=STRING),
    "lookup_requests": columns(
        request_id=LONG, requested_at=TIMESTAMP_NTZ, caller=STRING, customer_id=STRING
    ),
    "batch_requests": columns(
        request_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        caller=STRING,
        customer_ids=ArrayType(STRING),
    ),
    "top_requests": columns(
        request_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        caller=STRING,
        top_n=INT,
        metric=STRING,
    ),
    "offer_outcomes": columns(
        offer_id=LONG, customer_id=STRING, offered_at=TIMESTAMP_NTZ, responded=BOOLEAN
    ),
    "build_runs": columns(run_id=LONG, started_at=TIMESTAMP_NTZ, snapshot_arg=STRING),
}

_RFM_TYPES = {
    "frequency": LONG,
    "monetary": DOUBLE,
    "std_order_value": DOUBLE,
    "max_order_value": DOUBLE,
    "recency_days": LONG,
    "avg_order_value": DOUBLE,
    "purchase_span_days": LONG,
    "snapshot_date": DATE,
}
_SCORE_TYPES = {
    "r_score": INT,
    "f_score": INT,
    "m_score": INT,
    "rfm_score": INT,
    "segment": STRING,
}
_STATS_TYPES = {
    "total_items": LONG,
    "unique_products": LONG,
    "avg_unit_price": DOUBLE,
    "unique_countries": LONG,
    "avg_basket_size": DOUBLE,
    "weekend_purchase_rate": DOUBLE,
}

FEATURE_SCHEMA = columns(
    customer_id=STRING, **_RFM_TYPES, **_SCORE_TYPES, **_STATS_TYPES
)


def get_feature_types(*names: str) -> dict[str, DataType]:
    """Return the declared types of the given feature columns, for reuse in other schemas."""
    return {name: FEATURE_SCHEMA[name].dataType for name in names}


FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.names)
RFM_COLUMNS = ("customer_id", *_RFM_TYPES)
SCORE_COLUMNS = tuple(_SCORE_TYPES)
SCORED_RFM_COLUMNS = (*RFM_COLUMNS, *SCORE_COLUMNS)
STATS_COLUMNS = ("customer_id", *_STATS_TYPES)

# Features included in a short-form lookup response.
CORE_FEATURES = ("recency_days", "frequency", "monetary", "rfm_score", "segment")

# Placeholder for a missing country, caller or date in outputs that do not allow nulls.
UNKNOWN = "unknown"

RFM_VIEW = "customer_rfm"
STATS_VIEW = "customer_stats"
FEATURES_VIEW = "customer_features"
