"""DuckDB reference SQL for the final results of :mod:`tillstone.queries.streams`."""

from tillstone.queries.ingest_sql import CSV_SCAN
from tillstone.queries.inputs_sql import (
    FEATURES,
    IS_PURCHASE,
    LINE_VALUES,
    CLEAN_LINES,
    SCORE_VALUES,
)
from tillstone.queries.serving_sql import LOOKUP_RESPONSES

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) AS records, count(*) FILTER (scan.malformed) AS malformed,
    count(*) FILTER (NOT scan.malformed AND {IS_PURCHASE} IS NOT TRUE) AS dropped,
    count(*) FILTER ({IS_PURCHASE}) AS clean_lines, coalesce(sum(quantity * price) FILTER ({IS_PURCHASE}), 0) AS revenue
FROM ({CSV_SCAN}) AS scan GROUP BY file_name
"""

STREAM_CUSTOMER_FEATURES = f"""
SELECT customer_id, first_purchase, last_purchase, frequency, monetary, avg_order_value, max_order_value,
    total_items, unique_products
FROM {FEATURES}
"""

STREAM_SEGMENTS = f"SELECT customer_id, snapshot_date, {SCORE_VALUES} FROM {FEATURES}"

STREAM_DAILY_REVENUE = f"""
SELECT CAST(invoice_ts AS DATE) AS sale_date, coalesce(country, 'unknown') AS country, count(*) AS line_count,
    CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue,
    count(*) FILTER (loaded_at > invoice_ts + INTERVAL 48 HOURS) AS late_lines
FROM {CLEAN_LINES} WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_UNIQUE_LINES = f"SELECT DISTINCT {LINE_VALUES} FROM {CLEAN_LINES}"

STREAM_LAPSE_ALERTS = f"""
SELECT customer_id, invoice_ts AS last_purchase, invoice_ts + INTERVAL 90 DAYS AS lapsed_at,
    lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_at
FROM (SELECT DISTINCT customer_id, invoice_ts FROM {CLEAN_LINES} WHERE invoice_ts IS NOT NULL)
QUALIFY coalesce(returned_at, max(invoice_ts) OVER ()) > lapsed_at
"""

STREAM_FEATURE_LOOKUP = f"""
SELECT request_id, requested_at, customer_id, found, recency_days, frequency, monetary, rfm_score, segment,
    snapshot_date
FROM {LOOKUP_RESPONSES}
"""

STREAM_LOOKUP_HIT_RATE = f"""
SELECT window_start, caller, count(*) AS total, count(*) FILTER (hit) AS found, total - found AS not_found,
    found / total AS hit_rate
FROM (
    SELECT time_bucket(INTERVAL 6 HOURS, requested_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        coalesce(caller, 'unknown') AS caller, found AS hit
    FROM {LOOKUP_RESPONSES}
) GROUP BY window_start, caller
"""
