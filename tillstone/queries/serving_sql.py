"""DuckDB reference SQL for :mod:`tillstone.queries.serving`."""

from tillstone.queries.inputs_sql import (
    CUSTOMER_KEY,
    FEATURE_VALUES,
    FEATURES,
    CLEAN_LINES,
    MONTHLY_FEATURES,
    MONTHS,
)

LOOKUP_RESPONSES = f"""(
    SELECT asked.*, served.customer_id IS NOT NULL AS found, {FEATURE_VALUES}
    FROM (SELECT DISTINCT * FROM lookup_requests) AS asked
    LEFT JOIN {FEATURES} AS served ON served.customer_id = asked.customer_id)"""

_VALID_BATCHES = "(SELECT DISTINCT * FROM batch_requests WHERE list_count(customer_ids) = len(customer_ids))"

FEATURE_LOOKUP = (
    f"SELECT request_id, found, customer_id, {FEATURE_VALUES} FROM {LOOKUP_RESPONSES}"
)

BATCH_LOOKUP = f"""
SELECT request_id, request_pos, served.customer_id IS NOT NULL AS found, asked.customer_id, {FEATURE_VALUES}
FROM (
    SELECT request_id, generate_subscripts(customer_ids, 1) - 1 AS request_pos, unnest(customer_ids) AS customer_id
    FROM {_VALID_BATCHES}
) AS asked
LEFT JOIN {FEATURES} AS served ON served.customer_id = asked.customer_id
"""

LOOKUP_COVERAGE = f"""
SELECT request_id, count(answers.found) AS total, count(*) FILTER (answers.found) AS found,
    count(*) FILTER (NOT answers.found) AS not_found
FROM {_VALID_BATCHES} LEFT JOIN ({BATCH_LOOKUP}) AS answers USING (request_id) GROUP BY request_id
"""

TOP_CUSTOMERS = f"""
WITH metrics AS (
    SELECT customer_id, segment, monetary,
        unnest(['monetary', 'frequency', 'recency_days', 'rfm_score']) AS ranked_by,
        unnest([monetary, frequency, recency_days, rfm_score]) AS metric_value
    FROM {FEATURES}
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ranked_by
        ORDER BY if(ranked_by = 'recency_days', metric_value, -metric_value) NULLS LAST, customer_id) AS INT)
        AS position
    FROM metrics
)
SELECT request_id, position, ranked_by, customer_id, metric_value, segment, monetary
FROM (SELECT DISTINCT * FROM top_requests)
JOIN ranked ON ranked_by = coalesce(metric, 'monetary') AND position <= coalesce(top_n, 10)
"""

TOP_BY_MONETARY = (
    f"SELECT customer_id, monetary, segment FROM {FEATURES} ORDER BY 2 DESC, 1 LIMIT 10"
)
TOP_BY_FREQUENCY = f"SELECT customer_id, frequency, segment, monetary FROM {FEATURES} ORDER BY 2 DESC, 1 LIMIT 10"
TOP_BY_RECENCY = f"SELECT customer_id, recency_days, segment, monetary FROM {FEATURES} ORDER BY 2, 1 LIMIT 10"
TOP_BY_RFM_SCORE = f"SELECT customer_id, rfm_score, segment, monetary FROM {FEATURES} ORDER BY 2 DESC, 1 LIMIT 10"

SEGMENT_DISTRIBUTION = f"""
SELECT segment, count(*) AS customers, CAST(printf('%.1f', customers / total_customers * 100) AS DOUBLE) AS pct,
    total_customers
FROM (SELECT segment, count(*) OVER () AS total_customers FROM {FEATURES})
WHERE segment IS NOT NULL GROUP BY segment, total_customers
"""

STORE_SUMMARY = f"""
SELECT count(*) AS customers, 18 AS feature_count,
    coalesce(CAST(max(snapshot_date) AS VARCHAR), 'unknown') AS snapshot_date
FROM {FEATURES}
"""

LOOKUP_MISS_REASONS = rf"""
WITH served AS (SELECT DISTINCT customer_id FROM {CLEAN_LINES}), misses AS (
    SELECT customer_id, count(DISTINCT request_id) AS requests,
        ltrim(regexp_replace(trim(customer_id, ' ' || chr(9)), '\.0$', ''), '0') AS tidy
    FROM lookup_requests ANTI JOIN served USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
), explained AS (
    SELECT *, CASE WHEN tidy IN (SELECT * FROM served) THEN 'misformatted'
        WHEN tidy IN (SELECT {CUSTOMER_KEY} FROM invoice_lines) THEN 'cleaned_away' ELSE 'unknown' END AS reason
    FROM misses
)
SELECT customer_id, requests, reason, CASE WHEN reason <> 'unknown' THEN tidy END AS intended_id FROM explained
"""

LOOKUP_AS_OF = f"""
SELECT request_id, asked.customer_id, asked.snapshot_date, history.customer_id IS NOT NULL AS found,
    recency_days, frequency, monetary, rfm_score, segment
FROM (
    SELECT DISTINCT request_id, customer_id,
        (SELECT CAST(max(snapshot) AS DATE) FROM {MONTHS} WHERE snapshot <= requested_at) AS snapshot_date
    FROM lookup_requests
) AS asked
LEFT JOIN {MONTHLY_FEATURES} AS history
    ON history.customer_id = asked.customer_id AND history.snapshot_date = asked.snapshot_date
"""

SERVING_SKEW = f"""
WITH fresh AS (
    SELECT request_id, invoice, revenue, CAST(date_trunc('month', requested_at) AS DATE) AS snapshot_date,
        invoice_ts <= snapshot_date AS served
    FROM (SELECT DISTINCT * FROM lookup_requests) JOIN {CLEAN_LINES} USING (customer_id)
    WHERE invoice_ts <= requested_at
), gaps AS (
    SELECT snapshot_date, bool_or(served) AS any_served, bool_and(served) AS all_served,
        count(DISTINCT invoice) - count(DISTINCT invoice) FILTER (served) AS frequency_gap,
        coalesce(sum(revenue) FILTER (NOT served), 0) AS monetary_gap
    FROM fresh GROUP BY snapshot_date, request_id
)
SELECT snapshot_date, count(*) AS requests, count(*) FILTER (NOT any_served) AS unserved,
    count(*) FILTER (any_served AND NOT all_served) AS stale,
    avg(frequency_gap) AS mean_frequency_gap, avg(monetary_gap) AS mean_monetary_gap
FROM gaps GROUP BY snapshot_date
"""
