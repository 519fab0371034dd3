"""DuckDB reference queries for :mod:`tillstone.queries.features`."""

from tillstone.queries.inputs_sql import (
    CUSTOMER_KEY,
    EXACT_REVENUE,
    FEATURE_VALUES,
    FEATURES,
    FEATURES_AS_OF_JULY,
    FEATURES_DATED_JULY,
    IS_CANCELLED,
    CLEAN_LINES,
    RFM_VALUES,
    SCORE_VALUES,
    STATS_VALUES,
    with_segment_sql,
    unscored_features_sql,
    round_half_even,
    with_rfm_scores_sql,
)

CUSTOMER_RFM = f"SELECT customer_id, {RFM_VALUES} FROM {FEATURES}"
CUSTOMER_RFM_AT = f"SELECT customer_id, {RFM_VALUES} FROM {FEATURES_DATED_JULY}"
CUSTOMER_STATS = f"SELECT customer_id, {STATS_VALUES} FROM {FEATURES}"
RFM_SEGMENTS = f"SELECT customer_id, {RFM_VALUES}, {SCORE_VALUES} FROM {FEATURES}"
CUSTOMER_FEATURES = f"SELECT customer_id, {FEATURE_VALUES} FROM {FEATURES}"
FEATURES_AS_OF = f"SELECT customer_id, {FEATURE_VALUES} FROM {FEATURES_AS_OF_JULY}"

CUSTOMER_RANKS = f"""
SELECT customer_id, frequency, monetary, recency_days,
    row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank,
    row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank,
    CASE WHEN recency_days IS NOT NULL THEN rank() OVER (ORDER BY recency_days NULLS LAST) END AS recency_rank
FROM {FEATURES}
"""

POINT_IN_TIME_JOIN = f"""
WITH histories AS (
    SELECT * FROM {CLEAN_LINES}
    JOIN (SELECT DISTINCT customer_id, offered_at AS snapshot FROM offer_outcomes) USING (customer_id)
    WHERE invoice_ts <= snapshot
)
SELECT offers.*, snapshot IS NOT NULL AS found, recency_days, frequency, monetary, avg_order_value, max_order_value,
    purchase_span_days, total_items, unique_products
FROM offer_outcomes AS offers
LEFT JOIN {unscored_features_sql("histories")} AS known ON known.customer_id = offers.customer_id AND snapshot = offered_at
"""

SCORE_WITH_FROZEN_EDGES = f"""
WITH july AS (
    SELECT measure, list(value ORDER BY value) AS ordered
    FROM (UNPIVOT (SELECT recency_days, frequency, monetary FROM {FEATURES_AS_OF_JULY})
        ON recency_days, frequency, monetary INTO NAME measure VALUE value)
    GROUP BY measure
), edges AS (
    SELECT measure, unnest([ordered[j * (len(ordered) - 1) // 5 + 1] FOR j IN [1, 2, 3, 4]]) AS edge FROM july
), scores AS (
    SELECT customer_id,
        CASE WHEN recency_days IS NOT NULL THEN
            (SELECT CAST(5 - count(*) AS INT) FROM edges WHERE measure = 'recency_days' AND edge < recency_days)
        END AS r_score,
        (SELECT CAST(1 + count(*) AS INT) FROM edges WHERE measure = 'frequency' AND edge < frequency) AS f_score,
        (SELECT CAST(1 + count(*) AS INT) FROM edges WHERE measure = 'monetary' AND edge < monetary) AS m_score
    FROM {FEATURES}
)
SELECT * FROM {with_segment_sql("scores")}
"""

RFM_BY_COUNTRY = f"""
WITH homes AS (
    SELECT customer_id, country FROM {CLEAN_LINES} WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
), located AS (
    SELECT customer_id, coalesce(country, 'unknown') AS home_country, recency_days, frequency, monetary,
        segment AS overall_segment
    FROM {FEATURES} LEFT JOIN homes USING (customer_id)
)
SELECT customer_id, home_country, {SCORE_VALUES}, overall_segment FROM {with_rfm_scores_sql("located", "home_country")}
"""

ORDER_FEATURES = f"""
SELECT customer_id, count(*) AS order_count, max(total) AS max_order_total,
    coalesce(stddev_samp(total), 0) AS std_order_total,
    count(*) FILTER (isodow(started) >= 6) / count(*) AS weekend_order_share
FROM (
    SELECT customer_id, {EXACT_REVENUE} AS total, min(invoice_ts) AS started
    FROM {CLEAN_LINES} WHERE invoice IS NOT NULL GROUP BY customer_id, invoice
) GROUP BY customer_id
"""

RETURN_RATE = f"""
SELECT customer_id, count(DISTINCT invoice) AS invoices,
    count(DISTINCT invoice) FILTER ({IS_CANCELLED}) AS cancelled_invoices,
    cancelled_invoices / nullif(invoices, 0) AS return_rate
FROM (SELECT {CUSTOMER_KEY} AS customer_id, invoice FROM invoice_lines)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

NET_CUSTOMER_SPEND = f"""
WITH bought AS (
    SELECT customer_id, stock_code, sum(CAST(revenue AS DECIMAL(18, 4))) AS spent FROM {CLEAN_LINES} GROUP BY ALL
), cancelled AS (
    SELECT {CUSTOMER_KEY} AS buyer, stock_code AS code, sum(CAST(abs(quantity) * price AS DECIMAL(18, 4))) AS claimed
    FROM invoice_lines WHERE {IS_CANCELLED} AND price > 0 AND isfinite(price) GROUP BY ALL
), settled AS (
    SELECT customer_id, spent, least(spent, coalesce(claimed, 0)) AS returned
    FROM bought LEFT JOIN cancelled ON buyer = customer_id AND code IS NOT DISTINCT FROM stock_code
)
SELECT customer_id, {round_half_even("sum(spent)")} AS monetary, {round_half_even("sum(returned)")} AS refunded,
    {round_half_even("sum(spent - returned)")} AS net_monetary
FROM settled GROUP BY customer_id
"""

PRODUCT_FEATURES = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, stock_code) AS INT) AS preference_rank
FROM (
    SELECT customer_id, stock_code, CAST(sum(quantity) AS BIGINT) AS units, {EXACT_REVENUE} AS revenue,
        count(DISTINCT invoice) AS invoices
    FROM {CLEAN_LINES} WHERE stock_code IS NOT NULL GROUP BY customer_id, stock_code
)
"""

TRAILING_WINDOW_FEATURES = f"""
WITH dated AS (
    SELECT customer_id, invoice, revenue, CAST(invoice_ts AS DATE) AS sold,
        min(CAST(invoice_ts AS DATE)) OVER (PARTITION BY customer_id, invoice) AS opened
    FROM {CLEAN_LINES} WHERE invoice_ts IS NOT NULL
)
SELECT customer_id, purchase_date,
    count(DISTINCT invoice) FILTER (purchase_date - opened < 30) AS frequency_30d,
    count(DISTINCT invoice) FILTER (purchase_date - opened < 90) AS frequency_90d,
    count(DISTINCT invoice) FILTER (purchase_date - opened < 365) AS frequency_365d,
    sum(revenue) FILTER (purchase_date - sold < 30) AS monetary_30d,
    sum(revenue) FILTER (purchase_date - sold < 90) AS monetary_90d,
    sum(revenue) FILTER (purchase_date - sold < 365) AS monetary_365d
FROM (SELECT DISTINCT customer_id, sold AS purchase_date FROM dated) JOIN dated USING (customer_id)
WHERE sold <= purchase_date GROUP BY customer_id, purchase_date
"""

PURCHASE_INTERVALS = f"""
WITH dates AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS sold FROM {CLEAN_LINES} WHERE invoice_ts IS NOT NULL)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
    max(gap) AS max_gap_days, ((SELECT max(sold) FROM dates) - max(sold)) / avg(gap) AS overdue_ratio
FROM (SELECT *, sold - lag(sold) OVER (PARTITION BY customer_id ORDER BY sold) AS gap FROM dates)
GROUP BY customer_id
"""
