"""DuckDB reference SQL for :mod:`tillstone.queries.segments`."""

from tillstone.queries.inputs_sql import (
    EXACT_REVENUE,
    FEATURES,
    CLEAN_LINES,
    MONTHLY_FEATURES,
)

_CUSTOMER_TRANSITIONS = f"""(
    SELECT customer_id, snapshot_date, segment,
        coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY snapshot_date), 'New') AS previous
    FROM {MONTHLY_FEATURES})"""

SEGMENT_PROFILE = f"""
SELECT segment, count(*) AS customers, avg(monetary) AS mean_monetary, avg(frequency) AS mean_frequency,
    avg(recency_days) AS mean_recency_days
FROM {FEATURES} WHERE segment IS NOT NULL GROUP BY segment
"""

RFM_GRID = f"""
SELECT coalesce(r, 0) AS r_score, coalesce(f, 0) AS f_score, coalesce(m, 0) AS m_score, count(*) AS customers,
    sum(monetary) AS total_monetary, avg(recency_days) AS mean_recency_days
FROM (SELECT r_score AS r, f_score AS f, m_score AS m, monetary, recency_days FROM {FEATURES} WHERE r_score IS NOT NULL)
GROUP BY CUBE (r, f, m) HAVING customers > 0
"""

SEGMENT_TOP_PRODUCTS = f"""
WITH members AS (
    SELECT customer_id, segment, count(*) OVER (PARTITION BY segment) AS size FROM {FEATURES} WHERE segment IS NOT NULL
), sold AS (
    SELECT segment, size, stock_code, {EXACT_REVENUE} AS revenue, count(DISTINCT customer_id) AS buyers
    FROM {CLEAN_LINES} JOIN members USING (customer_id) WHERE stock_code IS NOT NULL GROUP BY segment, size, stock_code
), names AS (
    SELECT stock_code, description FROM {CLEAN_LINES} WHERE description IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code) AS INT) AS position,
    stock_code, description, revenue, buyers, buyers / size AS buyer_share
FROM sold LEFT JOIN names USING (stock_code) QUALIFY position <= 10
"""

SEGMENT_TRANSITIONS = f"""
SELECT snapshot_date, previous AS from_segment, segment AS to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, previous) AS share
FROM {_CUSTOMER_TRANSITIONS} WHERE snapshot_date > DATE '2024-01-01' GROUP BY snapshot_date, previous, segment
"""

SEGMENT_SPELLS = f"""
SELECT customer_id, min(snapshot_date) AS valid_from,
    lead(min(snapshot_date)) OVER (PARTITION BY customer_id ORDER BY spell) AS valid_to,
    segment, CAST(count(*) AS INT) AS snapshots
FROM (
    SELECT *, count(*) FILTER (segment <> previous) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS spell
    FROM {_CUSTOMER_TRANSITIONS}
) GROUP BY customer_id, spell, segment
"""

SEGMENT_PROJECTION = f"""
WITH RECURSIVE moves AS {_CUSTOMER_TRANSITIONS}, segments AS (
    SELECT unnest(['Champions', 'Loyal', 'At Risk', 'Lost']) AS name
), chances AS (
    SELECT origin.name AS origin, target.name AS target,
        coalesce(
            (SELECT avg(CAST(segment = target.name AS INT)) FROM moves WHERE previous = origin.name),
            CAST(origin.name = target.name AS INT)) AS chance
    FROM segments AS origin, segments AS target
), projected AS (
    SELECT 0 AS months_ahead, name AS segment,
        (SELECT CAST(count(*) AS DOUBLE) FROM moves WHERE moves.segment = name AND snapshot_date = DATE '2024-12-01')
            AS expected_customers
    FROM segments
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM projected JOIN chances ON origin = segment WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM projected
"""

SEGMENT_BACKTEST = f"""
WITH lines AS {CLEAN_LINES}, outcomes AS (
    SELECT snapshot_date, segment, sum(revenue) AS spent
    FROM {MONTHLY_FEATURES} AS known LEFT JOIN lines ON lines.customer_id = known.customer_id
        AND invoice_ts > snapshot AND invoice_ts <= snapshot + INTERVAL 90 DAY
    WHERE snapshot + INTERVAL 90 DAY <= (SELECT max(invoice_ts) FROM lines)
    GROUP BY snapshot_date, segment, known.customer_id
), segments AS (
    SELECT snapshot_date, segment, count(*) AS customers, count(spent) AS buyers,
        coalesce(sum(spent), 0) AS next_revenue, buyers / customers AS buy_rate
    FROM outcomes GROUP BY snapshot_date, segment
)
SELECT *, buy_rate / nullif(sum(buyers) OVER whole / sum(customers) OVER whole, 0) AS lift,
    next_revenue / nullif(sum(next_revenue) OVER whole, 0) AS revenue_share
FROM segments WINDOW whole AS (PARTITION BY snapshot_date)
"""
