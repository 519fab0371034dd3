"""DuckDB reference SQL for :mod:`tillstone.queries.sales`."""

from tillstone.queries.inputs_sql import FEATURES, CLEAN_LINES

_BASKETS = f"""
entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, invoice) AS basket, stock_code
    FROM {CLEAN_LINES} WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, max(basket) OVER () AS total FROM entries
), pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, a.holders AS with_a, b.holders AS with_b, a.total,
        count(*) AS shared
    FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.stock_code <> b.stock_code GROUP BY ALL
)"""

CALENDAR_REVENUE_ROLLUP = f"""
SELECT period, grain, count(*) AS line_count, count(DISTINCT invoice) AS invoices,
    count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([strftime(invoice_ts, '%Y-%m-%d'), strftime(invoice_ts, '%Y-%m'), strftime(invoice_ts, '%Y'), 'all'])
            AS period
    FROM {CLEAN_LINES}
) WHERE period IS NOT NULL GROUP BY period, grain
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM {CLEAN_LINES} WHERE invoice_ts IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, invoice_ts) AS INT) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(revenue) AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REVENUE_CONCENTRATION = f"""
SELECT customer_id, monetary, row_number() OVER best_first AS spend_rank,
    sum(monetary) OVER best_first AS cumulative_monetary,
    cumulative_monetary / nullif(sum(monetary) OVER (), 0) AS revenue_share,
    spend_rank / count(*) OVER () AS customer_share
FROM {FEATURES} WINDOW best_first AS (ORDER BY monetary DESC, customer_id)
"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS}
SELECT code_a AS stock_code_a, code_b AS stock_code_b, shared AS baskets, shared / with_a AS confidence_ab,
    shared / with_b AS confidence_ba, shared * total / (with_a * with_b) AS lift
FROM pairs WHERE code_a < code_b AND shared >= 5 AND shared * 10000 >= total
"""

PRODUCT_BUNDLES = f"""
WITH RECURSIVE {_BASKETS}, occurrences AS (
    SELECT [stock_code] AS stock_codes, basket, total FROM counted
    UNION ALL
    SELECT list_append(stock_codes, stock_code), basket, total
    FROM occurrences JOIN entries USING (basket) WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(10, total / 1000)
)
SELECT stock_codes, CAST(len(stock_codes) AS INT) AS bundle_size, count(*) AS baskets, baskets / total AS support
FROM occurrences WHERE len(stock_codes) >= 3 GROUP BY stock_codes, total
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_BASKETS}, links AS (
    SELECT code_a, code_b FROM pairs WHERE shared >= 3 AND shared * 20 >= with_a + with_b - shared
), reachable AS (
    SELECT DISTINCT stock_code, stock_code AS other FROM entries
    UNION
    SELECT stock_code, code_b FROM reachable JOIN links ON code_a = other
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY stock_code
"""
