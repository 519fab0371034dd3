"""DuckDB reference queries for :mod:`tillstone.queries.ingest`."""

from tillstone.queries.inputs_sql import (
    CUSTOMER_KEY,
    FEATURES,
    IS_CANCELLED,
    IS_PURCHASE,
    LINE_VALUES,
    CLEAN_LINES,
    with_latest_snapshot_sql,
    clean_lines_sql,
    days_between,
    unscored_features_sql,
    with_rfm_scores_sql,
)

_TYPED_RECORDS = r"""
WITH split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS quoted
    FROM (SELECT DISTINCT * FROM export_lines)
), fields AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN quoted] AS texts
    FROM split
), named AS (
    SELECT record.file_name, record.raw_line,
        [list_position(header.texts, name) FOR name IN
            ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'Price', 'Customer ID', 'Country']
        ] AS places,
        [CASE WHEN record.texts[place] NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
            'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN record.texts[place] END FOR place IN places] AS v,
        list_count(places) < 8 OR len(record.texts) > len(header.texts)
            OR regexp_full_match(record.raw_line, '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*"(?:[^"]|"")*') AS broken
    FROM fields AS record
    LEFT JOIN fields AS header ON header.file_name = record.file_name AND header.line_no = 1
    WHERE record.line_no > 1 AND regexp_matches(record.raw_line, '\S')
), typed AS (
    SELECT file_name, v[1] AS invoice, v[2] AS stock_code, v[3] AS description,
        CASE WHEN regexp_full_match(v[4], ' *[+-]?\d+ *') THEN try_cast(v[4] AS BIGINT) END AS quantity,
        CASE WHEN length(v[5]) = 19 THEN try_strptime(v[5], '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
        try_cast(v[6] AS DOUBLE) AS price, try_cast(v[7] AS DOUBLE) AS customer_id, v[8] AS country,
        broken OR (v[4] IS NULL) <> (quantity IS NULL) OR (v[6] IS NULL) <> (price IS NULL)
            OR (v[7] IS NULL) <> (customer_id IS NULL) AS beyond_repair,
        beyond_repair OR (v[5] IS NULL) <> (invoice_ts IS NULL) AS malformed, raw_line, v[5] AS time_text
    FROM named
)"""

CSV_SCAN = f"""{_TYPED_RECORDS}
SELECT * EXCLUDE (beyond_repair, raw_line, time_text) FROM typed WHERE NOT malformed
UNION ALL BY NAME
SELECT file_name, malformed FROM typed WHERE malformed
"""

QUARANTINE_REPLAY = rf"""{_TYPED_RECORDS}, reread AS (
    SELECT * EXCLUDE (invoice_ts), CASE
        WHEN time_text SIMILAR TO '\d\d\.\d\d\.\d\d\d\d \d\d:\d\d' THEN try_strptime(time_text, '%d.%m.%Y %H:%M')
        WHEN time_text SIMILAR TO '\d+/\d+/\d\d\d\d \d+:\d\d' THEN try_strptime(time_text, '%m/%d/%Y %H:%M')
        END AS moment,
        CASE WHEN beyond_repair OR moment IS NULL THEN 'malformed' WHEN {IS_PURCHASE} THEN 'recovered'
            ELSE 'dropped' END AS outcome
    FROM typed WHERE malformed
)
SELECT file_name, raw_line, outcome, if(contains(time_text, '/'), 'M/d/yyyy H:mm', 'dd.MM.yyyy HH:mm') AS time_format,
    invoice, {CUSTOMER_KEY} AS customer_id, moment AS invoice_ts, quantity * price AS revenue
FROM reread WHERE outcome = 'recovered'
UNION ALL BY NAME
SELECT file_name, raw_line, outcome FROM reread WHERE outcome <> 'recovered'
"""

CSV_INGEST = f"SELECT * EXCLUDE (malformed) FROM {clean_lines_sql(f'({CSV_SCAN})')}"

CLEAN_TRANSACTIONS = f"SELECT * EXCLUDE (loaded_at) FROM {CLEAN_LINES}"

INGEST_PROFILE = f"""
WITH lines AS {CLEAN_LINES}
SELECT count(*) AS raw_lines, (SELECT count(*) FROM lines) AS clean_lines,
    (SELECT count(DISTINCT customer_id) FROM lines) AS customers,
    (SELECT coalesce(sum(revenue), 0) FROM lines) AS total_revenue,
    min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts, count(DISTINCT country) AS countries
FROM invoice_lines
"""

CLEANING_AUDIT = f"""
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
    CASE WHEN {IS_CANCELLED} THEN 'cancelled'
        WHEN isfinite(customer_id) IS NOT TRUE THEN 'no_customer'
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (price > 0 AND isfinite(price)) IS NOT TRUE THEN 'bad_price'
        ELSE 'kept' END AS outcome,
    count(*) AS line_count, coalesce(sum(quantity * price) FILTER (isfinite(price)), 0) AS amount
FROM invoice_lines GROUP BY ALL
"""

INVOICE_CONFLICTS = f"""
SELECT invoice, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries, count(DISTINCT CAST(invoice_ts AS DATE)) AS dates
FROM {CLEAN_LINES} WHERE invoice IS NOT NULL GROUP BY invoice HAVING customers > 1 OR countries > 1 OR dates > 1
"""

REPEATED_LINE_IMPACT = f"""
SELECT customer_id, extra_lines, kept.monetary, once.monetary AS monetary_once,
    kept.segment, once.segment AS segment_once
FROM {FEATURES} AS kept
JOIN {with_rfm_scores_sql(unscored_features_sql(with_latest_snapshot_sql(f"(SELECT DISTINCT {LINE_VALUES}, revenue FROM {CLEAN_LINES})")))} AS once USING (customer_id)
JOIN (SELECT customer_id, count(*) - count(DISTINCT ({LINE_VALUES})) AS extra_lines FROM {CLEAN_LINES} GROUP BY customer_id)
    USING (customer_id)
"""

MATCH_CANCELLATIONS = f"""
WITH cancellations AS (
    SELECT row_number() OVER () AS line, invoice, {CUSTOMER_KEY} AS customer_id, stock_code, quantity, invoice_ts
    FROM invoice_lines WHERE {IS_CANCELLED}
)
SELECT c.* EXCLUDE (line), p.invoice AS purchase_invoice, p.invoice_ts AS purchase_ts,
    {days_between("p.invoice_ts", "c.invoice_ts")} AS days_to_return
FROM cancellations AS c
LEFT JOIN {CLEAN_LINES} AS p ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code
    AND p.invoice_ts <= c.invoice_ts AND p.invoice IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line ORDER BY p.invoice_ts DESC, p.invoice DESC) = 1
"""
