"""DuckDB reference SQL for :mod:`tillstone.queries.snapshots`."""

from tillstone.queries.features_sql import CUSTOMER_FEATURES
from tillstone.queries.ingest_sql import CSV_INGEST
from tillstone.queries.inputs_sql import (
    FEATURE_VALUES,
    FEATURES,
    FEATURES_DATED_JULY,
    JULY_SNAPSHOT,
    CLEAN_LINES,
    MONTHLY_FEATURES,
    MONTHLY_LINES,
    RFM_VALUES,
    SCORE_VALUES,
    STATS_VALUES,
    with_latest_snapshot_sql,
    unscored_features_sql,
    with_rfm_scores_sql,
)

_LOADED_BY_JANUARY = f"(SELECT *, TIMESTAMP '2024-01-01' AS snapshot FROM {CLEAN_LINES} WHERE loaded_at < snapshot)"
_LOADED_BY_JULY = f"(SELECT *, {JULY_SNAPSHOT} AS snapshot FROM {CLEAN_LINES} WHERE loaded_at < snapshot)"

BUILD_STORE = f"SELECT customer_id, {FEATURE_VALUES} FROM {with_rfm_scores_sql(unscored_features_sql(with_latest_snapshot_sql(f'({CSV_INGEST})')))}"
BUILD_STORE_AT = f"SELECT customer_id, {FEATURE_VALUES} FROM {FEATURES_DATED_JULY}"
BACKFILL_SNAPSHOTS = f"SELECT customer_id, {FEATURE_VALUES} FROM {MONTHLY_FEATURES}"
INCREMENTAL_REFRESH = CUSTOMER_FEATURES

RETENTION_PURGE = f"""
{BACKFILL_SNAPSHOTS} WHERE customer_id NOT IN (
    SELECT customer_id FROM {with_latest_snapshot_sql(CLEAN_LINES)}
    GROUP BY customer_id HAVING max(invoice_ts) < max(snapshot) - INTERVAL 365 DAY)
"""

SNAPSHOT_HISTORY = f"""
WITH lines AS {CLEAN_LINES}, runs AS (
    SELECT run_id, started_at,
        CASE length(coalesce(snapshot_arg, ''))
            WHEN 0 THEN max(invoice_ts)
            WHEN 10 THEN try_strptime(snapshot_arg, '%Y-%m-%d')
            WHEN 19 THEN try_strptime(snapshot_arg, '%Y-%m-%d %H:%M:%S') END AS snapshot
    FROM build_runs JOIN lines ON loaded_at <= started_at GROUP BY run_id, started_at, snapshot_arg
), last_runs AS (
    SELECT * FROM runs WHERE snapshot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CAST(snapshot AS DATE) ORDER BY started_at DESC, run_id DESC) = 1
), seen AS (
    SELECT * FROM last_runs JOIN lines ON loaded_at <= started_at
)
SELECT customer_id, {FEATURE_VALUES}, run_id FROM {with_rfm_scores_sql(unscored_features_sql("seen"))} JOIN last_runs USING (snapshot)
"""

SNAPSHOT_LATEST = f"""
SELECT * EXCLUDE (run_id) FROM ({SNAPSHOT_HISTORY}) QUALIFY snapshot_date = max(snapshot_date) OVER ()
"""

STORE_CATALOG = f"""
WITH snapshots AS (
    SELECT snapshot_date, run_id, list(customer_id) AS ids FROM ({SNAPSHOT_HISTORY}) GROUP BY ALL
), paired AS (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_date, coalesce(lag(ids) OVER by_date, []) AS previous_ids,
        lead(snapshot_date) OVER by_date IS NULL AS is_latest
    FROM snapshots WINDOW by_date AS (ORDER BY snapshot_date)
)
SELECT view_name, snapshot_date, run_id, len(ids) AS customers, feature_count, previous_date,
    len(ids) - len(list_intersect(ids, previous_ids)) AS added_customers,
    len(previous_ids) - len(list_intersect(ids, previous_ids)) AS dropped_customers, is_latest
FROM paired, (VALUES ('customer_rfm', 12), ('customer_stats', 6), ('customer_features', 18)) v(view_name, feature_count)
"""

SNAPSHOT_OVERWRITE = f"""
WITH covered AS (
    SELECT * FROM (SELECT * FROM {_LOADED_BY_JANUARY} UNION ALL SELECT *, {JULY_SNAPSHOT} FROM {CLEAN_LINES})
    WHERE invoice_ts <= snapshot
)
SELECT customer_id, {STATS_VALUES}, snapshot_date FROM {unscored_features_sql("covered")}
"""

SNAPSHOT_UNDATED = f"""
SELECT '2024-07-01' AS slot, customer_id, {STATS_VALUES}, true AS is_latest FROM {unscored_features_sql(_LOADED_BY_JULY)}
UNION ALL
SELECT 'undated', customer_id, {STATS_VALUES}, false FROM {FEATURES}
"""

SNAPSHOT_SCHEMA_UNION = f"""
SELECT customer_id, {RFM_VALUES} FROM {unscored_features_sql(_LOADED_BY_JANUARY)}
UNION ALL BY NAME
SELECT customer_id, {RFM_VALUES}, {SCORE_VALUES} FROM {with_rfm_scores_sql(unscored_features_sql(_LOADED_BY_JULY))}
"""

LATE_LINE_RESTATEMENT = f"""
WITH covered AS (SELECT *, loaded_at > snapshot + INTERVAL 24 HOURS AS late FROM {MONTHLY_LINES})
SELECT restated.snapshot_date, customer_id, late_lines, published.frequency AS published_frequency,
    published.monetary AS published_monetary, restated.frequency, restated.monetary
FROM (SELECT snapshot, customer_id, count(*) AS late_lines FROM covered WHERE late GROUP BY ALL)
JOIN {unscored_features_sql("covered")} AS restated USING (snapshot, customer_id)
LEFT JOIN {unscored_features_sql("(SELECT * FROM covered WHERE NOT late)")} AS published USING (snapshot, customer_id)
"""

SERVING_TABLE_UPSERT = f"""
WITH served AS (
    SELECT snapshot_date, customer_id, last_purchase, frequency, monetary, rfm_score, segment,
        (last_purchase, frequency, monetary, rfm_score, segment) AS all_values
    FROM {MONTHLY_FEATURES}
)
SELECT newer.* EXCLUDE (snapshot_date, all_values),
    CASE WHEN older.customer_id IS NULL THEN 'inserted'
        WHEN older.all_values = newer.all_values THEN 'unchanged' ELSE 'updated' END AS action,
    CASE WHEN action = 'unchanged' THEN older.snapshot_date ELSE newer.snapshot_date END AS updated_on
FROM served AS newer
LEFT JOIN served AS older ON older.customer_id = newer.customer_id AND older.snapshot_date = DATE '2024-07-01'
WHERE newer.snapshot_date = DATE '2024-08-01'
"""
