"""DuckDB reference SQL for :mod:`tillstone.queries.monitoring`."""

from tillstone.queries.inputs_sql import (
    FEATURE_VALUES,
    FEATURES,
    FEATURES_AS_OF_JULY,
    FEATURES_DATED_JULY,
    JULY_SNAPSHOT,
    CLEAN_LINES,
    MONTHLY_FEATURES,
    unscored_features_sql,
    with_rfm_scores_sql,
)
from tillstone.queries.snapshots_sql import SNAPSHOT_HISTORY

FEATURE_VALIDATION = f"""
WITH checks AS (
    SELECT snapshot_date, customer_id,
        unnest(['recency_not_negative', 'weekend_rate_in_range', 'score_in_range', 'known_segment',
            'one_row_per_customer']) AS rule_name,
        unnest([recency_days >= 0, weekend_purchase_rate BETWEEN 0 AND 1, rfm_score BETWEEN 3 AND 15,
            segment IN ('Champions', 'Loyal', 'At Risk', 'Lost'), copies = 1]) IS NOT TRUE AS broken
    FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, customer_id) AS copies FROM ({SNAPSHOT_HISTORY}))
)
SELECT snapshot_date, rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations,
    violations = 0 AS passed, min(customer_id) FILTER (broken) AS example_customer_id
FROM checks GROUP BY snapshot_date, rule_name
"""

FEATURE_STATISTICS = f"""
WITH numbers AS (
    SELECT CAST(COLUMNS(* EXCLUDE (snapshot_date, segment)) AS DOUBLE) FROM (SELECT {FEATURE_VALUES} FROM {FEATURES})
), long AS (
    SELECT *, 1 AS customer FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
)
SELECT feature, count(value) AS present, count(customer) - present AS missing, avg(value) AS mean_value,
    if(present = 1, 0, stddev_samp(value)) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.2) AS p20, quantile_cont(value, 0.4) AS p40,
    quantile_cont(value, 0.6) AS p60, quantile_cont(value, 0.8) AS p80, max(value) AS max_value
FROM (SELECT column_name AS feature FROM (DESCRIBE numbers)) LEFT JOIN long USING (feature) GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
WITH chosen AS (
    SELECT customer_id, recency_days, frequency, monetary, avg_order_value, purchase_span_days, total_items,
        unique_products, avg_unit_price, avg_basket_size, weekend_purchase_rate
    FROM {FEATURES}
), ranks AS (
    SELECT customer_id, feature,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS r
    FROM (UNPIVOT (SELECT * FROM chosen WHERE COLUMNS(*) IS NOT NULL)
        ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value)
), names AS (
    SELECT column_name AS name FROM (DESCRIBE chosen) WHERE name <> 'customer_id'
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.r AS rank_a, b.r AS rank_b
    FROM ranks AS a JOIN ranks AS b USING (customer_id)
)
SELECT feature_a, feature_b, count(rank_a) AS customers, nullif(corr(rank_a, rank_b), 'NaN') AS correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN paired USING (feature_a, feature_b) GROUP BY feature_a, feature_b
"""

FEATURE_DRIFT = f"""
WITH long AS (
    UNPIVOT (SELECT snapshot_date, recency_days, frequency, monetary, avg_order_value, unique_products, avg_basket_size
        FROM {MONTHLY_FEATURES})
    ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME feature VALUE value
), baseline AS (
    SELECT feature, [ordered[j * (len(ordered) - 1) // 5 + 1] FOR j IN [1, 2, 3, 4]] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM long
        WHERE snapshot_date = DATE '2024-01-01' GROUP BY feature)
), shares AS (
    SELECT snapshot_date, feature, bucket, count(*) AS customers,
        greatest(count(*) FILTER (own_bucket = bucket) / count(*), 0.0001) AS share
    FROM (
        SELECT snapshot_date, feature, len([edge FOR edge IN edges IF edge < value]) AS own_bucket,
            unnest([0, 1, 2, 3, 4]) AS bucket
        FROM long JOIN baseline USING (feature)
    ) GROUP BY snapshot_date, feature, bucket
)
SELECT s.snapshot_date, feature, s.customers, sum((s.share - b.share) * ln(s.share / b.share)) AS psi
FROM shares AS s JOIN shares AS b USING (feature, bucket)
WHERE b.snapshot_date = DATE '2024-01-01' AND s.snapshot_date > b.snapshot_date GROUP BY ALL
"""

LEAKAGE_AUDIT = f"""
SELECT customer_id, leaked_lines, leaked_revenue, unfiltered.segment AS unfiltered_segment,
    filtered.segment AS as_of_segment, unfiltered.segment IS DISTINCT FROM filtered.segment AS segment_differs
FROM (
    SELECT customer_id, count(*) FILTER (invoice_ts > {JULY_SNAPSHOT}) AS leaked_lines,
        coalesce(sum(revenue) FILTER (invoice_ts > {JULY_SNAPSHOT}), 0) AS leaked_revenue
    FROM {CLEAN_LINES} GROUP BY customer_id
)
JOIN {FEATURES_DATED_JULY} AS unfiltered USING (customer_id)
LEFT JOIN {FEATURES_AS_OF_JULY} AS filtered USING (customer_id)
"""

_KNOWN_IN_JULY = f"""(
    SELECT *, {JULY_SNAPSHOT} AS snapshot FROM {CLEAN_LINES} WHERE invoice_ts <= snapshot AND loaded_at < snapshot + INTERVAL 1 DAY)"""

REBUILD_COMPARISON = f"""
WITH builds AS (
    SELECT rebuilt, customer_id, CAST(COLUMNS(* EXCLUDE (rebuilt, customer_id, snapshot_date)) AS VARCHAR) FROM (
        SELECT false AS rebuilt, customer_id, {FEATURE_VALUES} FROM {with_rfm_scores_sql(unscored_features_sql(_KNOWN_IN_JULY))}
        UNION ALL
        SELECT true, customer_id, {FEATURE_VALUES} FROM {FEATURES_AS_OF_JULY})
), paired AS (
    SELECT feature, count(*) = 2 AS in_both, bool_and(rebuilt) AS only_new, bool_and(NOT rebuilt) AS only_old,
        max(value) FILTER (NOT rebuilt) AS was, max(value) FILTER (rebuilt) AS now
    FROM builds UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rebuilt, customer_id))))
    GROUP BY feature, customer_id
)
SELECT feature, count(*) FILTER (in_both) AS compared, count(*) FILTER (only_new) AS joined,
    count(*) FILTER (only_old) AS departed, count(*) FILTER (in_both AND was IS DISTINCT FROM now) AS changed,
    max(abs(try_cast(now AS DOUBLE) - try_cast(was AS DOUBLE))) AS largest_change
FROM (SELECT column_name AS feature FROM (DESCRIBE builds) WHERE feature NOT IN ('rebuilt', 'customer_id'))
LEFT JOIN paired USING (feature) GROUP BY feature
"""
