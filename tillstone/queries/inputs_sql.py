"""Shared SQL fragments for the built-in jobs' DuckDB reference queries.

These favour simplicity over performance, using global windows and cross joins. They share no
logic with the Spark code, so they serve as an independent test oracle.
"""

from __future__ import annotations

CUSTOMER_KEY = "CASE WHEN isfinite(customer_id) THEN CAST(CAST(trunc(customer_id) AS HUGEINT) AS VARCHAR) END"
IS_CANCELLED = "coalesce(starts_with(invoice, 'C'), false)"
IS_PURCHASE = f"(NOT {IS_CANCELLED} AND isfinite(customer_id) AND quantity > 0 AND price > 0 AND isfinite(price))"
EXACT_REVENUE = "CAST(sum(CAST(revenue AS DECIMAL(18, 4))) AS DOUBLE)"

JULY_SNAPSHOT = "TIMESTAMP '2024-07-01'"
MONTHS = "(SELECT make_timestamp(2024, month, 1, 0, 0, 0) AS snapshot FROM range(1, 13) AS months(month))"


def round_half_even(expr: str, decimals: int = 2) -> str:
    """Return SQL that rounds ``expr`` half to even at ``decimals`` places by scaling, rounding and scaling back."""
    return f"round_even(CAST({expr} AS DOUBLE) * {10**decimals}, 0) / {10**decimals}"


def days_between(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000) AS BIGINT)"


def clean_lines_sql(raw_lines: str) -> str:
    """Return SQL that filters raw lines to valid purchases and adds revenue and date part columns."""
    return f"""(
        SELECT * REPLACE ({CUSTOMER_KEY} AS customer_id), quantity * price AS revenue,
            CAST(year(invoice_ts) AS INT) AS invoice_year, CAST(month(invoice_ts) AS INT) AS invoice_month,
            CAST(day(invoice_ts) AS INT) AS invoice_day
        FROM (SELECT * FROM {raw_lines} WHERE {IS_PURCHASE}))"""


def with_latest_snapshot_sql(lines: str) -> str:
    """Return SQL that adds a ``snapshot`` column set to the latest invoice timestamp."""
    return f"(SELECT *, max(invoice_ts) OVER () AS snapshot FROM {lines})"


def with_segment_sql(scores: str) -> str:
    """Return SQL that adds the combined RFM score and the segment."""
    return f"""(
        SELECT *, r_score + f_score + m_score AS rfm_score,
            CASE WHEN rfm_score >= 12 THEN 'Champions' WHEN rfm_score >= 9 THEN 'Loyal'
                WHEN rfm_score >= 6 THEN 'At Risk' WHEN rfm_score < 6 THEN 'Lost' END AS segment
        FROM {scores})"""


def with_rfm_scores_sql(rfm: str, partition_by: str = "snapshot_date") -> str:
    """Return SQL that adds quintile scores and segments within each ``partition_by`` group."""

    def build_quintile_sql(rank_func: str, measure: str, tie_break: str = "") -> str:
        rank = f"{rank_func} OVER (PARTITION BY {partition_by} ORDER BY {measure} NULLS LAST {tie_break})"
        non_null_count = f"count({measure}) OVER (PARTITION BY {partition_by})"
        quintile = f"CAST(greatest(1, ceil(5 * ({rank} - 1) / greatest({non_null_count} - 1, 1))) AS INT)"
        return f"CASE WHEN {measure} IS NOT NULL THEN {quintile} END"

    return with_segment_sql(f"""(
        SELECT *, 6 - {build_quintile_sql("rank()", "recency_days")} AS r_score,
            {build_quintile_sql("row_number()", "frequency", ", customer_id")} AS f_score,
            {build_quintile_sql("row_number()", "monetary", ", customer_id")} AS m_score
        FROM {rfm})""")


def unscored_features_sql(lines: str) -> str:
    """Return SQL that computes each customer's unscored features. ``lines`` must have a ``snapshot`` column."""
    return f"""(
        SELECT customer_id, snapshot, CAST(snapshot AS DATE) AS snapshot_date,
            min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
            count(DISTINCT invoice) AS frequency,
            {round_half_even(EXACT_REVENUE)} AS monetary,
            {round_half_even("round(coalesce(stddev_samp(revenue), 0), 8)")} AS std_order_value,
            {round_half_even("max(revenue)")} AS max_order_value,
            {days_between("last_purchase", "snapshot")} AS recency_days,
            {round_half_even(f"{EXACT_REVENUE} / nullif(frequency, 0)")} AS avg_order_value,
            {days_between("first_purchase", "last_purchase")} AS purchase_span_days,
            CAST(sum(quantity) AS BIGINT) AS total_items,
            count(DISTINCT stock_code) AS unique_products,
            {round_half_even("CAST(sum(CAST(price AS DECIMAL(18, 4))) AS DOUBLE) / count(*)")} AS avg_unit_price,
            count(DISTINCT country) AS unique_countries,
            {round_half_even("total_items / nullif(frequency, 0)")} AS avg_basket_size,
            {round_half_even("count(*) FILTER (isodow(invoice_ts) >= 6) / nullif(frequency, 0)", 4)} AS weekend_purchase_rate
        FROM {lines} GROUP BY customer_id, snapshot)"""


RFM_VALUES = """frequency, monetary, std_order_value, max_order_value, recency_days, avg_order_value,
    purchase_span_days, snapshot_date"""
SCORE_VALUES = "r_score, f_score, m_score, rfm_score, segment"
STATS_VALUES = "total_items, unique_products, avg_unit_price, unique_countries, avg_basket_size, weekend_purchase_rate"
FEATURE_VALUES = f"{RFM_VALUES}, {SCORE_VALUES}, {STATS_VALUES}"
LINE_VALUES = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"

CLEAN_LINES = clean_lines_sql("invoice_lines")
FEATURES = with_rfm_scores_sql(
    unscored_features_sql(with_latest_snapshot_sql(CLEAN_LINES))
)
FEATURES_DATED_JULY = with_rfm_scores_sql(
    unscored_features_sql(f"(SELECT *, {JULY_SNAPSHOT} AS snapshot FROM {CLEAN_LINES})")
)
FEATURES_AS_OF_JULY = with_rfm_scores_sql(
    unscored_features_sql(
        f"(SELECT *, {JULY_SNAPSHOT} AS snapshot FROM {CLEAN_LINES} WHERE invoice_ts <= {JULY_SNAPSHOT})"
    )
)
MONTHLY_LINES = f"(SELECT * FROM {CLEAN_LINES} JOIN {MONTHS} ON invoice_ts <= snapshot)"
MONTHLY_FEATURES = with_rfm_scores_sql(unscored_features_sql(MONTHLY_LINES))
