"""DuckDB reference SQL for the incremental updates' final results, computed in one batch over all rows."""

from tillcast.queries.exports_sql import loaded_lines
from tillcast.queries.series_sql import features
from tillcast.queries.shared_sql import LEDGER, WEEK_START, PRODUCT_SERIES

_LOADS = f"(SELECT *, max(loaded_at::DATE) OVER () - loaded_at::DATE >= 30 AS is_old FROM {LEDGER})"

MERGE_LATE_ORDERS = f"""
SELECT product, event_time AS date, count(order_id) AS daily_orders, sum(revenue)::DOUBLE AS daily_revenue,
       sum(quantity)::DOUBLE AS daily_quantity,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS action
FROM {_LOADS} GROUP BY product, event_time
"""

REFRESH_PRODUCT_FEATURES = f"""
WITH before AS (
    SELECT product,
           CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'refreshed' ELSE 'inserted' END
               AS action,
           coalesce(max(event_time) FILTER (is_old) - min(event_time) FILTER (is_old) + 1, 0) AS rows_before
    FROM {_LOADS} GROUP BY product
), after AS (
    SELECT series AS product, count(*) AS rows_after, min(date) AS first_date, max(date) AS last_date,
           sum(daily_revenue) AS filled_revenue, arg_max(rolling_mean_revenue_14, date) AS rolling_mean_revenue_14,
           arg_max(ema_revenue_7, date) AS ema_revenue_7
    FROM {features(PRODUCT_SERIES)} GROUP BY series
)
SELECT * FROM before JOIN after USING (product)
"""

REPLACE_RESENT_EXPORTS = f"""
WITH loaded AS (SELECT file_id, count(*) AS lines, sum(revenue) AS revenue FROM {loaded_lines()} GROUP BY file_id),
exports AS (SELECT source, file_name, list(file_id ORDER BY received_at, file_id) AS ids FROM export_files GROUP BY ALL)
SELECT source, file_name, ids[-1] AS file_id, len(ids) AS deliveries, coalesce(latest.lines, 0) AS line_count,
       coalesce(latest.revenue, 0)::DOUBLE AS total_revenue, coalesce(replaced.lines, 0) AS replaced_lines
FROM exports
LEFT JOIN loaded latest ON latest.file_id = ids[-1]
LEFT JOIN loaded replaced ON replaced.file_id = if(len(ids) > 1, ids[1], NULL)
"""


def _latest_reports_sql(deliveries_sql: str) -> str:
    """Build a subquery for the daily, weekly and product reports from each export's latest delivery in the input."""
    is_latest = "row_number() OVER (PARTITION BY source, file_name ORDER BY received_at DESC, file_id DESC) = 1"
    orders = f"(SELECT * FROM loaded WHERE file_id IN (SELECT file_id FROM {deliveries_sql} QUALIFY {is_latest}))"
    sums = "sum(revenue) AS revenue, sum(quantity) AS quantity"
    return f"""(
    SELECT 'daily_summary' AS report, event_time::VARCHAR AS report_key, {sums}, count(DISTINCT order_id) AS orders
    FROM {orders} GROUP BY 2
    UNION ALL SELECT 'weekly_summary', {WEEK_START}::VARCHAR, {sums}, count(order_id) FROM {orders} GROUP BY 2
    UNION ALL SELECT 'product_summary', product, {sums}, count(DISTINCT order_id) FROM {orders} GROUP BY 2
)"""


RESTATE_REPORTS = f"""
WITH loaded AS MATERIALIZED {loaded_lines()},
old_files AS (
    SELECT * FROM export_files
    QUALIFY max(received_at::DATE) OVER () - received_at::DATE >= 30
        AND (received_at, file_id) = min((received_at, file_id)) OVER (PARTITION BY source, file_name)
)
SELECT report, report_key,
       CASE WHEN b.orders IS NULL THEN 'inserted' WHEN a.orders IS NULL THEN 'removed'
            WHEN (b.revenue, b.quantity, b.orders) = (a.revenue, a.quantity, a.orders) THEN 'kept'
            ELSE 'restated' END AS action,
       b.revenue::DOUBLE AS revenue_before, a.revenue::DOUBLE AS revenue_after,
       b.quantity::DOUBLE AS quantity_before, a.quantity::DOUBLE AS quantity_after,
       b.orders AS orders_before, a.orders AS orders_after
FROM {_latest_reports_sql("old_files")} b FULL JOIN {_latest_reports_sql("export_files")} a USING (report, report_key)
"""
