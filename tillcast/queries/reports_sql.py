"""DuckDB SQL equivalents of the sales reports."""

from tillcast.queries.shared_sql import (
    DATE_WINDOW,
    FEED_ORDERS,
    LEDGER,
    WEEK_START,
    REVENUE_AND_QUANTITY,
    daily_totals_sql,
    divide_half_even,
    revenue_changes_sql,
)


def _rolling_averages(days: str) -> str:
    return f"""(
    SELECT series, date, {divide_half_even("orders", "days_in_window")} AS rolling_avg_orders,
           {divide_half_even("revenue", "days_in_window")} AS rolling_avg_revenue, days_in_window
    FROM (SELECT series, date, sum(daily_orders) OVER week AS orders, sum(daily_revenue) OVER week AS revenue,
                 count(*) OVER week AS days_in_window
          FROM {days} WINDOW week AS ({DATE_WINDOW} ROWS 6 PRECEDING))
)"""


DAILY_REVENUE_CHANGE = f"SELECT date, revenue_per_day, change, change_pct FROM {revenue_changes_sql(daily_totals_sql())}"

WEEKLY_SUMMARY = f"""
SELECT {WEEK_START} AS week_start, {WEEK_START} + 6 AS week_end, count(order_id) AS total_orders, {REVENUE_AND_QUANTITY}
FROM {LEDGER} GROUP BY ALL
"""

ORDERS_PER_DAY = """
SELECT event_time, count(order_id) AS no_of_orders,
       row_number() OVER (ORDER BY count(order_id) DESC, event_time) AS position
FROM order_ledger GROUP BY event_time
"""

DAILY_SUMMARY = f"""
SELECT event_time, {REVENUE_AND_QUANTITY}, count(DISTINCT order_id) AS total_orders,
       row_number() OVER (ORDER BY event_time DESC) AS position
FROM {LEDGER} GROUP BY event_time
"""

ROLLING_7DAY_AVERAGE = f"SELECT date, rolling_avg_orders, rolling_avg_revenue FROM {_rolling_averages(daily_totals_sql())}"

REVENUE_PER_PRODUCT = f"""
SELECT product, sum(revenue)::DOUBLE AS product_revenue,
       row_number() OVER (ORDER BY sum(revenue) DESC, product) AS position
FROM {LEDGER} GROUP BY product
"""

QUANTITY_PER_PRODUCT = """
SELECT product, units::DOUBLE AS quantity, row_number() OVER (ORDER BY units DESC, product) AS position
FROM (SELECT product, sum(quantity) AS units FROM order_ledger GROUP BY product)
"""

PRODUCT_SUMMARY = f"""
SELECT product, {REVENUE_AND_QUANTITY}, count(DISTINCT order_id) AS total_orders,
       row_number() OVER (ORDER BY sum(revenue) DESC, product) AS position
FROM {LEDGER} GROUP BY product
"""

PUBLISH_REPORTS = f"""
WITH facts AS MATERIALIZED (
    SELECT count(DISTINCT event_time) AS days, count(DISTINCT {WEEK_START}) AS weeks,
           count(DISTINCT product) AS products, sum(revenue)::DOUBLE AS revenue, sum(quantity)::DOUBLE AS units,
           count(order_id) AS lines,
           count(DISTINCT (event_time, order_id)) FILTER (order_id IS NOT NULL) AS day_orders,
           count(DISTINCT (product, order_id)) FILTER (order_id IS NOT NULL) AS product_orders
    FROM {FEED_ORDERS}
), reports (report, row_count, revenue_total, quantity_total, orders_total) AS (
    SELECT 'weekly_summary', weeks, revenue, units, lines FROM facts
    UNION ALL SELECT 'daily_revenue_change', days, revenue, NULL, NULL FROM facts
    UNION ALL SELECT 'orders_per_day', days, NULL, NULL, lines FROM facts
    UNION ALL SELECT 'revenue_per_product', products, revenue, NULL, NULL FROM facts
    UNION ALL SELECT 'quantity_per_product', products, NULL, units, NULL FROM facts
    UNION ALL SELECT 'product_summary', products, revenue, units, product_orders FROM facts
    UNION ALL SELECT 'daily_summary', days, revenue, units, day_orders FROM facts
    UNION ALL SELECT 'rolling_7day_average', days, NULL, NULL, NULL FROM facts
)
SELECT * REPLACE (if(row_count > 0, orders_total, NULL) AS orders_total) FROM reports
"""

CHANNEL_WEEKLY_SUMMARY = f"""
SELECT source, {WEEK_START} AS week_start, {WEEK_START} + 6 AS week_end, count(order_id) AS total_orders,
       {REVENUE_AND_QUANTITY}, sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY {WEEK_START}), 0)::DOUBLE
           AS revenue_share
FROM {FEED_ORDERS} GROUP BY source, {WEEK_START}
"""

PRODUCT_REVENUE_CHANGE = f"SELECT * RENAME (series AS product) FROM {revenue_changes_sql(daily_totals_sql('product'))}"

PRODUCT_ROLLING_AVERAGE = f"""
SELECT series[1] AS source, series[2] AS product, * EXCLUDE (series)
FROM {_rolling_averages(daily_totals_sql("[source, product]"))}
"""

PRODUCT_CHANNEL_SUMMARY = f"""
WITH products AS (
    SELECT product, count(DISTINCT order_id) AS product_orders, sum(revenue) AS product_revenue
    FROM {LEDGER} GROUP BY product
)
SELECT product, source, {REVENUE_AND_QUANTITY}, count(DISTINCT order_id) AS total_orders, product_orders,
       sum(revenue) / nullif(sum(quantity), 0)::DOUBLE AS avg_unit_price,
       sum(revenue) / nullif(product_revenue, 0)::DOUBLE AS revenue_share
FROM {LEDGER} JOIN products USING (product) GROUP BY product, source, product_orders, product_revenue
"""

WEEKLY_TOP_PRODUCTS = f"""
WITH ranked AS (
    SELECT {WEEK_START} AS week_start,
           row_number() OVER (PARTITION BY {WEEK_START} ORDER BY sum(revenue) DESC, product) AS position,
           product, {REVENUE_AND_QUANTITY}
    FROM {LEDGER} GROUP BY {WEEK_START}, product
)
SELECT this.*, earlier.position AS previous_position
FROM ranked this
LEFT JOIN ranked earlier ON earlier.product = this.product AND earlier.week_start = this.week_start - 7
WHERE this.position <= 10
"""

PRODUCT_SPELLING_VARIANTS = f"""
WITH products AS (
    SELECT product, regexp_replace(regexp_replace(product, '[ -]', '', 'g'), 's$', '') AS variant_key,
           count(*) AS line_count, sum(revenue) AS revenue
    FROM {LEDGER} GROUP BY product
)
SELECT product, variant_key, first(product) OVER (variants ORDER BY line_count DESC, product) AS main_product,
       line_count, revenue::DOUBLE AS product_revenue, (sum(revenue) OVER variants)::DOUBLE AS group_revenue
FROM products WINDOW variants AS (PARTITION BY variant_key) QUALIFY count(*) OVER variants > 1
"""

ORDER_COUNT_AUDIT = f"""
WITH lines AS (
    SELECT *, count(DISTINCT source) OVER (PARTITION BY event_time, order_id) > 1 AS shared,
           order_id IS NOT NULL
               AND row_number() OVER (PARTITION BY event_time, order_id, product, price, source, quantity) > 1
               AS repeated
    FROM {LEDGER}
)
SELECT event_time, count(*) AS line_count, count(order_id) AS lines_with_id,
       count(DISTINCT order_id) AS distinct_ids, count(DISTINCT order_id) FILTER (shared) AS shared_ids,
       count(*) FILTER (repeated) AS repeated_lines,
       coalesce(sum(revenue) FILTER (repeated), 0)::DOUBLE AS repeated_revenue
FROM lines GROUP BY event_time
"""
