"""DuckDB reference SQL for the streaming queries' final results, computed in one batch over all rows."""

from tillcast.queries import reports_sql
from tillcast.queries.exports_sql import loaded_lines
from tillcast.queries.shared_sql import (
    DAILY_MEASURES,
    FEED_ORDERS,
    LEDGER,
    WEEK_START,
    ORDER_COLUMNS,
    PRODUCT_SERIES,
    REVENUE_AND_QUANTITY,
    daily_totals_sql,
    ema_series_sql,
)

STREAM_EXPORT_INGEST = f"SELECT file_id, line_no, {ORDER_COLUMNS} FROM {loaded_lines()}"

STREAM_CHANNEL_DAILY_TOTALS = f"""
SELECT series AS source, date, {DAILY_MEASURES} FROM {daily_totals_sql("source", FEED_ORDERS)}
"""

STREAM_DAILY_REVENUE_CHANGE = reports_sql.DAILY_REVENUE_CHANGE

STREAM_PRODUCT_WEEKLY_SUMMARY = f"""
SELECT product, {WEEK_START} AS week_start, {WEEK_START} + 6 AS week_end, count(order_id) AS total_orders,
       {REVENUE_AND_QUANTITY}, count(*) FILTER (loaded_at::DATE > {WEEK_START} + 6) AS late_lines
FROM {LEDGER} GROUP BY ALL
"""

STREAM_PRODUCT_SUMMARY = (
    f"SELECT * EXCLUDE (position) FROM ({reports_sql.PRODUCT_SUMMARY})"
)

STREAM_PRODUCT_FORECAST = f"""
SELECT series AS product, total_days, max(date) + 1 AS forecast_date,
       (avg(daily_revenue) FILTER (total_days >= 7 AND day_index >= total_days - 7))::DOUBLE AS ma_forecast,
       arg_max(ema_revenue_7, date) AS ema_revenue_7
FROM {ema_series_sql(PRODUCT_SERIES, 7)} GROUP BY series, total_days
"""
