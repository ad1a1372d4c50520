"""DuckDB reference SQL for the daily series, feature tables and baseline forecast."""

from tillcast.queries.shared_sql import (
    DATE_WINDOW,
    DAILY_MEASURES,
    PRODUCT_SERIES,
    SHOP_SERIES,
    baseline,
    filled_series_sql,
    ema_series_sql,
    sum_preceding_days,
)


def features(series_sql: str) -> str:
    """Build a subquery that computes the feature table for each series."""
    lag_columns = ", ".join(
        f"""CASE WHEN total_days <= {days} THEN 0
                 WHEN day_index < {days} THEN first(daily_{measure}) OVER days
                 ELSE lag(daily_{measure}, {days}) OVER days END::DOUBLE AS lag_{measure}_{days}"""
        for days in (1, 2, 3, 7)
        for measure in ("revenue", "orders")
    )
    rolling_columns = ", ".join(
        f"""avg(daily_revenue) OVER (days ROWS {days - 1} PRECEDING)::DOUBLE AS rolling_mean_revenue_{days},
            coalesce(stddev_samp(daily_revenue) OVER (days ROWS {days - 1} PRECEDING), 0)
                AS rolling_std_revenue_{days},
            avg(daily_orders) OVER (days ROWS {days - 1} PRECEDING) AS rolling_mean_orders_{days}"""
        for days in (3, 7, 14)
    )
    return f"""(
    SELECT series, date, {DAILY_MEASURES}, day_index, isodow(date)::INT - 1 AS day_of_week,
           day(date)::INT AS day_of_month, month(date)::INT AS month, (isodow(date) > 5)::INT AS is_weekend,
           (day(date) <= 5)::INT AS is_month_start, (day(date) >= 25)::INT AS is_month_end,
           {lag_columns}, {rolling_columns}, ema_revenue_7,
           coalesce(daily_revenue - lag(daily_revenue) OVER days, 0)::DOUBLE AS revenue_change_1d,
           coalesce(100 * (daily_revenue / nullif(lag(daily_revenue) OVER days, 0)::DOUBLE - 1), 0)
               AS revenue_pct_change_1d,
           if(day_index < 6, 0, regr_slope(daily_revenue, day_index) OVER (days ROWS 6 PRECEDING))
               AS revenue_trend_7d
    FROM {ema_series_sql(series_sql, 7)} WINDOW days AS ({DATE_WINDOW})
)"""


def _filled_summary(fill_limit: int) -> str:
    return f"""
    SELECT series AS product, {fill_limit} AS fill_limit, count(*) AS total_days,
           count(*) FILTER (daily_revenue > 0) AS days_with_sales, sum(daily_revenue)::DOUBLE AS total_revenue,
           avg(abs(7 * daily_revenue - week_before)::DOUBLE / 7) FILTER (day_index >= 7) AS baseline_mae
    FROM (SELECT *, {sum_preceding_days("daily_revenue", 7)} AS week_before FROM {filled_series_sql("product", fill_limit=fill_limit)})
    GROUP BY series"""


_ERROR_METRICS = """count(*) AS days, count(*) FILTER (daily_revenue = 0) AS zero_days,
    avg(abs(forecast_error)) AS mae, sqrt(avg(forecast_error ** 2)) AS rmse"""
_R2 = """if(var_pop(daily_revenue) = 0, (rmse < 1e-6)::INT,
    1 - avg(forecast_error ** 2) / var_pop(daily_revenue)) AS r2"""
_MAPE = "avg(abs(forecast_error_pct)) AS mape"

DAILY_SERIES = f"SELECT date, {DAILY_MEASURES}, fill FROM {SHOP_SERIES}"

PRODUCT_DAILY_SERIES = (
    f"SELECT series AS product, date, {DAILY_MEASURES}, fill FROM {PRODUCT_SERIES}"
)

SERIES_PROFILE = f"""
SELECT level, series, min(date) AS first_date, max(date) AS last_date, count(*) AS total_days,
       count(*) FILTER (daily_revenue > 0) AS days_with_sales, avg(daily_revenue)::DOUBLE AS avg_daily_revenue
FROM (SELECT 'total' AS level, * FROM {SHOP_SERIES}
      UNION ALL SELECT 'source', * FROM {filled_series_sql("source")}
      UNION ALL SELECT 'product', * FROM {PRODUCT_SERIES})
GROUP BY level, series
"""

PRODUCT_SALES_GAPS = f"""
SELECT series AS product, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
       count(*) FILTER (fill = 'carried') AS carried_days, sum(daily_revenue)::DOUBLE AS invented_revenue
FROM (SELECT *, day_index - row_number() OVER ({DATE_WINDOW}) AS gap FROM {PRODUCT_SERIES} WHERE fill != 'observed')
GROUP BY series, gap
"""

FEATURE_TABLE = f"SELECT * EXCLUDE (series) FROM {features(SHOP_SERIES)}"

PRODUCT_FEATURE_TABLE = (
    f"SELECT * RENAME (series AS product) FROM {features(PRODUCT_SERIES)}"
)

PRODUCT_REVENUE_EMA = f"""
SELECT series AS product, date, daily_revenue::DOUBLE AS daily_revenue, ema_revenue_7, ema_revenue_30,
       ema_revenue_90
FROM {ema_series_sql(PRODUCT_SERIES, 7, 30, 90)}
"""

WEEKLY_TREND_LEADERS = f"""
WITH weeks AS (
    SELECT series AS product, min(date) AS week_start, list(daily_revenue ORDER BY date) AS x
    FROM {PRODUCT_SERIES} GROUP BY series, date_trunc('week', date) HAVING count(*) = 7
), rises AS (SELECT *, 3 * (x[7] - x[1]) + 2 * (x[6] - x[2]) + x[5] - x[3] AS rise FROM weeks)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, product) AS position,
       product, rise::DOUBLE / 28 AS revenue_trend_7d, list_sum(x)::DOUBLE AS filled_revenue
FROM rises WHERE rise > 0 QUALIFY position <= 10
"""

MOVING_AVERAGE_BACKTEST = f"""
SELECT date, daily_revenue::DOUBLE AS daily_revenue, ma_forecast, forecast_error, forecast_error_pct
FROM {baseline(SHOP_SERIES)}
"""

PRODUCT_UNITS_BACKTEST = f"""
SELECT series AS product, date, daily_quantity::DOUBLE AS daily_quantity, ma_forecast, forecast_error,
       forecast_error_pct
FROM {baseline(PRODUCT_SERIES, "daily_quantity")}
"""

BASELINE_METRICS = (
    f"SELECT {_ERROR_METRICS}, {_R2}, {_MAPE} FROM {baseline(SHOP_SERIES)}"
)

PRODUCT_BASELINE_METRICS = f"""
SELECT series AS product, {_ERROR_METRICS}, {_MAPE} FROM {baseline(PRODUCT_SERIES)} GROUP BY series
"""

BASELINE_WINDOW_SEARCH = f"""
WITH errors AS (
    SELECT series, day_index,
           abs(3 * daily_revenue - {sum_preceding_days("daily_revenue", 3)})::DOUBLE / 3 AS error_3,
           abs(7 * daily_revenue - {sum_preceding_days("daily_revenue", 7)})::DOUBLE / 7 AS error_7,
           abs(14 * daily_revenue - {sum_preceding_days("daily_revenue", 14)})::DOUBLE / 14 AS error_14
    FROM {PRODUCT_SERIES}
), scores AS (
    SELECT series AS product, count(*) AS days, avg(error_3) AS mae_3, avg(error_7) AS mae_7,
           avg(error_14) AS mae_14
    FROM errors WHERE day_index >= 14 GROUP BY series
)
SELECT *, CASE WHEN mae_3 - least(mae_7, mae_14) <= 1e-6 THEN 3
               WHEN mae_7 - mae_14 <= 1e-6 THEN 7 ELSE 14 END AS best_window
FROM scores
"""

FILL_LIMIT_COMPARISON = f"{_filled_summary(2)} UNION ALL {_filled_summary(0)}"

RECURSIVE_MOVING_AVERAGE = f"""
WITH RECURSIVE weeks AS (
    SELECT series AS product, 0 AS step, max(date) AS date, list(daily_quantity::DOUBLE ORDER BY date) AS week
    FROM {PRODUCT_SERIES} WHERE total_days >= 7 AND day_index >= total_days - 7 GROUP BY series
    UNION ALL
    SELECT product, step + 1, date + 1, list_append(week[2:], list_avg(week)) FROM weeks WHERE step < 14
)
SELECT product, step, date, week[7] AS ma_forecast FROM weeks WHERE step > 0
"""
