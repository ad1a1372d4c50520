"""DuckDB SQL fragments shared by the reference queries that validate the Spark results.

Each rule is implemented as directly as possible, using calendar joins and recursive CTEs. The fragments
deliberately share no regex patterns or formulas with the Spark code.
"""

from tillcast.functions.text import NULL_MARKERS

LEDGER = "(SELECT *, price::DECIMAL(26, 4) * quantity AS revenue FROM order_ledger)"

RAW_FEEDS = """(
    SELECT 'storefront' AS source, order_id::VARCHAR AS raw_order_id, product_name AS raw_product,
           unit_price AS raw_price, quantity AS raw_quantity, created_at AS raw_time
    FROM storefront_orders
    UNION ALL SELECT 'marketplace', id, item, cost, qty, event_time FROM marketplace_orders
    UNION ALL SELECT 'manual', order_no::VARCHAR, product, price, units, event_time FROM manual_orders
)"""


def strip_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({expr}, '^[\p{{Z}}\t-\r\x85]+|[\p{{Z}}\t-\r\x85]+$', '', 'g')"
    )


def null_if_missing(expr: str) -> str:
    """Build an expression that replaces missing-value markers with null."""
    return f"if({expr} IN {NULL_MARKERS}, NULL, {expr})"


def product_name(expr: str) -> str:
    """Build an expression that normalizes a raw product name."""
    return f"coalesce(lower({strip_whitespace(null_if_missing(expr))}), 'nan')"


def remove_thousands_separators(expr: str) -> str:
    """Build an expression that splits on commas and rejoins the parts without the thousands separators."""
    return rf"""array_to_string(list_transform(string_split({expr}, ','), lambda piece, i:
        if(i = 1 OR regexp_matches(string_split({expr}, ',')[i - 1], '\p{{Nd}}$')
                    AND regexp_matches(piece, '^\p{{Nd}}{{3}}($|[^\p{{L}}\p{{Nd}}_])'), '', ',') || piece), '')"""


def parsed_rows_sql(raw_sql: str) -> str:
    """Build a subquery that adds the parsed order columns to the raw rows."""
    number_pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    timestamp_pattern = r"'^(\d+)([- ])(\w+)([- ])(\d+)(?:[ t](\d\d?):(\d\d)(?::(\d\d))?(?: ([ap])m)?)?$'"
    return f"""(
    WITH cleaned AS (
        SELECT *, {strip_whitespace("raw_price")} AS bare_price, {strip_whitespace("raw_quantity")} AS bare_quantity,
               regexp_extract(replace(lower({strip_whitespace("raw_time")}), '/', '-'), {timestamp_pattern},
                              ['a', 'ab', 'b', 'bc', 'c', 'h', 'm', 's', 'half']) AS t
        FROM {raw_sql}
    ), pieces AS (
        SELECT *, {remove_thousands_separators("bare_price")} AS price_text,
               {remove_thousands_separators("bare_quantity")} AS quantity_text,
               CASE length(t.c) WHEN 4 THEN t.c WHEN 2 THEN '20' || t.c END AS last_year,
               coalesce(try_cast(t.h AS INT), 0) AS h, coalesce(try_cast(t.m AS INT), 0) AS m,
               coalesce(try_cast(t.s AS INT), 0) AS s
        FROM cleaned
    ), readings AS (
        SELECT *,
            if(regexp_full_match(price_text, {number_pattern}), try_cast(price_text AS DECIMAL(18, 4)), NULL) AS price,
            if(regexp_full_match(quantity_text, {number_pattern}), try_cast(quantity_text AS DECIMAL(12, 3)), NULL)
                AS given_quantity,
            CASE WHEN t.ab || t.bc = '  ' AND length(t.a) <= 2 AND length(t.b) = 3 AND length(t.c) = 4
                     THEN try_strptime(concat_ws(' ', t.a, t.b, t.c), '%d %b %Y')::DATE
                 WHEN t.ab || t.bc != '--' OR length(t.b) > 2 THEN NULL
                 WHEN length(t.a) = 4 AND length(t.c) <= 2 THEN try_cast(concat_ws('-', t.a, t.b, t.c) AS DATE)
                 WHEN length(t.a) <= 2 THEN coalesce(try_cast(last_year || '-' || t.a || '-' || t.b AS DATE),
                                                     try_cast(last_year || '-' || t.b || '-' || t.a AS DATE))
            END AS day,
            CASE WHEN t.half = '' AND h <= 23 THEN h
                 WHEN t.half != '' AND h BETWEEN 1 AND 12 THEN h % 12 + if(t.half = 'p', 12, 0) END AS hour
        FROM pieces
    ), moments AS (
        SELECT *, coalesce(given_quantity, 1)::DECIMAL(12, 3) AS quantity,
               if(year(day) BETWEEN 1678 AND 2261 AND m < 60 AND s < 60,
                  day + to_seconds(3600 * hour + 60 * m + s), NULL) AS parsed_at
        FROM readings
    )
    SELECT *, {null_if_missing("raw_order_id")} AS order_id, {product_name("raw_product")} AS product,
           given_quantity IS NULL AS quantity_defaulted, parsed_at::DATE AS event_time,
           price::DECIMAL(26, 4) * quantity AS revenue
    FROM moments
)"""


FEED_ORDERS = f"(SELECT * FROM {parsed_rows_sql(RAW_FEEDS)} WHERE price IS NOT NULL AND event_time IS NOT NULL)"
ORDER_COLUMNS = """order_id, product, price::DOUBLE AS price, source, quantity::DOUBLE AS quantity, event_time,
    revenue::DOUBLE AS revenue"""


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build an expression that divides two decimals, rounding half to even to 2 places with integer arithmetic."""
    n = f"(100 * abs(({numerator}) * 10000000)::HUGEINT)"
    d = f"nullif(abs(({denominator}) * 10000000)::HUGEINT, 0)"
    round_up = f"(2 * ({n} % {d}) + ({n} // {d}) % 2 > {d})::INT"
    return f"(sign({numerator}) * sign({denominator}) * ({n} // {d} + {round_up}))::DOUBLE / 100"


def daily_totals_sql(series_key: str = "'all'", orders: str = LEDGER) -> str:
    """Build a subquery that aggregates orders by ``series_key`` and observed date."""
    return f"""(
    SELECT {series_key} AS series, event_time AS date, count(order_id) AS daily_orders,
           sum(revenue) AS daily_revenue, sum(quantity) AS daily_quantity
    FROM {orders} GROUP BY 1, 2
)"""


def filled_series_sql(
    series_key: str = "'all'", orders: str = LEDGER, fill_limit: int = 2
) -> str:
    """Build a subquery for the gap-filled daily series, with ``day_index`` and ``total_days``."""
    return f"""(
    WITH observed AS MATERIALIZED {daily_totals_sql(series_key, orders)},
    calendar AS (
        SELECT series, min(date) AS first_date, max(date) - min(date) + 1 AS total_days,
               unnest(range(max(date) - min(date) + 1))::INT AS day_index
        FROM observed GROUP BY series
    ), latest AS (
        SELECT c.series, c.first_date + c.day_index AS date, c.day_index, c.total_days,
               c.first_date + c.day_index - o.date AS age, o.daily_orders, o.daily_revenue, o.daily_quantity
        FROM calendar c ASOF JOIN observed o ON c.series = o.series AND c.first_date + c.day_index >= o.date
    )
    SELECT series, date, day_index, total_days,
           if(age <= {fill_limit}, daily_orders, 0) AS daily_orders,
           if(age <= {fill_limit}, daily_revenue, 0) AS daily_revenue,
           if(age <= {fill_limit}, daily_quantity, 0) AS daily_quantity,
           CASE WHEN age = 0 THEN 'observed' WHEN age <= {fill_limit} THEN 'carried' ELSE 'zero' END AS fill
    FROM latest
)"""


SHOP_SERIES = filled_series_sql()
PRODUCT_SERIES = filled_series_sql("product")
DATE_WINDOW = "PARTITION BY series ORDER BY date"


def sum_preceding_days(target: str, days: int) -> str:
    """Build a window expression that sums ``target`` over the previous ``days`` days, excluding the current day."""
    return f"sum({target}) OVER ({DATE_WINDOW} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def baseline(series_sql: str, target: str = "daily_revenue") -> str:
    """Build a subquery for the seven-day moving-average forecast and its errors, starting on the eighth day."""
    return f"""(
    SELECT *, week_before::DOUBLE / 7 AS ma_forecast, (7 * {target} - week_before)::DOUBLE / 7 AS forecast_error,
           {divide_half_even(f"100 * (7 * {target} - week_before)", f"7 * {target}")} AS forecast_error_pct
    FROM (SELECT *, {sum_preceding_days(target, 7)} AS week_before FROM {series_sql}) WHERE day_index >= 7
)"""


def ema_series_sql(series_sql: str, *spans: int) -> str:
    """Build a subquery that adds ``ema_revenue_<span>`` using a recursive CTE over each series' revenues."""
    initial_emas = ", ".join(f"x[1] AS ema_revenue_{span}" for span in spans)
    next_emas = ", ".join(
        f"(1 - 2 / {s + 1}) * ema_revenue_{s} + 2 / {s + 1} * x[day_index + 2]"
        for s in spans
    )
    return f"""(
    WITH RECURSIVE days AS MATERIALIZED {series_sql},
    revenues AS MATERIALIZED (SELECT series, list(daily_revenue::DOUBLE ORDER BY date) AS x FROM days GROUP BY 1),
    levels AS (
        SELECT series, 0 AS day_index, {initial_emas} FROM revenues
        UNION ALL
        SELECT series, day_index + 1, {next_emas} FROM levels JOIN revenues USING (series) WHERE day_index + 1 < len(x)
    )
    SELECT * FROM days JOIN levels USING (series, day_index)
)"""


def revenue_changes_sql(totals_sql: str) -> str:
    """Build a subquery for daily revenue and its change from the previous observed day."""
    return f"""(
    SELECT series, date, daily_revenue::DOUBLE AS revenue_per_day, previous_date, difference::DOUBLE AS change,
           {divide_half_even("100 * difference", "daily_revenue")} AS change_pct
    FROM (SELECT *, lag(date) OVER ({DATE_WINDOW}) AS previous_date,
                 daily_revenue - lag(daily_revenue) OVER ({DATE_WINDOW}) AS difference
          FROM {totals_sql})
)"""


WEEK_START = "date_trunc('week', event_time)::DATE"
REVENUE_AND_QUANTITY = (
    "sum(revenue)::DOUBLE AS total_revenue, sum(quantity)::DOUBLE AS total_quantity"
)
DAILY_MEASURES = "daily_orders, daily_revenue::DOUBLE AS daily_revenue, daily_quantity::DOUBLE AS daily_quantity"
