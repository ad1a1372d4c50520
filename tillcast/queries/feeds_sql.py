"""DuckDB SQL equivalents of the queries on the raw channel feeds."""

from tillcast.queries.shared_sql import (
    FEED_ORDERS,
    ORDER_COLUMNS,
    RAW_FEEDS,
    parsed_rows_sql,
    product_name,
    strip_whitespace,
)

UNIFY_CHANNELS = f"SELECT {ORDER_COLUMNS} FROM {FEED_ORDERS}"

NORMALIZE_PRODUCTS = f"""
SELECT source, raw_product, {product_name("raw_product")} AS product, count(*) AS line_count
FROM {RAW_FEEDS} GROUP BY ALL
"""

COERCE_AMOUNTS = f"""
SELECT source, raw_price, raw_quantity, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
       quantity_defaulted, revenue::DOUBLE AS revenue, count(*) AS line_count
FROM {parsed_rows_sql(RAW_FEEDS)} GROUP BY ALL
"""

PARSE_MIXED_DATES = f"""
SELECT source, raw_time, parsed_at, event_time, strftime(event_time, '%d-%m-%Y') AS day_key,
       count(*) AS line_count
FROM {parsed_rows_sql(RAW_FEEDS)} GROUP BY ALL
"""

PARSE_DAY_KEYS = rf"""
WITH keys AS (SELECT {strip_whitespace("event_time")} AS text FROM manual_orders),
days AS (
    SELECT try_strptime(text, '%d-%m-%Y')::DATE AS date
    FROM keys WHERE regexp_full_match(text, '\d\d?-\d\d?-\d{{4}}')
)
SELECT date, strftime(date, '%d-%m-%Y') AS day_key, count(*) AS line_count,
       row_number() OVER (ORDER BY date) AS position
FROM days WHERE year(date) BETWEEN 1678 AND 2261 GROUP BY date
"""

AMBIGUOUS_DATE_EXPOSURE = f"""
WITH lines AS (
    SELECT *, a <= 12 AND b <= 12 AND a != b AS ambiguous
    FROM (SELECT *, try_cast(t.a AS INT) AS a, try_cast(t.b AS INT) AS b FROM {FEED_ORDERS})
)
SELECT source, event_time, make_date(year(event_time), day(event_time), month(event_time)) AS day_first_date,
       count(*) FILTER (ambiguous) AS line_count, (sum(revenue) FILTER (ambiguous))::DOUBLE AS ambiguous_revenue,
       sum(revenue)::DOUBLE AS day_revenue
FROM lines GROUP BY source, event_time HAVING bool_or(ambiguous)
"""
