"""DuckDB SQL equivalents of the queries on the raw export files."""

from tillcast.queries.shared_sql import (
    ORDER_COLUMNS,
    parsed_rows_sql,
    strip_whitespace,
    null_if_missing,
    remove_thousands_separators,
)


def _fields(line_expr: str) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""CASE WHEN regexp_full_match(',' || {line_expr}, '(?:,(?:{field_pattern}))*') THEN list_transform(
        regexp_extract_all(',' || {line_expr}, ',(?:{field_pattern})'),
        lambda field: if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])) END"""


def _column_position_sql(*aliases: str) -> str:
    return f"list_position(list_transform(names, lambda name: lower({strip_whitespace('name')}) IN {aliases}), true)"


_TEXT_LINES = f"""(
    SELECT * FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279), '') AS text FROM export_lines)
    WHERE {strip_whitespace("text")} != ''
)"""

_LAYOUTS = f"""(
    WITH headers AS (SELECT file_id, arg_min(text, line_no) AS header FROM {_TEXT_LINES} GROUP BY file_id),
    positions AS (
        SELECT file_id, source, header, coalesce(len(names), 0)::INT AS header_width,
               {_column_position_sql("order_id", "id", "order_no")} AS id_column,
               {_column_position_sql("product", "product_name", "item")} AS product_column,
               {_column_position_sql("price", "unit_price", "cost")} AS price_column,
               {_column_position_sql("quantity", "qty", "units")} AS quantity_column,
               {_column_position_sql("created_at", "timestamp", "date", "event_time")} AS time_column
        FROM (SELECT *, {_fields("header")} AS names FROM export_files LEFT JOIN headers USING (file_id))
    )
    SELECT *, product_column + price_column + time_column IS NOT NULL AS usable FROM positions
)"""

_DATA_LINES = f"""(
    WITH lines AS (
        SELECT *, {_fields("text")} AS as_sent, {remove_thousands_separators("text")} AS repaired_text
        FROM {_TEXT_LINES} JOIN {_LAYOUTS} USING (file_id) WHERE text != header
    ), judged AS (
        SELECT *, CASE WHEN len(as_sent) < header_width THEN 'padded'
                       WHEN len(as_sent) = header_width THEN 'ok'
                       WHEN as_sent IS NOT NULL AND len(repaired) = header_width THEN 'repaired'
                       ELSE 'malformed' END AS status
        FROM (SELECT *, {_fields("repaired_text")} AS repaired FROM lines)
    )
    SELECT file_id, line_no, source, line_text, usable, status,
           {null_if_missing("fields[id_column]")} AS raw_order_id,
           {null_if_missing("fields[product_column]")} AS raw_product,
           {null_if_missing("fields[price_column]")} AS raw_price,
           {null_if_missing("fields[quantity_column]")} AS raw_quantity,
           {null_if_missing("fields[time_column]")} AS raw_time
    FROM (SELECT *, CASE status WHEN 'repaired' THEN repaired WHEN 'malformed' THEN NULL ELSE as_sent END AS fields
          FROM judged)
)"""

_CLASSIFIED_LINES = f"""(
    SELECT *, CASE WHEN NOT usable THEN 'unusable_header' WHEN status = 'malformed' THEN 'malformed'
                   WHEN price IS NULL THEN 'bad_price' WHEN event_time IS NULL THEN 'bad_date' END AS reason
    FROM {parsed_rows_sql(_DATA_LINES)}
)"""


def loaded_lines() -> str:
    """Return a subquery for the lines that pass load validation, with exact decimal amounts."""
    return f"(SELECT * FROM {_CLASSIFIED_LINES} WHERE reason IS NULL)"


LOAD_EXPORTS = f"SELECT {ORDER_COLUMNS} FROM {loaded_lines()}"

REJECTED_EXPORT_LINES = f"""
SELECT file_id, line_no, source, reason, line_text FROM {_CLASSIFIED_LINES} WHERE reason IS NOT NULL
"""

EXPORT_LOAD_AUDIT = f"""
WITH lines AS (
    SELECT file_id, line_no, status, reason, quantity_defaulted, order_id, revenue,
           status IS NOT NULL AND reason IS NULL AS loaded
    FROM export_lines LEFT JOIN {_CLASSIFIED_LINES} USING (file_id, line_no)
)
SELECT file_id, source, count(line_no) AS line_count, count(line_no) - count(status) AS skipped_lines,
       count(reason) AS rejected_lines, count(*) FILTER (loaded) AS loaded_lines,
       count(*) FILTER (loaded AND status = 'repaired') AS repaired_lines,
       count(*) FILTER (loaded AND quantity_defaulted) AS defaulted_quantities,
       count(*) FILTER (loaded AND order_id IS NULL) AS lines_without_id,
       coalesce(sum(revenue) FILTER (loaded), 0)::DOUBLE AS loaded_revenue
FROM export_files LEFT JOIN lines USING (file_id) GROUP BY ALL
"""

REPAIR_CSV_LINES = f"""
SELECT file_id, line_no, repaired_text, length(line_text) - length(repaired_text) AS commas_removed
FROM (SELECT *, {remove_thousands_separators("line_text")} AS repaired_text FROM export_lines)
"""

RESOLVE_EXPORT_HEADERS = f"SELECT * EXCLUDE (source, header) FROM {_LAYOUTS}"

UNUSABLE_EXPORT_FILES = f"""
SELECT file_id, source, file_name, header,
       concat_ws(', ', if(product_column IS NULL, 'product', NULL), if(price_column IS NULL, 'price', NULL),
                 if(time_column IS NULL, 'time', NULL)) AS missing
FROM {_LAYOUTS} JOIN export_files USING (file_id, source) WHERE NOT usable
"""

SPLIT_EXPORT_LINES = (
    f"SELECT * EXCLUDE (source, line_text, usable) FROM {_DATA_LINES} WHERE usable"
)
