"""Read CSV exports directly from files, using one path per channel."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillcast.sources.csv_records import join_records
from tillcast.sources.exports import (
    MAX_SLICES,
    Exports,
    attach_layouts,
    first_non_blank_line,
    parse_lines,
    require_usable_headers,
)
from tillcast.sources.orders import ORDER_COLUMNS, filter_valid_orders
from tillcast.sources.rules import DEFAULT_RULES, LoadError, LoadRules
from tillcast.sources.text_files import read_text_files

BYTES_PER_SLICE = 32 * 2**20


def _read_channel(
    spark: SparkSession, source: str, path: str, rules: LoadRules
) -> DataFrame:
    lines = read_text_files(spark, path)
    return (join_records(lines) if rules.multi_line else lines).withColumn(
        "source", lit(source)
    )


def extract_csv_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and the ``slices`` that contain its lines.

    Collecting the slices makes Spark use object hash aggregation, with one entry for each of the few files
    a task reads. Aggregating only the header would fall back to sort-based aggregation over all lines.
    """
    sort_key = struct("split_start", "serial")
    return (
        lines.withColumn("serial", monotonically_increasing_id())
        .groupBy("source", "file_name")
        .agg(
            first_non_blank_line(sort_key).alias("header"),
            collect_set("slice").alias("slices"),
        )
    )


def open_csv_folders(
    spark: SparkSession, paths: Mapping[str, str], rules: LoadRules = DEFAULT_RULES
) -> Exports:
    """Open the UTF-8 CSV exports in ``paths``, which maps each channel name to a file, folder or glob.

    Files are scanned as text because Spark's CSV reader applies one header to all files in a folder by
    position and cannot repair a line before splitting it. Large files are read as parallel splits,
    so ``line_no`` is unknown and set to null. ``file_id`` combines the channel and the file path. With
    ``rules.multi_line``, each "line" is a complete CSV record.
    """
    if not paths:
        raise LoadError("No channel was given")
    lines = reduce(
        DataFrame.union,
        (_read_channel(spark, source, path, rules) for source, path in paths.items()),
    )
    lines = lines.withColumn(
        "slice", expr(f"pmod(split_start div {BYTES_PER_SLICE}, {MAX_SLICES})")
    )
    file_id_expr = "concat(source, ':', file_name) AS file_id"
    export_lines = lines.selectExpr(
        file_id_expr, "bigint(NULL) AS line_no", "line_text", "slice"
    )
    return attach_layouts(
        extract_csv_headers(lines).selectExpr(file_id_expr, "*"), export_lines, rules
    )


def read_csv_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    rules: LoadRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Read every data line as order columns plus ``file_name``, ``line_text`` and any rejection ``reason``.

    Raises immediately if a file has no product, price or date column. With ``strict``, a line with malformed
    quoting or extra fields fails the Spark action that reads it.
    """
    exports = open_csv_folders(spark, paths, rules)
    require_usable_headers(exports, allow_empty=True)
    lines = parse_lines(exports, strict=strict).filter("status != 'skipped'")
    return lines.select(*ORDER_COLUMNS, "file_name", "line_text", "reason")


def read_csv_orders(
    spark: SparkSession,
    paths: Mapping[str, str],
    rules: LoadRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Read CSV exports as unified order lines. Use :func:`read_csv_lines` to include rejected lines."""
    return filter_valid_orders(read_csv_lines(spark, paths, rules, strict)).select(
        *ORDER_COLUMNS
    )
