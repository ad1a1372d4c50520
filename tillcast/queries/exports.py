"""Queries on the raw export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.amounts import remove_thousands_commas
from tillcast.functions.text import null_if_missing
from tillcast.operators.audits import audit_exports, compare_repair_modes
from tillcast.plans.load import load_orders, quarantine_lines
from tillcast.plans.sales import run_sales
from tillcast.queries.common import to_query_result
from tillcast.sources.exports import (
    Exports,
    find_headers,
    open_exports,
    resolve_headers,
    split_lines,
    unusable_files,
)
from tillcast.sources.inputs import read_exports, read_table
from tillcast.sources.orders import ORDER_COLUMNS
from tillcast.sources.rules import FIELDS
from tillcast.storage.scratch import resolve_output_path


def _open_input_exports(spark: SparkSession, data_dir: str) -> Exports:
    return open_exports(*read_exports(spark, data_dir))


def sales_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw exports to forecasts and return the reports and forecasts by day."""
    return to_query_result(
        run_sales(
            _open_input_exports(spark, data_dir),
            resolve_output_path(spark, output, "sales"),
        ).overview()
    )


def load_exports(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load all exports and write them as order lines, quarantining records that cannot be loaded."""
    load_result = load_orders(
        _open_input_exports(spark, data_dir),
        resolve_output_path(spark, output, "orders"),
        strict,
    )
    return to_query_result(load_result.orders(), *ORDER_COLUMNS)


def rejected_export_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line rejected by the load, with its rejection reason."""
    return quarantine_lines(
        _open_input_exports(spark, data_dir),
        resolve_output_path(spark, output, "quarantine"),
    )


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each export file's line count with its loaded, rejected and skipped lines."""
    return to_query_result(audit_exports(_open_input_exports(spark, data_dir)))


def unusable_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that cannot be loaded and the required fields missing from their headers."""
    return unusable_files(resolve_headers(find_headers(*read_exports(spark, data_dir))))


def repair_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load results per channel across repair modes.

    The modes remove thousands separators from only the lines with too many fields, all lines or no lines.
    """
    return to_query_result(compare_repair_modes(_open_input_exports(spark, data_dir)))


def repair_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove thousands separators from every line, ignoring quoting and field boundaries."""
    lines = read_table(spark, data_dir, "export_lines")
    return lines.withColumn(
        "repaired_text", remove_thousands_commas(col("line_text"))
    ).selectExpr(
        "file_id",
        "line_no",
        "repaired_text",
        "bigint(octet_length(line_text) - octet_length(repaired_text)) AS commas_removed",
    )


def resolve_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header columns to the order fields and flag which files can be loaded."""
    layouts = resolve_headers(find_headers(*read_exports(spark, data_dir)))
    return layouts.select(
        "file_id", "header_width", *(f"{field}_column" for field in FIELDS), "usable"
    )


def split_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data lines of usable files into raw fields, repairing only lines with too many fields."""
    lines = split_lines(_open_input_exports(spark, data_dir)).filter(
        "status NOT IN ('skipped', 'unusable_header')"
    )
    fields = (
        null_if_missing(col(f"raw_{field}")).alias(f"raw_{field}") for field in FIELDS
    )
    return lines.select("file_id", "line_no", "status", *fields).withColumnRenamed(
        "raw_id", "raw_order_id"
    )
