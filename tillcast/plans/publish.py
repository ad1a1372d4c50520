"""Publish the eight sales reports and reconcile their totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import reports
from tillcast.operators.totals import (
    count_distinct_orders,
    aggregate_sales,
    sum_money,
    sum_quantity,
)
from tillcast.storage.results import write_results
from tillcast.storage.scratch import materialize
from tillcast.tuning import run_concurrently

# Maps each control total to its column names across the reports.
_RECONCILIATION_COLUMNS = {
    "revenue_total": ("revenue_per_day", "product_revenue", "total_revenue"),
    "quantity_total": ("quantity", "total_quantity"),
    "orders_total": ("no_of_orders", "total_orders"),
}
# The other reports count distinct order IDs per day or per product, and distinct counts are not additive.
_LINE_COUNT_REPORTS = ("orders_per_day", "weekly_summary")


class ReconciliationError(RuntimeError):
    """Raised when a control total differs between reports."""


def publish_reports(orders_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each report as a plain Parquet directory, overwriting any existing one, and return reconciled totals.

    All sums come from one aggregation by product and day. The distinct counts need two more scans of two
    columns each, so persist ``orders_df`` first if it is expensive to compute.
    """
    spark = orders_df.sparkSession
    product_daily_df = materialize(
        aggregate_sales(orders_df, ["product", "event_time"]).drop("total_orders")
    )

    def aggregate_by(key: str) -> DataFrame:
        sums_df = product_daily_df.groupBy(key).agg(
            sum_money("total_revenue").alias("total_revenue"),
            sum_quantity("total_quantity").alias("total_quantity"),
            F.sum("lines_with_id").alias("lines_with_id"),
        )
        return materialize(sums_df.join(count_distinct_orders(orders_df, [key]), key))

    tasks = {
        "by_day": lambda: aggregate_by("event_time").coalesce(1),
        "by_product": lambda: aggregate_by("product"),
    }
    by_day_df, by_product_df = run_concurrently(spark, tasks).values()
    daily_totals_df = by_day_df.selectExpr(
        "event_time AS date",
        "lines_with_id AS daily_orders",
        "total_revenue AS daily_revenue",
        "total_quantity AS daily_quantity",
    )
    report_dfs = write_results(
        spark,
        output_dir,
        daily_revenue_change=lambda: reports.revenue_change(daily_totals_df).drop(
            "previous_date"
        ),
        weekly_summary=lambda: reports.weekly_summary(daily_totals_df).orderBy(
            "week_start"
        ),
        orders_per_day=lambda: reports.orders_per_day(by_day_df),
        revenue_per_product=lambda: reports.revenue_per_product(by_product_df),
        quantity_per_product=lambda: reports.quantity_per_product(by_product_df),
        product_summary=lambda: reports.product_summary(by_product_df),
        daily_summary=lambda: reports.daily_summary(by_day_df),
        rolling_7day_average=lambda: reports.rolling_average(daily_totals_df).drop(
            "days_in_window"
        ),
    )
    return reconcile_reports(report_dfs)


def _report_totals(report_name: str, report_df: DataFrame) -> DataFrame:
    sum_exprs = (
        next(
            (f"sum({column})" for column in columns if column in report_df.columns),
            "NULL",
        )
        + f" AS {metric}"
        for metric, columns in _RECONCILIATION_COLUMNS.items()
    )
    return report_df.selectExpr(
        f"'{report_name}' AS report", "count(*) AS row_count", *sum_exprs
    )


def reconcile_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and exact control totals; raise ``ReconciliationError`` on a mismatch."""
    totals_df = materialize(
        reduce(
            DataFrame.union, (_report_totals(*report) for report in report_dfs.items())
        )
    )
    rows = totals_df.collect()
    for metric in _RECONCILIATION_COLUMNS:
        comparable_rows = (
            row
            for row in rows
            if metric != "orders_total" or row.report in _LINE_COUNT_REPORTS
        )
        totals_by_report = {
            row.report: row[metric]
            for row in comparable_rows
            if row[metric] is not None
        }
        if len(set(totals_by_report.values())) > 1:
            raise ReconciliationError(
                f"The reports disagree on {metric}: {totals_by_report}"
            )
    return totals_df
