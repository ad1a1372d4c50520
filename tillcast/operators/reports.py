"""Standard sales reports.

Reports take pre-aggregated totals rather than order lines, so that several can share one scan of the lines:
``daily`` comes from :func:`~tillcast.operators.totals.daily_totals`, and ``sales_by_day`` and ``sales_by_product``
from :func:`~tillcast.operators.totals.aggregate_sales`. Days without orders are omitted, not zero-filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, least, lit, row_number

from tillcast.functions.dates import week_end, week_start
from tillcast.functions.numbers import safe_divide, rounded_percent, rounded_ratio
from tillcast.operators.ranking import rank_large_table, rank_small_table
from tillcast.operators.series import date_ordered_window, trailing_sum
from tillcast.operators.totals import sum_money, sum_quantity
from tillcast.tuning import repartition_by_series


def revenue_change(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each day's revenue and its change from the previous day with orders.

    ``change_pct`` is relative to the current day's revenue: 100 followed by 150 gives 33.33.
    """
    date_window = date_ordered_window(keys)
    changes = daily.select(
        *keys,
        "date",
        expr("daily_revenue AS revenue_per_day"),
        lag("date").over(date_window).alias("previous_date"),
        (col("daily_revenue") - lag("daily_revenue").over(date_window)).alias("change"),
    )
    return changes.withColumn(
        "change_pct", rounded_percent(col("change"), col("revenue_per_day"))
    )


def rolling_average(
    daily: DataFrame, keys: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """Average order lines and revenue over the last ``days`` days with orders, allowing partial windows."""
    rolling_sums = repartition_by_series(daily, keys).withColumns(
        {
            "_orders": F.sum("daily_orders").over(
                date_ordered_window(keys).rowsBetween(1 - days, 0)
            ),
            "_revenue": trailing_sum("daily_revenue", keys, days),
            "days_in_window": least(
                row_number().over(date_ordered_window(keys)), lit(days)
            ).cast("long"),
        }
    )
    days_in_window = col("days_in_window")
    return rolling_sums.select(
        *keys,
        "date",
        rounded_ratio(col("_orders"), days_in_window).alias("rolling_avg_orders"),
        rounded_ratio(col("_revenue"), days_in_window).alias("rolling_avg_revenue"),
        days_in_window,
    )


def weekly_summary(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum order lines, revenue and units per Monday-to-Sunday week."""
    week_bounds = week_start("date").alias("week_start"), week_end("date").alias(
        "week_end"
    )
    return daily.groupBy(*keys, *week_bounds).agg(
        F.sum("daily_orders").alias("total_orders"),
        sum_money("daily_revenue").alias("total_revenue"),
        sum_quantity("daily_quantity").alias("total_quantity"),
    )


def channel_weekly_summary(daily_by_source: DataFrame) -> DataFrame:
    """Return the weekly summary of each channel, with its share of that week's revenue."""
    weekly_revenue = F.sum("total_revenue").over(Window.partitionBy("week_start"))
    weekly_by_source = weekly_summary(daily_by_source, ["source"])
    return weekly_by_source.withColumn(
        "revenue_share", safe_divide(col("total_revenue"), weekly_revenue)
    )


def orders_per_day(sales_by_day: DataFrame) -> DataFrame:
    """Rank days by the number of order lines that have an order id, highest first."""
    order_counts = sales_by_day.selectExpr(
        "event_time", "lines_with_id AS no_of_orders"
    )
    return rank_small_table(order_counts, desc("no_of_orders"), "event_time")


def daily_summary(sales_by_day: DataFrame) -> DataFrame:
    """Return revenue, units and distinct orders per day, ranked latest day first."""
    totals = sales_by_day.select(
        "event_time", "total_revenue", "total_quantity", "total_orders"
    )
    return rank_small_table(totals, desc("event_time"))


def revenue_per_product(sales_by_product: DataFrame) -> DataFrame:
    """Rank all products by revenue."""
    products = sales_by_product.selectExpr(
        "product", "total_revenue AS product_revenue"
    )
    return rank_large_table(products, desc("product_revenue"), "product")


def quantity_per_product(sales_by_product: DataFrame) -> DataFrame:
    """Rank all products by units sold."""
    products = sales_by_product.selectExpr("product", "total_quantity AS quantity")
    return rank_large_table(products, desc("quantity"), "product")


def product_summary(sales_by_product: DataFrame) -> DataFrame:
    """Return revenue, units and distinct orders per product, ranked highest revenue first."""
    products = sales_by_product.select(
        "product", "total_revenue", "total_quantity", "total_orders"
    )
    return rank_large_table(products, desc("total_revenue"), "product")
