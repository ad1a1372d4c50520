"""Aggregations that reduce order lines to the summary tables used downstream.

Amounts are summed as decimals, so totals are exact and do not depend on how rows are partitioned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

# Narrower than Spark's decimal(38,7) sum type, which would lose a digit of scale in any subtraction.
MONEY_TYPE = "decimal(32,7)"
QUANTITY_TYPE = "decimal(22,3)"
DAILY_MEASURES = ("daily_orders", "daily_revenue", "daily_quantity")


def sum_money(amount: Column | str) -> Column:
    """Sum line revenue or revenue subtotals and cast the result to ``MONEY_TYPE``."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_quantity(quantity: Column | str) -> Column:
    """Sum line quantities or quantity subtotals and cast the result to ``QUANTITY_TYPE``."""
    return F.sum(quantity).cast(QUANTITY_TYPE)


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def daily_totals(orders_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate order lines by series and ``date``. ``daily_orders`` counts lines with a non-null order ID."""
    return orders_df.groupBy(*keys, expr("event_time AS date")).agg(
        count("order_id").alias("daily_orders"),
        sum_money("revenue").alias("daily_revenue"),
        sum_quantity("quantity").alias("daily_quantity"),
    )


def get_measure_columns(totals_df: DataFrame) -> list[str]:
    """Return the daily measure columns that are present. Jobs that persist totals drop unused measures."""
    return [measure for measure in DAILY_MEASURES if measure in totals_df.columns]


def combine_daily_totals(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate daily totals by ``keys`` and date, for example to combine loads or roll up series."""
    return totals_df.groupBy(*keys, "date").agg(
        F.sum("daily_orders").alias("daily_orders"),
        sum_money("daily_revenue").alias("daily_revenue"),
        sum_quantity("daily_quantity").alias("daily_quantity"),
    )


def sum_revenue_and_quantity() -> tuple[Column, Column]:
    """Return the ``total_revenue`` and ``total_quantity`` aggregate expressions for order lines."""
    return sum_money("revenue").alias("total_revenue"), sum_quantity("quantity").alias(
        "total_quantity"
    )


def count_distinct_orders(
    orders_df: DataFrame, keys: Sequence[str], output_col: str = "total_orders"
) -> DataFrame:
    """Count distinct order IDs per key. IDs are compared as exact strings."""
    return orders_df.groupBy(*keys).agg(count_distinct("order_id").alias(output_col))


def aggregate_sales(orders_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return revenue, quantity, line counts and the distinct order count (``total_orders``) per key.

    The distinct count is a separate aggregation, so partial sums are not shuffled with every ID. It
    shuffles by key and ID, which spreads a skewed key across all tasks. Catalyst prunes it when the
    caller does not use ``total_orders``. Keys must not be null.
    """
    counts = count("*").alias("line_count"), count("order_id").alias("lines_with_id")
    sums_df = orders_df.groupBy(*keys).agg(*sum_revenue_and_quantity(), *counts)
    return sums_df.join(count_distinct_orders(orders_df, keys), list(keys), "left")
