"""Approximate aggregations using bounded-size sketches, for datasets where exact results are too expensive.

Sketches are built before the shuffle and merged after it, so a group's rows are never shuffled to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from tillcast.operators.totals import sum_revenue_and_quantity
from tillcast.tuning import with_merge_group

# 2**14 registers give a standard error of 0.8% and use at most 16 kB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PRICE_ACCURACY, _ERROR_ACCURACY = 500, 2_500
GRAINS = ("day", "week", "month", "year")


def _order_sketch() -> Column:
    # Hash ids first because the sketch ignores empty strings, which are valid ids.
    return hll_sketch_agg(
        expr("if(order_id IS NULL, NULL, xxhash64(order_id))"), _HLL_LG_CONFIG_K
    )


def estimate_orders(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact totals and an approximate distinct order count per key, without shuffling the ids."""
    approx_orders = hll_sketch_estimate(_order_sketch()).alias("approx_orders")
    return orders.groupBy(*keys).agg(
        *sum_revenue_and_quantity(),
        count("order_id").alias("lines_with_id"),
        approx_orders,
    )


def daily_order_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each day's order ids."""
    return orders.groupBy(expr("event_time AS date")).agg(
        count("order_id").alias("lines_with_id"), _order_sketch().alias("sketch")
    )


def estimate_period_orders(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate the distinct order count of each period by merging the daily sketches."""
    periods = []
    for grain in grains:
        periods += [lit(grain), col("date") if grain == "day" else trunc("date", grain)]
    return (
        sketches.select(
            "*", explode(create_map(*periods)).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("lines_with_id").alias("lines_with_id"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
        )
    )


def find_frequent_products(orders: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the products that appear on at least a fraction ``min_support`` of a channel's order lines.

    The threshold is 10% below ``min_support``, and enough products are tracked to keep the count error
    within that margin. There are no false negatives, but products just below ``min_support`` may be included.
    """
    threshold = 0.9 * min_support
    max_items_tracked = math.ceil(30 / min_support)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / threshold)})"
    return (
        with_merge_group(orders)
        .groupBy("source", "merge_group")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product, {max_items_tracked}) AS sketch"),
        )
        .groupBy("source")
        .agg(F.sum("lines").alias("source_lines"), expr(f"{top_k_sql} AS counts"))
        .selectExpr(
            "source", "inline(counts) AS (product, approx_lines)", "source_lines"
        )
        .filter(col("approx_lines") >= col("source_lines") * threshold)
    )


def estimate_price_quantiles(orders: DataFrame) -> DataFrame:
    """Return each product's minimum and maximum price and its approximate 5th, 50th and 95th percentiles."""
    quantiles = approx_percentile(
        expr("double(price)"), [0.05, 0.5, 0.95], _PRICE_ACCURACY
    ).alias("q")
    min_max_columns = F.min("price").alias("min_price"), F.max("price").alias(
        "max_price"
    )
    price_stats_df = orders.groupBy("product").agg(
        count("*").alias("line_count"), *min_max_columns, quantiles
    )
    return price_stats_df.selectExpr(
        "product",
        "line_count",
        "min_price",
        "q[0] AS price_p05",
        "q[1] AS price_p50",
        "q[2] AS price_p95",
        "max_price",
    )


def estimate_monthly_error_quantiles(errors: DataFrame) -> DataFrame:
    """Return the monthly mean and approximate quantiles of the absolute baseline error across all products."""
    quantiles_sql = f"approx_percentile(abs(forecast_error), array(0.5, 0.9, 0.99), {_ERROR_ACCURACY})"
    return errors.groupBy(expr("trunc(date, 'month') AS month_start")).agg(
        expr("count(*) AS product_days"),
        expr("avg(abs(forecast_error)) AS mae"),
        expr(f"{quantiles_sql}[0] AS error_p50"),
        expr(f"{quantiles_sql}[1] AS error_p90"),
        expr(f"{quantiles_sql}[2] AS error_p99"),
    )
