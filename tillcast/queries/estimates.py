"""Approximate reports computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import estimates
from tillcast.operators.baseline import backtest_baseline
from tillcast.queries.common import PRODUCT_KEYS, to_query_result, ledger_series
from tillcast.sources.inputs import read_ledger
from tillcast.storage.results import write_result
from tillcast.storage.scratch import resolve_output_path


def approx_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product summary with an approximate distinct order count."""
    return to_query_result(
        estimates.estimate_orders(read_ledger(spark, data_dir), PRODUCT_KEYS)
    )


def approx_period_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily order sketches and estimate distinct orders per day, week, month and year."""
    output = resolve_output_path(spark, output, "order_sketches")
    sketches = write_result(
        estimates.daily_order_sketches(read_ledger(spark, data_dir)),
        output,
        "daily_sketches",
    )
    return estimates.estimate_period_orders(sketches)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear on at least 1% of a channel's order lines, without counting every product."""
    return estimates.find_frequent_products(read_ledger(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product to help detect mistyped amounts."""
    return to_query_result(
        estimates.estimate_price_quantiles(read_ledger(spark, data_dir))
    )


def approx_baseline_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly error quantiles of the moving-average baseline across all products."""
    return estimates.estimate_monthly_error_quantiles(
        backtest_baseline(ledger_series(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS)
    )
