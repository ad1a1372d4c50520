"""Sales reports by day, week, product and channel."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import audits, products, reports
from tillcast.operators.totals import daily_totals, aggregate_sales
from tillcast.plans import publish
from tillcast.queries.common import (
    CHANNEL_KEYS,
    CHANNEL_PRODUCT_KEYS,
    PRODUCT_KEYS,
    to_query_result,
    ledger_totals,
)
from tillcast.sources.channels import unify_feeds
from tillcast.sources.inputs import read_feeds, read_ledger
from tillcast.storage.scratch import materialize, resolve_output_path, stage_as_parquet
from tillcast.tuning import small_shuffle_partitions, small_splits


def daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its change from the previous day with orders."""
    daily = ledger_totals(spark, data_dir)
    return to_query_result(reports.revenue_change(daily).drop("previous_date"))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line count, revenue and units per Monday-to-Sunday week, earliest first."""
    weekly = reports.weekly_summary(ledger_totals(spark, data_dir).repartition(1))
    return to_query_result(weekly.orderBy("week_start"))


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by order line count."""
    return reports.orders_per_day(
        aggregate_sales(read_ledger(spark, data_dir), ["event_time"])
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and distinct orders per day, latest first."""
    return to_query_result(
        reports.daily_summary(
            aggregate_sales(read_ledger(spark, data_dir), ["event_time"])
        )
    )


def rolling_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages of daily order lines and revenue over the last seven days with orders."""
    return reports.rolling_average(ledger_totals(spark, data_dir)).drop(
        "days_in_window"
    )


def revenue_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue."""
    return to_query_result(
        reports.revenue_per_product(
            aggregate_sales(read_ledger(spark, data_dir), PRODUCT_KEYS)
        )
    )


def quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold."""
    return to_query_result(
        reports.quantity_per_product(
            aggregate_sales(read_ledger(spark, data_dir), PRODUCT_KEYS)
        )
    )


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and distinct orders per product, highest revenue first."""
    return to_query_result(
        reports.product_summary(
            aggregate_sales(read_ledger(spark, data_dir), PRODUCT_KEYS)
        )
    )


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all eight reports from the raw feeds and return their reconciled totals."""
    orders = stage_as_parquet(
        unify_feeds(read_feeds(spark, data_dir)).drop("price", "source")
    )
    return to_query_result(
        publish.publish_reports(orders, resolve_output_path(spark, output, "reports"))
    )


def channel_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals per channel from the raw feeds, with each channel's share of weekly revenue."""
    daily = daily_totals(unify_feeds(read_feeds(spark, data_dir)), CHANNEL_KEYS)
    return to_query_result(reports.channel_weekly_summary(daily))


def product_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product and its change from the product's previous day with sales."""
    return to_query_result(
        reports.revenue_change(
            ledger_totals(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
        )
    )


def product_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order lines and revenue per channel and product over a rolling window of seven days with sales."""
    daily = ledger_totals(spark, data_dir, CHANNEL_PRODUCT_KEYS)
    return reports.rolling_average(daily, CHANNEL_PRODUCT_KEYS)


def product_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue, units, orders and average unit price across channels."""
    return to_query_result(products.compare_channels(read_ledger(spark, data_dir)))


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by revenue, with their rank in the previous week."""
    return to_query_result(products.weekly_best_sellers(read_ledger(spark, data_dir)))


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose sales are split across names that differ in spacing, hyphenation or pluralisation."""
    return to_query_result(
        products.find_spelling_variants(read_ledger(spark, data_dir))
    )


def order_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reports' daily order counts and measure the revenue from duplicate lines.

    Duplicate detection holds nearly every input row in memory, so the result is materialised eagerly in small tasks.
    """
    orders = read_ledger(spark, data_dir)
    with small_splits(spark), small_shuffle_partitions(orders):
        return to_query_result(materialize(audits.audit_order_counts(orders)))
