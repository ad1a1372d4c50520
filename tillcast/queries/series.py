"""Gap-filled daily time series, their features and the moving-average baseline."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import baseline, products, projection, series
from tillcast.operators.features import completeness_metrics
from tillcast.operators.scores import score_baseline
from tillcast.operators.smoothing import with_emas
from tillcast.operators.totals import aggregate
from tillcast.plans.shop_forecast import prepare_features, prepare_series, run_baseline
from tillcast.queries.common import (
    PRODUCT_KEYS,
    to_query_result,
    ledger_features,
    ledger_series,
    ledger_totals,
)
from tillcast.sources.inputs import read_ledger
from tillcast.storage.results import write_result
from tillcast.storage.scratch import resolve_output_path


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's gap-filled daily orders, revenue and units, and log the series profile."""
    return to_query_result(prepare_series(read_ledger(spark, data_dir)))


def product_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily orders, revenue and units per product."""
    return to_query_result(ledger_series(spark, data_dir, PRODUCT_KEYS))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time series at shop, channel and product level."""
    return series.profile_levels(read_ledger(spark, data_dir), ["source", "product"])


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's date ranges without sales, with the revenue imputed by gap filling."""
    return series.find_sales_gaps(
        ledger_totals(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's time series with its 28 features and log their completeness."""
    return to_query_result(prepare_features(ledger_series(spark, data_dir)))


def product_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 28 features for each product and day."""
    features = to_query_result(ledger_features(spark, data_dir, PRODUCT_KEYS))
    return write_result(
        features, resolve_output_path(spark, output, "product_features"), "features"
    )


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, rows and rows without missing values in each product's feature table."""
    features = ledger_features(spark, data_dir, PRODUCT_KEYS)
    return aggregate(
        features, PRODUCT_KEYS, completeness_metrics(features.drop(*PRODUCT_KEYS))
    )


def product_revenue_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 90-day exponential moving averages of each product's daily revenue."""
    daily_revenue = ledger_series(spark, data_dir, PRODUCT_KEYS).selectExpr(
        "product", "date", "double(daily_revenue) AS daily_revenue"
    )
    return with_emas(
        daily_revenue,
        PRODUCT_KEYS,
        "daily_revenue",
        {f"ema_revenue_{span}": span for span in (7, 30, 90)},
    )


def weekly_trend_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten products with the steepest upward trend in daily revenue."""
    return to_query_result(
        products.weekly_trend_leaders(ledger_series(spark, data_dir, PRODUCT_KEYS))
    )


def moving_average_backtest(
    spark: SparkSession,
    data_dir: str,
    target: str = "daily_revenue",
    window: int = baseline.WINDOW_DAYS,
) -> DataFrame:
    """Backtest a trailing moving average on the shop's series, log the metrics and return the daily errors."""
    return to_query_result(run_baseline(ledger_series(spark, data_dir), target, window))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven-day moving average on the shop's revenue, with no minimum history requirement."""
    return score_baseline(baseline.backtest_baseline(ledger_series(spark, data_dir)))


def product_units_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average on each product's daily units sold."""
    product_series = ledger_series(spark, data_dir, PRODUCT_KEYS)
    return to_query_result(
        baseline.backtest_baseline(product_series, PRODUCT_KEYS, "daily_quantity")
    )


def product_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven-day moving average for each product."""
    errors = baseline.backtest_baseline(
        ledger_series(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    )
    return score_baseline(errors, PRODUCT_KEYS).drop("r2")


def baseline_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the window size (3, 7 or 14 days) that best forecasts each product's revenue."""
    return baseline.search_windows(
        ledger_series(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    )


def fill_limit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect of forward-fill limits on each product's revenue and baseline error."""
    totals = ledger_totals(spark, data_dir, PRODUCT_KEYS)
    return to_query_result(baseline.compare_fill_limits(totals, PRODUCT_KEYS))


def recursive_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the next 14 days with a recursive seven-day moving average."""
    series_tails = projection.aggregate_series_tails(
        ledger_series(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    )
    return projection.forecast_moving_average(
        series_tails, PRODUCT_KEYS, "daily_quantity"
    )
