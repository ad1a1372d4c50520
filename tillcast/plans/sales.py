"""End-to-end pipeline from raw exports to stored orders, reports and backtested forecasts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.functions.dates import week_start
from tillcast.operators.reports import revenue_change, weekly_summary
from tillcast.operators.series import FILL_LIMIT
from tillcast.plans.load import OrderStore, load_orders
from tillcast.plans.shop_forecast import ShopForecast, forecast_series, prepare_series
from tillcast.sources.exports import Exports
from tillcast.storage.results import write_results
from tillcast.tuning import run_concurrently


@dataclass(frozen=True)
class SalesRun:
    """The stored results of :func:`run_sales`."""

    loaded: OrderStore
    forecast: ShopForecast
    daily_revenue_change: DataFrame
    weekly_summary: DataFrame

    def overview(self) -> DataFrame:
        """Join the reports and forecasts into one row per calendar day."""
        weekly_df = self.weekly_summary.selectExpr(
            "week_start", "total_orders AS week_orders", "total_revenue AS week_revenue"
        )
        predictions_df = self.forecast.predictions.groupBy("date", "split").agg(
            expr(
                "max(predicted) FILTER (WHERE model = 'past_only') AS predicted_revenue"
            ),
            expr(
                "max(predicted) FILTER (WHERE model = 'same_day') AS same_day_prediction"
            ),
        )
        return (
            self.forecast.daily_series.withColumn("week_start", week_start("date"))
            .join(self.daily_revenue_change, "date", "left")
            .join(weekly_df, "week_start", "left")
            .join(self.forecast.baseline.select("date", "ma_forecast"), "date", "left")
            .join(predictions_df, "date", "left")
            .select(
                *self.daily_revenue_change.columns,
                *weekly_df.columns,
                "daily_revenue",
                "ma_forecast",
                "split",
                "predicted_revenue",
                "same_day_prediction",
            )
        )


def _write_reports(series_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    observed_df = series_df.filter("fill = 'observed'")
    return write_results(
        series_df.sparkSession,
        output_dir,
        daily_revenue_change=lambda: revenue_change(observed_df).drop("previous_date"),
        weekly_summary=lambda: weekly_summary(observed_df).orderBy("week_start"),
    )


def run_sales(
    exports: Exports,
    output_dir: str,
    strict: bool = False,
    fill_limit: int = FILL_LIMIT,
) -> SalesRun:
    """Load exports from any number of channels, write the reports and backtest the forecasts.

    Every table is fully overwritten, so reruns are idempotent, even after a failure. The stored
    orders are scanned once: the reports reuse the observed days of the forecast's series.
    """
    store = load_orders(exports, output_dir, strict)
    series_df = prepare_series(store.orders(), fill_limit)
    tasks = {
        "forecast": lambda: forecast_series(series_df, output_dir),
        "reports": lambda: _write_reports(series_df, output_dir),
    }
    forecast, reports = run_concurrently(series_df.sparkSession, tasks).values()
    return SalesRun(store, forecast, **reports)
