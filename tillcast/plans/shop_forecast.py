"""Forecast the revenue of the whole shop.

Only the first aggregation reads order lines. Downstream data has one row per day, so it is coalesced
to a single partition, where windows and aggregates need no further shuffle.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, when

from tillcast.operators.baseline import WINDOW_DAYS, backtest_baseline
from tillcast.operators.design import PAST_ONLY, SAME_DAY, FeatureSet, check_history
from tillcast.operators.features import build_features, completeness_metrics
from tillcast.operators.regression import Regression, backtest_regression
from tillcast.operators.scores import (
    baseline_metric_columns,
    round_scores,
    score_baseline,
    with_verdict,
)
from tillcast.operators.series import FILL_LIMIT, daily_series, profile_metrics
from tillcast.storage.results import write_results
from tillcast.storage.scratch import materialize, materialize_with_metrics
from tillcast.tuning import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShopForecast:
    """The stored results of :func:`run_forecast`. Model-related tables have a ``model`` column.

    ``status`` is ``ok`` or the reason the history check failed, in which case those tables are empty.
    """

    status: str
    daily_series: DataFrame
    features: DataFrame
    baseline: DataFrame
    baseline_scores: DataFrame
    models: DataFrame
    model_scores: DataFrame
    predictions: DataFrame
    holdout_errors: DataFrame
    top_features: DataFrame
    sample_predictions: DataFrame

    def scores(self) -> DataFrame:
        """Return the rounded scores of the regressions and the baseline, or no rows if no model was fitted."""
        baseline_df = self.baseline_scores.withColumn("model", lit("moving_average"))
        return round_scores(
            self.model_scores.unionByName(baseline_df)
            if self.status == "ok"
            else self.model_scores
        )


def prepare_series(orders_df: DataFrame, fill_limit: int = FILL_LIMIT) -> DataFrame:
    """Compute the shop's gap-filled daily series and log its profile."""
    series_df, profile = materialize_with_metrics(
        daily_series(orders_df, (), fill_limit), **profile_metrics()
    )
    logger.info(
        "Series from %(first_date)s to %(last_date)s: %(total_days)s days, "
        "%(days_with_sales)s with sales, mean daily revenue %(avg_daily_revenue)s",
        profile,
    )
    return series_df.coalesce(1)


def prepare_features(series_df: DataFrame) -> DataFrame:
    """Compute the shop's feature table and log its completeness metrics."""
    features_df = build_features(series_df.drop("fill"))
    features_df, counts = materialize_with_metrics(
        features_df, **completeness_metrics(features_df)
    )
    logger.info(
        "Features: %(column_count)s columns, %(complete_rows)s of %(row_count)s rows complete",
        counts,
    )
    return features_df.coalesce(1)


def run_baseline(
    series_df: DataFrame, target: str = "daily_revenue", window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Backtest the moving average on the shop's series and log its scores."""
    errors_df = backtest_baseline(series_df, (), target, window_days)
    errors_df, scores = materialize_with_metrics(
        errors_df, **baseline_metric_columns(target)
    )
    logger.info(
        "Moving average over %(days)s days: MAE %(mae)s, RMSE %(rmse)s, MAPE %(mape)s",
        scores,
    )
    return errors_df


def run_regression(
    features_df: DataFrame,
    output_dir: str,
    feature_set: FeatureSet = PAST_ONLY,
    target: str = "daily_revenue",
) -> Regression:
    """Backtest one regression and write its model, scores, target profile and holdout errors."""
    regression = Regression(
        materialize(
            backtest_regression(features_df, (), feature_set, target).fits
        ).coalesce(1),
        (),
    )
    write_results(
        features_df.sparkSession,
        output_dir,
        models=regression.models,
        target_profile=regression.target_profile,
        model_scores=regression.scores,
        holdout_errors=regression.holdout,
    )
    return regression


def _fit_both_feature_sets(features_df: DataFrame) -> Regression:
    fit_dfs = (
        backtest_regression(features_df, inputs=feature_set).fits.withColumn(
            "model", lit(feature_set.name)
        )
        for feature_set in (SAME_DAY, PAST_ONLY)
    )
    return Regression(
        materialize(reduce(DataFrame.union, fit_dfs)).coalesce(1), ("model",)
    )


def _check_shop_history(series_df: DataFrame) -> Row:
    history = check_history(series_df).first()
    if history.status != "ok":
        logger.warning(
            "No model is fitted: %s days of history are %s",
            history.total_days,
            history.status,
        )
    return history


def _baseline_scores(baseline_df: DataFrame, first_test_date: date | None) -> DataFrame:
    """Score the baseline on all days and, for a fair comparison, on the regressions' test split."""
    is_test = col("date") >= first_test_date
    splits = when(is_test, lit(["all", "test"])).otherwise(lit(["all"]))
    return with_verdict(
        score_baseline(baseline_df.withColumn("split", explode(splits)), ["split"])
    )


def forecast_series(series_df: DataFrame, output_dir: str) -> ShopForecast:
    """Run the forecast job on the result of :func:`prepare_series`."""
    prep_tasks = {
        "history": lambda: _check_shop_history(series_df),
        "features": lambda: prepare_features(series_df),
        "baseline": lambda: backtest_baseline(series_df),
    }
    history, features_df, baseline_df = run_concurrently(
        series_df.sparkSession, prep_tasks
    ).values()
    regression = _fit_both_feature_sets(features_df)
    results = write_results(
        series_df.sparkSession,
        output_dir,
        daily_series=lambda: series_df,
        features=lambda: features_df,
        baseline=lambda: baseline_df,
        baseline_scores=lambda: _baseline_scores(baseline_df, history.first_test_date),
        models=regression.models,
        model_scores=regression.scores,
        predictions=regression.predictions,
        holdout_errors=lambda: features_df.join(regression.holdout(), "date"),
        top_features=regression.top_features,
        sample_predictions=regression.first_holdout_days,
    )
    return ShopForecast(history.status, **results)


def run_forecast(
    orders_df: DataFrame, output_dir: str, fill_limit: int = FILL_LIMIT
) -> ShopForecast:
    """Backtest and score both regressions and the baseline on normalized orders, and write the results."""
    return forecast_series(prepare_series(orders_df, fill_limit), output_dir)
