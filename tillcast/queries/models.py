"""Revenue regressions at shop, channel and product level, and their data preparation steps."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import design
from tillcast.operators.projection import forecast_regression
from tillcast.operators.regression import (
    backtest_regression,
    unpivot_targets,
    backtest_walk_forward,
)
from tillcast.operators.series import fill_gaps
from tillcast.plans import series_forecast
from tillcast.plans.shop_forecast import run_forecast, run_regression
from tillcast.queries.common import (
    CHANNEL_KEYS,
    CHANNEL_PRODUCT_KEYS,
    PRODUCT_KEYS,
    to_query_result,
    ledger_features,
    ledger_totals,
)
from tillcast.sources.inputs import read_ledger
from tillcast.storage.scratch import resolve_output_path

_ACTUAL = "actual AS actual_revenue"
_PREDICTED = "predicted AS predicted_revenue"


def _product_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.split_chronologically(
        design.model_rows(ledger_features(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS)
    )


def history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each product has enough history in each channel and report its train/test split."""
    return design.check_history(
        read_ledger(spark, data_dir), CHANNEL_PRODUCT_KEYS, "event_time"
    )


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the target variable for each product."""
    return design.profile_target(_product_model_rows(spark, data_dir), PRODUCT_KEYS)


def feature_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's feature scaling parameters, fitted on the training set only."""
    return design.fit_scalers(_product_model_rows(spark, data_dir), PRODUCT_KEYS)


def scaled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's standardised training and test rows, suitable for any model."""
    return design.standardize(_product_model_rows(spark, data_dir), PRODUCT_KEYS)


def design_matrix(
    spark: SparkSession, data_dir: str, inputs: design.FeatureSet = design.SAME_DAY
) -> DataFrame:
    """Return the shop's unscaled features and label after the warm-up period, split chronologically."""
    split_df = design.split_chronologically(
        design.model_rows(ledger_features(spark, data_dir), inputs=inputs)
    )
    feature_exprs = (
        f"inputs[{index}] AS {name}" for index, name in enumerate(inputs.features)
    )
    return to_query_result(split_df, "date", "split", "actual AS label", *feature_exprs)


def forecast_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the shop's full forecast job, write its results and return graded scores for its three models."""
    return run_forecast(
        read_ledger(spark, data_dir), resolve_output_path(spark, output, "forecast")
    ).scores()


def regression_past_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the shop's revenue regression on features known the day before and return its predictions."""
    regression = run_regression(
        ledger_features(spark, data_dir),
        resolve_output_path(spark, output, "regression"),
    )
    return to_query_result(
        regression.predictions(), "date", "split", _ACTUAL, _PREDICTED
    )


def regression_same_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the regression on same-day features and return its parameters, which reveal target leakage."""
    output = resolve_output_path(spark, output, "regression")
    importance = run_regression(
        ledger_features(spark, data_dir), output, design.SAME_DAY
    ).importance(places=2)
    return importance.selectExpr(
        "feature",
        "train_mean",
        "train_scale",
        "bround(coefficient, 2) AS coefficient",
        "intercept",
        "position",
    )


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop regression's holdout rows with all features, predictions and errors."""
    features = ledger_features(spark, data_dir)
    holdout = backtest_regression(features, carry=features.columns).holdout()
    return to_query_result(
        holdout, *features.columns, _PREDICTED, _ACTUAL, "prediction_error", "error_pct"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the shop's revenue regression by coefficient magnitude."""
    importance = backtest_regression(ledger_features(spark, data_dir)).importance()
    return importance.select("feature", "coefficient", "position")


def other_target_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the regression and the baseline on the shop's daily orders and daily units."""
    targets = unpivot_targets(
        ledger_features(spark, data_dir), ["daily_orders", "daily_quantity"]
    )
    holdout = backtest_regression(targets, ["target"], target="value").holdout()
    return holdout.select(
        "target", "date", "actual", "predicted", "prediction_error", "ma_forecast"
    )


def channel_forecast_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one revenue regression per channel and evaluate it on the training and test sets."""
    totals = ledger_totals(spark, data_dir, CHANNEL_KEYS)
    output = resolve_output_path(spark, output, "channel_forecasts")
    return series_forecast.run_series_forecasts(
        totals, CHANNEL_KEYS, output
    ).regression.scores()


def channel_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of each channel's regression."""
    top_features = backtest_regression(
        ledger_features(spark, data_dir, CHANNEL_KEYS), CHANNEL_KEYS
    ).top_features()
    return top_features.select("source", "position", "feature", "coefficient")


def channel_sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten holdout predictions of each channel's regression."""
    predictions = backtest_regression(
        ledger_features(spark, data_dir, CHANNEL_KEYS), CHANNEL_KEYS
    ).first_holdout_days()
    return to_query_result(
        predictions, "source", "date", "position", _ACTUAL, _PREDICTED, "error_pct"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each channel's regression every month and evaluate it against the baseline for that month."""
    return backtest_walk_forward(
        design.model_rows(ledger_features(spark, data_dir, CHANNEL_KEYS), CHANNEL_KEYS),
        CHANNEL_KEYS,
    )


def recursive_channel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's revenue and orders for 14 days by feeding predictions back as inputs."""
    totals = series_forecast.materialize_model_totals(
        ledger_totals(spark, data_dir, CHANNEL_KEYS)
    )
    return forecast_regression(fill_gaps(totals, CHANNEL_KEYS), CHANNEL_KEYS)


def product_forecast_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save one model per product, evaluate it against the baseline and recommend which to use."""
    totals = ledger_totals(spark, data_dir, PRODUCT_KEYS)
    output = resolve_output_path(spark, output, "product_forecasts")
    return series_forecast.run_series_forecasts(totals, PRODUCT_KEYS, output).advice()


def score_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one model per product, then reload the models and predict the next day for each product."""
    totals = series_forecast.materialize_model_totals(
        ledger_totals(spark, data_dir, PRODUCT_KEYS)
    )
    output = resolve_output_path(spark, output, "product_models")
    series_forecast.save_models(totals, PRODUCT_KEYS, output)
    return series_forecast.score_saved_models(totals, PRODUCT_KEYS, output)


def pooled_product_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a single regression pooled across all products and evaluate it per product."""
    totals = ledger_totals(spark, data_dir, PRODUCT_KEYS)
    output = resolve_output_path(spark, output, "pooled_regression")
    return to_query_result(
        series_forecast.run_pooled_regression(totals, PRODUCT_KEYS, output)
    )
