"""Forecast many series at once, such as one per product or per channel."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillcast.operators.design import check_history, model_rows
from tillcast.operators.features import build_features
from tillcast.operators.projection import predict_next_day, aggregate_series_tails
from tillcast.operators.regression import (
    Regression,
    backtest_regression,
    fit_pooled,
    predict_pooled,
)
from tillcast.operators.scores import compare_with_baseline, mae, rmse
from tillcast.operators.series import FILL_LIMIT, fill_gaps
from tillcast.operators.totals import aggregate
from tillcast.storage.results import write_results, write_result
from tillcast.storage.scratch import materialize, stage_as_parquet

logger = logging.getLogger(__name__)

_MAX_SKIPPED_SERIES_LOGGED = 10


@dataclass(frozen=True)
class SeriesForecasts:
    """The result of :func:`run_series_forecasts`. ``history`` covers all series, including skipped ones."""

    history: DataFrame
    regression: Regression

    def refused(self) -> DataFrame:
        """Return the series skipped for insufficient history, with their length and status."""
        return self.history.filter("status != 'ok'").select(
            *self.regression.keys, "total_days", "status"
        )

    def advice(self) -> DataFrame:
        """Return each series' scores and recommended model: the regression only if its verdict is ``good``."""
        keys = list(self.regression.keys)
        scores_df = compare_with_baseline(self.regression.predictions(), keys)
        history_df = self.history.select(
            *keys, "total_days", "status", "train_rows", "test_rows"
        )
        recommended_model = expr("if(verdict = 'good', 'regression', 'moving_average')")
        return history_df.join(scores_df, keys, "left").withColumn(
            "advice", recommended_model
        )


def materialize_model_totals(totals_df: DataFrame) -> DataFrame:
    """Materialize the daily totals for reuse within a job, dropping ``daily_quantity``, which no model uses."""
    return materialize(totals_df.drop("daily_quantity"))


def _build_series_features(
    totals_df: DataFrame, keys: Sequence[str], fill_limit: int
) -> DataFrame:
    return build_features(fill_gaps(totals_df, keys, fill_limit), keys)


def run_series_forecasts(
    totals_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    fill_limit: int = FILL_LIMIT,
) -> SeriesForecasts:
    """Fit one model per series of daily totals and write the models, holdout errors and history checks.

    Series with insufficient history are flagged in ``history`` and skipped without failing the job.
    """
    totals_df = materialize_model_totals(totals_df)
    regression = backtest_regression(
        _build_series_features(totals_df, keys, fill_limit), keys
    ).materialized()
    results = write_results(
        totals_df.sparkSession,
        output_dir,
        history=lambda: check_history(totals_df, keys),
        models=regression.models,
        holdout_errors=regression.holdout,
    )
    forecasts = SeriesForecasts(results["history"], regression)
    if skipped := forecasts.refused().take(_MAX_SKIPPED_SERIES_LOGGED):
        details = "; ".join(
            f"{', '.join(map(str, names))} ({days} days, {status})"
            for *names, days, status in skipped
        )
        logger.warning(
            "No model is fitted for %s. All refused series are listed in %s/history",
            details,
            output_dir,
        )
    return forecasts


def save_models(
    totals_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    fill_limit: int = FILL_LIMIT,
) -> DataFrame:
    """Fit a model on the training split of each series and write only the models."""
    models_df = backtest_regression(
        _build_series_features(totals_df, keys, fill_limit), keys
    ).models()
    return write_result(models_df, output_dir, "models")


def score_saved_models(
    totals_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    fill_limit: int = FILL_LIMIT,
) -> DataFrame:
    """Predict each series' next day with the models saved in ``output_dir``, without refitting."""
    models_df = totals_df.sparkSession.read.parquet(f"{output_dir}/models")
    return predict_next_day(
        aggregate_series_tails(fill_gaps(totals_df, keys, fill_limit), keys),
        models_df,
        keys,
    )


def run_pooled_regression(
    totals_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    fill_limit: int = FILL_LIMIT,
) -> DataFrame:
    """Fit and save one pooled model across all series, and evaluate it per series and split.

    All series share one train/test cutoff, the shop's first test date, to prevent leakage from
    training on dates that are in another series' test set.
    """
    totals_df = materialize_model_totals(totals_df)
    is_test = col("date") >= check_history(totals_df).first().first_test_date
    samples_df = model_rows(_build_series_features(totals_df, keys, fill_limit), keys)
    split = when(is_test, "test").when(~is_test, "train")
    samples_df = stage_as_parquet(
        samples_df.select(*keys, split.alias("split"), "inputs", "actual")
    )
    model_df = write_result(
        fit_pooled(samples_df.filter("split = 'train'")), output_dir, "pooled_model"
    )
    error = expr("actual - predicted")
    metrics = {
        "days": count("*"),
        "actual_revenue": F.sum("actual"),
        "predicted_revenue": F.sum("predicted"),
        "mae": mae(error),
        "rmse": rmse(error),
    }
    return aggregate(predict_pooled(samples_df, model_df), [*keys, "split"], metrics)
