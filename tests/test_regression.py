"""Tests for train/test splitting, model fitting and evaluation metrics."""

import random
from decimal import Decimal
from functools import reduce

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pytest import approx

from tests.compare import assert_same_rows, column
from tests.odd_tables import line
from tillcast.operators import least_squares
from tillcast.operators.design import (
    PAST_ONLY,
    SAME_DAY,
    check_history,
    fit_scalers,
    model_rows,
    split_chronologically,
)
from tillcast.operators.features import build_features
from tillcast.operators.projection import (
    predict_next_day,
    forecast_regression,
    aggregate_series_tails,
)
from tillcast.operators.regression import (
    backtest_regression,
    fit_pooled,
    predict_pooled,
)
from tillcast.operators.scores import score_predictions, verdict
from tillcast.operators.series import daily_series
from tillcast.storage.scratch import materialize

NOISY_REVENUE = random.Random(3).choices(range(100, 900), k=90)


@pytest.fixture(scope="module")
def features(series_of):
    return build_features(series_of(NOISY_REVENUE))


def test_history_thresholds_and_split_sizes(orders):
    expected = {
        19: ("too_short", None, None),
        20: ("too_short_after_warmup", None, None),
        26: ("too_short_after_warmup", None, None),
        27: ("ok", 15, 5),
        33: ("ok", 20, 6),
        2405: ("ok", 1918, 480),
    }
    lines = orders(
        [line(day, 1, product=str(days)) for days in expected for day in (0, days - 1)]
    )
    results = check_history(lines, ["product"], "event_time").collect()
    assert {
        row.total_days: (row.status, row.train_rows, row.test_rows) for row in results
    } == expected


def test_same_day_features_leak_target_and_past_only_features_do_not(features):
    same_day, past_only = (
        backtest_regression(features, inputs=feature_set)
        for feature_set in (SAME_DAY, PAST_ONLY)
    )
    nonzero_coefficients = same_day.importance().filter("abs(coefficient) > 1e-6")
    assert {row.feature for row in nonzero_coefficients.collect()} == {
        "lag_revenue_1",
        "revenue_change_1d",
    }
    assert column(same_day.scores(), "r2", "split") == approx([1, 1])
    assert max(column(past_only.scores(), "r2", "split")) < 0.5


def test_holdout_data_does_not_affect_fitted_model(series_of, features):
    perturbed = build_features(series_of(NOISY_REVENUE[:-17] + [10**6] * 17))
    assert (
        backtest_regression(perturbed).models().collect()
        == backtest_regression(features).models().collect()
    )


def test_past_only_features_exclude_current_day(series_of, features):
    perturbed = build_features(series_of([*NOISY_REVENUE[:-1], 10**6]))
    assert column(model_rows(perturbed), "inputs") == column(
        model_rows(features), "inputs"
    )


def test_next_day_forecast_matches_backtest_prediction(series_of, features):
    backtest = backtest_regression(features).materialized()
    forecast = predict_next_day(
        aggregate_series_tails(series_of(NOISY_REVENUE[:-1])), backtest.models()
    ).first()
    last_day = backtest.predictions().orderBy(desc("date")).first()
    assert forecast.forecast_date == last_day.date
    assert (forecast.predicted_revenue, forecast.ma_forecast) == approx(
        (last_day.predicted, last_day.ma_forecast)
    )


def test_rejects_model_fitted_on_different_feature_set(series_of, features):
    same_day_models = backtest_regression(features, inputs=SAME_DAY).models()
    with pytest.raises(Py4JJavaError, match="not fitted on the past_only inputs"):
        predict_next_day(
            aggregate_series_tails(series_of(NOISY_REVENUE)), same_day_models
        ).collect()


def test_forecasts_linear_trend_with_weekly_seasonality_exactly(series_of):
    revenues = [
        100 + 3 * day + [0, 40, 10, 5, 60, 90, 20][day % 7] for day in range(84)
    ]
    forecast = forecast_regression(series_of(revenues[:70]))
    assert column(forecast, "predicted_revenue") == approx(revenues[70:])


def test_pooled_fit_matches_mllib_regardless_of_partitioning(orders):
    # Vary the order count too, since MLlib falls back to an iterative solver when features are constant.
    lines = orders(
        [
            line(day, price)
            for day, price in enumerate(NOISY_REVENUE)
            for _ in range(1 + price % 4)
        ]
    )
    rows = model_rows(build_features(daily_series(lines)))
    rows = materialize(rows.selectExpr("date", "inputs", "double(actual) AS actual"))
    vectors = rows.withColumn("features", array_to_vector(F.col("inputs")))
    expected = (
        LinearRegression(labelCol="actual", predictionCol="predicted")
        .fit(vectors)
        .transform(vectors)
    )
    for num_partitions in (1, 30):
        predictions = predict_pooled(rows, fit_pooled(rows.repartition(num_partitions)))
        assert_same_rows(
            predictions.select("date", "predicted"),
            expected.select("date", "predicted"),
            rtol=1e-7,
        )


def test_pooled_fit_requires_at_least_twenty_rows(features):
    rows = model_rows(features).filter("day_index < 26")
    assert predict_pooled(rows, fit_pooled(rows)).isEmpty()


def test_duplicate_features_share_weight_and_constant_features_get_zero():
    x = np.array([1.0, 2.0, 3.0])
    model = least_squares.solve_least_squares(
        least_squares.summarize(np.column_stack([x, x, np.full(3, 1e12 / 3), 2 * x]))
    )
    stddev = (2 / 3) ** 0.5
    assert model.scales == approx([stddev, stddev, 1])
    assert model.coefficients == approx([stddev, stddev, 0])


def test_fit_from_merged_summaries_matches_full_fit():
    matrix = np.random.default_rng(0).normal(1e6, 1, (50, 6))
    merged = reduce(
        least_squares.merge, map(least_squares.summarize, np.split(matrix, [1, 3, 30]))
    )
    full_fit = least_squares.solve_least_squares(least_squares.summarize(matrix))
    assert least_squares.solve_least_squares(merged).coefficients == approx(
        full_fit.coefficients, abs=1e-8
    )


def test_metrics_for_zero_negative_and_constant_actuals(spark):
    cases = {
        "with zero": [(0, 5), (100, 90)],
        "negative": [(-30, 0), (10, 0)],
        "constant, hit": [(7, 7), (7, 7)],
        "constant, missed": [(8, 7), (8, 9)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    scores = score_predictions(
        spark.createDataFrame(rows, "name string, actual int, predicted int"), ["name"]
    )
    assert {
        row.name: (row.zero_days, row.mape, row.r2) for row in scores.collect()
    } == {
        "with zero": (1, 10, 0.975),
        "negative": (0, 0, -0.25),
        "constant, hit": (0, 0, 1),
        "constant, missed": (0, 12.5, 0),
    }


def test_verdict_thresholds(apply):
    verdicts = apply(
        lambda col: verdict(col.cast("double")), ["-0.1", "0", "0.499", "0.5", None]
    )
    assert verdicts == ["poor", "moderate", "moderate", "good", None]


@pytest.mark.parametrize("factor", [1, 101])
def test_repeating_week_yields_constant_rolling_features_with_zero_coefficients(
    series_of, factor
):
    weekly_pattern = "12345678.91 23456789.12 34567891.23 45678912.34 56789123.45 67891234.56 78912345.67".split()
    revenues = [
        Decimal(weekly_pattern[day % 7]) * factor + 1000 * (day >= 60)
        for day in range(70)
    ]
    features = build_features(series_of([None] * 14 + revenues))
    backtest = backtest_regression(features)
    rolling_filter = "feature IN ('rolling_mean_revenue_7', 'rolling_std_revenue_7')"
    scalers = fit_scalers(split_chronologically(model_rows(features)), ()).filter(
        rolling_filter
    )
    assert [(row.train_scale, row.is_constant) for row in scalers.collect()] == [
        (1, True)
    ] * 2
    assert [
        row.coefficient
        for row in backtest.importance().filter(rolling_filter).collect()
    ] == [0, 0]
    assert backtest.scores().filter("split = 'test'").first().mae == approx(
        653.65, abs=0.01
    )


def test_features_preserve_cent_precision_for_large_revenues(series_of):
    features = build_features(
        series_of([10**12 + Decimal(cents) / 100 for cents in range(95, 104)])
    )
    assert column(features, "revenue_change_1d") == [0] + [0.01] * 8
    assert column(features, "revenue_trend_7d") == [0] * 6 + [0.01] * 3
    assert column(features, "rolling_std_revenue_3")[2:] == [0.01] * 7
