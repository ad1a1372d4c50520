"""Tests for gap filling, features and the baseline forecast, using series short enough to verify by hand."""

import random
from datetime import date
from itertools import accumulate

import pytest
from pytest import approx

from tests.compare import assert_same_rows, column
from tests.odd_tables import line, make_edge_case_ledger
from tillcast.operators.baseline import backtest_baseline
from tillcast.operators.features import build_features, completeness_metrics
from tillcast.operators.projection import (
    forecast_moving_average,
    aggregate_series_tails,
)
from tillcast.operators.reports import revenue_change, rolling_average
from tillcast.operators.scores import score_baseline
from tillcast.operators.series import daily_series
from tillcast.operators.smoothing import with_emas
from tillcast.operators.totals import aggregate, daily_totals
from tillcast.queries.series import feature_completeness

RISING_REVENUE = list(range(10, 101, 10))
REVENUE_WITH_GAP = [10, None, None, None, None, 40]


@pytest.mark.parametrize(
    "fill_limit, revenues",
    [(2, [10, 10, 10, 0, 0, 40]), (0, [10, 0, 0, 0, 0, 40]), (9, [10] * 5 + [40])],
)
def test_gaps_are_forward_filled_up_to_limit(series_of, fill_limit, revenues):
    assert (
        column(series_of(REVENUE_WITH_GAP, fill_limit=fill_limit), "daily_revenue")
        == revenues
    )


def test_zero_revenue_day_counts_as_observed(series_of):
    series_df = series_of([10, 0, None, 5])
    assert column(series_df, "fill") == ["observed", "observed", "carried", "observed"]
    assert column(series_df, "daily_revenue") == [10, 0, 0, 5]


def test_short_series_features(series_of):
    features_pdf = (
        build_features(series_of([10, 20, 0, 40])).toPandas().sort_values("date")
    )
    assert list(features_pdf.lag_revenue_2) == [10, 10, 10, 20]
    assert list(features_pdf.lag_revenue_7) == [0, 0, 0, 0]
    assert list(features_pdf.ema_revenue_7) == approx(
        [10, 12.5, 9.375, 17.03125], rel=1e-14
    )
    assert list(features_pdf.revenue_pct_change_1d) == [0, 100, -100, 0]
    assert list(features_pdf.rolling_std_revenue_3) == approx([0, 50**0.5, 10, 20])


def test_trend_requires_seven_days(series_of):
    assert (
        column(build_features(series_of(RISING_REVENUE)), "revenue_trend_7d")
        == [0] * 6 + [10] * 4
    )


def test_constant_series_features_have_no_rounding_error(series_of):
    features_df = build_features(series_of(["123456789.12"] * 20))
    distinct_df = features_df.select(
        "revenue_trend_7d", "rolling_std_revenue_14", "ema_revenue_7"
    ).distinct()
    assert [tuple(row) for row in distinct_df.collect()] == [(0, 0, 123456789.12)]


def test_emas_match_recursive_definition_across_blocks(spark):
    rng = random.Random(1)
    values = [rng.uniform(1, 1e9) for _ in range(30_000)]
    rows = [
        (date.fromordinal(700_000 + day), value) for day, value in enumerate(values)
    ]
    spans = {"short": 2, "usual": 7, "long": 90}
    actual = (
        with_emas(spark.createDataFrame(rows, "date date, x double"), [], "x", spans)
        .orderBy("date")
        .toPandas()
    )
    for name, span in spans.items():
        expected = accumulate(
            values, lambda ema, x, alpha=2 / (span + 1): (1 - alpha) * ema + alpha * x
        )
        assert list(actual[name]) == approx(list(expected), rel=1e-12)


def test_grouped_features_match_single_series_features(orders):
    lines_df = orders(make_edge_case_ledger())
    keys = ["source", "product"]
    features_df = build_features(daily_series(lines_df, keys), keys)
    for predicate in (
        "source = 'marketplace' AND product = ''",
        "source = 'storefront' AND product = '3 days'",
    ):
        assert_same_rows(
            features_df.where(predicate).drop(*keys),
            build_features(daily_series(lines_df.where(predicate))),
        )


def test_features_have_no_missing_values(spark, odd_dir):
    counts = feature_completeness(spark, odd_dir).collect()
    assert counts and all(
        row.column_count == 32 and row.complete_rows == row.row_count for row in counts
    )


def test_completeness_detects_nulls_and_non_finite_values(spark):
    values = [(1, 1.0), (None, 1.0), (1, None), (1, float("nan")), (1, float("-inf"))]
    df = spark.createDataFrame(values, "a int, b double")
    assert tuple(aggregate(df, [], completeness_metrics(df)).first()) == (2, 5, 1)


def test_baseline_errors_and_scores(series_of):
    errors_df = backtest_baseline(series_of(RISING_REVENUE))
    assert column(errors_df, "ma_forecast") == [40, 50, 60]
    assert column(errors_df, "forecast_error_pct") == [50, 44.44, 40]
    scores = score_baseline(errors_df).first()
    assert (scores.mae, scores.rmse, scores.mape) == (40, 40, approx(44.81333))


def test_baseline_window_and_target_are_configurable(series_of):
    errors_df = backtest_baseline(
        series_of(REVENUE_WITH_GAP), target="daily_orders", window=2
    )
    assert column(errors_df, "ma_forecast") == [1, 1, 0.5, 0]
    assert column(errors_df, "forecast_error_pct") == [0, None, None, 100]


def test_moving_average_forecast_is_recursive(series_of):
    forecast_df = forecast_moving_average(
        aggregate_series_tails(series_of(RISING_REVENUE)), days=2
    )
    assert column(forecast_df, "ma_forecast") == approx([70, (450 + 70) / 7])


def test_change_pct_is_relative_to_current_day(orders):
    changes_df = revenue_change(
        daily_totals(orders([line(0, 100), line(20, 150), line(21, 0)]))
    )
    assert column(changes_df, "change") == [None, 50, -150]
    assert column(changes_df, "change_pct") == [None, 33.33, None]


def test_extreme_amounts_keep_precision(orders):
    largest = ("99999999999999.9999", "999999999.999")
    smallest = ("0.0001", "0.001")
    lines_df = orders(
        [
            *(line(day, *largest) for day in range(8)),
            line(7, *smallest),
            line(8, *smallest),
        ]
    )
    assert column(
        backtest_baseline(daily_series(lines_df)), "forecast_error"
    ) == approx([1e-7, -1e23], rel=1e-9)
    assert column(revenue_change(daily_totals(lines_df)), "change_pct")[-2:] == [
        0,
        approx(-1e32),
    ]
    assert column(rolling_average(daily_totals(lines_df)), "rolling_avg_revenue")[
        -1
    ] == approx(6e23 / 7)


@pytest.mark.parametrize(
    "call",
    [
        lambda make_series: make_series(REVENUE_WITH_GAP, fill_limit=-1),
        lambda make_series: backtest_baseline(make_series(REVENUE_WITH_GAP), window=0),
        lambda make_series: with_emas(
            make_series(REVENUE_WITH_GAP), [], "daily_revenue", {"ema": 1}
        ),
        lambda make_series: forecast_moving_average(
            aggregate_series_tails(make_series(REVENUE_WITH_GAP)), days=0
        ),
    ],
)
def test_invalid_parameters_are_rejected(series_of, call):
    with pytest.raises(ValueError):
        call(series_of)
