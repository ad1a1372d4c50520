"""Reference regression implementation: fits one series at a time in NumPy, using features computed in DuckDB."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.compare import run_sql
from tillcast.queries.series_sql import features
from tillcast.queries.shared_sql import LEDGER, filled_series_sql


class FeatureSet(NamedTuple):
    name: str
    features: list[str]
    delayed: list[str]


_CALENDAR_FEATURES = [
    "day_index",
    "day_of_week",
    "is_weekend",
    "is_month_start",
    "is_month_end",
]
_LAG_FEATURES = [
    "lag_revenue_1",
    "lag_revenue_2",
    "lag_revenue_3",
    "lag_revenue_7",
    "lag_orders_1",
    "lag_orders_3",
]
_ROLLING_FEATURES = [
    "rolling_mean_revenue_7",
    "rolling_std_revenue_7",
    "rolling_mean_orders_7",
    "ema_revenue_7",
]
SAME_DAY_FEATURES = FeatureSet(
    "same_day",
    [
        *_CALENDAR_FEATURES,
        *_LAG_FEATURES,
        *_ROLLING_FEATURES,
        "revenue_change_1d",
        "revenue_trend_7d",
    ],
    [],
)
PAST_ONLY_FEATURES = FeatureSet(
    "past_only",
    [*_CALENDAR_FEATURES, *_LAG_FEATURES, *_ROLLING_FEATURES, "revenue_trend_7d"],
    [*_ROLLING_FEATURES, "revenue_trend_7d"],
)


@cache
def feature_tables(
    data_dir: str, series: str = "'all'", orders: str = LEDGER
) -> dict[str, pd.DataFrame]:
    """Return the feature table for each series, sorted by date."""
    features_df = run_sql(
        f"SELECT * FROM {features(filled_series_sql(series, orders))} ORDER BY date",
        data_dir,
    ).to_pandas()
    return {
        name: series_df.drop(columns="series").reset_index(drop=True)
        for name, series_df in features_df.groupby("series")
    }


@dataclass
class FittedModel:
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def predict(self, inputs) -> np.ndarray:
        return (
            np.stack(inputs) - self.means
        ) / self.scales @ self.coefficients + self.intercept


def fit(train_df: pd.DataFrame) -> FittedModel:
    x = np.stack(train_df.inputs)
    y = train_df.actual.to_numpy(float)
    scales = np.where(x.std(axis=0) < 1e-9, 1, x.std(axis=0))
    coefficients = np.linalg.pinv((x - x.mean(axis=0)) / scales, rcond=1e-6) @ (
        y - y.mean()
    )
    return FittedModel(x.mean(axis=0), scales, coefficients, y.mean())


def model_rows(
    features_df: pd.DataFrame,
    inputs: FeatureSet = PAST_ONLY_FEATURES,
    target: str = "daily_revenue",
) -> pd.DataFrame:
    feature_columns = [
        features_df[name].shift(int(name in inputs.delayed)) for name in inputs.features
    ]
    ma_forecast = sum(features_df[target].shift(lag) for lag in range(1, 8)) / 7
    return features_df.assign(
        inputs=list(np.column_stack(feature_columns)),
        actual=features_df[target],
        ma_forecast=ma_forecast,
    )[7:]


def run_backtests(
    features_by_series: dict[str, pd.DataFrame],
    inputs: FeatureSet = PAST_ONLY_FEATURES,
    target: str = "daily_revenue",
) -> Iterator[tuple[str, FittedModel, pd.DataFrame]]:
    """Yield the name, fitted model and predictions for each series with enough history."""
    for name, features_df in features_by_series.items():
        if len(features_df) >= 27:
            df = model_rows(features_df, inputs, target)
            test_size = max(5, math.ceil(len(df) / 5))
            model = fit(df[:-test_size])
            split = ["train"] * (len(df) - test_size) + ["test"] * test_size
            df = df.assign(split=split, predicted=model.predict(df.inputs))
            error = df.actual - df.predicted
            error_pct = (100 * error / df.actual.where(df.actual != 0)).round(2)
            yield name, model, df.assign(error=error, error_pct=error_pct)


def scores(actual: pd.Series, predicted: pd.Series) -> dict:
    error = actual - predicted
    rmse = math.sqrt((error**2).mean())
    total_sum_of_squares = ((actual - actual.mean()) ** 2).sum()
    return {
        "days": len(actual),
        "zero_days": int((actual == 0).sum()),
        "mae": error.abs().mean(),
        "rmse": rmse,
        "r2": (
            float(rmse < 1e-6)
            if actual.nunique() == 1
            else 1 - (error**2).sum() / total_sum_of_squares
        ),
        "mape": (
            100 * (error / actual)[actual != 0].abs().mean()
            if actual.mean() > 0
            else 0.0
        ),
    }


def verdict(r2: float) -> str:
    return "poor" if r2 < 0 else "moderate" if r2 < 0.5 else "good"


def compute_split_metrics(predictions_df: pd.DataFrame) -> Iterator[dict]:
    for split, split_df in predictions_df.groupby("split"):
        metrics = scores(split_df.actual, split_df.predicted)
        yield {
            "split": split,
            **metrics,
            "verdict": verdict(metrics["r2"]) if split == "test" else None,
        }


def rank_features(
    model: FittedModel, inputs: FeatureSet = PAST_ONLY_FEATURES, places: int = 6
) -> pd.DataFrame:
    ranked_df = pd.DataFrame(
        {
            "feature": inputs.features,
            "train_mean": model.means,
            "train_scale": model.scales,
            "coefficient": model.coefficients,
            "intercept": model.intercept,
            "size": -np.abs(model.coefficients).round(places),
        }
    ).sort_values(["size", "feature"])
    return ranked_df.drop(columns="size").assign(position=range(1, len(ranked_df) + 1))


def build_next_day_features(
    revenue: list[float], orders: list[float], forecast_date: date
) -> list[float]:
    """Return the past-only feature vector for the day after the given history."""
    ema = revenue[0]
    for value in revenue[1:]:
        ema += (value - ema) / 4
    last_week = revenue[-7:]
    calendar_features = [
        len(revenue),
        forecast_date.weekday(),
        forecast_date.weekday() > 4,
        forecast_date.day < 6,
        forecast_date.day > 24,
    ]
    lag_features = [
        revenue[-1],
        revenue[-2],
        revenue[-3],
        revenue[-7],
        orders[-1],
        orders[-3],
    ]
    trend = np.cov(range(7), last_week)[0, 1] / np.var(range(7), ddof=1)
    return [
        *calendar_features,
        *lag_features,
        np.mean(last_week),
        np.std(last_week, ddof=1),
        np.mean(orders[-7:]),
        ema,
        trend,
    ]
