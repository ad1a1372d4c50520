"""Training data preparation for regression: feature sets, warm-up, chronological split and scaling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lag, stddev_pop

from tillcast.operators.baseline import moving_average
from tillcast.operators.least_squares import MIN_STDDEV
from tillcast.operators.series import date_ordered_window, full_series_window

# The first days of a series have incomplete lag features and are dropped.
WARMUP_DAYS = 7
# Minimum number of days per series, checked both before and after dropping the warm-up.
MIN_ROWS = 20
# The holdout set is the last 20% of the rows, with a minimum of five rows.
TEST_ONE_IN, MIN_TEST_ROWS = 5, 5


class FeatureSet(NamedTuple):
    """The input features of a regression. Those in ``delayed`` are lagged by one day."""

    name: str
    features: tuple[str, ...]
    delayed: tuple[str, ...] = ()


# All features available as regression inputs.
_INPUT_FEATURES = (
    "day_index",
    "day_of_week",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "lag_revenue_1",
    "lag_revenue_2",
    "lag_revenue_3",
    "lag_revenue_7",
    "lag_orders_1",
    "lag_orders_3",
    "rolling_mean_revenue_7",
    "rolling_std_revenue_7",
    "rolling_mean_orders_7",
    "ema_revenue_7",
    "revenue_change_1d",
    "revenue_trend_7d",
)

# Target leakage: yesterday's revenue plus today's change is the label, so this set fits perfectly but cannot forecast.
SAME_DAY = FeatureSet("same_day", _INPUT_FEATURES)
# Use this set for forecasting: it only has values known by the end of the previous day.
# Yesterday's change is omitted because it would be collinear with the lags.
PAST_ONLY = FeatureSet(
    "past_only",
    features=tuple(name for name in _INPUT_FEATURES if name != "revenue_change_1d"),
    delayed=tuple(
        name
        for name in _INPUT_FEATURES
        if name.startswith(("rolling_", "ema_", "revenue_trend_"))
    ),
)


def _test_size_sql(row_count_col: str) -> str:
    return f"greatest({MIN_TEST_ROWS}, ceil({row_count_col} / {TEST_ONE_IN}))"


def check_history(
    df: DataFrame, keys: Sequence[str] = (), date_col: str = "date"
) -> DataFrame:
    """Report whether each series has enough history for a model, and its train/test split.

    Only the first and last dates are used, so ``df`` may contain order lines, totals or gap-filled series.
    """
    status_sql = f"""CASE WHEN total_days < {MIN_ROWS} THEN 'too_short'
                      WHEN model_rows < {MIN_ROWS} THEN 'too_short_after_warmup' ELSE 'ok' END"""
    return (
        df.groupBy(*keys)
        .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
        .selectExpr(
            "*", "coalesce(datediff(last_date, first_date) + 1L, 0) AS total_days"
        )
        .selectExpr("*", f"greatest(total_days - {WARMUP_DAYS}, 0) AS model_rows")
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            "*", f"if(status = 'ok', {_test_size_sql('model_rows')}, NULL) AS test_rows"
        )
        .select(
            *keys,
            "total_days",
            "model_rows",
            "status",
            expr("model_rows - test_rows AS train_rows"),
            "test_rows",
            expr("date_sub(last_date, int(test_rows) - 1) AS first_test_date"),
        )
    )


def model_rows(
    features_df: DataFrame,
    keys: Sequence[str] = (),
    inputs: FeatureSet = PAST_ONLY,
    target: str = "daily_revenue",
) -> DataFrame:
    """Drop the warm-up rows and add the columns required for regression.

    Adds the feature array ``inputs``, the label ``actual``, the baseline forecast ``ma_forecast``,
    and the per-series row count ``model_rows``.
    """
    window_spec = date_ordered_window(keys)
    feature_columns = (
        lag(name).over(window_spec) if name in inputs.delayed else name
        for name in inputs.features
    )
    assembled_df = features_df.withColumns(
        {
            "inputs": array(*feature_columns).cast("array<double>"),
            "actual": col(target),
            "ma_forecast": moving_average(col(target), keys),
            "model_rows": count("*").over(full_series_window(keys)) - WARMUP_DAYS,
        }
    )
    return assembled_df.filter(f"day_index >= {WARMUP_DAYS}")


def filter_sufficient_history(df: DataFrame) -> DataFrame:
    """Keep only the series with at least ``MIN_ROWS`` model rows."""
    return df.filter(f"model_rows >= {MIN_ROWS}")


def split_chronologically(df: DataFrame) -> DataFrame:
    """Keep series with enough history and set ``split`` to test for their latest rows and train for the rest."""
    train_size_sql = f"model_rows - {_test_size_sql('model_rows')}"
    split = expr(f"if(day_index - {WARMUP_DAYS} < {train_size_sql}, 'train', 'test')")
    return filter_sufficient_history(df).withColumn("split", split)


def profile_target(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the range, mean and sample standard deviation of the label ``actual`` for each series."""
    return df.groupBy(*keys).agg(
        expr("count(*) AS row_count"),
        expr("min(double(actual)) AS target_min"),
        expr("max(double(actual)) AS target_max"),
        expr("try_divide(double(sum(actual)), count(*)) AS target_mean"),
        expr("stddev_samp(actual) AS target_std"),
    )


def _scale_sql(stddev_col: str) -> str:
    return f"if({stddev_col} < {MIN_STDDEV}, 1, {stddev_col})"


def fit_scalers(
    df: DataFrame, keys: Sequence[str], inputs: FeatureSet = PAST_ONLY
) -> DataFrame:
    """Compute each feature's mean and population standard deviation over the training rows of each series.

    Constant features get a scale of 1. MLlib's scaler would use the sample standard deviation and handle
    only one series.
    """
    moment_structs = (
        f"('{name}' AS feature, avg(inputs[{i}]) AS train_mean, stddev_pop(inputs[{i}]) AS deviation)"
        for i, name in enumerate(inputs.features)
    )
    return (
        df.filter("split = 'train'")
        .groupBy(*keys)
        .agg(
            count("*").alias("train_rows"),
            expr(f"array({', '.join(moment_structs)}) AS moments"),
        )
        .select(*keys, "train_rows", inline("moments"))
        .select(
            *keys,
            "feature",
            "train_rows",
            "train_mean",
            expr(f"{_scale_sql('deviation')} AS train_scale"),
            expr(f"deviation < {MIN_STDDEV} AS is_constant"),
        )
    )


def standardize(
    df: DataFrame, keys: Sequence[str] = (), inputs: FeatureSet = PAST_ONLY
) -> DataFrame:
    """Return both splits with a ``label`` and one column per feature, scaled using training statistics only."""
    window_spec = Window.partitionBy(*keys)
    moments: dict[str, Column] = {}
    scaled_columns = []
    for i, name in enumerate(inputs.features):
        moments[f"_mean_{i}"] = avg(f"_train_{i}").over(window_spec)
        moments[f"_deviation_{i}"] = stddev_pop(f"_train_{i}").over(window_spec)
        scaled_columns.append(
            expr(
                f"(inputs[{i}] - _mean_{i}) / {_scale_sql(f'_deviation_{i}')} AS {name}"
            )
        )
    train_exprs = (
        f"if(split = 'train', inputs[{i}], NULL) AS _train_{i}"
        for i in range(len(scaled_columns))
    )
    df = df.selectExpr("*", *train_exprs).withColumns(moments)
    return df.select(
        *keys, "date", "split", expr("double(actual) AS label"), *scaled_columns
    )
