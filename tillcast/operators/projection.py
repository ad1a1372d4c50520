"""Forecasts for dates after the end of a series.

Forecasting needs only a series' last seven days and its final EMA. :func:`aggregate_series_tails`
reduces each series to one row with that state, and forecasts are computed recursively from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit

from tillcast.operators.design import PAST_ONLY, filter_sufficient_history, model_rows
from tillcast.operators.features import (
    EMA_SPAN,
    LAG_DAYS,
    build_features,
    calendar_features,
    slope_sql,
)
from tillcast.operators.regression import (
    fit_per_series,
    prediction_sql,
    unpivot_targets,
    join_models,
)
from tillcast.operators.series import full_series_window
from tillcast.operators.smoothing import final_ema, decay_factor
from tillcast.operators.totals import get_measure_columns

TAIL_DAYS = 7
HORIZON_DAYS = 14


def aggregate_series_tails(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate each gap-filled series to one row with ``total_days``, ``forecast_date``, the final revenue EMA,
    and each daily measure as an array of its last seven values, latest first.
    """
    full_window = full_series_window(keys)
    df = series.withColumns(
        {
            "_age": datediff(F.max("date").over(full_window), "date"),
            "total_days": count("*").over(full_window),
        }
    )
    ema = final_ema(col("daily_revenue"), col("_age"), col("total_days"), EMA_SPAN)

    def tail_array_sql(measure: str) -> str:
        values = (
            f"max(double({measure})) FILTER (WHERE _age = {age})"
            for age in range(TAIL_DAYS)
        )
        return f"array({', '.join(values)}) AS {measure}"

    return df.groupBy(*keys, "total_days").agg(
        expr("date_add(max(date), 1) AS forecast_date"),
        ema.alias("ema_revenue_7"),
        *(expr(tail_array_sql(measure)) for measure in get_measure_columns(series)),
    )


def _array_elements_sql(array_expr: str) -> list[str]:
    return [f"{array_expr}[{i}]" for i in range(TAIL_DAYS)]


def _mean_sql(array_expr: str) -> str:
    return f"({' + '.join(_array_elements_sql(array_expr))}) / {TAIL_DAYS}"


def _sample_stddev_sql(array_expr: str) -> str:
    # Subtract the latest value first, so that a constant week yields exactly 0.
    offsets = [
        f"({value} - {array_expr}[0])" for value in _array_elements_sql(array_expr)[1:]
    ]
    sum_of_squares = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    return f"sqrt(({sum_of_squares} - pow({' + '.join(offsets)}, 2) / {TAIL_DAYS}) / {TAIL_DAYS - 1})"


def _next_day_features_sql(
    day_index: str, date: str, revenue: str, orders: str, ema: str
) -> list[str]:
    """Return SQL for a day's past-only features, computed from latest-first arrays of the preceding days."""
    sql_by_feature = {
        "day_index": day_index,
        **calendar_features(date),
        **{f"lag_revenue_{lag}": f"{revenue}[{lag - 1}]" for lag in LAG_DAYS},
        **{f"lag_orders_{lag}": f"{orders}[{lag - 1}]" for lag in LAG_DAYS},
        "rolling_mean_revenue_7": _mean_sql(revenue),
        "rolling_std_revenue_7": _sample_stddev_sql(revenue),
        "rolling_mean_orders_7": _mean_sql(orders),
        "ema_revenue_7": ema,
        "revenue_trend_7d": slope_sql(_array_elements_sql(revenue)),
    }
    return [sql_by_feature[feature] for feature in PAST_ONLY.features]


def _validate_horizon(days: int) -> None:
    if days < 1:
        raise ValueError(f"days must be at least 1, but is {days}")


def forecast_next_day_baseline(tails: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast each series' next-day revenue as the mean of its last seven days; null for shorter series."""
    forecast = expr(f"{_mean_sql('daily_revenue')} AS ma_forecast")
    return tails.select(*keys, "total_days", "forecast_date", forecast, "ema_revenue_7")


def predict_next_day(
    tails: DataFrame, models: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Predict next-day revenue for each series that has a past-only model, and include the baseline forecast."""
    feature_exprs = _next_day_features_sql(
        "total_days", "forecast_date", "daily_revenue", "daily_orders", "ema_revenue_7"
    )
    return join_models(tails, models, keys).select(
        *keys,
        "model.trained_through",
        "forecast_date",
        expr(f"{prediction_sql(feature_exprs)} AS predicted_revenue"),
        expr(f"{_mean_sql('daily_revenue')} AS ma_forecast"),
    )


def _explode_forecast_steps(
    df: DataFrame, keys: Sequence[str], days: int, **forecast_arrays: str
) -> DataFrame:
    """Explode latest-first arrays, whose first ``days`` values are forecasts, into one row per step."""
    return df.selectExpr("*", f"explode(sequence(1, {days})) AS step").select(
        *keys,
        "step",
        expr("date_add(forecast_date, step - 1) AS date"),
        *(
            expr(f"{array_expr}[{days} - step] AS {name}")
            for name, array_expr in forecast_arrays.items()
        ),
    )


def forecast_moving_average(
    tails: DataFrame,
    keys: Sequence[str] = (),
    target: str = "daily_revenue",
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast recursively with a seven-day moving average, so that later steps average earlier forecasts."""
    _validate_horizon(days)
    forecast_sql = f"aggregate(sequence(1, {days}), {target}, (past, step) -> array_prepend(past, {_mean_sql('past')}))"
    forecasts = tails.filter(f"total_days >= {TAIL_DAYS}").withColumn(
        "path", expr(forecast_sql)
    )
    return _explode_forecast_steps(forecasts, keys, days, ma_forecast="path")


def forecast_regression(
    series: DataFrame, keys: Sequence[str] = (), days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit revenue and order models on the full history, then forecast by feeding both predictions back as inputs."""
    _validate_horizon(days)
    model_keys = [*keys, "target"]
    unpivoted = unpivot_targets(
        build_features(series, keys), ["daily_revenue", "daily_orders"]
    )
    train_df = filter_sufficient_history(
        model_rows(unpivoted, model_keys, target="value")
    ).withColumn("split", lit("train"))
    models = fit_per_series(train_df, model_keys).materialized().models()
    tails = aggregate_series_tails(series, keys)
    tails = join_models(
        tails, models.filter("target = 'daily_revenue'"), keys, name="revenue_model"
    )
    tails = join_models(
        tails, models.filter("target = 'daily_orders'"), keys, name="orders_model"
    )

    decay = decay_factor(EMA_SPAN)
    feature_exprs = _next_day_features_sql(
        "total_days + ahead",
        "date_add(forecast_date, ahead)",
        "past.revenue",
        "past.orders",
        "past.level",
    )
    input_refs = [f"inputs[{i}]" for i in range(len(feature_exprs))]
    revenue_sql = prediction_sql(input_refs, "revenue_model")
    orders_sql = prediction_sql(input_refs, "orders_model")
    # The single-element transform binds the day's features to a variable, so that both models can reuse them.
    forecast_sql = f"""aggregate(
        sequence(0, {days - 1}),
        (daily_revenue AS revenue, daily_orders AS orders, ema_revenue_7 AS level),
        (past, ahead) -> transform(array(array({", ".join(feature_exprs)})), inputs -> (
            array_prepend(past.revenue, {revenue_sql}) AS revenue,
            array_prepend(past.orders, {orders_sql}) AS orders,
            {decay}D * past.level + {1 - decay}D * ({revenue_sql}) AS level))[0])"""
    forecasts = tails.withColumn("path", expr(forecast_sql))
    return _explode_forecast_steps(
        forecasts,
        keys,
        days,
        predicted_revenue="path.revenue",
        predicted_orders="path.orders",
    )
