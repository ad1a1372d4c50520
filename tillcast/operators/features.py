"""Calendar, lag, rolling, smoothing and trend features for gap-filled daily series.

A regression would amplify rounding noise into a signal, so revenue sums and differences use exact fixed-point
arithmetic. Each amount is split into whole units and *ticks* (its seven decimal places). Both are integers,
which doubles sum exactly for amounts up to 6e14 per day, and many times faster than high-precision decimals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, first, lit, row_number

from tillcast.operators.series import date_ordered_window, full_series_window
from tillcast.operators.smoothing import with_emas

LAG_DAYS = (1, 2, 3, 7)
ROLLING_DAYS = (3, 7, 14)
EMA_SPAN = 7
TREND_DAYS = 7
# Inclusive day-of-month thresholds for the month-start and month-end flags.
MONTH_START_UNTIL, MONTH_END_FROM = 5, 25
_FIXED_POINT_SCALE = 10**7
_FIXED_POINT_SUFFIXES = ("_units", "_ticks")


def calendar_features(date: str) -> dict[str, str]:
    """Return SQL for the calendar features of a date expression. Monday is day 0; flags are 0 or 1."""
    return {
        "day_of_week": f"weekday({date})",
        "day_of_month": f"day({date})",
        "month": f"month({date})",
        "is_weekend": f"int(weekday({date}) >= 5)",
        "is_month_start": f"int(day({date}) <= {MONTH_START_UNTIL})",
        "is_month_end": f"int(day({date}) >= {MONTH_END_FROM})",
    }


def slope_sql(
    values: Sequence, subtract: Callable[..., str] = "({} - {})".format
) -> str:
    """Return SQL for the least-squares slope of consecutive values, ordered latest first.

    Values equidistant from the midpoint are subtracted first, so constant values yield exactly 0.
    """
    midpoint = (len(values) - 1) / 2
    pair_indices = range(len(values) // 2)
    numerator = " + ".join(
        f"{midpoint - i}D * {subtract(values[i], values[-1 - i])}" for i in pair_indices
    )
    return f"({numerator}) / {sum(2 * (midpoint - i) ** 2 for i in pair_indices)}D"


def _shared_window_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Return the window columns shared by several features, so that each is computed only once."""
    date_window = date_ordered_window(keys)
    full_window = full_series_window(keys)
    lags = range(1, max(*ROLLING_DAYS, TREND_DAYS))
    return {
        "_day": row_number().over(date_window),
        "_total_days": count("*").over(full_window),
        "_first_revenue": first("_revenue").over(full_window),
        "_first_orders": first("_orders").over(full_window),
        **{
            f"{name}_{lag}": F.lag(name, lag).over(date_window)
            for name in ("_revenue", "_orders")
            for lag in LAG_DAYS
        },
        **{
            f"{part}_{lag}": F.lag(f"{part}_0", lag, 0.0).over(date_window)
            for part in _FIXED_POINT_SUFFIXES
            for lag in lags
        },
        **{
            f"_mean_orders_{days}": avg("_orders").over(
                date_window.rowsBetween(1 - days, 0)
            )
            for days in ROLLING_DAYS
        },
    }


def _lag_features() -> dict[str, str]:
    """Return SQL for the lags. Missing lags default to the first value, or 0 if the series length is at most the lag."""
    return {
        f"lag_{measure}_{lag}": f"coalesce(_{measure}_{lag}, if(_total_days > {lag}, _first_{measure}, 0))"
        for lag in LAG_DAYS
        for measure in ("revenue", "orders")
    }


def _revenue_diff_sql(later: int, earlier: int) -> str:
    """Return SQL for the revenue difference, in ticks, between the lags ``later`` and ``earlier``."""
    return f"((_units_{later} - _units_{earlier}) * {_FIXED_POINT_SCALE} + (_ticks_{later} - _ticks_{earlier}))"


def _rolling_sums(days: int) -> list[str]:
    """Return SQL for the rolling count and sums. Windows end on the current day and may be partial."""
    sums = (
        " + ".join(f"{part}_{lag}" for lag in range(days)) + f" AS _sum{part}_{days}"
        for part in _FIXED_POINT_SUFFIXES
    )
    return [f"least(_day, {days}) AS _count_{days}", *sums]


def _sorted_deviations(days: int) -> str:
    """Return SQL for each day's deviation from the mean, times the count. Sorting makes sums order-independent."""

    def deviation_sql(lag: int) -> str:
        units, ticks = (
            f"(_count_{days} * {part}_{lag} - _sum{part}_{days})"
            for part in _FIXED_POINT_SUFFIXES
        )
        return f"if(_day > {lag}, {units} * {_FIXED_POINT_SCALE} + {ticks}, 0D)"

    return f"sort_array(array({', '.join(map(deviation_sql, range(days)))})) AS _deviations_{days}"


def _rolling_features() -> dict[str, str]:
    features = {}
    for days in ROLLING_DAYS:
        # aggregate() ends Spark's generated method before it is too long for the JVM to compile. Referencing the
        # array twice keeps its expression from being inlined into aggregate(), where it would be interpreted.
        first_square = f"pow(_deviations_{days}[0], 2)"
        remaining = f"slice(_deviations_{days}, 2, {days})"
        sum_of_squares = (
            f"aggregate({remaining}, {first_square}, (total, one) -> total + one * one)"
        )
        scale = f"(_count_{days} * {_FIXED_POINT_SCALE}D)"
        features |= {
            f"rolling_mean_revenue_{days}": f"(_sum_units_{days} * {_FIXED_POINT_SCALE} + _sum_ticks_{days}) / {scale}",
            f"rolling_std_revenue_{days}": f"sqrt(({sum_of_squares}) / greatest(_count_{days} - 1, 1)) / {scale}",
            f"rolling_mean_orders_{days}": f"_mean_orders_{days}",
        }
    return features


def _change_features() -> dict[str, str]:
    """Return SQL for revenue change and trend. Undefined values (series start, percent change from zero) are 0."""
    change = f"{_revenue_diff_sql(0, 1)} / {_FIXED_POINT_SCALE}"
    trend = f"{slope_sql(range(TREND_DAYS), _revenue_diff_sql)} / {_FIXED_POINT_SCALE}"
    return {
        "revenue_change_1d": f"if(_day > 1, {change}, 0)",
        "revenue_pct_change_1d": f"coalesce(try_divide(100 * {change}, _revenue_1) + 0, 0)",
        f"revenue_trend_{TREND_DAYS}d": f"if(_day >= {TREND_DAYS}, {trend}, 0)",
    }


def build_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the 28 features to gap-filled series without an additional shuffle. Features are never null."""
    df = series.selectExpr(
        "*",
        "double(daily_revenue) AS _revenue",
        "double(daily_orders) AS _orders",
        "coalesce(double(floor(daily_revenue)), 0) AS _units_0",
        f"coalesce(rint(double(daily_revenue - floor(daily_revenue)) * {_FIXED_POINT_SCALE}), 0) AS _ticks_0",
    )
    df = (
        with_emas(df, keys, "_revenue", {"_ema": EMA_SPAN})
        .withColumns(_shared_window_columns(keys))
        .selectExpr("*", *(sql for days in ROLLING_DAYS for sql in _rolling_sums(days)))
        .selectExpr("*", *map(_sorted_deviations, ROLLING_DAYS))
    )
    features = {
        "day_index": "_day - 1",
        **calendar_features("date"),
        **_lag_features(),
        **_rolling_features(),
        f"ema_revenue_{EMA_SPAN}": "_ema",
        **_change_features(),
    }
    return df.selectExpr(
        *(f"`{name}`" for name in series.columns),
        *(f"{sql} AS {name}" for name, sql in features.items()),
    )


def completeness_metrics(features: DataFrame) -> dict[str, Column]:
    """Return aggregates that count a table's columns, rows, and rows with no null or non-finite values."""
    validity_checks = (
        (
            f"abs(`{name}`) < double('inf')"
            if dtype == "double"
            else f"`{name}` IS NOT NULL"
        )
        for name, dtype in features.dtypes
    )
    return {
        "column_count": lit(len(features.columns)),
        "row_count": count("*"),
        "complete_rows": expr(f"count(if({' AND '.join(validity_checks)}, 1, NULL))"),
    }
