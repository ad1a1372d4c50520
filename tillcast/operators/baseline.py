"""Moving-average baseline forecast used to benchmark the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, inline, row_number

from tillcast.functions.numbers import rounded_percent
from tillcast.operators.series import (
    FILL_LIMIT,
    fill_gaps,
    date_ordered_window,
    trailing_sum,
)
from tillcast.operators.totals import MONEY_TYPE

WINDOW_DAYS = 7
# Mean absolute errors within this tolerance are treated as tied.
_ERROR_TOLERANCE = 1e-6


def moving_average(
    target: Column, keys: Sequence[str] = (), window: int = WINDOW_DAYS
) -> Column:
    """Forecast each day of a gap-filled series as the mean of the preceding ``window`` days."""
    return avg(target.cast("double")).over(
        date_ordered_window(keys).rowsBetween(-window, -1)
    )


def _scaled_error(target: str, keys: Sequence[str], window: int) -> Column:
    """Return the forecast error multiplied by the window size, which keeps it an exact decimal."""
    return col(target).cast(MONEY_TYPE) * window - trailing_sum(
        target, keys, window, skip=1
    )


def _day_number(keys: Sequence[str]) -> Column:
    return row_number().over(date_ordered_window(keys))


def backtest_baseline(
    series: DataFrame,
    keys: Sequence[str] = (),
    target: str = "daily_revenue",
    window: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the forecast and error for every day with a full window of history.

    ``forecast_error_pct`` is signed, rounded to 2 decimal places, and null when the target is 0.
    """
    window_columns = {
        "_error": _scaled_error(target, keys, window),
        "_day": _day_number(keys),
    }
    scaled_error = col("_error")
    scaled_actual = col(target).cast(MONEY_TYPE) * window
    return (
        series.withColumns(window_columns)
        .filter(f"_day > {window}")
        .select(
            *keys,
            "date",
            target,
            ((scaled_actual - scaled_error).cast("double") / window).alias(
                "ma_forecast"
            ),
            (scaled_error.cast("double") / window).alias("forecast_error"),
            rounded_percent(scaled_error, scaled_actual).alias("forecast_error_pct"),
        )
    )


def search_windows(
    series: DataFrame,
    keys: Sequence[str],
    windows: Sequence[int] = (3, 7, 14),
    target: str = "daily_revenue",
) -> DataFrame:
    """Evaluate window sizes on the same days of each series and pick the lowest MAE, or the shortest if tied."""
    windows = sorted(set(windows))
    error_columns = {
        f"_error_{window}": _scaled_error(target, keys, window) for window in windows
    }
    mae_exprs = (
        f"double(sum(abs(_error_{w}))) / {w} / count(*) AS mae_{w}" for w in windows
    )
    min_mae_sql = (
        f"array_min(array({', '.join(f'mae_{window}' for window in windows)}))"
    )
    when_clauses = " ".join(
        f"WHEN mae_{w} <= {min_mae_sql} + {_ERROR_TOLERANCE} THEN {w}" for w in windows
    )
    return (
        series.withColumns({**error_columns, "_day": _day_number(keys)})
        .filter(f"_day > {windows[-1]}")
        .groupBy(*keys)
        .agg(count("*").alias("days"), *map(expr, mae_exprs))
        .withColumn("best_window", expr(f"CASE {when_clauses} END"))
    )


def compare_fill_limits(
    totals: DataFrame,
    keys: Sequence[str],
    fill_limit: int = FILL_LIMIT,
    window: int = WINDOW_DAYS,
) -> DataFrame:
    """Measure how forward-filling gaps affects each series and its baseline error.

    Returns two rows per series, for ``fill_limit`` and for 0, from a single pass over the gap-filled data.
    """
    variants = {"carried": fill_limit, "plain": 0}
    filled_df = fill_gaps(totals, keys, fill_limit).selectExpr(
        "*",
        "daily_revenue AS carried",
        "if(fill = 'observed', daily_revenue, 0) AS plain",
    )
    error_columns = {
        f"{variant}_error": _scaled_error(variant, keys, window) for variant in variants
    }
    metric_structs = (
        f"""named_struct(
            'fill_limit', {limit},
            'total_days', count(*),
            'days_with_sales', count_if({variant} > 0),
            'total_revenue', sum({variant}),
            'baseline_mae', avg(abs(double({variant}_error))) FILTER (WHERE _day > {window}) / {window})"""
        for variant, limit in variants.items()
    )
    return (
        filled_df.withColumns({**error_columns, "_day": _day_number(keys)})
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(metric_structs)}) AS outcomes"))
        .select(*keys, inline("outcomes"))
    )
