"""Forecast accuracy metrics and the fit quality verdict derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    expr,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillcast.operators.totals import aggregate

# Minimum holdout R² for a fit to be graded moderate or good, respectively.
MODERATE_R2, GOOD_R2 = 0.0, 0.5
# R² is undefined for constant actuals. It is reported as 1 if the RMSE is below this tolerance, else 0.
_RMSE_TOLERANCE = 1e-6


def mae(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def r2(actual: Column, error: Column) -> Column:
    """Return an aggregate expression for the coefficient of determination, which may be negative."""
    actual = actual.cast("double")
    score = 1 - try_divide(avg(error * error), var_pop(actual))
    fallback_score = (rmse(error) < _RMSE_TOLERANCE).cast("double")
    return when(F.min(actual) == F.max(actual), fallback_score).otherwise(score)


def verdict(test_r2: Column) -> Column:
    """Grade a holdout R² as ``poor``, ``moderate`` or ``good``."""
    grade = when(test_r2 >= GOOD_R2, "good").when(test_r2 >= MODERATE_R2, "moderate")
    return grade.when(test_r2.isNotNull(), "poor")


def _error_metrics(actual: Column, error: Column, mape_sql: str) -> dict[str, Column]:
    return {
        "days": count("*"),
        "zero_days": count(when(actual == 0, 1)),
        "mae": mae(error),
        "rmse": rmse(error),
        "r2": r2(actual, error),
        "mape": expr(mape_sql),
    }


def score_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, R² and MAPE of ``predicted`` against ``actual`` per key.

    MAPE excludes days with a zero actual (counted in ``zero_days``), and is 0 unless the mean actual is positive.
    """
    mape_sql = (
        "if(sum(actual) > 0, 100 * avg(abs(try_divide(actual - predicted, actual))), 0)"
    )
    return aggregate(
        predictions,
        keys,
        _error_metrics(col("actual"), expr("actual - predicted"), mape_sql),
    )


def baseline_metric_columns(target: str = "daily_revenue") -> dict[str, Column]:
    """Return the aggregates that score a moving-average backtest. MAPE averages its rounded percentage errors."""
    mape_sql = "try_divide(sum(abs(rint(100 * forecast_error_pct))), 100 * count(forecast_error_pct))"
    return _error_metrics(col(target), col("forecast_error"), mape_sql)


def score_baseline(
    errors: DataFrame, keys: Sequence[str] = (), target: str = "daily_revenue"
) -> DataFrame:
    """Compute MAE, RMSE, R² and MAPE of a moving-average backtest per key."""
    return aggregate(errors, keys, baseline_metric_columns(target))


def compare_with_baseline(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its train and test metrics and the baseline's MAE on the test split."""

    def when_split(split: str, value_sql: str) -> Column:
        return expr(f"if(split = '{split}', {value_sql}, NULL)")

    test_error = when_split("test", "actual - predicted")
    test_r2 = r2(when_split("test", "actual"), test_error)
    df = predictions.withColumn("actual", expr("double(actual)"))
    return df.groupBy(*keys).agg(
        mae(test_error).alias("test_mae"),
        rmse(test_error).alias("test_rmse"),
        r2(
            when_split("train", "actual"), when_split("train", "actual - predicted")
        ).alias("train_r2"),
        test_r2.alias("test_r2"),
        verdict(test_r2).alias("verdict"),
        mae(when_split("test", "actual - ma_forecast")).alias("baseline_test_mae"),
    )


def with_verdict(scores: DataFrame) -> DataFrame:
    """Add a ``verdict`` column, populated only for the test split."""
    return scores.withColumn(
        "verdict", when(expr("split = 'test'"), verdict(col("r2")))
    )


def round_scores(scores: DataFrame) -> DataFrame:
    """Round scores half to even for reporting: R² to 4 decimal places and the error metrics to 2."""
    decimal_places = {"mae": 2, "rmse": 2, "r2": 4, "mape": 2}
    return scores.withColumns(
        {metric: bround(metric, digits) for metric, digits in decimal_places.items()}
    )
