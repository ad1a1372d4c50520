"""Linear regression: per series, walk-forward per series and month, or pooled across all series.

A model is a table row with ``intercept`` and the arrays ``features``, ``means``, ``scales`` and
``coefficients``, so thousands of models can be stored, joined and ranked like any other data. MLlib
would fit them one job at a time, and does not return the minimum-norm solution for collinear inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from tillcast.operators import least_squares
from tillcast.operators.design import (
    MIN_ROWS,
    PAST_ONLY,
    FeatureSet,
    model_rows,
    profile_target,
    split_chronologically,
)
from tillcast.operators.least_squares import MODEL_SCHEMA, SUMMARY_SCHEMA
from tillcast.operators.ranking import top_n_per_key
from tillcast.operators.scores import mae, rmse, score_predictions, with_verdict
from tillcast.storage.scratch import materialize
from tillcast.tuning import with_merge_group

_DAY_COLUMNS = ("date", "split", "actual", "ma_forecast")


@dataclass(frozen=True)
class Regression:
    """Fitted models and the views derived from them.

    ``fits`` has one row per series, with its model and its predictions in the ``days`` array. Call
    :meth:`materialized` before using more than one view, so that the models are fitted only once.
    """

    fits: DataFrame
    keys: tuple[str, ...]

    def materialized(self) -> "Regression":
        return replace(self, fits=materialize(self.fits))

    def models(self) -> DataFrame:
        """Return each series' model, including its feature means and scales."""
        return self.fits.drop("days")

    def predictions(self) -> DataFrame:
        """Return ``date``, ``split``, ``actual``, ``ma_forecast`` and ``predicted`` for every input row."""
        return self.fits.select(*self.keys, inline("days"))

    def holdout(self) -> DataFrame:
        """Return the test rows with their error and signed percentage error (null if the actual is zero)."""
        test_df = self.predictions().filter("split = 'test'")
        return test_df.selectExpr(
            "*",
            "actual - predicted AS prediction_error",
            "bround(try_divide(100 * (actual - predicted), actual), 2) AS error_pct",
        )

    def first_holdout_days(self, n: int = 10) -> DataFrame:
        """Return the first ``n`` test days of each series."""
        return top_n_per_key(self.holdout(), self.keys, n, "date")

    def scores(self) -> DataFrame:
        """Return the train and test metrics, with a ``verdict`` for the test split."""
        return with_verdict(
            score_predictions(self.predictions(), [*self.keys, "split"])
        )

    def target_profile(self) -> DataFrame:
        """Return each series' design matrix shape and label statistics."""
        df = self.fits.select(
            *self.keys, F.expr("size(features) AS input_count"), inline("days")
        )
        return profile_target(df, [*self.keys, "input_count"])

    def importance(self, places: int = 6) -> DataFrame:
        """Rank each model's features by absolute coefficient, rounded to ``places`` decimal places.

        Rounding prevents numerical noise from determining the order of features with near-zero coefficients.
        """
        ranked_sql = f"""array_sort(transform(features, (feature, i) -> (
            -abs(bround(coefficients[i], {places:d})) AS rank_key, feature AS feature,
            means[i] AS train_mean, scales[i] AS train_scale, coefficients[i] AS coefficient)))"""
        ranked_df = self.fits.select(
            *self.keys,
            "intercept",
            F.expr(f"posexplode({ranked_sql}) AS (index, input)"),
        )
        position = F.expr("index + 1L AS position")
        return ranked_df.select(*self.keys, "input.*", "intercept", position).drop(
            "rank_key"
        )

    def top_features(self, n: int = 5) -> DataFrame:
        """Return each model's ``n`` most important features."""
        return self.importance().filter(f"position <= {n:d}")


def _columns_ddl(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [f"`{name}` {dtypes[name]}" for name in columns]


def _label_column() -> Column:
    return F.expr("double(actual) AS label")


def _feature_names(inputs: FeatureSet) -> Column:
    return lit(list(inputs.features))


def fit_per_series(
    df: DataFrame,
    keys: Sequence[str] = (),
    inputs: FeatureSet = PAST_ONLY,
    carry: Sequence[str] = (),
) -> Regression:
    """Fit one model per series on its train split, and predict all of its rows.

    ``carry`` lists additional columns to pass through to the predictions.
    """
    passthrough_cols = list(dict.fromkeys([*_DAY_COLUMNS, *carry]))
    days_ddl = f"days array<struct<{', '.join(_columns_ddl(df, passthrough_cols))}, predicted double>>"
    schema = ", ".join(
        [*_columns_ddl(df, keys), "trained_through date", MODEL_SCHEMA, days_ddl]
    )
    fits = (
        df.select(
            *keys,
            *passthrough_cols,
            "inputs",
            _label_column(),
            F.expr("split = 'train' AS training"),
        )
        .groupBy(*keys)
        .applyInArrow(
            least_squares.make_series_fitter(list(keys), passthrough_cols), schema
        )
    )
    return Regression(fits.withColumn("features", _feature_names(inputs)), tuple(keys))


def backtest_regression(
    features: DataFrame,
    keys: Sequence[str] = (),
    inputs: FeatureSet = PAST_ONLY,
    target: str = "daily_revenue",
    carry: Sequence[str] = (),
) -> Regression:
    """Fit a model to each series with sufficient history, holding out the last 20% of its days for testing."""
    return fit_per_series(
        split_chronologically(model_rows(features, keys, inputs, target)),
        keys,
        inputs,
        carry,
    )


def unpivot_targets(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot the target columns into ``target`` and ``value``, so that ``target`` can be a grouping key."""
    map_entries = ", ".join(f"'{target}', double({target})" for target in targets)
    return features.selectExpr("*", f"explode(map({map_entries})) AS (target, value)")


def backtest_walk_forward(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Refit each series at the start of every month and score that month against the baseline.

    The QR summary is updated incrementally each month, so the cost is linear in the number of days.
    """
    df = df.select(
        *keys,
        "date",
        "inputs",
        "ma_forecast",
        _label_column(),
        F.expr("trunc(date, 'MM') AS period"),
    )
    passthrough_cols = [*keys, "period", "label", "ma_forecast"]
    schema = ", ".join(
        [*_columns_ddl(df, passthrough_cols), "train_rows bigint, predicted double"]
    )
    predictions = df.groupBy(*keys).applyInArrow(
        least_squares.make_walk_forward_fitter(passthrough_cols, MIN_ROWS), schema
    )
    error = F.expr("label - predicted")
    return predictions.groupBy(
        *keys, F.expr("period AS month_start"), "train_rows"
    ).agg(
        count("*").alias("test_rows"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        mae(F.expr("label - ma_forecast")).alias("baseline_mae"),
    )


def fit_pooled(df: DataFrame, inputs: FeatureSet = PAST_ONLY) -> DataFrame:
    """Fit a single model to any number of rows. The result is empty if there are fewer than ``MIN_ROWS``.

    The input rows are not shuffled. Each task emits only a summary of about two kilobytes.
    """
    summaries = df.select("inputs", _label_column()).mapInArrow(
        least_squares.summarize_task, SUMMARY_SCHEMA
    )
    return (
        with_merge_group(summaries)
        .groupBy("merge_group")
        .applyInArrow(least_squares.merge_summaries, SUMMARY_SCHEMA)
        .groupBy()
        .applyInArrow(least_squares.solve_summaries, MODEL_SCHEMA)
        .filter(f"train_rows >= {MIN_ROWS}")
        .withColumn("features", _feature_names(inputs))
    )


def join_models(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (),
    inputs: FeatureSet = PAST_ONLY,
    name: str = "model",
) -> DataFrame:
    """Join each row to its series' model, as the struct that :func:`prediction_sql` reads. Drop unmatched rows.

    Without keys there must be at most one model. The query fails if a model was fitted on different features.
    """
    weights = F.expr(
        "zip_with(coefficients, scales, (coefficient, scale) -> coefficient / scale)"
    )
    mismatch_error = raise_error(f"A model was not fitted on the {inputs.name} inputs")
    weights = when(col("features") == _feature_names(inputs), weights).otherwise(
        mismatch_error
    )
    model_structs = models.select(
        *keys, struct("*", weights.alias("weights")).alias(name)
    )
    if keys:
        return df.join(model_structs, list(keys))
    return df.withColumn(name, model_structs.scalar()).filter(isnotnull(name))


def prediction_sql(feature_exprs: Sequence[str], model: str = "model") -> str:
    """Return SQL that applies a model struct to ``feature_exprs``, which must be in the model's feature order."""
    terms = (
        f"({expr} - {model}.means[{i}]) * {model}.weights[{i}]"
        for i, expr in enumerate(feature_exprs)
    )
    return " + ".join([f"{model}.intercept", *terms])


def predict_pooled(
    df: DataFrame, model: DataFrame, inputs: FeatureSet = PAST_ONLY
) -> DataFrame:
    """Add ``predicted`` using a single-row model table. The result is empty if that table is empty."""
    input_refs = [f"inputs[{i}]" for i in range(len(inputs.features))]
    return (
        join_models(df, model, inputs=inputs)
        .withColumn("predicted", F.expr(prediction_sql(input_refs)))
        .drop("model")
    )
