"""Every query that fits a regression must match the NumPy reference implementation."""

from datetime import timedelta

import pandas as pd
import pytest

from tests import brute_force as plain
from tests.brute_force import PAST_ONLY_FEATURES, SAME_DAY_FEATURES
from tests.compare import assert_same_rows, run_sql
from tillcast.queries import exports, models
from tillcast.queries.exports_sql import loaded_lines
from tillcast.queries.series_sql import MOVING_AVERAGE_BACKTEST
from tillcast.queries.shared_sql import daily_totals_sql, revenue_changes_sql

REVENUE_COLUMN_MAPPING = {
    "actual": "actual_revenue",
    "predicted": "predicted_revenue",
    "error": "prediction_error",
}


def assert_matches(result, expected: list) -> None:
    """Assert that the result matches the expected DataFrames or records, comparing only the result's columns."""
    frames = [
        part if isinstance(part, pd.DataFrame) else pd.DataFrame([part])
        for part in expected
    ]
    expected_df = (
        pd.concat(frame.astype(object) for frame in frames)
        if frames
        else pd.DataFrame()
    )
    assert_same_rows(
        result, expected_df.reindex(columns=result.column_names), rtol=1e-7, atol=1e-6
    )


@pytest.fixture
def shop(data_dir):
    return plain.feature_tables(data_dir)


@pytest.fixture
def channels(data_dir):
    return plain.feature_tables(data_dir, "source")


@pytest.fixture
def products(data_dir):
    return plain.feature_tables(data_dir, "product")


def test_regression_past_only(result_of, shop):
    expected = [
        rows.rename(columns=REVENUE_COLUMN_MAPPING)
        for _, _, rows in plain.run_backtests(shop)
    ]
    assert_matches(result_of(models.regression_past_only), expected)


def test_regression_same_day(result_of, shop):
    expected = [
        plain.rank_features(model, SAME_DAY_FEATURES, places=2).round(
            {"coefficient": 2}
        )
        for _, model, _ in plain.run_backtests(shop, SAME_DAY_FEATURES)
    ]
    assert_matches(result_of(models.regression_same_day), expected)


def test_holdout_errors(result_of, shop):
    expected = [
        rows[rows.split == "test"].rename(columns=REVENUE_COLUMN_MAPPING)
        for _, _, rows in plain.run_backtests(shop)
    ]
    assert_matches(result_of(models.holdout_errors), expected)


def test_feature_importance(result_of, shop):
    expected = [plain.rank_features(model) for _, model, _ in plain.run_backtests(shop)]
    assert_matches(result_of(models.feature_importance), expected)


def test_other_target_backtests(result_of, shop):
    expected = [
        rows[rows.split == "test"].assign(target=target, prediction_error=rows.error)
        for target in ("daily_orders", "daily_quantity")
        for _, _, rows in plain.run_backtests(shop, target=target)
    ]
    assert_matches(result_of(models.other_target_backtests), expected)


def test_forecast_run(result_of, data_dir, shop):
    expected = [
        {"model": feature_set.name, **scores}
        for feature_set in (SAME_DAY_FEATURES, PAST_ONLY_FEATURES)
        for _, _, rows in plain.run_backtests(shop, feature_set)
        for scores in plain.compute_split_metrics(rows)
    ]
    for _, _, rows in plain.run_backtests(shop):
        baseline = rows[["date", "split", "actual"]].merge(
            run_sql(MOVING_AVERAGE_BACKTEST, data_dir).to_pandas()
        )
        for split_df in (
            baseline.assign(split="all"),
            baseline[baseline.split == "test"],
        ):
            (scores,) = plain.compute_split_metrics(
                split_df.assign(predicted=split_df.ma_forecast)
            )
            expected.append(
                {
                    "model": "moving_average",
                    **scores,
                    "mape": split_df.forecast_error_pct.abs().mean(),
                }
            )
    rounded = [
        pd.DataFrame([row]).round({"mae": 2, "rmse": 2, "r2": 4, "mape": 2})
        for row in expected
    ]
    assert_matches(result_of(models.forecast_run), rounded)


def test_sales_run(result_of, data_dir):
    tables = plain.feature_tables(data_dir, orders=loaded_lines())
    totals_sql = daily_totals_sql(orders=loaded_lines())
    changes = run_sql(
        f"SELECT * FROM {revenue_changes_sql(totals_sql)}", data_dir
    ).to_pandas()
    weekly_df = run_sql(
        f"""SELECT date_trunc('week', date)::DATE AS week_start, sum(daily_orders)::BIGINT AS week_orders,
                   sum(daily_revenue)::DOUBLE AS week_revenue FROM {totals_sql} GROUP BY 1""",
        data_dir,
    ).to_pandas()
    expected = []
    for (name, _, past_only), (_, _, same_day) in zip(
        plain.run_backtests(tables), plain.run_backtests(tables, SAME_DAY_FEATURES)
    ):
        daily_df = tables[name][["date", "daily_revenue"]]
        daily_df = daily_df.assign(
            week_start=[day - timedelta(day.weekday()) for day in daily_df.date]
        )
        daily_df = daily_df.assign(
            ma_forecast=past_only.ma_forecast, split=past_only.split
        )
        daily_df = daily_df.assign(
            predicted_revenue=past_only.predicted,
            same_day_prediction=same_day.predicted,
        )
        expected.append(daily_df.merge(changes, "left").merge(weekly_df, "left"))
    assert_matches(result_of(exports.sales_run), expected)


def test_channel_forecast_run(result_of, channels):
    expected = [
        {"source": source, **scores}
        for source, _, rows in plain.run_backtests(channels)
        for scores in plain.compute_split_metrics(rows)
    ]
    assert_matches(result_of(models.channel_forecast_run), expected)


def test_channel_top_features(result_of, channels):
    expected = [
        plain.rank_features(model)[:5].assign(source=name)
        for name, model, _ in plain.run_backtests(channels)
    ]
    assert_matches(result_of(models.channel_top_features), expected)


def test_channel_sample_predictions(result_of, channels):
    expected = []
    for source, _, rows in plain.run_backtests(channels):
        sample = rows[rows.split == "test"][:10].rename(columns=REVENUE_COLUMN_MAPPING)
        expected.append(
            sample.assign(source=source, position=range(1, len(sample) + 1))
        )
    assert_matches(result_of(models.channel_sample_predictions), expected)


def test_walk_forward_backtest(result_of, channels):
    expected = []
    for source, table in channels.items():
        rows = plain.model_rows(table)
        for month_start, test_df in rows.groupby(
            rows.date.map(lambda day: day.replace(day=1))
        ):
            train_df = rows[rows.date < month_start]
            if len(train_df) >= 20:
                scores = plain.scores(
                    test_df.actual, plain.fit(train_df).predict(test_df.inputs)
                )
                scores["baseline_mae"] = (
                    (test_df.actual - test_df.ma_forecast).abs().mean()
                )
                sizes = {"train_rows": len(train_df), "test_rows": len(test_df)}
                expected.append(
                    {"source": source, "month_start": month_start, **sizes, **scores}
                )
    assert_matches(result_of(models.walk_forward_backtest), expected)


def test_recursive_channel_forecast(result_of, channels):
    expected = []
    for source, table in channels.items():
        if len(table) < 27:
            continue
        fitted_models = [
            plain.fit(plain.model_rows(table, target=name))
            for name in ("daily_revenue", "daily_orders")
        ]
        revenue = list(table.daily_revenue)
        orders = list(table.daily_orders)
        for step in range(1, 15):
            day = table.date.max() + timedelta(step)
            features = [plain.build_next_day_features(revenue, orders, day)]
            revenue.extend(fitted_models[0].predict(features))
            orders.extend(fitted_models[1].predict(features))
            forecast = {
                "predicted_revenue": revenue[-1],
                "predicted_orders": orders[-1],
            }
            expected.append({"source": source, "step": step, "date": day, **forecast})
    assert_matches(result_of(models.recursive_channel_forecast), expected)


def test_product_forecast_run(result_of, products):
    expected = {
        product: {
            "product": product,
            "total_days": len(table),
            "status": "too_short" if len(table) < 20 else "too_short_after_warmup",
            "advice": "moving_average",
        }
        for product, table in products.items()
    }
    for product, _, rows in plain.run_backtests(products):
        test_metrics, train_metrics = plain.compute_split_metrics(rows)
        expected[product].update(
            status="ok",
            train_rows=train_metrics["days"],
            test_rows=test_metrics["days"],
            test_mae=test_metrics["mae"],
            test_rmse=test_metrics["rmse"],
            train_r2=train_metrics["r2"],
            test_r2=test_metrics["r2"],
            verdict=test_metrics["verdict"],
            baseline_test_mae=(rows.actual - rows.ma_forecast)[rows.split == "test"]
            .abs()
            .mean(),
            advice=(
                "regression" if test_metrics["verdict"] == "good" else "moving_average"
            ),
        )
    assert_matches(result_of(models.product_forecast_run), list(expected.values()))


def test_score_saved_models(result_of, products):
    expected = []
    for product, model, rows in plain.run_backtests(products):
        table = products[product]
        forecast_date = rows.date.max() + timedelta(1)
        features = plain.build_next_day_features(
            list(table.daily_revenue), list(table.daily_orders), forecast_date
        )
        expected.append(
            {
                "product": product,
                "trained_through": rows[rows.split == "train"].date.max(),
                "forecast_date": forecast_date,
                "predicted_revenue": model.predict([features])[0],
                "ma_forecast": table.daily_revenue[-7:].mean(),
            }
        )
    assert_matches(result_of(models.score_saved_models), expected)


def test_pooled_product_regression(result_of, shop, products):
    expected = []
    for _, _, shop_rows in plain.run_backtests(shop):
        rows = pd.concat(
            plain.model_rows(table).assign(name=name)
            for name, table in products.items()
        )
        is_test = rows.date >= shop_rows[shop_rows.split == "test"].date.min()
        if (~is_test).sum() < 20:
            continue
        rows = rows.assign(
            split=is_test.map({True: "test", False: "train"}),
            predicted=plain.fit(rows[~is_test]).predict(rows.inputs),
        )
        for (product, split), group in rows.groupby(["name", "split"]):
            totals = {
                "actual_revenue": group.actual.sum(),
                "predicted_revenue": group.predicted.sum(),
            }
            expected.append(
                {
                    "product": product,
                    "split": split,
                    **totals,
                    **plain.scores(group.actual, group.predicted),
                }
            )
    assert_matches(result_of(models.pooled_product_regression), expected)
