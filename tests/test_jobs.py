"""Tests for batch job outputs, logging, input validation and reruns."""

import logging
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import START_DATE, line
from tillcast import cli
from tillcast.plans import series_forecast
from tillcast.plans.load import OrderStore
from tillcast.plans.publish import (
    ReconciliationError,
    publish_reports,
    reconcile_reports,
)
from tillcast.plans.sales import run_sales
from tillcast.plans.shop_forecast import run_forecast
from tillcast.queries import exports, models, reports_sql, series
from tillcast.queries.common import CHANNEL_KEYS, to_query_result, ledger_totals
from tillcast.sources.csv_folders import open_csv_folders
from tillcast.sources.inputs import read_ledger
from tillcast.storage.results import read_stored_table


def stored(spark, output):
    return {
        path.name: read_stored_table(spark, str(path))
        for path in Path(output).glob("[!_]*")
    }


def get_row_counts(spark, output):
    return {name: table.count() for name, table in stored(spark, output).items()}


def write_daily_csv(folder, num_days):
    path = folder / f"{num_days}.csv"
    path.write_text(
        "item,cost,date\n"
        + "".join(
            f"Lamp,{day % 9},{START_DATE + timedelta(day)}\n" for day in range(num_days)
        )
    )
    return str(path)


def test_published_reports_match_sql_and_overwrite_previous_output(
    spark, odd_dir, output
):
    ledger = read_ledger(spark, odd_dir)
    publish_reports(ledger.where("source = 'kiosk'"), output)
    publish_reports(ledger, output)
    reports = stored(spark, output)
    assert len(reports) == 8
    for name, report in reports.items():
        assert_same_rows(
            to_query_result(report),
            run_sql(getattr(reports_sql, name.upper()), odd_dir),
        )
        assert_same_rows(
            spark.read.parquet(f"{output}/{name}"), pq.read_table(f"{output}/{name}")
        )

    reports["weekly_summary"] = reports["weekly_summary"].withColumn(
        "total_orders", lit(1)
    )
    with pytest.raises(ReconciliationError, match="orders_total"):
        reconcile_reports(reports)


def test_forecast_job_writes_all_output_tables(spark, orders, output):
    forecast = run_forecast(orders([line(day, day % 11) for day in range(67)]), output)
    assert forecast.status == "ok"
    assert get_row_counts(spark, output) == {
        "daily_series": 67,
        "features": 67,
        "baseline": 60,
        "models": 2,
        "predictions": 2 * 60,
        "holdout_errors": 2 * 12,
        "model_scores": 4,
        "baseline_scores": 2,
        "top_features": 2 * 5,
        "sample_predictions": 2 * 10,
    }
    sizes = forecast.models.selectExpr(
        "model", "size(features)", "size(means)", "size(scales)"
    ).collect()
    assert sorted(map(tuple, sizes)) == [
        ("past_only", 16, 16, 16),
        ("same_day", 17, 17, 17),
    ]


@pytest.mark.parametrize(
    "days, status", [(19, "too_short"), (26, "too_short_after_warmup")]
)
def test_forecast_skips_short_history_and_logs_reason(
    orders, output, caplog, days, status
):
    forecast = run_forecast(orders([line(0, 5), line(days - 1, 5)]), output)
    assert (
        forecast.status,
        forecast.daily_series.count(),
        forecast.scores().count(),
    ) == (status, days, 0)
    assert f"{days} days of history are {status}" in caplog.text


def test_single_regression_writes_model_and_reports(spark, odd_dir, output):
    models.regression_same_day(spark, odd_dir, output)
    tables = stored(spark, output)
    profile = tables["target_profile"].first()
    assert (profile.row_count, profile.input_count) == (93, 17)
    assert [
        tables[name].count() for name in ("models", "model_scores", "holdout_errors")
    ] == [1, 2, 19]


def test_series_features_and_baseline_log_summaries(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "tillcast"):
        for query in (
            series.daily_series,
            series.feature_table,
            series.moving_average_backtest,
        ):
            query(spark, odd_dir)
    assert "from 2023-12-18 to 2024-03-26: 100 days" in caplog.text
    assert "32 columns, 100 of 100 rows complete" in caplog.text
    assert "over 93 days: MAE" in caplog.text


def test_skipped_series_are_reported_and_saved_models_can_score(
    spark, odd_dir, output, caplog
):
    totals = ledger_totals(spark, odd_dir, CHANNEL_KEYS)
    run = series_forecast.run_series_forecasts(totals, CHANNEL_KEYS, output)
    assert [tuple(row) for row in run.refused().collect()] == [
        ("popup", 15, "too_short")
    ]
    assert "No model is fitted for popup (15 days, too_short)" in caplog.text
    scored = series_forecast.score_saved_models(totals, CHANNEL_KEYS, output)
    assert {row.source for row in scored.collect()} == {
        "storefront",
        "marketplace",
        "kiosk",
    }


def test_load_without_output_path_logs_folder_and_unusable_files(
    spark, odd_dir, caplog
):
    exports.load_exports(spark, odd_dir)
    folder = caplog.messages[0].removeprefix("Results are stored in ")
    assert OrderStore(spark, folder).unusable_files().count() == 5
    assert (
        "Unusable files: 5." in caplog.text
        and "c.csv from manual lacks price" in caplog.text
    )


def test_interrupted_sales_run_can_be_retried(
    spark, odd_dir, tmp_path, output, stop_before_commit
):
    expected = exports.sales_run(spark, odd_dir, str(tmp_path / "undisturbed"))
    stop_before_commit("predictions")
    with pytest.raises(InterruptedError):
        exports.sales_run(spark, odd_dir, output)
    assert_same_rows(exports.sales_run(spark, odd_dir, output), expected)
    assert get_row_counts(spark, output) == get_row_counts(
        spark, tmp_path / "undisturbed"
    )


def test_sales_run_with_short_history_still_produces_reports(spark, tmp_path, output):
    overview = (
        run_sales(
            open_csv_folders(spark, {"shop": write_daily_csv(tmp_path, 17)}), output
        )
        .overview()
        .toPandas()
    )
    columns = [
        "revenue_per_day",
        "week_revenue",
        "ma_forecast",
        "split",
        "predicted_revenue",
    ]
    assert list(overview[columns].count()) == [17, 17, 10, 0, 0]


def test_cli_runs_end_to_end_from_csv_to_scores(spark, tmp_path, output, capsys):
    channels = [
        f"shop={write_daily_csv(tmp_path, 40)}",
        f"stall={write_daily_csv(tmp_path, 3)}",
    ]
    assert cli.main(["run", *channels, "--output", output]) == 0
    assert "past_only" in capsys.readouterr().out
    assert cli.main(["show", f"{output}/weekly_summary"]) == 0
    assert "2023-12-24" in capsys.readouterr().out


def test_cli_lists_queries_and_writes_results(spark, odd_dir, output, capsys):
    assert cli.main(["list"]) == 0
    assert "weekly_summary" in capsys.readouterr().out
    assert cli.main(["query", "weekly_summary", odd_dir, "--output", output]) == 0
    assert spark.read.parquet(f"{output}/weekly_summary").count() == 15


def test_cli_reports_load_errors(spark, tmp_path, output, capsys):
    (tmp_path / "bad.csv").write_text("item,date\nLamp,2024-03-05\n")
    assert (
        cli.main(["run", f"shop={tmp_path}/bad.csv", "--output", output, "--strict"])
        == 1
    )
    assert "no column for price" in capsys.readouterr().err
    assert cli.main(["run", f"shop={tmp_path}/absent", "--output", output]) == 1
    assert "does not exist" in capsys.readouterr().err
