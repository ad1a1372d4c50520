"""Tests for the query plan properties that let the jobs scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, input_file_name, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_same_rows
from tests.odd_tables import append_parquet_file, line
from tillcast import tuning
from tillcast.operators.audits import audit_order_counts
from tillcast.operators.ranking import rank_large_table, rank_small_table
from tillcast.plans.replay import FeedStore
from tillcast.queries import exports, feeds, models, reports, series
from tillcast.queries.common import PRODUCT_KEYS, ledger_features
from tillcast.sources import csv_folders
from tillcast.sources import exports as export_source
from tillcast.sources.channels import unify_feeds
from tillcast.sources.inputs import read_exports, read_ledger
from tillcast.sources.rules import LoadRules

FREE_FORM_RULES = LoadRules(free_form_dates=True)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpointed_plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_and_checkpoint)
    return plans


def test_large_table_ranking_uses_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5_000).selectExpr(
        "string(id) AS product", "if(id % 3 = 0, 1, hash(id) % 50) AS units"
    )
    sort_cols = desc("units"), "product"
    ranked_df = rank_large_table(df, *sort_cols, single_task_rows=100)
    assert_same_rows(ranked_df, rank_small_table(df, *sort_cols))
    assert (
        max(
            row["count"]
            for row in ranked_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_000
    )


def test_report_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(reports.orders_per_day(spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<order_id:string,event_time:date>"
    ]
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [feeds.unify_channels, reports.channel_weekly_summary, exports.export_load_audit],
)
def test_each_date_is_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("jan|feb") == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.product_rolling_average,
        reports.product_channel_summary,
        reports.order_count_audit,
        pytest.param(
            lambda spark, data_dir: audit_order_counts(read_ledger(spark, data_dir)),
            id="audit_order_counts",
        ),
        series.product_revenue_ema,
        series.series_profile,
        series.recursive_moving_average,
        models.scaled_design_matrix,
    ],
)
def test_queries_aggregate_before_shuffle_and_avoid_single_partition(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )
    for stage in plan.split("Exchange "):
        if "FileScan" in stage:
            assert "HashAggregate" in stage.partition("FileScan")[0]


def test_order_audit_has_at_most_one_order_id_aggregate_per_stage(
    spark, sample_dir, plan_of
):
    plan = plan_of(audit_order_counts(read_ledger(spark, sample_dir)))
    stages = re.split("Exchange |FileScan", plan)
    assert (
        max(
            len(re.findall(r"Aggregate\(keys?=\[[^]]*order_id", stage))
            for stage in stages
        )
        == 1
    )
    assert not re.search("Sort|Join|Expand", plan)


@pytest.mark.parametrize("files, partitions", [(2, 3), (12, 6), (24, 12)])
def test_order_audit_shuffle_partitions_scale_with_ledger_size(
    spark, tmp_path, configure, checkpointed_plans, files, partitions
):
    configure(tuning.SHUFFLE_PARTITIONS, "3")
    for _ in range(files):
        append_parquet_file(tmp_path, "order_ledger", [line(0, 10)])
    assert (
        reports.order_count_audit(spark, str(tmp_path)).first().repeated_lines
        == files - 1
    )
    (plan,) = checkpointed_plans
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)) == {str(partitions)}


def test_series_windows_share_one_shuffle(spark, sample_dir, plan_of):
    assert (
        plan_of(models.scaled_design_matrix(spark, sample_dir)).count("Exchange") == 2
    )


def test_weekly_leaders_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(series.weekly_trend_leaders(spark, sample_dir)),
    )


def test_header_detection_sorts_only_leading_lines(
    spark, odd_dir, plan_of, checkpointed_plans
):
    fallback_plan = plan_of(export_source.find_headers(*read_exports(spark, odd_dir)))
    (leading_lines_plan,) = checkpointed_plans
    assert (
        "LessThanOrEqual(line_no,3)" in leading_lines_plan
        and leading_lines_plan.count("line_text:string") == 1
    )
    assert (
        "partial_min(line_no" in fallback_plan and "SortAggregate" not in fallback_plan
    )


def test_csv_header_detection_avoids_sort(spark, tmp_path, checkpointed_plans):
    (tmp_path / "a.csv").write_text("item,cost,date\n")
    csv_folders.open_csv_folders(spark, {"shop": str(tmp_path)})
    assert len(checkpointed_plans) == 1 and "Sort" not in checkpointed_plans[0]


def test_repair_mode_comparison_scans_once(spark, sample_dir, plan_of):
    assert (
        plan_of(exports.repair_mode_comparison(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_channel_summary_scans_twice_and_shuffles_order_ids_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.product_channel_summary(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(.*order_id", plan)) == 1


def test_publish_checkpoints_only_aggregates_and_prunes_staged_columns(
    spark, sample_dir, plan_of, checkpointed_plans
):
    reports.publish_reports(spark, sample_dir)
    assert not any("_orders.parquet" in plan for plan in checkpointed_plans)
    schemas = re.findall(r"/staged-.*ReadSchema: (.*)", "".join(checkpointed_plans))
    assert sorted(schema.count(":") for schema in schemas) == [2, 2, 5]


def test_feature_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, capsys, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    ledger_features(spark, sample_dir, PRODUCT_KEYS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def write_synthetic_feed(spark, rows_per_core):
    """Generate a single-day feed with one partition per core and a distinct timestamp string per row."""
    num_cores = spark.sparkContext.defaultParallelism
    date_expr = "format_string('March 5th, 2024 at 14:05:09.%d', id) AS date"
    return spark.range(0, num_cores * rows_per_core, 1, num_cores).selectExpr(
        "id", "'lamp' AS item", "id AS cost", date_expr
    )


def test_free_form_date_parsing_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(tuning, "COSTLY_ROWS_PER_TASK", 500)
    feed_df = write_synthetic_feed(spark, 2_000)
    orders_df = unify_feeds({"shop": feed_df}, FREE_FORM_RULES)
    partition_counts = (
        orders_df.groupBy(spark_partition_id(), "event_time").count().collect()
    )
    assert {row.event_time for row in partition_counts} == {date(2024, 3, 5)}
    assert sum(row["count"] for row in partition_counts) == feed_df.count()
    # Round-robin repartitioning spreads each input partition evenly, to within one row.
    assert (
        max(row["count"] for row in partition_counts)
        <= 500 + feed_df.rdd.getNumPartitions()
    )


def test_free_form_date_parsing_skips_shuffle_for_small_partitions(spark, plan_of):
    assert "Exchange" not in plan_of(
        unify_feeds({"shop": write_synthetic_feed(spark, 2_000)}, FREE_FORM_RULES)
    )


def test_large_quarantine_replay_bounds_partition_size(spark, output, monkeypatch):
    monkeypatch.setattr(tuning, "COSTLY_ROWS_PER_TASK", 500)
    feed_df = write_synthetic_feed(spark, 1_000)
    store = FeedStore(spark, output)
    store.load({"shop": feed_df})
    store.replay(FREE_FORM_RULES)
    rows_per_file = [
        row["count"]
        for row in store.orders().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == feed_df.count()
    assert max(rows_per_file) <= 500 + feed_df.rdd.getNumPartitions()


@pytest.mark.parametrize("configured, inside", [("64m", str(4 * 2**20)), ("1m", "1m")])
def test_small_splits_only_lowers_split_size_and_restores_config_on_failure(
    spark, configure, configured, inside
):
    configure(tuning.SPLIT_BYTES, configured)
    with pytest.raises(InterruptedError), tuning.small_splits(spark):
        assert spark.conf.get(tuning.SPLIT_BYTES) == inside
        raise InterruptedError("stopped by the test")
    assert spark.conf.get(tuning.SPLIT_BYTES) == configured


@pytest.mark.parametrize(
    "configured, inside",
    [(["2", "64m"], ["10", str(16 * 2**20)]), (["50", "1m"], ["50", "1m"])],
)
def test_shuffle_partition_size_only_shrinks_and_is_restored_on_failure(
    spark, configure, configured, inside
):
    keys = tuning.SHUFFLE_PARTITIONS, tuning.PARTITION_BYTES
    for key, value in zip(keys, configured):
        configure(key, value)
    with pytest.raises(InterruptedError), tuning.small_shuffle_partitions(
        spark.range(0, 20, 1, 20)
    ):
        assert [spark.conf.get(key) for key in keys] == inside
        raise InterruptedError("stopped by the test")
    assert [spark.conf.get(key) for key in keys] == configured
