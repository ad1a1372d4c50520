"""Incremental update queries. Each runs an initial load and then applies the remaining input as an update."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, lit, row_number, to_date

from tillcast.operators.totals import DAILY_MEASURES, daily_totals, aggregate_sales
from tillcast.plans import restate
from tillcast.plans.incremental import (
    EXPORT_KEYS,
    apply_deliveries,
    merge_daily_totals,
    refresh_features,
)
from tillcast.plans.replay import FeedStore
from tillcast.queries.common import PRODUCT_KEYS, to_query_result
from tillcast.sources.inputs import (
    read_exports,
    read_feeds,
    read_ledger,
    read_reseller_feed,
)
from tillcast.sources.rules import LoadRules
from tillcast.storage.scratch import materialize, resolve_output_path
from tillcast.storage.table import LoadId

NEW_LOAD_DAYS = 30
_OLD, _NEW = LoadId("old"), LoadId("new")


def _is_recent(rows: DataFrame, timestamp_col: str) -> Column:
    """Return a predicate for rows whose ``timestamp_col`` falls in the 30 days ending on its maximum date."""
    max_date = rows.agg(to_date(F.max(timestamp_col))).first()[0] or datetime.date.max
    return col(timestamp_col) >= date_sub(lit(max_date), NEW_LOAD_DAYS - 1).cast(
        "timestamp_ntz"
    )


def _old_and_new_totals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return daily product totals separately for lines loaded before and during the ledger's last 30 days."""
    ledger = read_ledger(spark, data_dir)
    is_new = _is_recent(ledger, "loaded_at")
    return daily_totals(ledger.filter(~is_new), PRODUCT_KEYS), daily_totals(
        ledger.filter(is_new), PRODUCT_KEYS
    )


def merge_late_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest load into the stored daily product totals and report the merge action for each row."""
    output = resolve_output_path(spark, output, "daily_totals")
    old_totals, new_totals = _old_and_new_totals(spark, data_dir)
    merge_daily_totals(old_totals, PRODUCT_KEYS, output, _OLD)
    merged = merge_daily_totals(new_totals, PRODUCT_KEYS, output, _NEW).read()
    action = f"""CASE WHEN last_load = '{_OLD.name}' THEN 'kept'
                      WHEN first_load = '{_NEW.name}' THEN 'inserted' ELSE 'updated' END AS action"""
    return to_query_result(merged, "product", "date", *DAILY_MEASURES, action)


def refresh_product_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored product feature table with the latest load and report the action for each product."""
    output = resolve_output_path(spark, output, "product_features")
    old_totals, new_totals = _old_and_new_totals(spark, data_dir)
    before = refresh_features(old_totals, "product", output, _OLD).read()
    after = refresh_features(new_totals, "product", output, _NEW).read()
    product_stats = after.groupBy("product", "last_load").agg(
        expr("count(*) AS rows_after"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("sum(daily_revenue) AS filled_revenue"),
        expr("max_by(rolling_mean_revenue_14, date) AS rolling_mean_revenue_14"),
        expr("max_by(ema_revenue_7, date) AS ema_revenue_7"),
    )
    action = f"""CASE WHEN last_load = '{_OLD.name}' THEN 'kept'
                      WHEN count IS NULL THEN 'inserted' ELSE 'refreshed' END AS action"""
    joined = product_stats.join(before.groupBy("product").count(), "product", "left")
    return to_query_result(
        joined,
        "product",
        action,
        "coalesce(count, 0) AS rows_before",
        *product_stats.columns[2:],
    )


def replace_resent_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each export's first delivery, apply the redeliveries, and summarize the final stored lines."""
    output = resolve_output_path(spark, output, "latest_exports")
    files, lines = read_exports(spark, data_dir)
    exports = files.groupBy(*EXPORT_KEYS).agg(
        expr("min((received_at, file_id)) AS first"),
        expr("max((received_at, file_id)) AS latest"),
        expr("count(*) AS deliveries"),
    )
    exports = materialize(exports)
    first_deliveries = exports.select(*EXPORT_KEYS, "first.*")
    before = apply_deliveries(first_deliveries, lines, output).read()
    after = apply_deliveries(
        files.join(first_deliveries, "file_id", "anti"), lines, output
    ).read()
    return to_query_result(
        exports.join(aggregate_sales(after, EXPORT_KEYS), EXPORT_KEYS, "left").join(
            before.groupBy(*EXPORT_KEYS).count(), EXPORT_KEYS, "left"
        ),
        *EXPORT_KEYS,
        "latest.file_id",
        "deliveries",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(total_revenue, 0) AS total_revenue",
        "if(deliveries > 1, coalesce(count, 0), 0) AS replaced_lines",
    )


def restate_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all resent files and the last 30 days' new files to the stored reports, and compare before and after."""
    output = resolve_output_path(spark, output, "restated_reports")
    files, lines = read_exports(spark, data_dir)
    is_resent = (
        row_number().over(
            Window.partitionBy(*EXPORT_KEYS).orderBy("received_at", "file_id")
        )
        > 1
    )
    files = files.withColumn("is_new", is_resent | _is_recent(files, "received_at"))
    before = restate.restate_reports(files.filter("NOT is_new"), lines, output, _OLD)
    after = restate.restate_reports(files.filter("is_new"), lines, output, _NEW)
    return to_query_result(restate.compare_reports(before, after))


def replay_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all feeds, reprocess quarantined rows with free-form date parsing, and summarize all rows by outcome."""
    store = FeedStore(spark, resolve_output_path(spark, output, "feed_orders"))
    store.load(
        {**read_feeds(spark, data_dir), "reseller": read_reseller_feed(spark, data_dir)}
    )
    store.replay(LoadRules(free_form_dates=True))
    rejected = store.quarantine().selectExpr("source", "reason AS outcome", "revenue")
    grouped = (
        store.orders()
        .unionByName(rejected, allowMissingColumns=True)
        .groupBy("source", "outcome", "event_time")
    )
    return to_query_result(
        grouped.agg(
            count("*").alias("line_count"), F.sum("revenue").alias("total_revenue")
        )
    )
