"""Streaming queries over the input tables. Each processes all available data and returns its output table.

Rerunning a query with the same ``output`` resumes the stream and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.load import OrderStore
from tillcast.queries.common import to_query_result
from tillcast.sources.channels import unify_feeds
from tillcast.sources.inputs import read_feeds, read_ledger, read_table
from tillcast.storage.results import read_stored_table
from tillcast.storage.scratch import resolve_output_path
from tillcast.streaming import reports
from tillcast.streaming.forecasts import start_forecast_stream
from tillcast.streaming.ingest import start_ingest_stream


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest export files into the orders and quarantine tables as they arrive."""
    output = resolve_output_path(spark, output, "orders")
    deliveries = read_table(spark, data_dir, "export_files", streaming=True)
    query = start_ingest_stream(
        deliveries,
        lambda session: read_table(session, data_dir, "export_lines"),
        output,
    )
    query.awaitTermination()
    return to_query_result(OrderStore(spark, output).orders())


def stream_channel_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unify the three streaming feeds and maintain daily totals per channel."""
    output = resolve_output_path(spark, output, "channel_days")
    orders = unify_feeds(read_feeds(spark, data_dir, streaming=True))
    reports.start_daily_channel_stream(orders, output).awaitTermination()
    return to_query_result(read_stored_table(spark, output))


def stream_daily_revenue_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the day-over-day revenue report, correcting it for late-arriving order lines."""
    output = resolve_output_path(spark, output, "revenue_change")
    reports.start_revenue_change_stream(
        read_ledger(spark, data_dir, streaming=True), output
    ).awaitTermination()
    return to_query_result(read_stored_table(spark, output))


def stream_product_weekly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly totals per product, with a count of order lines that arrived after the week ended."""
    output = resolve_output_path(spark, output, "product_weeks")
    reports.start_weekly_product_stream(
        read_ledger(spark, data_dir, streaming=True), output
    ).awaitTermination()
    return to_query_result(read_stored_table(spark, output))


def stream_product_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain revenue, units and an exact distinct order count per product."""
    output = resolve_output_path(spark, output, "product_summary")
    reports.start_product_summary_stream(
        read_ledger(spark, data_dir, streaming=True), output
    ).awaitTermination()
    return to_query_result(read_stored_table(spark, output))


def stream_product_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a next-day revenue forecast and an exponential moving average per product."""
    output = resolve_output_path(spark, output, "product_forecasts")
    start_forecast_stream(
        read_ledger(spark, data_dir, streaming=True), "product", output
    ).awaitTermination()
    return read_stored_table(spark, f"{output}/forecasts")
