"""Queries on the three raw channel feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tillcast.functions.dates import (
    day_key,
    combine_date_and_time,
    parse_date,
    parse_day_key,
)
from tillcast.functions.text import normalize_product
from tillcast.operators import audits
from tillcast.operators.ranking import rank_small_table
from tillcast.queries.common import to_query_result
from tillcast.sources.channels import parse_feeds, union_feeds, unify_feeds
from tillcast.sources.inputs import read_feeds, read_table
from tillcast.sources.orders import filter_valid_orders, with_amounts, with_event_time
from tillcast.sources.rules import LoadRules
from tillcast.tuning import prevent_filter_pushdown


def _count_raw_values(
    spark: SparkSession, data_dir: str, *raw_fields: str
) -> DataFrame:
    """Count lines per channel and raw value, so that each distinct value is parsed only once."""
    lines = union_feeds(read_feeds(spark, data_dir))
    return lines.groupBy("source", *raw_fields).agg(count("*").alias("line_count"))


def unify_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed to the common order line schema and union the results."""
    return to_query_result(unify_feeds(read_feeds(spark, data_dir)))


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised product name and line count for each raw product name."""
    product = normalize_product(col("raw_product")).alias("product")
    return _count_raw_values(spark, data_dir, "raw_product").select(
        "source", "raw_product", product, "line_count"
    )


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed amounts and line revenue for each pair of raw price and quantity."""
    amounts = with_amounts(
        _count_raw_values(spark, data_dir, "raw_price", "raw_quantity")
    )
    parsed_columns = "price", "quantity", "quantity_defaulted", "revenue"
    return to_query_result(
        amounts, "source", "raw_price", "raw_quantity", *parsed_columns, "line_count"
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamp, date and formatted day key for each raw time value."""
    return with_event_time(_count_raw_values(spark, data_dir, "raw_time")).select(
        "source",
        "raw_time",
        combine_date_and_time(col("event_time"), col("raw_time")).alias("parsed_at"),
        "event_time",
        day_key("event_time").alias("day_key"),
        "line_count",
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw time values with free-form parsing enabled and report whether each matches a listed format.

    ``read_as`` is ``listed``, ``free_form`` (a value that a default load rejects) or ``unreadable``.
    """
    parsed_times = with_event_time(
        _count_raw_values(spark, data_dir, "raw_time"), LoadRules(free_form_dates=True)
    )
    read_as = (
        when(isnull("event_time"), "unreadable")
        .when(isnull("listed"), "free_form")
        .otherwise("listed")
        .alias("read_as")
    )
    parsed_times = parsed_times.withColumn("listed", parse_date(col("raw_time")))
    return parsed_times.select(
        "source", "raw_time", "event_time", read_as, "line_count"
    )


def parse_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manual feed's time values strictly as day-first keys and rank the dates chronologically."""
    key_counts = (
        read_table(spark, data_dir, "manual_orders").groupBy("event_time").count()
    )
    parsed_keys = prevent_filter_pushdown(
        key_counts.withColumn("date", parse_day_key(col("event_time"))), "date"
    )
    daily_counts = (
        parsed_keys.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(day_key("date").alias("day_key"), F.sum("count").alias("line_count"))
    )
    return rank_small_table(daily_counts, "date")


def ambiguous_date_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue on ambiguous dates parsed as month-first, with the alternative day-first date."""
    return to_query_result(
        audits.ambiguous_date_exposure(
            filter_valid_orders(parse_feeds(read_feeds(spark, data_dir)))
        )
    )
