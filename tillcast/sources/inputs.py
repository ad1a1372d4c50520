"""Schemas and readers for the standard input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

SCHEMAS = {
    "order_ledger": (
        "order_id string, product string, price decimal(18,4), source string, "
        "quantity decimal(12,3), event_time date, loaded_at timestamp_ntz"
    ),
    "storefront_orders": (
        "order_id bigint, product_name string, unit_price string, quantity string, "
        "created_at string, customer_id string"
    ),
    "marketplace_orders": (
        "id string, item string, cost string, qty string, event_time string, user_ref string"
    ),
    "manual_orders": "order_no bigint, product string, price string, units string, event_time string",
    "reseller_orders": "order_no bigint, product string, price string, qty string, ordered_at string, note string",
    "export_files": "file_id bigint, source string, file_name string, received_at timestamp_ntz",
    "export_lines": "file_id bigint, line_no bigint, line_text string",
}
CHANNELS = ("storefront", "marketplace", "manual")

# Process a backlog in micro-batches of this size, so that an interruption loses little work.
STREAM_BATCH_BYTES = 64 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, streaming: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, as a batch or as a file stream."""
    if not streaming:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # The file stream source accepts a single file only as a glob, so wrap the name in braces.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", STREAM_BATCH_BYTES
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_ledger(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the ledger as unified order lines, plus ``loaded_at``."""
    ledger = read_table(spark, data_dir, "order_ledger", streaming)
    return ledger.withColumn("revenue", expr("price * quantity"))


def read_feeds(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> dict[str, DataFrame]:
    """Read each channel's raw feed, keyed by channel name."""
    return {
        channel: read_table(spark, data_dir, f"{channel}_orders", streaming)
        for channel in CHANNELS
    }


def read_reseller_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reseller feed, renaming ``ordered_at`` to ``event_time`` so that loaders recognize it."""
    return read_table(spark, data_dir, "reseller_orders").withColumnRenamed(
        "ordered_at", "event_time"
    )


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the list of delivered export files and their lines."""
    return read_table(spark, data_dir, "export_files"), read_table(
        spark, data_dir, "export_lines"
    )
