"""Ranking operators that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillcast.storage.scratch import materialize, materialize_with_metrics

MAX_SINGLE_TASK_ROWS = 500_000


def rank_small_table(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``position`` to a table that is known to be small, such as one with a row per day."""
    return df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def rank_large_table(
    df: DataFrame, *order_by: Column | str, single_task_rows: int = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Add a 1-based ``position`` to a table of any size. ``order_by`` must not produce ties.

    A table with more than ``single_task_rows`` rows is range-partitioned and sorted. Each partition numbers
    its own rows and adds the row counts of the preceding partitions; only one offset per partition is broadcast.
    """
    df, metrics = materialize_with_metrics(df, rows_found=count("*"))
    if metrics["rows_found"] <= single_task_rows:
        return rank_small_table(df.coalesce(1), *order_by)

    # Range boundaries are sampled, so materialize to ensure both sides of the join see the same partitions.
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first + 1 AS _offset"
        )
    )
    return sorted_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, expr("_serial + _offset AS position")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key, with their ``position``.

    Spark limits each key to ``n`` rows before the shuffle, so a key may have any number of rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("position", row_number).filter(f"position <= {n:d}")
    return top_df.withColumn("position", expr("bigint(position)"))
