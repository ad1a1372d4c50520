"""Skew-safe row numbering for groups of any size, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
    rank: str,
    total: str,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, sorted by ``order_cols``, and the group size ``total``.

    ``block`` splits a group into contiguous ranges and must be non-decreasing in ``order_cols``. Blocks are
    sorted independently, and only their row counts are combined per group. Null keys form their own group.
    """
    blocked_df = df.withColumn("block", block)
    block_keys = [*group_cols, "block"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(group_window.orderBy("block")) - col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias(total),
        )
    )
    rank_in_block = (
        row_number().over(Window.partitionBy("place").orderBy(*order_cols)) - 1
    )
    # A struct join key is null-safe and lets the join reuse the window's shuffle.
    return (
        blocked_df.withColumn("place", struct(*block_keys))
        .withColumn(rank, rank_in_block)
        .join(
            offsets_df.select(struct(*block_keys).alias("place"), "before", total),
            "place",
        )
        .withColumn(rank, col(rank) + col("before"))
        .drop("place", "block", "before")
    )
