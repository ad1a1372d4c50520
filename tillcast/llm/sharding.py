"""Stratified sharding of a training corpus that preserves the source distribution in every shard.

Rows are ordered by a seeded hash and ranked within their source. Sorting all rows by fractional rank
interleaves the sources evenly, so any contiguous range, and therefore every shard, contains them in
proportion. Both rankings are computed in blocks, and everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tillcast.llm.frames import named
from tillcast.llm.ranks import with_rank
from tillcast.storage.scratch import materialize


def assign_shards(
    docs_df: DataFrame,
    shards: int,
    stratum_col: str = "source",
    seed: int = 0,
    blocks: int = 4096,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (consecutive from 0 within a shard) to every row.

    Shard sizes differ by at most one row. Each task sorts roughly 1 / ``blocks`` of the rows, regardless
    of stratum size. All columns are shuffled with the rows, so select only the ones you need.

    Null is treated as its own stratum. Rows with a null or duplicate ``doc_id`` each get their own slot,
    with ties broken by the other columns. Empty input returns no rows, and some shards are empty if there
    are fewer rows than shards. The result depends on the seed but not on the input partitioning.
    """
    if shards < 1 or blocks < 1:
        raise ValueError("shards and blocks must be positive")
    rows_df = docs_df.drop("shard", "slot").select(
        struct("*").alias("row"), named(stratum_col).alias("stratum")
    )
    hashed_df = rows_df.withColumn(
        "draw",
        _hash_to_uniform(seed, coalesce(col("row.doc_id"), _hash_row(col("row")))),
    )
    ranked_df = with_rank(
        materialize(hashed_df.withColumn("tie", _hash_row(col("row")))),
        ["stratum"],
        floor(col("draw") * blocks),
        ["draw", "tie"],
        rank="rank",
        total="stratum_rows",
    )
    # Give each stratum its own offset; otherwise all single-row strata would land in the middle shard.
    fractional_rank = (col("rank") + _hash_to_uniform(seed, col("stratum"))) / col(
        "stratum_rows"
    )
    interleaved_df = with_rank(
        materialize(
            ranked_df.select("row", "stratum", fractional_rank.alias("fraction"))
        ),
        [],
        floor(col("fraction") * blocks),
        ["fraction", "stratum"],
        rank="position",
        total="total",
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"int(position * {shards:d} div total)")
    )
    slot = expr(f"position - (shard * total + {shards - 1:d}) div {shards:d}")
    return sharded_df.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_to_uniform(seed: int, value: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(2**53)


def _hash_row(row: Column) -> Column:
    return xxhash64(to_json(row))
