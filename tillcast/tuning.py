"""Spark performance tuning helpers. None of them affects query results."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, spark_partition_id

from tillcast.session import is_local

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# At tens of microseconds per row, this is about a minute of work per task.
COSTLY_ROWS_PER_TASK = 2_000_000
# Parquet stores an order line in under ten bytes, so a default-sized split holds over ten million rows.
SMALL_SPLIT_BYTES = 4 * 2**20
# Shuffle data is compressed, so a partition takes several times this size in an aggregation's hash table.
SMALL_PARTITION_BYTES = 16 * 2**20
# More tasks per input split would only produce tiny tasks and small files.
_TASKS_PER_SPLIT = 8
_MERGE_GROUPS = 256


def prevent_filter_pushdown(rows: DataFrame, column: str) -> DataFrame:
    """Prevent filter pushdown so that downstream filters do not re-evaluate an expensive column.

    Catalyst pushes a filter below a projection by inlining the expressions it references, which
    reparses every value for each filter. It does not push a filter on a generator's output below the generator.
    """
    return rows.withColumn(column, explode(array(column)))


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input splits than the cluster has cores. Larger scans are not shuffled."""
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(num_cores, num_splits * _TASKS_PER_SPLIT))
        if 0 < num_splits < num_cores
        else rows
    )


def repartition_if_oversized(rows: DataFrame) -> DataFrame:
    """Repartition only if some partition has too many rows for expensive per-row processing.

    This eagerly runs a job to count the rows, which reads no columns for a plain Parquet scan.
    """
    if rows.isStreaming:
        return rows
    partition_counts_df = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if (max_partition_rows or 0) <= COSTLY_ROWS_PER_TASK:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(num_cores, math.ceil(total_rows / COSTLY_ROWS_PER_TASK))
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size, which shortens tasks without a shuffle.

    Parquet row groups are never split, so large ones still need :func:`repartition_if_oversized`.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SMALL_SPLIT_BYTES
    ):
        yield
        return
    original_split_bytes = spark.conf.get(SPLIT_BYTES)
    spark.conf.set(SPLIT_BYTES, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_BYTES, original_split_bytes)


@contextmanager
def small_shuffle_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure the session to use small shuffle partitions, scaling their number with ``rows``.

    Adaptive query execution (AQE) never splits a large aggregation partition, so use at least one shuffle
    partition per two input splits of ``rows``. AQE may still coalesce them, up to a small advisory size.
    """
    spark, overrides = rows.sparkSession, {}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if int(spark.conf.get(SHUFFLE_PARTITIONS)) < (
        min_partitions := rows.rdd.getNumPartitions() // 2
    ):
        overrides[SHUFFLE_PARTITIONS] = min_partitions
    if parse_bytes(spark.conf.get(PARTITION_BYTES)) > SMALL_PARTITION_BYTES:
        overrides[PARTITION_BYTES] = SMALL_PARTITION_BYTES
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, capped at the core count in local mode."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def repartition_by_series(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by the series keys into a fixed number of partitions.

    Window functions need this shuffle anyway. AQE would size the partitions by the bytes in ``totals``,
    leaving most cores idle while a few tasks expand the totals into many more, much wider rows.
    """
    return (
        totals.repartition(get_shuffle_partitions(totals.sparkSession), *keys)
        if keys
        else totals
    )


def with_merge_group(rows: DataFrame) -> DataFrame:
    """Add a ``merge_group`` column that buckets partitions for two-level aggregation.

    A very large scan has too many partitions for one reducer to merge all their partial aggregates. The group
    depends only on the partition ID, so a retried task sends its partial aggregate to the same reducer.
    """
    return rows.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results by name."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
