"""Shared helpers for configuring and starting streaming queries.

Each query checkpoints to ``_checkpoint`` under its output path, so restarting it with the same path
resumes it. No query uses a watermark: an order counts toward its event date however late it arrives.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.tuning import SHUFFLE_PARTITIONS, get_shuffle_partitions

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint each batch's changelog instead of a snapshot, and skip the per-key lookup that row counts require.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = threading.Lock()


def start_stream(
    df: DataFrame,
    output_path: str,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handle_batch``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all
    available data and then stops.
    """
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(handle_batch).start()


@contextmanager
def state_sized(spark: SparkSession, grows: bool) -> Iterator[None]:
    """Temporarily configure the state store for queries started in this context.

    Set ``grows`` if the state grows with the number of products or orders. This selects RocksDB, unless the
    session specifies another provider, because the default provider keeps all state on the heap. In local mode,
    the number of state partitions is capped at the core count. A query copies these settings from the session
    when it starts, so the original values are restored on exit.
    """
    with _conf_lock:
        overrides = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
        if grows:
            overrides |= {
                key: spark.conf.get(key, default)
                for key, default in _ROCKSDB_STATE_STORE_CONF.items()
            }
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            _apply_spark_conf(spark, overrides)
            yield
        finally:
            _apply_spark_conf(spark, original_conf)


def _apply_spark_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
