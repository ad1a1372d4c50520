"""Streaming ingestion of export files as they are delivered."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.plans.load import OrderStore
from tillcast.sources.exports import open_deliveries
from tillcast.sources.rules import DEFAULT_RULES, LoadRules
from tillcast.storage.scratch import materialize
from tillcast.streaming.runner import start_stream


def start_ingest_stream(
    deliveries: DataFrame,
    read_lines: Callable[[SparkSession], DataFrame],
    output: str,
    rules: LoadRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each delivery's orders and rejected lines to the :class:`OrderStore` under ``output``.

    ``read_lines`` is called for every micro-batch, so it picks up lines added since the stream started. A
    file's lines must be written before it appears in ``deliveries``. Each file is loaded exactly once, even
    if its micro-batch is replayed, it is listed again, or a batch job has already stored it.
    """

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        store = OrderStore(files.sparkSession, output)
        new_files = materialize(store.not_yet_loaded(files.dropDuplicates(["file_id"])))
        store.append(open_deliveries(new_files, read_lines(files.sparkSession), rules))

    return start_stream(deliveries, output, load_batch, "append", interval)
