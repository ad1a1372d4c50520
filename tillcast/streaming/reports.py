"""Report tables maintained incrementally from a stream of unified order lines.

Spark keeps the running aggregates in state and emits the rows updated by each micro-batch. These are
cumulative totals rather than deltas, so writes are idempotent when a batch is replayed. Each stream maintains
one table at ``output_path``, which can be read with :func:`~tillcast.storage.results.read_stored_table`.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.dates import week_end, week_start
from tillcast.operators.reports import revenue_change
from tillcast.operators.totals import daily_totals, sum_revenue_and_quantity
from tillcast.storage.keyed import KeyedTable, repartition_by_key_range
from tillcast.storage.table import Table
from tillcast.streaming.runner import start_stream, state_sized


def _start_upsert_stream(
    df: DataFrame, keys: Sequence[str], output_path: str, every: str | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, output_path).upsert(
            repartition_by_key_range(batch_df, keys), keys
        )

    return start_stream(df, output_path, upsert_batch, "update", every)


def start_daily_channel_stream(
    orders: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the order line count, revenue and units per channel and day."""
    daily_df = daily_totals(orders, ["source"])
    with state_sized(orders.sparkSession, grows=False):
        return _start_upsert_stream(daily_df, ["source", "date"], output_path, every)


def start_revenue_change_stream(
    orders: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the day-over-day revenue report.

    A late-arriving order line also affects the next observed day. The report has only one row per day,
    so each micro-batch recomputes it from the complete state.
    """

    def overwrite_report(batch_df: DataFrame, _batch_id: int) -> None:
        Table(batch_df.sparkSession, output_path).replace(
            revenue_change(batch_df).drop("previous_date")
        )

    daily_df = daily_totals(orders).select("date", "daily_revenue")
    with state_sized(orders.sparkSession, grows=False):
        return start_stream(daily_df, output_path, overwrite_report, "complete", every)


def start_weekly_product_stream(
    ledger: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts weekly totals per product, including a count of late-arriving order lines.

    A line is late if its ``loaded_at`` date is after the end of its event-time week.
    """
    end_date = week_end("event_time")
    weekly_df = ledger.groupBy(
        "product",
        week_start("event_time").alias("week_start"),
        end_date.alias("week_end"),
    ).agg(
        count("order_id").alias("total_orders"),
        *sum_revenue_and_quantity(),
        count_if(to_date("loaded_at") > end_date).alias("late_lines"),
    )
    with state_sized(ledger.sparkSession, grows=True):
        return _start_upsert_stream(
            weekly_df, ["product", "week_start"], output_path, every
        )


def _deduplicate_product_orders(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on ``product`` and ``order_id``, both of which must be non-null.

    Streaming ``distinct`` shuffles without partial aggregation, so each Arrow batch is deduplicated map-side
    first. Otherwise, all duplicates of a hot key would go to one task. Each batch is emitted grouped by product
    and sorted by product name length, because shuffle data compresses better when similar rows are adjacent.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = (
                pa.table(batch)
                .group_by("product", use_threads=False)
                .aggregate([("order_id", "distinct")])
            )
            yield from products.take(
                pc.sort_indices(pc.binary_length(products["product"]))
            ).to_batches()

    ids_df = df.mapInArrow(
        deduplicate_batches,
        df.select("product", array("order_id").alias("order_id_distinct")).schema,
    )
    return ids_df.select(
        "product", explode("order_id_distinct").alias("order_id")
    ).distinct()


def start_product_summary_stream(
    orders: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts revenue, units and the exact distinct order count per product.

    Structured Streaming does not support distinct aggregations, so deduplicated ``(product, order_id)`` pairs
    are unioned with the order lines, and each pair counts as one order. The deduplication state is keyed by
    both columns, which avoids skew from best-selling products.
    """
    distinct_orders_df = _deduplicate_product_orders(
        orders.select("product", "order_id").dropna()
    )
    summary_df = (
        orders.select("product", "revenue", "quantity")
        .unionByName(distinct_orders_df, allowMissingColumns=True)
        .groupBy("product")
        .agg(*sum_revenue_and_quantity(), count("order_id").alias("total_orders"))
    )
    with state_sized(orders.sparkSession, grows=True):
        return _start_upsert_stream(summary_df, ["product"], output_path, every)
