"""Next-day forecasts, updated incrementally from a stream of unified order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.projection import (
    forecast_next_day_baseline,
    aggregate_series_tails,
)
from tillcast.operators.series import FILL_LIMIT, fill_gaps
from tillcast.operators.totals import sum_money
from tillcast.storage.keyed import KeyedTable, repartition_by_key_range
from tillcast.storage.scratch import materialize
from tillcast.storage.table import LoadId
from tillcast.streaming.runner import start_stream


def start_forecast_stream(
    orders: DataFrame,
    key: str,
    output: str,
    fill_limit: int = FILL_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each series' next-day baseline and smoothed level in the keyed table ``forecasts``.

    Late-arriving data can change any day of a series, so its full history is kept as state in the table
    ``daily_totals``, clustered by series. Each micro-batch reads only the affected series, idempotently
    upserts only the changed days, and then recomputes the forecasts for those series.
    """
    day_keys = [key, "date"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = KeyedTable(batch_df.sparkSession, f"{output}/daily_totals")
        load_id = LoadId("stream", batch_id)
        daily = materialize(
            batch_df.groupBy(*day_keys).agg(sum_money("revenue").alias("daily_revenue"))
        )
        daily = daily.withColumn("changed", lit(True))
        if history.contains(load_id):
            daily = history.read_matching(daily.select(key))
        else:
            if history.exists():
                combined = daily.unionByName(
                    history.read_matching(daily.select(key)), allowMissingColumns=True
                )
                aggs = sum_money("daily_revenue").alias("daily_revenue"), bool_or(
                    "changed"
                ).alias("changed")
                daily = materialize(combined.groupBy(*day_keys).agg(*aggs))
            history.upsert(
                repartition_by_key_range(
                    daily.filter("changed").drop("changed"), day_keys
                ),
                day_keys,
                load_id,
            )
        forecasts = forecast_next_day_baseline(
            aggregate_series_tails(fill_gaps(daily, [key], fill_limit), [key]), [key]
        )
        KeyedTable(batch_df.sparkSession, f"{output}/forecasts").upsert(
            repartition_by_key_range(forecasts, [key]), [key]
        )

    # Column pruning inside foreachBatch does not reach the stream's scan, so select the columns here.
    return start_stream(
        orders.select(key, expr("event_time AS date"), "revenue"),
        output,
        process_batch,
        "append",
        interval,
    )
