"""Data quality audits for export ingestion and order counting."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, when

from tillcast.functions.amounts import remove_thousands_commas
from tillcast.functions.dates import is_ambiguous_date, swap_day_and_month
from tillcast.operators.totals import sum_money
from tillcast.sources.exports import Exports, parse_lines
from tillcast.sources.rules import REPAIR_MODES

_LINE_METRICS = {
    "line_count": "count(*)",
    "skipped_lines": "count_if(outcome = 'skipped')",
    "rejected_lines": "count_if(outcome = 'rejected')",
    "loaded_lines": "count_if(outcome = 'loaded')",
    "repaired_lines": "count_if(outcome = 'loaded' AND status = 'repaired')",
    "defaulted_quantities": "count_if(outcome = 'loaded' AND quantity_defaulted)",
    "lines_without_id": "count_if(outcome = 'loaded' AND order_id IS NULL)",
    "loaded_revenue": "coalesce(sum(revenue) FILTER (WHERE outcome = 'loaded'), 0)",
}
_COMPARISON_METRICS = (
    "rejected_lines",
    "loaded_lines",
    "repaired_lines",
    "loaded_revenue",
)


def audit_exports(exports: Exports) -> DataFrame:
    """Count the skipped, rejected and loaded lines in each file, along with the repairs applied."""
    metrics = (expr(f"{sql} AS {name}") for name, sql in _LINE_METRICS.items())
    file_metrics_df = parse_lines(exports).groupBy("file_id").agg(*metrics)
    return exports.layouts.join(file_metrics_df, "file_id", "left").selectExpr(
        "file_id",
        "source",
        *(f"coalesce({name}, 0) AS {name}" for name in _LINE_METRICS),
    )


def compare_repair_modes(exports: Exports) -> DataFrame:
    """Compare, per channel, what each thousands-separator repair mode would load and reject.

    Only lines with a thousands separator are parsed once per mode. All other lines are parsed once and
    counted for every mode.
    """
    text = col("line_text")
    modes = list(REPAIR_MODES)
    mode_groups = when(remove_thousands_commas(text) == text, lit([modes])).otherwise(
        lit([[mode] for mode in modes])
    )
    exploded_exports = replace(
        exports, lines=exports.lines.withColumn("modes", explode(mode_groups))
    )
    return (
        parse_lines(exploded_exports, repair=col("modes")[0])
        .withColumn("repair", explode("modes"))
        .groupBy("source", "repair")
        .agg(
            *(expr(f"{_LINE_METRICS[name]} AS {name}") for name in _COMPARISON_METRICS)
        )
    )


def ambiguous_date_exposure(parsed_df: DataFrame) -> DataFrame:
    """Compute, per channel and day, the revenue that would change date if day and month were swapped.

    ``parsed_df`` must contain valid order lines and include the ``raw_time`` column.
    """
    event_date = col("event_time")
    daily_df = (
        parsed_df.withColumn(
            "ambiguous", is_ambiguous_date(event_date, col("raw_time"))
        )
        .groupBy("source", "event_time")
        .agg(
            swap_day_and_month(event_date).alias("day_first_date"),
            count_if("ambiguous").alias("line_count"),
            expr("sum(revenue) FILTER (WHERE ambiguous) AS ambiguous_revenue"),
            sum_money("revenue").alias("day_revenue"),
        )
    )
    return daily_df.filter("line_count > 0")


def audit_order_counts(orders: DataFrame) -> DataFrame:
    """Reconcile daily counts of lines, lines with an id and distinct ids, and report the impact of duplicates.

    Order ids and duplicate groups are aggregated separately and combined only as daily totals, so no task
    holds a hash table of both. Both branches pre-aggregate before the shuffle, so neither a heavily
    duplicated line nor a very large order causes skew.
    """
    order_ids_df = orders.groupBy("event_time", "order_id").agg(
        count("*").alias("lines"),
        # Compare the few channel names by hash, since min() on a string would force a sort-based aggregation.
        expr(
            "order_id IS NOT NULL AND min(xxhash64(source)) != max(xxhash64(source)) AS shared"
        ),
    )
    duplicates_df = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("event_time", "order_id", "source", "product", "price", "quantity")
        .agg(expr("count(*) - 1 AS surplus"))
        .filter("surplus > 0")
        # Cast the duplicated quantity to a narrower decimal first, so multiplying by price does not lose scale.
        .selectExpr(
            "event_time",
            "surplus",
            "price * CAST(quantity * surplus AS decimal(19, 3)) AS surplus_revenue",
        )
    )
    grouped_by_day = order_ids_df.unionByName(
        duplicates_df, allowMissingColumns=True
    ).groupBy("event_time")
    return grouped_by_day.agg(
        F.sum("lines").alias("line_count"),
        expr("sum(if(order_id IS NULL, 0, lines)) AS lines_with_id"),
        count("order_id").alias("distinct_ids"),
        count_if("shared").alias("shared_ids"),
        expr("coalesce(sum(surplus), 0) AS repeated_lines"),
        expr("coalesce(sum(surplus_revenue), 0) AS repeated_revenue"),
    )
