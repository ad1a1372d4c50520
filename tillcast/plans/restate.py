"""Incrementally apply new, late and redelivered exports to the stored daily, weekly and product summaries.

A load is first written to a journal of signed order lines: +1 for each inserted line, -1 for each line of
a superseded delivery. Orders and reports are updated from that journal, each at most once, so a load can
be retried after a failure at any point. Earlier files are never reparsed. Sums are adjusted by the
journal's deltas, and distinct order counts by the IDs it adds to or removes from a day or product.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    lit,
    octet_length,
    zeroifnull,
)

from tillcast.functions.dates import week_end, week_start
from tillcast.operators.ranking import rank_large_table, rank_small_table
from tillcast.operators.totals import sum_money, sum_quantity
from tillcast.plans.incremental import apply_deliveries
from tillcast.sources.exports import BROADCAST_BYTES
from tillcast.sources.rules import DEFAULT_RULES, LoadError, LoadRules
from tillcast.storage.scratch import materialize_with_metrics
from tillcast.storage.table import LoadId, Table
from tillcast.tuning import run_concurrently

# Maps each report to its key column.
REPORT_KEYS = {
    "daily_summary": "event_time",
    "weekly_summary": "week_start",
    "product_summary": "product",
}
_REPORT_METRICS = ("revenue", "quantity", "orders")
_ROW_OVERHEAD_BYTES = 64


def restate_reports(
    files_df: DataFrame,
    lines_df: DataFrame,
    output_dir: str,
    load_id: LoadId,
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Apply a load of deliveries to the orders and reports in ``output_dir`` and return the stored reports.

    Only the latest delivery of each export is counted. The reports have an extra ``line_count`` column,
    used to detect and delete rows that have no order lines left.
    """
    spark = files_df.sparkSession
    journal = Table(spark, f"{output_dir}/journal")
    tables = _report_tables(spark, output_dir)
    for started_load in journal.loads():
        if started_load != load_id and not all(
            table.contains(started_load) for table in tables.values()
        ):
            raise LoadError(
                f"{started_load} was stopped halfway and has to be applied again first"
            )

    def write_journal(inserts_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
        changes_df = inserts_df.withColumn("sign", lit(1)).unionByName(
            deletes_df.withColumn("sign", lit(-1))
        )
        return journal.replace(changes_df, load_id).filter("sign > 0").drop("sign")

    def update_report(name: str, changes_df: DataFrame, orders_df: DataFrame) -> None:
        tables[name].replace(
            _apply_report_changes(
                tables[name], REPORT_KEYS[name], changes_df, orders_df
            ),
            load_id,
        )

    if pending := [
        name for name, table in tables.items() if not table.contains(load_id)
    ]:
        orders_df = apply_deliveries(
            files_df, lines_df, output_dir, rules, write_journal
        ).read()
        run_concurrently(
            spark,
            {
                name: partial(update_report, name, journal.read(), orders_df)
                for name in pending
            },
        )
    return {name: table.read() for name, table in tables.items()}


def compare_reports(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    """Diff two report snapshots, labeling each row ``inserted``, ``removed``, ``kept`` or ``restated``."""

    def union_reports(snapshot: dict[str, DataFrame], suffix: str) -> DataFrame:
        metric_exprs = [
            f"total_{metric} AS {metric}_{suffix}" for metric in _REPORT_METRICS
        ]
        labeled_dfs = (
            snapshot[name].selectExpr(
                f"'{name}' AS report", f"string({key}) AS report_key", *metric_exprs
            )
            for name, key in REPORT_KEYS.items()
        )
        return reduce(DataFrame.union, labeled_dfs)

    is_unchanged = " AND ".join(
        f"{metric}_before = {metric}_after" for metric in _REPORT_METRICS
    )
    action_expr = f"""CASE WHEN orders_before IS NULL THEN 'inserted' WHEN orders_after IS NULL THEN 'removed'
                      WHEN {is_unchanged} THEN 'kept' ELSE 'restated' END AS action"""
    joined_df = union_reports(before, "before").join(
        union_reports(after, "after"), ["report", "report_key"], "full"
    )
    metric_cols = (
        f"{metric}_{suffix}"
        for metric in _REPORT_METRICS
        for suffix in ("before", "after")
    )
    return joined_df.selectExpr("report", "report_key", action_expr, *metric_cols)


def _report_tables(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    return {name: Table(spark, f"{output_dir}/{name}") for name in REPORT_KEYS}


def _apply_report_changes(
    report_table: Table, key: str, changes_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return the report with the journal's deltas applied. ``orders_df`` must already include the load."""
    deltas_df = changes_df.withColumn(
        "week_start", week_start("event_time")
    ).selectExpr(
        key,
        "if(sign > 0, revenue, -revenue) AS total_revenue",
        "if(sign > 0, quantity, -quantity) AS total_quantity",
        "if(order_id IS NULL, 0, sign) AS total_orders",
        "sign AS line_count",
    )
    # The weekly report counts lines with a non-null order ID; the others count distinct IDs.
    dfs = (
        [deltas_df]
        if key == "week_start"
        else [
            deltas_df.drop("total_orders"),
            _distinct_id_changes(key, changes_df, orders_df),
        ]
    )
    if report_table.exists():
        dfs.append(report_table.read())
    totals_df = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        .groupBy(key)
        .agg(
            sum_money("total_revenue").alias("total_revenue"),
            sum_quantity("total_quantity").alias("total_quantity"),
            zeroifnull(F.sum("total_orders")).alias("total_orders"),
            F.sum("line_count").alias("line_count"),
        )
        .filter("line_count > 0")
    )
    if key == "week_start":
        return totals_df.withColumn("week_end", week_end(key))
    return (
        rank_large_table(totals_df, desc("total_revenue"), key)
        if key == "product"
        else rank_small_table(totals_df, desc(key))
    )


def _distinct_id_changes(
    key: str, changes_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return distinct-count deltas: +1 for each order ID new to a key, -1 for each with no lines left under it."""
    join_keys = [key, "order_id"]
    net_changes_df, metrics = materialize_with_metrics(
        changes_df.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0"),
        size=zeroifnull(
            F.sum(octet_length(concat_ws("", *join_keys)) + _ROW_OVERHEAD_BYTES)
        ),
        lowest=F.min(key),
        highest=F.max(key),
    )
    changed_keys_df = (
        broadcast(net_changes_df)
        if metrics["size"] <= BROADCAST_BYTES
        else net_changes_df
    )
    orders_in_range_df = orders_df.filter(
        col(key).between(metrics["lowest"], metrics["highest"])
    )
    line_counts_df = (
        orders_in_range_df.join(changed_keys_df, join_keys, "semi")
        .groupBy(*join_keys)
        .count()
    )
    delta_expr = "CASE WHEN count IS NULL THEN -1 WHEN count = net THEN 1 ELSE 0 END AS total_orders"
    return net_changes_df.join(line_counts_df, join_keys, "left").selectExpr(
        key, delta_expr
    )
