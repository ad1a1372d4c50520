"""Incremental updates that apply a new load to stored tables without rereading earlier order lines.

Each job writes only the partitions or keys affected by the load. Jobs are idempotent: rerunning the
same load, even after a partial failure, produces the same table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when

from tillcast.operators.features import build_features
from tillcast.operators.series import FILL_LIMIT, fill_gaps
from tillcast.operators.totals import combine_daily_totals, get_measure_columns
from tillcast.sources.exports import open_exports, parse_lines
from tillcast.sources.orders import ORDER_COLUMNS, filter_valid_orders
from tillcast.sources.rules import DEFAULT_RULES, LoadRules
from tillcast.storage.keyed import KeyedTable
from tillcast.storage.scratch import materialize, materialize_with_metrics
from tillcast.storage.table import LoadId, Table, partition_by_period

# Natural key of an export. Files with the same key are deliveries of the same export.
EXPORT_KEYS = ["source", "file_name"]


def merge_daily_totals(
    totals_df: DataFrame, keys: Sequence[str], path: str, load_id: LoadId
) -> Table:
    """Add a load's daily totals to the stored totals. Late-arriving lines count toward their event date.

    ``first_load`` and ``last_load`` record which load inserted a row and which last updated it.
    """
    dtypes = dict(totals_df.dtypes)

    def add_totals(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"CAST(coalesce(stored.{measure}, 0) + coalesce(new.{measure}, 0) AS {dtypes[measure]}) AS {measure}"
            for measure in get_measure_columns(totals_df)
        )
        return (
            stored_df.alias("stored")
            .join(new_df.alias("new"), [*keys, "date"], "full")
            .select(
                *keys,
                "date",
                *map(expr, sum_exprs),
                expr("coalesce(stored.first_load, new.first_load) AS first_load"),
                expr("coalesce(new.last_load, stored.last_load) AS last_load"),
            )
        )

    table = Table(totals_df.sparkSession, path, partition_by_period("date", "month"))
    table.merge(
        totals_df.withColumns(
            {"first_load": lit(load_id.name), "last_load": lit(load_id.name)}
        ),
        add_totals,
        load_id,
    )
    return table


def refresh_features(
    totals_df: DataFrame,
    key: str,
    path: str,
    load_id: LoadId,
    fill_limit: int = FILL_LIMIT,
) -> KeyedTable:
    """Recompute and upsert features for only the series that appear in a load's daily totals.

    A late-arriving line can fill a gap or move the start date, so each affected series is fully rebuilt.
    Its history comes from the observed rows of the feature table. ``last_load`` records the load that rebuilt it.
    """
    table = KeyedTable(totals_df.sparkSession, path)
    if table.contains(load_id):
        return table
    if table.exists():
        totals_df = materialize(totals_df)
        history_df = (
            table.read_matching(totals_df.select(key))
            .filter("fill = 'observed'")
            .select(*totals_df.columns)
        )
        totals_df = combine_daily_totals(history_df.union(totals_df), [key])
    features_df = build_features(fill_gaps(totals_df, [key], fill_limit), [key])
    table.upsert(features_df.withColumn("last_load", lit(load_id.name)), [key], load_id)
    return table


def _latest_deliveries(files_df: DataFrame, exports_table: Table) -> DataFrame:
    """Return the latest delivery of each export.

    ``is_given`` flags deliveries in ``files_df``; ``is_known`` flags exports already in ``exports_table``.
    """
    deliveries_df = files_df.selectExpr(
        *EXPORT_KEYS,
        "received_at",
        "file_id",
        "true AS is_given",
        "CAST(NULL AS date) AS first_received",
    )
    if exports_table.exists():
        deliveries_df = deliveries_df.unionByName(
            exports_table.read().withColumn("is_given", lit(False))
        )
    exports_df = deliveries_df.groupBy(*EXPORT_KEYS).agg(
        expr("max((received_at, file_id, is_given)) AS latest"),
        expr("coalesce(min(first_received), date(min(received_at))) AS first_received"),
        expr("count(first_received) > 0 AS is_known"),
    )
    return exports_df.select(*EXPORT_KEYS, "latest.*", "first_received", "is_known")


def apply_deliveries(
    files_df: DataFrame,
    lines_df: DataFrame,
    output_dir: str,
    rules: LoadRules = DEFAULT_RULES,
    write_journal: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> Table:
    """Update the ``orders`` table so that it holds only the latest delivery of each export.

    Deliveries may arrive out of order; the ``exports`` table tracks the latest of each. It is written
    first and the order changes are derived from it, so a retry after a failure completes the update.
    Orders are partitioned by the month their export was first received. A new export is appended,
    and a redelivered one rewrites only its own partition.

    Before the orders are updated, ``write_journal`` is called with the lines to insert and the lines to
    delete. It must return the lines to insert as it persisted them.
    """
    exports_table = Table(files_df.sparkSession, f"{output_dir}/exports")
    orders_table = Table(
        files_df.sparkSession,
        f"{output_dir}/orders",
        partition_by_period("first_received", "month"),
    )
    is_incoming = col("is_given")
    file_id = col("file_id")
    latest_df, metrics = materialize_with_metrics(
        _latest_deliveries(files_df, exports_table),
        partitions=collect_set(
            when(is_incoming & col("is_known"), expr(orders_table.label))
        ),
        lowest_id=F.min(when(is_incoming, file_id)),
        highest_id=F.max(when(is_incoming, file_id)),
    )
    exports_table.replace(latest_df.drop("is_given", "is_known"))

    incoming_df = latest_df.filter(is_incoming)
    candidate_lines_df = lines_df.filter(
        file_id.between(metrics["lowest_id"], metrics["highest_id"])
    )
    parsed_df = parse_lines(open_exports(incoming_df, candidate_lines_df, rules))
    new_df = filter_valid_orders(parsed_df).select(
        "file_id", "file_name", "first_received", *ORDER_COLUMNS
    )
    stored_df = (
        orders_table.read(metrics["partitions"])
        if orders_table.exists()
        else new_df.limit(0)
    )
    if write_journal:
        new_df = write_journal(new_df, stored_df.join(incoming_df, EXPORT_KEYS, "semi"))
    orders_table.replace_partitions(
        new_df.unionByName(stored_df.join(incoming_df, EXPORT_KEYS, "anti")),
        metrics["partitions"],
    )
    return orders_table
