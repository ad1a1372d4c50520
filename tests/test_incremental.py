"""Updates must end like a run over all rows, even if loads are repeated or stopped halfway."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.odd_tables import line, make_edge_case_feeds
from tillcast.operators import reports
from tillcast.operators.features import build_features
from tillcast.operators.series import daily_series
from tillcast.operators.totals import daily_totals, aggregate_sales
from tillcast.plans.incremental import (
    apply_deliveries,
    merge_daily_totals,
    refresh_features,
)
from tillcast.plans.replay import FeedStore
from tillcast.plans.restate import restate_reports
from tillcast.queries.updates import replay_quarantine
from tillcast.sources.exports import open_exports, parse_lines
from tillcast.sources.inputs import read_exports
from tillcast.sources.orders import ORDER_COLUMNS
from tillcast.sources.rules import LoadError, LoadRules
from tillcast.storage.table import LoadId

PRODUCT_KEYS = ["product"]
EXISTING_LINES = [
    line(day, 10 + day, product=product)
    for day in range(20, 90, 6)
    for product in ("lamp", "vase")
]
NEW = [
    line(86, 5),
    line(83, "0.0001", "0.001"),
    line(18, 7),
    line(88, 3, product="rug", order_id=None),
]
LATEST_FILES_FILTER = "file_id NOT IN (1, 2, 7, 8)"


def test_merge_is_idempotent_and_preserves_unaffected_partitions(
    orders, output, stop_before_commit
):
    def merge(rows, load_id):
        return merge_daily_totals(
            daily_totals(orders(rows), PRODUCT_KEYS),
            PRODUCT_KEYS,
            output,
            LoadId(load_id),
        )

    initial_folders = set(merge(EXISTING_LINES, "old").folders())
    stop_before_commit("output")
    with pytest.raises(InterruptedError):
        merge(NEW, "new")
    for rows, load_id in (
        (NEW, "new"),
        (NEW, "new"),
        (EXISTING_LINES, "old"),
        ([], "nothing"),
    ):
        table = merge(rows, load_id)
    assert_same_rows(
        table.read().drop("first_load", "last_load"),
        daily_totals(orders(EXISTING_LINES + NEW), PRODUCT_KEYS),
    )
    assert [
        path.rpartition("=")[2] for path in initial_folders & set(table.folders())
    ] == ["2024-02-01"]


def test_refresh_rebuilds_only_affected_products(orders, output, stop_before_commit):
    def refresh(rows, load_id):
        return refresh_features(
            daily_totals(orders(rows), PRODUCT_KEYS), "product", output, LoadId(load_id)
        )

    refresh(EXISTING_LINES, "old")
    stop_before_commit("output")
    with pytest.raises(InterruptedError):
        refresh(NEW, "new")
    refresh(NEW, "new")
    features = refresh(NEW, "new").read()
    assert_same_rows(
        features.drop("last_load"),
        build_features(
            daily_series(orders(EXISTING_LINES + NEW), PRODUCT_KEYS), PRODUCT_KEYS
        ),
    )
    assert dict(features.select("product", "last_load").collect()) == {
        "lamp": "new",
        "vase": "old",
        "rug": "new",
    }


@pytest.mark.parametrize(
    "groups", [[(1, 4, 5, 7, 8), (2, 6), (3, 9)], [(3, 6, 9), (4, 5), (1, 2, 7, 8)]]
)
def test_keeps_latest_deliveries_regardless_of_arrival_order(
    spark, odd_dir, output, stop_before_commit, groups
):
    files, lines = read_exports(spark, odd_dir)

    def apply_files(file_ids):
        return apply_deliveries(
            files.filter(col("file_id").isin(*file_ids)), lines, output
        )

    apply_files(groups[0])
    stop_before_commit("orders")
    with pytest.raises(InterruptedError):
        apply_files(groups[1])
    for group in (groups[1], groups[2], groups[0]):
        table = apply_files(group)
    expected = parse_lines(
        open_exports(files.filter(LATEST_FILES_FILTER), lines)
    ).filter("outcome = 'loaded'")
    assert_same_rows(
        table.read().select("file_id", *ORDER_COLUMNS),
        expected.select("file_id", *ORDER_COLUMNS),
    )


def test_new_export_is_appended_without_rewriting_month_partition(
    spark, odd_dir, output
):
    files, lines = read_exports(spark, odd_dir)
    initial_folders = set(
        apply_deliveries(files.filter("file_id = 1"), lines, output).folders()
    )
    assert initial_folders < set(
        apply_deliveries(files.filter("file_id = 4"), lines, output).folders()
    )


def test_refresh_writes_only_the_100_updated_products_out_of_10_000(orders, output):
    def refresh_and_count_rows(rows, load_id):
        refresh_features(
            daily_totals(orders(rows), PRODUCT_KEYS), "product", output, LoadId(load_id)
        )
        return sum(
            pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet")
        )

    assert (
        refresh_and_count_rows(
            [line(day, 5, product=f"p{n}") for n in range(10_000) for day in (0, 2)],
            "old",
        )
        == 30_000
    )
    assert (
        refresh_and_count_rows(
            [line(3, 7, product=f"p{n}") for n in range(0, 10_000, 100)], "new"
        )
        == 30_400
    )


@pytest.mark.parametrize("stopped_table", ["journal", "orders", "product_summary"])
def test_restated_reports_reflect_latest_deliveries(
    spark, odd_dir, output, stop_before_commit, stopped_table
):
    files, lines = read_exports(spark, odd_dir)
    file_ids_by_load = {"first": (1, 4, 7, 8), "resent": (3, 5, 6, 9), "outdated": (2,)}

    def restate(name):
        return restate_reports(
            files.filter(col("file_id").isin(*file_ids_by_load[name])),
            lines,
            output,
            LoadId(name),
        )

    restate("first")
    stop_before_commit(stopped_table)
    with pytest.raises(InterruptedError):
        restate("resent")
    if stopped_table != "journal":
        with pytest.raises(LoadError, match="stopped halfway"):
            restate("outdated")
    for name in ("resent", "resent", "outdated", "first"):
        stored_reports = restate(name)
    latest_orders = parse_lines(
        open_exports(files.filter(LATEST_FILES_FILTER), lines)
    ).filter("outcome = 'loaded'")
    expected = {
        "daily_summary": reports.daily_summary(
            aggregate_sales(latest_orders, ["event_time"])
        ),
        "weekly_summary": reports.weekly_summary(daily_totals(latest_orders)),
        "product_summary": reports.product_summary(
            aggregate_sales(latest_orders, PRODUCT_KEYS)
        ),
    }
    for name, report in expected.items():
        assert_same_rows(stored_reports[name].select(*report.columns), report)


def test_replay_moves_each_recovered_row_exactly_once(
    spark, output, stop_before_commit
):
    rows = [
        ("1", "2024-03-05"),
        ("2", "March 6th, 2024"),
        ("2", "March 6th, 2024"),
        ("3", "soon"),
        ("x", "20240307"),
    ]
    store = FeedStore(spark, output)
    lenient_rules = LoadRules(free_form_dates=True)
    store.load(
        {
            "shop": spark.createDataFrame(
                [("Lamp", *row) for row in rows], ["item", "cost", "date"]
            )
        }
    )
    initial_files = set(store.orders().inputFiles())
    stop_before_commit("feed_rows")
    with pytest.raises(InterruptedError):
        store.replay(lenient_rules)
    assert (store.orders().count(), store.quarantine().count()) == (1, 4)
    store.replay(lenient_rules)
    store.replay(lenient_rules)
    outcomes = sorted(
        (row.outcome, row.event_time.day) for row in store.orders().collect()
    )
    assert outcomes == [("loaded", 5), ("recovered", 6), ("recovered", 6)]
    quarantined = sorted(
        map(tuple, store.quarantine().select("reason", "raw_time", "revenue").collect())
    )
    assert quarantined == [("bad_date", "soon", 3), ("bad_price", "20240307", None)]
    assert initial_files < set(store.orders().inputFiles())


def test_replay_counts_match_input_row_counts(spark, odd_dir):
    counts = dict(
        replay_quarantine(spark, odd_dir).groupBy("source").sum("line_count").collect()
    )
    assert counts == {
        name.removesuffix("_orders"): len(rows)
        for name, rows in make_edge_case_feeds().items()
    }
