"""Tests that streaming results do not depend on arrival order, micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, column, run_sql
from tests.odd_tables import (
    append_parquet_file,
    line,
    make_edge_case_exports,
    make_edge_case_feeds,
    make_edge_case_ledger,
    write_tables,
)
from tillcast.plans.load import OrderStore
from tillcast.queries import exports, exports_sql, streams, streams_sql
from tillcast.sources.inputs import read_ledger
from tillcast.storage.table import Table
from tillcast.streaming.reports import (
    start_product_summary_stream,
    start_revenue_change_stream,
)

NUM_BATCHES = 3


def make_micro_batches() -> list[dict[str, list[tuple]]]:
    """Split the edge-case tables randomly into micro-batches, keeping each export file with all its lines."""
    tables = {"order_ledger": make_edge_case_ledger(), **make_edge_case_feeds()}
    for rows in tables.values():
        random.Random(5).shuffle(rows)
    return [
        {name: rows[batch::NUM_BATCHES] for name, rows in tables.items()}
        | {
            name: [row for row in rows if row[0] % NUM_BATCHES == batch]
            for name, rows in make_edge_case_exports().items()
        }
        for batch in range(NUM_BATCHES)
    ]


@pytest.mark.parametrize(
    "name, stopped_table",
    [
        ("stream_export_ingest", "lines"),
        ("stream_channel_daily_totals", "output"),
        ("stream_daily_revenue_change", "output"),
        ("stream_product_weekly_summary", "output"),
        ("stream_product_summary", "output"),
        ("stream_product_forecast", "forecasts"),
    ],
)
def test_streams_resume_without_data_loss_or_duplicates(
    spark, tmp_path, output, stop_before_commit, name, stopped_table
):
    query = getattr(streams, name)
    for batch, tables in enumerate(make_micro_batches()):
        data_dir = write_tables(tmp_path / "input", **tables)
        if batch == 1:
            stop_before_commit(stopped_table)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                query(spark, data_dir, output)
        else:
            assert_same_rows(
                query(spark, data_dir, output),
                run_sql(getattr(streams_sql, name.upper()), data_dir),
            )

    assert_same_rows(
        query(spark, data_dir, output),
        run_sql(getattr(streams_sql, name.upper()), data_dir),
    )
    if query is streams.stream_export_ingest:
        store = OrderStore(spark, output)
        assert_same_rows(
            store.quarantine(), run_sql(exports_sql.REJECTED_EXPORT_LINES, data_dir)
        )
        assert_same_rows(
            store.unusable_files(), run_sql(exports_sql.UNUSABLE_EXPORT_FILES, data_dir)
        )


def test_late_arriving_line_updates_next_day_revenue_change(spark, tmp_path, output):
    append_parquet_file(tmp_path, "order_ledger", [line(0, 100), line(5, 150)])
    stream = start_revenue_change_stream(
        read_ledger(spark, str(tmp_path), streaming=True), output, every="1 second"
    )
    try:
        stream.processAllAvailable()
        assert column(Table(spark, output).read(), "change") == [None, 50]
        append_parquet_file(tmp_path, "order_ledger", [line(2, 130, days_late=60)])
        stream.processAllAvailable()
        assert column(Table(spark, output).read(), "change") == [None, 30, 20]
    finally:
        stream.stop()


def test_stream_after_batch_load_ingests_only_new_files(spark, tmp_path, output):
    first_batch, second_batch, _ = make_micro_batches()
    exports.load_exports(spark, write_tables(tmp_path / "input", **first_batch), output)
    data_dir = write_tables(tmp_path / "input", **second_batch)
    orders_df = streams.stream_export_ingest(spark, data_dir, output)
    assert_same_rows(orders_df, run_sql(streams_sql.STREAM_EXPORT_INGEST, data_dir))


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_product_summary", 1),
        ("stream_product_weekly_summary", 1),
        ("stream_product_forecast", 2),
    ],
)
def test_micro_batch_writes_one_file_per_table_with_only_updated_products(
    spark, tmp_path, output, name, tables
):
    append_parquet_file(
        tmp_path,
        "order_ledger",
        [line(i % 300, 5, product=f"p{i}") for i in range(10_000)],
    )
    getattr(streams, name)(spark, str(tmp_path), output)
    existing_files = set(Path(output).rglob("*.parquet"))
    append_parquet_file(
        tmp_path, "order_ledger", [line(i * 3, 7, product=f"p{i}") for i in range(100)]
    )
    getattr(streams, name)(spark, str(tmp_path), output)
    new_files = set(Path(output).rglob("*.parquet")) - existing_files
    assert [pq.read_metadata(file).num_rows for file in new_files] == [100] * tables


def sum_shuffle_bytes(plan) -> int:
    """Return the total shuffle bytes written by the Exchange nodes of an executed plan."""
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        sum_shuffle_bytes(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_unsorted_products_do_not_increase_shuffle_size(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    rng, shuffle_bytes = random.Random(1), {}
    # Product names and order IDs are synthetic.
    product_names = [rng.randbytes(rng.randint(5, 20)).hex() for _ in range(500)]
    unsorted_lines = [
        line(0, 5, product=rng.choice(product_names), order_id=str(i))
        for i in range(8_000)
    ]
    for name, lines in {
        "mixed": unsorted_lines,
        "sorted": sorted(unsorted_lines, key=lambda row: row[1]),
    }.items():
        append_parquet_file(tmp_path / name, "order_ledger", lines)
        ledger_df = read_ledger(spark, str(tmp_path / name), streaming=True)
        stream = start_product_summary_stream(
            ledger_df, str(tmp_path / name / "output")
        )
        stream.awaitTermination()
        shuffle_bytes[name] = sum_shuffle_bytes(
            stream._jsq.streamingQuery().lastExecution().executedPlan()
        )
    assert 0 < shuffle_bytes["mixed"] <= 1.1 * shuffle_bytes["sorted"]


def test_product_summary_handles_null_empty_and_duplicate_keys(spark, tmp_path, output):
    pairs = [
        ("lamp", "7"),
        ("lamp", "7"),
        ("lamp", "007"),
        ("lamp", ""),
        ("lamp", None),
        ("", "7"),
    ]
    for batch in (pairs, [], [("mug", None), (None, "7")], pairs[::-1]):
        append_parquet_file(
            tmp_path,
            "order_ledger",
            [line(0, 5, product=name, order_id=order_id) for name, order_id in batch],
        )
        summary_df = streams.stream_product_summary(spark, str(tmp_path), output)
    expected = [(None, 5, 1, 0), ("", 10, 2, 1), ("lamp", 50, 10, 3), ("mug", 5, 1, 0)]
    assert [tuple(row) for row in summary_df.orderBy("product").collect()] == expected
