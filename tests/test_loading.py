"""Tests for loading feeds, export tables and CSV folders. The malformed lines are synthetic."""

import csv
import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_exports
from tillcast.operators.audits import compare_repair_modes
from tillcast.plans.load import OrderStore, load_orders
from tillcast.queries.exports import (
    export_load_audit,
    load_exports,
    rejected_export_lines,
    repair_mode_comparison,
    unusable_export_files,
)
from tillcast.sources import csv_folders, exports
from tillcast.sources.channels import unify_feeds
from tillcast.sources.csv_folders import (
    open_csv_folders,
    read_csv_lines,
    read_csv_orders,
)
from tillcast.sources.inputs import SCHEMAS, read_exports
from tillcast.sources.orders import ORDER_COLUMNS
from tillcast.sources.rules import LoadError, LoadRules

HEADER = "id,item,cost,qty,date"
COMMA_LINES = [
    "bare,Lamp,1,250,2,2024-03-05",
    "sound,Lamp,40,100,2024-03-05",
    'quoted,Lamp,"1,250",2,2024-03-05',
    "ambiguous,Lamp,1,250,100,2024-03-05",
]


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines):
        path = tmp_path / "orders.csv"
        path.write_text("\n".join(lines), encoding="utf-8")
        return {"shop": str(path)}

    return write


@pytest.fixture
def sliced_join(monkeypatch, configure):
    """Force the salted join used when the layouts are too large to broadcast, with very small slices."""
    monkeypatch.setattr(exports, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(exports, "LINES_PER_SLICE", 20)
    monkeypatch.setattr(csv_folders, "BYTES_PER_SLICE", 700)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_leftmost_matching_column_takes_precedence(spark):
    feed = spark.createDataFrame([("left", "right", "Lamp", "40", "9", "2024-03-05")])
    feed = feed.toDF(" ID ", "order_id", "Item", "cost", "cost", "date")
    assert [tuple(row) for row in unify_feeds({"shop": feed}).collect()] == [
        ("left", "lamp", 40, "shop", 1, date(2024, 3, 5), 40)
    ]


def test_loads_typed_feeds_and_already_unified_orders(spark):
    schema = "product string, price double, qty int, created_at timestamp_ntz"
    feed = spark.createDataFrame(
        [("Lamp", 12_500_000.5, 2, datetime(2024, 3, 5, 23, 59, 59, 250))], schema
    )
    unified = unify_feeds({"shop": feed})
    assert tuple(unified.first()) == (
        None,
        "lamp",
        Decimal("12500000.5"),
        "shop",
        2,
        date(2024, 3, 5),
        25_000_001,
    )
    assert_same_rows(unify_feeds({"shop": unified}), unified)


def test_loads_multiline_records_as_feed(spark, csv_file):
    path = csv_file(
        "item,note,cost,date", 'Lamp,"ring ""twice""', 'then wait","1,250",2024-03-05'
    )["shop"]
    feed = spark.read.csv(path, header=True, multiLine=True, escape='"')
    assert [row.revenue for row in unify_feeds({"shop": feed}).collect()] == [1250]


def test_missing_columns_error_names_the_feed(spark):
    with pytest.raises(LoadError, match="'shop' has no column for price, time"):
        unify_feeds({"shop": spark.createDataFrame([], "item string, amount string")})


@pytest.mark.parametrize(
    "options", [{"repair": "some"}, {"aliases": {"colour": ["hue"]}}]
)
def test_rejects_invalid_load_rules(options):
    with pytest.raises(ValueError):
        LoadRules(**options)


def test_load_rules_add_column_aliases_and_date_formats(spark, csv_file):
    path = csv_file(
        "sku,price,date", ",1,03-05-2024", 'a,2,"March 7th, 2024"', "b,3,3.6.2024"
    )["shop"]
    rules = LoadRules(
        {"product": ["sku"]},
        day_first_sources=["eu"],
        free_form_dates=True,
        missing_product="?",
    )
    loaded = (
        read_csv_orders(spark, {"us": path, "eu": path}, rules)
        .orderBy("source", "price")
        .collect()
    )
    assert [row.product for row in loaded] == ["?", "a", "b"] * 2
    assert [f"{row.event_time:%m-%d}" for row in loaded] == [
        "05-03",
        "03-07",
        "06-03",
        "03-05",
        "03-07",
        "03-06",
    ]


@pytest.mark.parametrize(
    "repair, revenues",
    [
        ("wide", {"bare": 2500, "sound": 4000, "quoted": 2500}),
        ("all", {"bare": 2500, "quoted": 2500}),
        ("none", {"sound": 4000, "quoted": 2500}),
    ],
)
def test_repair_modes(spark, csv_file, repair, revenues):
    loaded = read_csv_orders(
        spark, csv_file(HEADER, *COMMA_LINES), LoadRules(repair=repair)
    )
    assert {row.order_id: row.revenue for row in loaded.collect()} == revenues


def test_compare_repair_modes(spark, csv_file):
    comparison = compare_repair_modes(
        open_csv_folders(spark, csv_file(HEADER, *COMMA_LINES))
    )
    assert sorted(map(tuple, comparison.collect())) == [
        ("shop", "all", 2, 2, 2, 5000),
        ("shop", "none", 2, 2, 0, 6500),
        ("shop", "wide", 1, 3, 1, 9000),
    ]


def test_default_repair_mode_totals_match_load_audit(spark, odd_dir):
    wide_totals = (
        repair_mode_comparison(spark, odd_dir).filter("repair = 'wide'").drop("repair")
    )
    audit = (
        export_load_audit(spark, odd_dir)
        .groupBy("source")
        .sum(*wide_totals.columns[1:])
    )
    assert_same_rows(wide_totals, audit.toDF(*wide_totals.columns))


def test_missing_column_error_names_the_csv_file(spark, csv_file):
    with pytest.raises(
        LoadError,
        match=r"orders.csv from shop has no column for price \(price, unit_price, cost\)",
    ):
        read_csv_orders(spark, csv_file("id,item,amount,date", "1,Lamp,40,2024-03-05"))


@pytest.mark.parametrize(
    "lines, complaint",
    [
        ([HEADER, *COMMA_LINES], "malformed line: ambiguous"),
        (["item,cost"], "column for time"),
    ],
)
def test_strict_load_fails_without_writing_orders(
    spark, csv_file, output, lines, complaint
):
    with pytest.raises(LoadError, match=complaint):
        load_orders(open_csv_folders(spark, csv_file(*lines)), output, strict=True)
    with pytest.raises(FileNotFoundError):
        OrderStore(spark, output).orders()


def test_strict_load_still_quarantines_invalid_values(spark, csv_file, output):
    csv_exports = open_csv_folders(
        spark, csv_file(HEADER, COMMA_LINES[0], "2,Lamp,free,1,2024-03-05")
    )
    store = load_orders(csv_exports, output, strict=True)
    assert (store.orders().count(), store.quarantine().first().reason) == (
        1,
        "bad_price",
    )


def test_reload_overwrites_orders_quarantine_and_unusable_files(spark, odd_dir, output):
    first_result = load_exports(spark, odd_dir, output)
    assert_same_rows(load_exports(spark, odd_dir, output), first_result)
    assert_same_rows(
        OrderStore(spark, output).quarantine(), rejected_export_lines(spark, odd_dir)
    )
    assert_same_rows(
        OrderStore(spark, output).unusable_files(),
        unusable_export_files(spark, odd_dir),
    )


def test_salted_join_matches_broadcast_join(spark, odd_dir, request):
    broadcast_result = exports.parse_lines(
        exports.open_exports(*read_exports(spark, odd_dir))
    ).toArrow()
    request.getfixturevalue("sliced_join")
    assert_same_rows(
        exports.parse_lines(exports.open_exports(*read_exports(spark, odd_dir))),
        broadcast_result,
    )


def test_salted_join_distributes_large_file_across_partitions(
    spark, sliced_join, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = spark.range(1).selectExpr("id AS file_id", "'shop' AS source")
    text_expr = f"if(id = 0, '{HEADER}', '{COMMA_LINES[0]}') AS line_text"
    lines = spark.range(4_001, numPartitions=1).selectExpr(
        "id div 9999 AS file_id", "id AS line_no", text_expr
    )
    loaded = exports.parse_lines(exports.open_exports(files, lines)).filter(
        "outcome = 'loaded'"
    )
    partition_counts = [
        row["count"] for row in loaded.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 4_000
    assert max(partition_counts) < 1_000


@pytest.mark.parametrize("join", [None, "sliced_join"])
def test_csv_files_with_many_splits_match_export_tables(
    spark, odd_dir, tmp_path, configure, request, join
):
    table_exports = exports.open_exports(*read_exports(spark, odd_dir))
    expected = (
        exports.parse_lines(table_exports)
        .filter("outcome = 'loaded'")
        .select(*ORDER_COLUMNS)
        .toArrow()
    )
    sources = dict(
        table_exports.layouts.filter("usable OR header IS NULL")
        .select("file_id", "source")
        .collect()
    )
    for file_id, lines in groupby(
        sorted(make_edge_case_exports()["export_lines"]), key=lambda row: row[0]
    ):
        if file_id in sources:
            folder = tmp_path / sources[file_id] / f"delivery {file_id}"
            folder.mkdir(parents=True)
            text = "\r\n".join(row[2] for row in lines).encode()
            name, content = (
                ("a.csv.gz", gzip.compress(text))
                if file_id == 2
                else ("a.csv", b" \n" * 300 + text)
            )
            (folder / name).write_bytes(content)

    configure("spark.sql.files.maxPartitionBytes", "500")
    if join:
        request.getfixturevalue(join)
    paths = {source: str(tmp_path / source) for source in sources.values()}
    assert_same_rows(read_csv_orders(spark, paths), expected)


def test_loads_hidden_data_files_but_skips_marker_files(spark, tmp_path):
    data_files = [
        "a.csv",
        "_b.csv",
        ".c 100%.csv",
        "_d.csv.gz",
        "_late/e.csv",
        "2024/03/_f.csv",
        "_late/_more/_é.csv",
    ]
    for index, name in enumerate(
        [*data_files, "_SUCCESS", "_temporary/0/part.csv", ".DS_Store"]
    ):
        content = f"{HEADER}\n{name},Lamp,{index},1,2024-03-05\n".encode()
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    def read_order_ids(path):
        return sorted(
            row.order_id
            for row in read_csv_orders(
                spark, {"shop": str(path)}, strict=True
            ).collect()
        )

    assert read_order_ids(tmp_path) == sorted(data_files)
    assert read_order_ids(tmp_path / "_b.csv") == ["_b.csv"]
    assert read_order_ids(tmp_path / "*.csv") == sorted(data_files[:3])
    assert (
        read_order_ids(tmp_path / "_late")
        == read_order_ids(tmp_path / "?late")
        == sorted([data_files[4], data_files[6]])
    )


def test_load_error_names_the_hidden_or_corrupt_file(spark, tmp_path, configure):
    (tmp_path / "_b.csv").write_text("item,date\nLamp,2024-03-05\n")
    with pytest.raises(LoadError, match="/_b.csv from shop has no column for price"):
        read_csv_orders(spark, {"shop": str(tmp_path)})
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(HEADER.encode() * 50)[:20])
    with pytest.raises(Exception, match="cut.csv.gz"):
        read_csv_orders(spark, {"shop": str(tmp_path)})


def test_rejected_lines_are_reported_or_raise_in_strict_mode(spark, csv_file):
    paths = csv_file(
        "item,cost,date,note",
        'Lamp,40,2024-03-05,"ring',
        'twice"',
        "Vase,9,2024-03-05,",
    )
    assert {row.reason for row in read_csv_lines(spark, paths).collect()} == {
        None,
        "bad_price",
        "malformed",
    }
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        read_csv_orders(spark, paths, strict=True).collect()
    assert (
        read_csv_orders(spark, paths, LoadRules(multi_line=True), strict=True).count()
        == 2
    )


@pytest.mark.parametrize("split_bytes, batch_rows", [(2**20, 7), (150, 10_000)])
def test_loads_multiline_records_across_split_and_batch_boundaries(
    spark, tmp_path, configure, split_bytes, batch_rows
):
    rng = random.Random(0)
    fragments = [
        "a",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\n1,Fake,9,1,2024-03-05\n",
        "x\n" * 200,
    ]
    notes = [
        "".join(
            rng.choices(fragments, [9, 3, 3, 3, 2, 1, 1, 1, 0.1], k=rng.randrange(9))
        )
        for _ in range(200)
    ]
    rows = [
        {
            "id": n,
            "item": f"Two\r\n\nlines {n}",
            "cost": 5,
            "date": "3/5/24",
            "note": notes[n],
        }
        for n in range(200)
    ]
    for name, file_rows, columns in (
        ("a.csv", rows[::2], list(rows[0])),
        ("_b.csv", rows[1::2], list(rows[0])[::-1]),
    ):
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, [*columns, "wrapped\nheader"])
            writer.writeheader()
            writer.writerows(file_rows)
    raw_records = [
        "id,cost,item,date",
        '200,1,250,"A\nB",3/5/24',
        '201,1,Pan 12",3/5/24',
        '202,1,"open\nx',
    ]
    (tmp_path / "c.csv").write_text("\n".join(raw_records))
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    lines = read_csv_lines(
        spark, {"shop": str(tmp_path)}, LoadRules(multi_line=True)
    ).collect()
    loaded = sorted(
        (int(row.order_id), row.product, row.price) for row in lines if not row.reason
    )
    assert loaded == [
        *((n, f"two\n\nlines {n}", 5) for n in range(200)),
        (200, "a\nb", 1250),
        (201, 'pan 12"', 1),
    ]
    assert [(row.reason, row.line_text) for row in lines if row.reason] == [
        ("malformed", '202,1,"open\nx')
    ]


@pytest.mark.parametrize("join", [None, "sliced_join"])
def test_detects_header_after_thousands_of_blank_lines(spark, csv_file, request, join):
    if join:
        request.getfixturevalue(join)
    raw_lines = [" "] * 5_000 + [HEADER, COMMA_LINES[1]]
    files = spark.createDataFrame([(1, "shop")], "file_id long, source string")
    lines = spark.createDataFrame(
        [(1, *row) for row in enumerate(raw_lines, 1)], SCHEMAS["export_lines"]
    )
    assert exports.find_headers(files, lines).first().header == HEADER
    assert read_csv_orders(spark, csv_file(*raw_lines)).first().revenue == 4_000
