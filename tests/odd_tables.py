"""Small input tables covering edge cases. All names, IDs and malformed text are synthetic test data."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources.inputs import SCHEMAS

START_DATE = date(2023, 12, 18)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(12,3)": pa.decimal128(12, 3),
}

RAW_IDS = ["A1", "a1", "007", "7", " 7", "N/A", "", None]
RAW_PRODUCTS = [
    "Lamp",
    " LAMP\t",
    f"{NBSP}Crème Pot",
    'Pan 12"',
    "Cup, Small",
    "Mk 2,380",
    "  ",
    "null",
    None,
]
RAW_PRICES = [
    "40",
    "19.99",
    "1,250",
    "2,340.50",
    " 310 ",
    "-5",
    "0",
    "2.5e2",
    ".75",
    "0.00005",
    "74,90",
    "$3",
    None,
]
RAW_QUANTITIES = ["1", "2", "100", "0", "-1", "0.125", "1,000", "x", "NA", "", None]
RAW_TIMESTAMP_FORMATS = [
    "%Y-%m-%d 14:05:09",
    "%m/%d/%Y 02:05 PM",
    "%d-%m-%Y",
    "%d-%m-%y",
    " %d %b %Y ",
    "%Y/%m/%dT9:05",
]
INVALID_TIMESTAMPS = [
    "29/02/2023",
    "9999-12-31",
    "2024-01-05 25:10",
    "pending",
    "",
    None,
]
FREE_FORM_TIMESTAMPS = [
    "January 9th, 2024 at 2:05pm",
    "20240110",
    "2024-01-11T23:05:09-08:00",
]
NOTES = [
    None,
    None,
    "",
    "Flat 1,200\rMain St",
    'say "hi"\r\n\r\n"',
    "\nnote,date,item,qty,cost,id\n,1/5/24,x,1,9,1",
]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def append_parquet_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to the named input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to every input table (empty if no rows are given) and return the data directory."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def line(
    day_offset,
    price,
    quantity=1,
    product="lamp",
    source="storefront",
    order_id="1",
    days_late=0,
) -> tuple:
    """Build a ledger row dated ``day_offset`` days after ``START_DATE``."""
    event_time = START_DATE + timedelta(day_offset)
    loaded_at = datetime.combine(event_time + timedelta(days_late), time(23, 30))
    return (
        order_id,
        product,
        Decimal(str(price)),
        source,
        Decimal(str(quantity)),
        event_time,
        loaded_at,
    )


def make_edge_case_ledger() -> list[tuple]:
    """Build order lines across a year boundary with gaps, ties, returns, duplicates, late arrivals and degenerate series."""
    rng = random.Random(7)
    open_days = [
        day
        for day in range(100)
        if day not in (9, 20, 21, 40, 41, 42, 43, 44, 90, 91, 92)
    ]
    products = [
        "tea pot",
        "tea-pot",
        "teapots",
        "Teapot",
        "nan",
        "",
        "s",
        'pan, 12"',
        "x" * 3000,
    ]
    # These two sort in opposite order by code point and by UTF-16 code unit (Java string order).
    products += ["\N{FULLWIDTH TILDE}", "🍵"]
    rows = [
        line(
            rng.choice(open_days),
            rng.choice(["0", "-12.5", "10.125", "10.135", "19.99", "250", "1200.0001"]),
            rng.choice(["1", "1", "2", "0", "-1", "0.125", "30"]),
            rng.choice([*products, *["best seller"] * 6]),
            rng.choice(["storefront", "storefront", "marketplace"]),
            rng.choice([None, "", "007", "7", "a1", "A1", str(rng.randrange(500))]),
            rng.choice([0, 0, 0, 1, 9, 45]),
        )
        for _ in range(900)
    ]
    rows += rng.sample(rows, 60) + [rows[0]] * 5
    rows += [
        line(day, 7 + day % 5, 1, "no ids", "kiosk", None) for day in open_days[20:]
    ]
    rows += [line(day, 15, 2, "brief", "popup") for day in open_days[40:55]]
    rows += [line(day, "0.1", 3, "constant") for day in range(45, 90)]
    rows += [
        line(day, 5, quantity, "always returned")
        for day in (50, 60, 85)
        for quantity in (1, -1)
    ]
    for span_days in (1, 2, 3, 7, 8, 14, 15, 19, 20, 26, 27, 28, 33):
        rows += [
            line(45, 10, product=f"{span_days} days"),
            line(44 + span_days, 10, product=f"{span_days} days"),
        ]
    rows += [
        line(3, 8, product="all late", days_late=140),
        line(0, 9, product="late first day", days_late=130),
    ]
    return [*rows, line(26, 4, product="late first day")]


def _generate_raw_rows(seed: int, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_raw_timestamp() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(INVALID_TIMESTAMPS)
        return (START_DATE + timedelta(rng.randrange(60))).strftime(
            rng.choice(RAW_TIMESTAMP_FORMATS)
        )

    column_choices = (RAW_IDS, RAW_PRODUCTS, RAW_PRICES, RAW_QUANTITIES)
    rows = [
        (*map(rng.choice, column_choices), generate_raw_timestamp())
        for _ in range(num_rows)
    ]
    return [*rows, *rows[:5], (None,) * 5]


def make_edge_case_feeds() -> dict[str, list[tuple]]:
    """Build rows for the three channel tables and the reseller feed."""
    rng = random.Random(4)
    reseller_rows = [
        (
            n % 9 or None,
            rng.choice([row[1], "Two\r\nLines"]),
            *row[2:4],
            rng.choice([row[4], *FREE_FORM_TIMESTAMPS]),
        )
        for n, row in enumerate(_generate_raw_rows(4, 300))
    ]
    return {
        "storefront_orders": [
            (n % 40 or None, *row[1:], "K1")
            for n, row in enumerate(_generate_raw_rows(1, 300))
        ],
        "marketplace_orders": [(*row, None) for row in _generate_raw_rows(2, 300)],
        "manual_orders": [
            (n % 7 - 1, *row[1:]) for n, row in enumerate(_generate_raw_rows(3, 200))
        ],
        "reseller_orders": [(*row, rng.choice(NOTES)) for row in reseller_rows],
    }


def _generate_csv_lines(
    seed: int, column_indices: list[int], quote_all: bool = False
) -> list[str]:
    rng = random.Random(seed)

    def format_field(value: str | None) -> str:
        value = value or ""
        should_quote = (
            quote_all or ("," in value or '"' in value) and rng.random() < 0.5
        )
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    return [
        ",".join(format_field(row[index]) for index in column_indices)
        for row in _generate_raw_rows(seed, 80)
    ]


def make_edge_case_exports() -> dict[str, list[tuple]]:
    """Build export table rows with nonstandard headers, malformed lines, empty files and redelivered files."""
    default_header = "id,item,cost,qty,timestamp"
    default_order = [0, 1, 2, 3, 4]
    malformed_lines = [
        '1,"Lamp,40,1,2024-01-05',
        '1,"Lamp"s,40,1,2024-01-05',
        "1,Lamp,40",
        ",,,,",
        "Total: 80",
        " ",
    ]
    deliveries = [
        (
            "marketplace",
            "a.csv",
            1,
            [
                "",
                "\t",
                BOM + default_header,
                *_generate_csv_lines(1, default_order),
                *malformed_lines,
                default_header,
                BOM + default_header,
            ],
        ),
        (
            "marketplace",
            "a.csv",
            40,
            [default_header, *_generate_csv_lines(1, default_order)[:50]],
        ),
        (
            "marketplace",
            "a.csv",
            40,
            [default_header, *_generate_csv_lines(1, default_order)[:60]],
        ),
        (
            "storefront",
            "a.csv",
            2,
            [
                ' DATE ,"Units",Price,cost,product',
                *_generate_csv_lines(2, [4, 3, 2, 3, 1]),
            ],
        ),
        (
            "kiosk",
            "b.csv",
            3,
            [
                '"item","price","event_time"',
                *_generate_csv_lines(3, [1, 2, 4], quote_all=True),
            ],
        ),
        (
            "manual",
            "c.csv",
            70,
            ["id,item,amount,qty,date", *_generate_csv_lines(4, default_order)],
        ),
        (
            "manual",
            "c.csv",
            35,
            [default_header, *_generate_csv_lines(4, default_order)],
        ),
        (
            "manual",
            "d.csv",
            5,
            [default_header, *_generate_csv_lines(5, default_order)],
        ),
        ("manual", "d.csv", 6, []),
        ("manual", "e.csv", 7, _generate_csv_lines(6, default_order)),
        ("manual", "f.csv", 8, ['id,"item,cost,date', "1,Lamp,40,2024-01-05"]),
        ("manual", "g.csv", 9, [NBSP, BOM]),
        ("manual", "h.csv", 9, [default_header]),
    ]
    files = []
    lines = [(999, 1, default_header), (999, 2, "1,Unlisted,40,1,2024-01-05")]
    for file_id, (source, file_name, day_offset, file_lines) in enumerate(
        deliveries, 1
    ):
        files.append(
            (
                file_id,
                source,
                file_name,
                datetime.combine(START_DATE + timedelta(day_offset), time(8)),
            )
        )
        lines += [
            (file_id, 3 * index + file_id, text)
            for index, text in enumerate(file_lines)
        ]
    random.Random(0).shuffle(lines)
    return {"export_files": files, "export_lines": lines}
