"""Load CSV exports, report on them and backtest revenue forecasts, or run a single query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillcast.plans.sales import run_sales
from tillcast.queries import (
    estimates,
    exports,
    feeds,
    models,
    reports,
    series,
    streams,
    updates,
)
from tillcast.session import get_session
from tillcast.sources.csv_folders import open_csv_folders
from tillcast.sources.rules import REPAIR_MODES, LoadError, LoadRules
from tillcast.storage.results import read_stored_table, write_result


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: query
        for module in (
            exports,
            feeds,
            reports,
            series,
            models,
            updates,
            streams,
            estimates,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _channel(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _run(args: argparse.Namespace) -> None:
    paths = dict(args.channels)
    if len(paths) < len(args.channels):
        raise LoadError(
            "A channel is named twice; give one folder or glob for all its files"
        )
    rules = LoadRules(
        repair=args.repair,
        day_first_sources=args.day_first,
        free_form_dates=args.free_form_dates,
        multi_line=args.multi_line,
    )
    run = run_sales(
        open_csv_folders(get_session(), paths, rules), args.output, args.strict
    )
    summaries = {
        "Unusable files": run.loaded.unusable_files().select("file_name", "missing"),
        "Rejected lines": run.loaded.quarantine().groupBy("source", "reason").count(),
        "Latest weeks": run.weekly_summary.orderBy("week_start", ascending=False),
        f"Forecast scores (history: {run.forecast.status})": run.forecast.scores().orderBy(
            "model", "split"
        ),
    }
    for title, df in summaries.items():
        print(title)
        df.show(args.rows, truncate=False)


def _query(args: argparse.Namespace) -> None:
    spark = get_session()
    query = get_available_queries()[args.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, args.data_dir, output=args.output)
    elif args.output:
        result = write_result(query(spark, args.data_dir), args.output, args.name)
    else:
        result = query(spark, args.data_dir)
    result.show(args.rows)


def _list(_args: argparse.Namespace) -> None:
    for name, query in get_available_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _show(args: argparse.Namespace) -> None:
    read_stored_table(get_session(), args.table).show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="go from CSV exports to stored orders, reports and forecasts"
    )
    run.add_argument(
        "channels",
        nargs="+",
        type=_channel,
        metavar="NAME=PATH",
        help="a channel's CSV files",
    )
    run.add_argument("--output", required=True, help="folder for the result tables")
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unusable file or a malformed line",
    )
    run.add_argument(
        "--repair",
        choices=REPAIR_MODES,
        default="wide",
        help="lines to lose thousands commas",
    )
    run.add_argument(
        "--day-first",
        nargs="+",
        default=(),
        metavar="NAME",
        help="channels that put days first",
    )
    run.add_argument(
        "--free-form-dates",
        action="store_true",
        help="also read dates like 'March 5th, 2024'",
    )
    run.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )
    run.set_defaults(command=_run)

    query = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet input tables"
    )
    query.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="as given by 'list'",
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "--output",
        help="folder for the query's tables, or for its result if it has none",
    )
    query.set_defaults(command=_query)

    show = subparsers.add_parser("show", help="print the start of a stored table")
    show.add_argument("table", help="folder of the table")
    show.set_defaults(command=_show)

    for subparser in (run, query, show):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        args.command(args)
    except (LoadError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0
