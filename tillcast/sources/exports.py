"""Parse raw CSV exports, using each file's own header.

Lines are never grouped or sorted per file. Headers are extracted first, resolved and joined back to
the lines, after which each line is parsed independently.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    octet_length,
    transform,
    when,
    zeroifnull,
)

from tillcast.functions.amounts import remove_thousands_commas
from tillcast.functions.csv_fields import split_fields, unquote
from tillcast.functions.text import strip_byte_order_mark, is_blank, normalize_name
from tillcast.sources.orders import with_order_columns
from tillcast.sources.rules import (
    DEFAULT_RULES,
    FIELDS,
    REQUIRED_FIELDS,
    LoadError,
    LoadRules,
)
from tillcast.storage.scratch import materialize_with_metrics
from tillcast.tuning import prevent_filter_pushdown, ensure_min_parallelism

# Layouts up to this measured size are broadcast. Larger ones use a shuffle join salted by slice
# (a block of consecutive lines), so that one huge backfill file is still spread across many tasks.
BROADCAST_BYTES = 64 * 2**20
LINES_PER_SLICE = 250_000
MAX_SLICES = 2**16
OPENING_LINES = 3
_LAYOUT_OVERHEAD_BYTES = 160
_LINE_KEY_BYTES = 32
_MALFORMED = "has a malformed line"


@dataclass(frozen=True)
class Exports:
    """Export files whose headers have been resolved.

    Attributes:
        layouts: One row per file with ``file_id``, ``source``, ``file_name`` and the columns added by
            :func:`resolve_headers`.
        lines: Every line of those files as ``file_id``, ``line_no`` and ``line_text``, joined
            with its file's layout.
        rules: The rules used to parse the lines.
        unusable_count: The number of files that cannot be loaded.
    """

    layouts: DataFrame
    lines: DataFrame
    rules: LoadRules
    unusable_count: int


def first_non_blank_line(order_by: Column) -> Column:
    """Return an aggregate for the first non-blank ``line_text`` by ``order_by``, i.e. a file's header."""
    text = strip_byte_order_mark(col("line_text"))
    return min_by(text, when(~is_blank(text), order_by))


def _line_slice_id() -> Column:
    return expr(f"pmod(line_no div {LINES_PER_SLICE}, {MAX_SLICES})")


def find_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``header`` column to ``files``, null for files without one.

    The header is almost always in the first few lines, which are filtered at the scan. Only files with more leading
    blank lines are searched in full. That search aggregates line numbers, as aggregating the text would force a sort.
    """
    leading_lines = lines.filter(col("line_no") <= OPENING_LINES).groupBy("file_id")
    candidates = leading_lines.agg(first_non_blank_line(col("line_no")).alias("header"))
    last_lines = lines.groupBy("file_id").agg(F.max("line_no").alias("last_line"))
    is_pending = isnull("header") & (zeroifnull("last_line") > OPENING_LINES)
    headers, metrics = materialize_with_metrics(
        files.join(last_lines.join(candidates, "file_id", "left"), "file_id", "left"),
        unsettled=count_if(is_pending),
    )
    resolved = headers.filter(~is_pending).drop("last_line")
    if not metrics["unsettled"]:
        return resolved

    def filter_lines(keys_df: DataFrame) -> DataFrame:
        can_broadcast = metrics["unsettled"] * _LINE_KEY_BYTES <= BROADCAST_BYTES
        return lines.join(
            broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "semi"
        )

    text = strip_byte_order_mark(col("line_text"))
    pending = headers.filter(is_pending).drop("header", "last_line")
    non_blank = (
        filter_lines(pending.select("file_id"))
        .filter(~is_blank(text))
        .groupBy("file_id")
    )
    fallback = filter_lines(non_blank.agg(F.min("line_no").alias("line_no"))).select(
        "file_id", text.alias("header")
    )
    return resolved.unionByName(pending.join(fallback.distinct(), "file_id", "left"))


def resolve_headers(files: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Map each file's ``header`` to the order fields.

    Adds ``header_width``, one ``<field>_column`` per order field with the 1-based position of the
    leftmost match, the required fields that are ``missing``, and whether the file is ``usable``.
    """

    def column_position(field: str) -> Column:
        positions = array(
            *(array_position("_names", header) for header in rules.headers_for(field))
        )
        return array_min(array_remove(positions, 0)).cast("int")

    header_names = transform(
        split_fields(col("header")), lambda name: normalize_name(unquote(name))
    )
    missing_fields = (
        when(isnull(f"{field}_column"), field) for field in REQUIRED_FIELDS
    )
    return (
        files.withColumn("_names", header_names)
        .withColumn("header_width", expr("coalesce(array_size(_names), 0)"))
        .withColumns({f"{field}_column": column_position(field) for field in FIELDS})
        .withColumn("missing", concat_ws(", ", *missing_fields))
        .withColumn("usable", expr("missing = ''"))
        .drop("_names")
    )


def attach_layouts(headers: DataFrame, lines: DataFrame, rules: LoadRules) -> Exports:
    """Resolve the headers and join each line to its file's layout, dropping lines of unlisted files.

    A shuffle join needs each file's ``slices``. If ``headers`` lacks that column, they are derived from the lines.
    """
    text = concat_ws("", *(name for name, dtype in headers.dtypes if dtype == "string"))
    layouts, metrics = materialize_with_metrics(
        resolve_headers(headers, rules),
        size=F.sum(octet_length(text) + _LAYOUT_OVERHEAD_BYTES),
        unusable=count_if(~col("usable")),
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        joined = ensure_min_parallelism(lines).join(broadcast(layouts), "file_id")
    else:
        joined = lines.join(
            _replicate_layouts_per_slice(layouts, lines), ["file_id", "slice"]
        )
    return Exports(
        layouts.drop("slices"),
        joined.drop("slice", "slices"),
        rules,
        metrics["unusable"],
    )


def _replicate_layouts_per_slice(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    if "slices" in layouts.columns:
        return layouts.withColumn("slice", explode("slices"))
    return layouts.join(lines.select("file_id", "slice").distinct(), "file_id")


def open_exports(
    files: DataFrame, lines: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> Exports:
    """Build :class:`Exports` from a table of delivered files and a table of their numbered lines."""
    return attach_layouts(
        find_headers(files, lines), lines.withColumn("slice", _line_slice_id()), rules
    )


def open_deliveries(
    files: DataFrame, lines: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> Exports:
    """Open a few files from a large table of lines, pushing their ``file_id`` range down to the scan."""
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    return open_exports(
        files, lines.filter(col("file_id").between(min_id, max_id)), rules
    )


def split_lines(
    exports: Exports, repair: Column | None = None, strict: bool = False
) -> DataFrame:
    """Split each line into the five ``raw_*`` fields and assign it a ``status``.

    The status is ``skipped`` for headers and blank lines, ``unusable_header`` for data under a header
    that lacks a required field, and ``malformed`` for invalid quoting or extra fields. Successfully
    split lines are ``ok``, ``padded`` (too few fields) or ``repaired`` (thousands commas removed).
    ``repair`` overrides the repair mode per line. With ``strict``, a malformed line fails the job.
    """
    text = col("_text")
    original_fields = col("_as_sent")
    repaired = remove_thousands_commas(text)
    mode = lit(exports.rules.repair) if repair is None else repair
    too_wide = expr("array_size(_as_sent) > header_width")
    needs_repair = (
        when(mode == "wide", too_wide)
        .when(mode == "all", repaired != text)
        .otherwise(False)
    )
    raise_error_sql = (
        f"raise_error(format_string('File %s {_MALFORMED}: %s', file_id, line_text))"
    )
    status = when(is_blank(text) | expr("_text = header"), "skipped").otherwise(
        expr(f"""CASE WHEN NOT usable THEN 'unusable_header'
                    WHEN array_size(_fields) = header_width THEN if(_repair, 'repaired', 'ok')
                    WHEN array_size(_as_sent) <= header_width AND _fields IS NOT NULL THEN 'padded'
                    ELSE {raise_error_sql if strict else "'malformed'"} END""")
    )
    lines = (
        exports.lines.withColumn("_text", strip_byte_order_mark(col("line_text")))
        .withColumn("_as_sent", split_fields(text))
        .withColumn("_repair", needs_repair)
        .withColumn(
            "_fields",
            when(col("_repair"), split_fields(repaired)).otherwise(original_fields),
        )
        .withColumn("status", status)
    )
    lines = prevent_filter_pushdown(lines, "status").withColumn(
        "_fields", expr("if(status IN ('ok', 'padded', 'repaired'), _fields, NULL)")
    )
    raw_columns = {
        f"raw_{field}": unquote(expr(f"get(_fields, {field}_column - 1)"))
        for field in FIELDS
    }
    return lines.withColumns(raw_columns).drop(
        "_text", "_as_sent", "_repair", "_fields"
    )


def parse_lines(
    exports: Exports, repair: Column | None = None, strict: bool = False
) -> DataFrame:
    """Parse each line into order columns, an ``outcome`` and, if it is rejected, a ``reason``.

    The outcome is ``skipped``, ``rejected`` or ``loaded``. The reason is the first match among
    ``unusable_header``, ``malformed``, ``bad_price`` and ``bad_date``. See :func:`split_lines` for the options.
    """
    reason = """CASE WHEN status = 'skipped' THEN NULL
                     WHEN status IN ('unusable_header', 'malformed') THEN status
                     WHEN price IS NULL THEN 'bad_price'
                     WHEN event_time IS NULL THEN 'bad_date' END"""
    outcome = "CASE WHEN status = 'skipped' THEN status WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END"
    lines = with_order_columns(split_lines(exports, repair, strict), exports.rules)
    return lines.withColumn("reason", expr(reason)).withColumn("outcome", expr(outcome))


def unusable_files(layouts: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with the required fields ``missing`` from their header."""
    return layouts.filter("NOT usable").select(
        "file_id", "source", "file_name", "header", "missing"
    )


def require_usable_headers(exports: Exports, allow_empty: bool = False) -> None:
    """Raise ``LoadError`` if a file lacks a required column, naming both. ``allow_empty`` exempts blank files."""
    unusable = unusable_files(exports.layouts).filter(
        "header IS NOT NULL" if allow_empty else "true"
    )
    if exports.unusable_count and (file := unusable.first()):
        expected = (
            f"{field} ({', '.join(exports.rules.headers_for(field))})"
            for field in file.missing.split(", ")
        )
        raise LoadError(
            f"{file.file_name} from {file.source} has no column for {' or '.join(expected)}"
        )


@contextmanager
def malformed_lines_as_load_errors() -> Iterator[None]:
    """Raise ``LoadError`` if an action in this block meets a malformed line in strict mode."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if _MALFORMED not in message:
            raise
        raise LoadError(message) from None
