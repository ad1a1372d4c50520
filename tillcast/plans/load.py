"""Load raw exports into stored order lines and a quarantine."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillcast.sources.exports import (
    Exports,
    malformed_lines_as_load_errors,
    parse_lines,
    require_usable_headers,
    unusable_files,
)
from tillcast.sources.orders import ORDER_COLUMNS
from tillcast.storage.results import write_result
from tillcast.storage.table import Partitioning, Table

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("file_id", "line_no")
_MAX_FILES_LOGGED = 5


class OrderStore:
    """Storage for the orders, the quarantine and the manifest of loaded files in an output directory.

    All three are partitions of the ``lines`` table, so the input is parsed in one pass without
    caching, and a file's orders, rejected lines and manifest entry are committed atomically.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._lines = Table(
            spark, f"{output}/lines", Partitioning("outcome", gather=False)
        )

    def orders(self) -> DataFrame:
        """Read the normalized order lines with their source file ID and line number."""
        return self._lines.read(["loaded"]).select(*_LINEAGE_COLUMNS, *ORDER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Read the rejected lines with their raw text and rejection reason."""
        return self._lines.read(["rejected"]).select(
            *_LINEAGE_COLUMNS, "source", "reason", "line_text"
        )

    def unusable_files(self) -> DataFrame:
        """Read the files that could not be loaded, with the required fields each is missing."""
        return unusable_files(self._lines.read(["file"]))

    def not_yet_loaded(self, files_df: DataFrame) -> DataFrame:
        """Filter out files whose ``file_id`` has already been loaded by any job."""
        return (
            files_df.join(self._lines.read(["file"]), "file_id", "anti")
            if self._lines.exists()
            else files_df
        )

    def replace(self, exports: Exports, strict: bool = False) -> None:
        """Overwrite the store with the given exports."""
        self._lines.replace(_build_storage_rows(exports, strict))
        _report_unusable_files(exports)

    def append(self, exports: Exports) -> None:
        """Append exports whose files have been filtered with :meth:`not_yet_loaded`."""
        self._lines.append(_build_storage_rows(exports, strict=False))
        _report_unusable_files(exports)


def _build_storage_rows(exports: Exports, strict: bool) -> DataFrame:
    rejected_text = expr("if(outcome = 'rejected', line_text, NULL) AS line_text")
    lines_df = parse_lines(exports, strict=strict).filter("status != 'skipped'")
    files_df = exports.layouts.select(
        "file_id", "source", "file_name", "header", "missing", "usable"
    )
    return lines_df.select(
        *_LINEAGE_COLUMNS, *ORDER_COLUMNS, "outcome", "reason", rejected_text
    ).unionByName(files_df.withColumn("outcome", lit("file")), allowMissingColumns=True)


def _report_unusable_files(exports: Exports) -> None:
    if exports.unusable_count:
        examples = unusable_files(exports.layouts).take(_MAX_FILES_LOGGED)
        details = "; ".join(
            f"{file.file_name} from {file.source} lacks {file.missing}"
            for file in examples
        )
        logger.warning(
            "Unusable files: %s. Among them, %s", exports.unusable_count, details
        )


def load_orders(exports: Exports, output: str, strict: bool = False) -> OrderStore:
    """Load orders from the exports, quarantining invalid lines and recording unusable files.

    With ``strict``, an unusable file or a malformed line raises ``LoadError`` and leaves the store unchanged.
    """
    if strict:
        require_usable_headers(exports)
    store = OrderStore(exports.lines.sparkSession, output)
    with malformed_lines_as_load_errors():
        store.replace(exports, strict)
    return store


def quarantine_lines(exports: Exports, output: str) -> DataFrame:
    """Write only the lines that a load would reject, so the source channels can correct them before loading."""
    rejected_df = parse_lines(exports).filter("outcome = 'rejected'")
    return write_result(
        rejected_df.select(*_LINEAGE_COLUMNS, "source", "reason", "line_text"),
        output,
        "quarantine",
    )
