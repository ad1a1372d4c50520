"""Load feeds with a quarantine that can be reprocessed later under more lenient rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillcast.sources.channels import parse_feeds
from tillcast.sources.orders import ORDER_COLUMNS, parse_orders
from tillcast.sources.rules import DEFAULT_RULES, FIELDS, LoadRules
from tillcast.storage.table import Partitioning, Table

_RAW_FIELDS = tuple(f"raw_{field}" for field in FIELDS)


class FeedStore:
    """Storage for the orders and the quarantine of a set of feeds.

    Both are partitions of one table, so a replay moves rows between them atomically. Every feed row is in
    exactly one of them, even if a replay is interrupted or repeated.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._rows = Table(
            spark, f"{output}/feed_rows", Partitioning("outcome", gather=False)
        )

    def orders(self) -> DataFrame:
        """Read the normalized order lines. ``outcome`` is ``loaded``, or ``recovered`` for replayed rows."""
        return self._rows.read(["loaded", "recovered"]).select(
            *ORDER_COLUMNS, "outcome"
        )

    def quarantine(self) -> DataFrame:
        """Read the rejected rows with their raw fields, ``reason`` and, if the price was parsed, ``revenue``."""
        return self._rows.read(["rejected"]).select(
            "source", *_RAW_FIELDS, "reason", "revenue"
        )

    def load(
        self, feeds: Mapping[str, DataFrame], rules: LoadRules = DEFAULT_RULES
    ) -> None:
        """Overwrite the store with ``feeds``, which are keyed by channel name."""
        self._rows.replace(_classify_rows(parse_feeds(feeds, rules), "loaded"))

    def replay(self, rules: LoadRules) -> None:
        """Move quarantined rows that parse under ``rules`` to the orders. Only the quarantine is read or rewritten."""
        reparsed_df = parse_orders(
            self.quarantine().select("source", *_RAW_FIELDS), rules
        )
        self._rows.replace_partitions(
            _classify_rows(reparsed_df, "recovered"), ["rejected"]
        )


def _classify_rows(parsed_df: DataFrame, success_outcome: str) -> DataFrame:
    reason = expr(
        "CASE WHEN price IS NULL THEN 'bad_price' WHEN event_time IS NULL THEN 'bad_date' END"
    )
    raw_cols = (when(reason.isNotNull(), col(name)).alias(name) for name in _RAW_FIELDS)
    outcome = when(reason.isNull(), success_outcome).otherwise("rejected")
    return parsed_df.select(
        *ORDER_COLUMNS, *raw_cols, reason.alias("reason"), outcome.alias("outcome")
    )
