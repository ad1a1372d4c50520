"""Map tabular channel feeds, each with its own column names, to the unified order schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.functions.text import WHITE_SPACE
from tillcast.sources.orders import ORDER_COLUMNS, filter_valid_orders, parse_orders
from tillcast.sources.rules import (
    DEFAULT_RULES,
    FIELDS,
    REQUIRED_FIELDS,
    LoadError,
    LoadRules,
)
from tillcast.tuning import ensure_min_parallelism


def resolve_columns(
    column_names: Sequence[str], rules: LoadRules = DEFAULT_RULES
) -> dict[str, int]:
    """Map each order field to the index of its first matching column, omitting unmatched fields."""
    fields_by_header = {
        header: field for field in FIELDS for header in rules.headers_for(field)
    }
    index_by_field: dict[str, int] = {}
    for index, name in enumerate(column_names):
        if field := fields_by_header.get(name.strip(WHITE_SPACE).lower()):
            index_by_field.setdefault(field, index)
    return index_by_field


def _select_raw_fields(feed: DataFrame, source: str, rules: LoadRules) -> DataFrame:
    index_by_field = resolve_columns(feed.columns, rules)
    if missing := [field for field in REQUIRED_FIELDS if field not in index_by_field]:
        raise LoadError(
            f"Feed {source!r} has no column for {', '.join(missing)} among {feed.columns}"
        )

    def cast_to_string(field: str) -> str:
        if field not in index_by_field:
            return "string(NULL)"
        index = index_by_field[field]
        is_timestamp = feed.dtypes[index][1].startswith("timestamp")
        return f"string(date(c{index}))" if is_timestamp else f"string(c{index})"

    # Select columns by position, because feed column names may be duplicated or contain special characters.
    positional_df = feed.toDF(*(f"c{index}" for index in range(len(feed.columns))))
    raw_df = positional_df.selectExpr(
        *(f"{cast_to_string(field)} AS raw_{field}" for field in FIELDS)
    )
    return raw_df.withColumn("source", lit(source))


def union_feeds(
    feeds: Mapping[str, DataFrame], rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Union feeds, keyed by channel name, into ``source`` and the five ``raw_*`` string columns."""
    if not feeds:
        raise LoadError("No feed was given")
    return reduce(
        DataFrame.union,
        (_select_raw_fields(feed, source, rules) for source, feed in feeds.items()),
    )


def parse_feeds(
    feeds: Mapping[str, DataFrame], rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return every feed row with both its raw and parsed columns."""
    return parse_orders(ensure_min_parallelism(union_feeds(feeds, rules)), rules)


def unify_feeds(
    feeds: Mapping[str, DataFrame], rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Convert batch or streaming feeds to unified order lines. Rows are not deduplicated."""
    return filter_valid_orders(parse_feeds(feeds, rules)).select(*ORDER_COLUMNS)
