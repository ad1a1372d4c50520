"""Parse raw text fields from any source into unified order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillcast.functions.amounts import PRICE_TYPE, QUANTITY_TYPE, parse_amount
from tillcast.functions.dates import date_from_parts, extract_date_parts
from tillcast.functions.free_dates import normalize_free_form_date
from tillcast.functions.text import normalize_product, null_if_missing
from tillcast.sources.rules import DEFAULT_RULES, LoadRules
from tillcast.tuning import prevent_filter_pushdown, repartition_if_oversized

ORDER_COLUMNS = (
    "order_id",
    "product",
    "price",
    "source",
    "quantity",
    "event_time",
    "revenue",
)
DEFAULT_QUANTITY = 1


def with_event_time(raw_df: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Add ``event_time``: ``raw_time`` parsed in the date order of the row's ``source``, or null if unparseable."""

    def extract_parts(text: Column) -> Column:
        if not rules.day_first_sources:
            return extract_date_parts(text)
        is_day_first = col("source").isin(*rules.day_first_sources)
        return when(is_day_first, extract_date_parts(text, day_first=True)).otherwise(
            extract_date_parts(text)
        )

    raw_time = col("raw_time")
    parsed_date = date_from_parts(col("_parts"))
    df = raw_df.withColumn("_parts", extract_parts(raw_time)).withColumn(
        "event_time", parsed_date
    )
    if rules.free_form_dates:
        unparsed_time = when(isnull("event_time"), raw_time)
        df = df.withColumn(
            "_parts", extract_parts(normalize_free_form_date(unparsed_time))
        )
        df = df.withColumn("event_time", coalesce("event_time", parsed_date))
    return df.drop("_parts")


def with_amounts(raw_df: DataFrame) -> DataFrame:
    """Add ``price``, ``quantity``, ``quantity_defaulted`` and ``revenue`` from the raw amounts.

    An unparseable price becomes null. An unparseable quantity defaults to one unit.
    """
    parsed_df = raw_df.withColumns(
        {
            "price": parse_amount(col("raw_price"), PRICE_TYPE),
            "quantity": parse_amount(col("raw_quantity"), QUANTITY_TYPE),
        }
    )
    quantity = coalesce("quantity", lit(DEFAULT_QUANTITY).cast(QUANTITY_TYPE))
    return prevent_filter_pushdown(parsed_df, "price").withColumns(
        {
            "quantity": quantity,
            "quantity_defaulted": isnull("quantity"),
            "revenue": col("price") * quantity,
        }
    )


def with_order_columns(
    raw_df: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Add the unified order columns to rows with ``source`` and the five ``raw_*`` fields."""
    dated_df = prevent_filter_pushdown(with_event_time(raw_df, rules), "event_time")
    return with_amounts(dated_df).withColumns(
        {
            "order_id": null_if_missing(col("raw_id")),
            "product": normalize_product(col("raw_product"), rules.missing_product),
        }
    )


def parse_orders(raw_df: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Apply :func:`with_order_columns` to a scan of raw fields, limiting partition size if dates are free-form."""
    return with_order_columns(
        repartition_if_oversized(raw_df) if rules.free_form_dates else raw_df, rules
    )


def filter_valid_orders(df: DataFrame) -> DataFrame:
    """Drop only the rows whose price or date could not be parsed."""
    return df.filter("price IS NOT NULL AND event_time IS NOT NULL")
