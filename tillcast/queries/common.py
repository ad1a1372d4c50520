"""Shared helpers and grouping keys for the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import build_features
from tillcast.operators.series import fill_gaps
from tillcast.operators.totals import daily_totals
from tillcast.sources.inputs import read_ledger

PRODUCT_KEYS = ("product",)
CHANNEL_KEYS = ("source",)
CHANNEL_PRODUCT_KEYS = ("source", "product")


def ledger_totals(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ledger into daily totals per series."""
    return daily_totals(read_ledger(spark, data_dir), keys)


def ledger_series(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ledger's gap-filled daily time series."""
    return fill_gaps(ledger_totals(spark, data_dir, keys), keys)


def ledger_features(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table for the ledger's time series."""
    return build_features(ledger_series(spark, data_dir, keys).drop("fill"), keys)


def to_query_result(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given SQL expressions (all columns by default) and cast decimal columns to double."""
    if columns:
        df = df.selectExpr(*columns)
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )
