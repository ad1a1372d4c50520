"""DataFrame helpers shared by several corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    octet_length,
    row_number,
    shiftrightunsigned,
    to_json,
    xxhash64,
)


def named(name: str) -> Column:
    """Return a column reference, escaping any dots or backticks in the name."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns of the same names.

    The struct is unpacked with a generator because, with a plain projection, Catalyst would recompute it for a filter.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in field_names), fields
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a lookup table with one row per key.

    Adaptive query execution splits a hot key only if both sides are shuffled solely for the join. An aggregate is
    already partitioned by its key, so the key is wrapped in a struct to force a new shuffle.
    """
    join_key = F.struct(key).alias("_key")
    return (
        df.select("*", join_key)
        .join(lookup_df.select("*", join_key).drop(key), "_key", how)
        .drop("_key")
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any two rows have the same ``doc_id``. Only that column is read."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest text for each non-null ``doc_id``, partitioned and sorted by id.

    Ties are broken by the other columns, so a retried task keeps the same row. Spark reduces each id to one
    row per partition before the shuffle, so an id can have any number of duplicates.
    """
    non_null_df = docs.filter(col("doc_id").isNotNull())
    row_num_col = "_" * (1 + max(map(len, docs.columns)))
    # Serialize to JSON so that columns of any type, including maps, can be hashed.
    other_cols = docs.drop("doc_id", "text").columns
    tiebreakers = (
        [xxhash64(to_json(F.struct(*map(named, other_cols))))] if other_cols else []
    )
    ranked_df = non_null_df.withColumn(
        row_num_col,
        row_number().over(Window.partitionBy("doc_id").orderBy("text", *tiebreakers)),
    )
    return ranked_df.filter(col(row_num_col) == 1).drop(row_num_col)


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``key`` hashes, prefiltering by hash before the global sort."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 1) / float(2**63)
    candidates = df.filter(
        normalized_hash <= (2 * sample_size + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(normalized_hash, *df.columns).limit(sample_size)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, for sizing shuffles."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
