"""Bottom-k sketches: the k smallest distinct hashes of a text's word shingles.

A sketch is a sorted ``array<bigint>`` of 63-bit hashes. If it has fewer than k hashes, it holds the full shingle
set and every estimate from it is exact. Merging sketches gives exactly the sketch of the union of their
shingles. Sketches that are merged or compared must have been built with the same k.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillcast.llm.arrays import sizes_to_offsets, flag_run_starts
from tillcast.llm.batches import make_list_array, make_sliced_udf
from tillcast.llm.words import hash_shingles, tokenize_whitespace

SKETCH_SIZE = 128
_HASH_RANGE = float(2**63)


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text. Words are split on ASCII whitespace, with A-Z lower-cased.

    A text shorter than a shingle counts as one shingle. A null or blank text gives an empty sketch.
    The sketch depends only on the text, so ids, duplicate rows and other columns have no effect.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch needs k of at least 2 and shingles of at least one word"
        )

    def compute(texts: pa.Array) -> pa.Array:
        words = tokenize_whitespace(texts)
        hashes, offsets = hash_shingles(words.hashes(), words.bounds, shingle_words)
        sorted_hashes = map(
            np.sort, np.split((hashes >> np.uint64(1)).view(np.int64), offsets[1:-1])
        )
        bottom_k = [
            row_hashes[flag_run_starts(row_hashes)][:k] for row_hashes in sorted_hashes
        ]
        return make_list_array(
            np.concatenate(bottom_k),
            sizes_to_offsets(np.array([len(row_hashes) for row_hashes in bottom_k])),
        )

    return make_sliced_udf(compute, "array<bigint>")(text)


def merge(first: Column | str, second: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. Chunks split from the same text should overlap by ``shingle_words - 1`` words."""
    return F.slice(sort_array(array_union(first, second)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column within each group, such as the pages of a book or the documents of a source.

    Each task emits at most k hashes per group, so groups can be any size. Null keys form their own group,
    and a group with only null or empty sketches gives an empty sketch.
    """
    hashes = df.select(
        struct(*keys).alias("group"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def estimate_distinct_shingles(
    sketch_col: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    return coalesce(
        try_divide(lit((k - 1) * _HASH_RANGE), get(sketch_col, k - 1)),
        size(sketch_col).cast("double"),
    )


def estimate_jaccard(
    first: Column | str, second: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    intersection_size = size(array_intersect(first, second))
    union_size = _count_in_common_range(array_union(first, second), first, second, k)
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    part: Column | str, whole: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``part`` that also occur in ``whole``. Returns 1 if ``part`` is empty.

    The result is null if ``whole`` is so much larger that no hash of ``part`` falls within its sketch's range.
    """
    containment = try_divide(
        size(array_intersect(part, whole)), _count_in_common_range(part, part, whole, k)
    )
    return when(size(part) == 0, 1.0).otherwise(containment)


def sketch_to_hex(sketch_col: Column | str) -> Column:
    """Serialize a sketch as 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(hex_col: Column | str) -> Column:
    """Parse a sketch serialized by :func:`sketch_to_hex`."""
    values = regexp_extract_all(hex_col, lit(".{16}"), 0)
    return transform(values, lambda value: conv(value, 16, 10).cast("long"))


def _count_in_common_range(
    hashes: Column | str, first: Column | str, second: Column | str, k: int
) -> Column:
    """Count the hashes in the range where both sketches are complete, which is a uniform sample of shingles."""
    max_hash = least(get(first, k - 1), get(second, k - 1), lit(2**63 - 1))
    return size(F.filter(hashes, lambda value: value <= max_hash))
