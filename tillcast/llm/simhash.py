"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d only if their balls of radius ceil(d / 2) share a
variant. Each distinct fingerprint emits its whole ball, the variants are shuffled, and colliding
fingerprints are verified and linked by an edge. The search is exact.

A ball of radius 2 has 2,081 variants, so they are shuffled in factored form. The 64 bits are split
into a ring of d + 1 blocks, and the ball into d + 1 overlapping *sectors*. A block's sector contains the
variants that leave the block unchanged and, if their distance exceeds d // 2, flip a bit in the previous
block. Two close fingerprints match in some block and differ in the previous one, so they collide in that
sector.

For each sector, the fingerprint is rotated to put the block in the lowest bits. The shuffle key is a
variant's low bits (its *cell*). One row represents all of a fingerprint's variants in that cell, and the
receiving task enumerates them. A sector is therefore a single row as long as the cell's bits fit within
the block, which by default holds for up to 50 million fingerprints. Oversized cells are split on
additional bits.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    shiftleft,
    struct,
)

from tillcast.llm.arrays import GOLDEN_GAMMA, flag_run_starts, get_run_start_indices
from tillcast.llm.batches import make_sliced_udf, iter_sorted_groups
from tillcast.llm.components import connected_components
from tillcast.llm.frames import skew_safe_join, deduplicate_by_id
from tillcast.storage.scratch import materialize, materialize_with_metrics
from tillcast.tuning import get_shuffle_partitions

_BITS = 64
_SEED = 42
_VOTES_AT_ONCE = 2**15
_SPLIT_BITS = 8


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text or b"", shingle_words) for text in raw_texts],
            pa.int64(),
        )

    return make_sliced_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_variants: int = 2**21,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and blank texts form one group. Rows with a duplicate or
    null id are grouped by their own text; a group with only null ids has a null ``component_id``. Empty input
    returns no rows. ``cell_variants`` limits the variants a task holds in memory and does not affect the result.
    """
    fingerprints_df = materialize(
        docs_df.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        count=F.count("*"),
    )
    edges_df = _build_edges(
        distinct_df.select("fingerprint"), metrics["count"], max_distance, cell_variants
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    with_roots_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = skew_safe_join(with_roots_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints_df, groups_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share a ``doc_id`` are deduplicated to the one with the smallest text, with ties broken by the
    other columns. Rows with a null id cannot be identified and are all kept.
    """
    with_id_df = docs_df.filter(col("doc_id").isNotNull())
    groups_df = find_near_duplicate_groups(with_id_df, shingle_words, max_distance)
    deduped_df = deduplicate_by_id(with_id_df).join(
        groups_df.filter("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    return docs_df.filter(col("doc_id").isNull()).unionByName(deduped_df)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _VOTES_AT_ONCE):
        end = min(start + _VOTES_AT_ONCE, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : end + offset]
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _build_edges(
    fingerprints_df: DataFrame, count: int, max_distance: int, cell_variants: int
) -> DataFrame:
    """Return edges between distinct fingerprints that yield the same connected components as all close pairs."""
    sector_size = len(_build_flip_masks(0, _BITS, max_distance)[0])
    # Size cells to be 25% full to leave headroom for typical skew.
    cells_needed = max(2, 4 * count * sector_size / cell_variants)
    bits = min(_BITS, math.ceil(math.log2(cells_needed)))
    pending_df = _expand_variants(
        _explode_sectors(fingerprints_df, max_distance), 0, bits, max_distance
    )
    completed_dfs = []
    while bits < _BITS:
        variant_counts = lit(
            [len(masks) for masks in _build_flip_masks(bits, _BITS, max_distance)]
        )
        cell_sizes_df = pending_df.groupBy("place").agg(
            F.sum(get(variant_counts, bit_count("flipped"))).alias("variants")
        )
        hot_cells_df = cell_sizes_df.filter(col("variants") > cell_variants).select(
            "place"
        )
        hot_cells_df, metrics = materialize_with_metrics(
            hot_cells_df, count=F.count("*")
        )
        if not metrics["count"]:
            break
        completed_dfs.append(skew_safe_join(pending_df, hot_cells_df, "place", "anti"))
        skewed_df = materialize(
            skew_safe_join(pending_df, hot_cells_df, "place", "semi")
        )
        next_bits = min(_BITS, bits + _SPLIT_BITS)
        pending_df, bits = (
            _expand_variants(skewed_df, bits, next_bits, max_distance),
            next_bits,
        )
    cells_df = reduce(DataFrame.unionByName, completed_dfs, pending_df).select(
        "bits", "turn", "place.cell", "fingerprint"
    )
    partitioned_df = cells_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "bits", "turn", "cell"
    )
    link_partition = partial(_link_collisions, max_distance=max_distance)
    return partitioned_df.sortWithinPartitions(*cells_df.columns).mapInArrow(
        link_partition, "fingerprint long, other long"
    )


def _explode_sectors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and sector, with the fingerprint rotated right by ``turn`` bits."""
    num_blocks = max_distance + 1
    rotations = explode(
        lit([block * _BITS // num_blocks for block in range(num_blocks)])
    )
    rotate_sql = f"shiftrightunsigned(fingerprint, turn) | shiftleft(fingerprint, {_BITS} - turn)"
    return fingerprints_df.withColumn("turn", rotations).selectExpr(
        "turn", f"{rotate_sql} AS fingerprint", "0L AS flipped"
    )


def _expand_variants(
    sectors_df: DataFrame, start_bit: int, bits: int, max_distance: int
) -> DataFrame:
    """Return one row per combination of bit flips in [``start_bit``, ``bits``) that stays within the sector."""
    mask_literals = [
        ",".join(f"{mask}L" for mask in masks.view(np.int64))
        for masks in _build_flip_masks(start_bit, bits, max_distance)
    ]
    masks_by_flip_count = array(
        *(expr(f"array({literals})") for literals in mask_literals)
    )
    exploded_df = sectors_df.withColumn(
        "more", explode(get(masks_by_flip_count, bit_count("flipped")))
    )
    flip_mask = col("flipped").bitwiseOR(col("more"))
    cell = shiftleft(col("fingerprint").bitwiseXOR(flip_mask), _BITS - bits)
    cell_key = struct("turn", cell.alias("cell")).alias("place")
    return exploded_df.select(
        "turn",
        "fingerprint",
        flip_mask.alias("flipped"),
        lit(bits).alias("bits"),
        cell_key,
    )


def _build_flip_masks(low: int, high: int, max_distance: int) -> list[np.ndarray]:
    """Return a sector's flip masks for bits [``low``, ``high``), indexed by the number of lower bits already flipped."""
    radius = math.ceil(max_distance / 2)
    block_width = _BITS / (max_distance + 1)
    bit_masks = [1 << bit for bit in range(max(low, math.floor(block_width)), high)]
    masks = np.array(
        [
            sum(combo)
            for size in range(radius + 1)
            for combo in combinations(bit_masks, size)
        ],
        np.uint64,
    )
    # Rotating a block into the lowest bits puts the previous block in the highest bits.
    max_flips = np.where(
        masks >> np.uint64(_BITS - math.ceil(block_width)), radius, max_distance // 2
    )
    return [
        masks[(masks == 0) | (flips_used + np.bitwise_count(masks) <= max_flips)]
        for flips_used in range(radius + 1)
    ]


def _link_collisions(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a variant to the fingerprint nearest that variant, instead of pairwise.

    A close pair shares a variant within ``max_distance // 2`` of one of the two. The nearest fingerprint
    is no farther from that variant, so it is close to both and connectivity is preserved.
    """
    get_flip_masks = cache(_build_flip_masks)
    for group in iter_sorted_groups(batches, "bits", "turn", "cell"):
        bits, cell = group["bits"][0].as_py(), np.int64(group["cell"][0].as_py()).view(
            np.uint64
        )
        fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        flips_used = np.bitwise_count((fingerprints << np.uint64(_BITS - bits)) ^ cell)
        mask_groups = [
            (np.flatnonzero(flips_used == n), masks)
            for n, masks in enumerate(get_flip_masks(bits, _BITS, max_distance))
        ]
        high_bits = fingerprints & np.uint64(2**_BITS - 2**bits)
        centres = high_bits | (cell >> np.uint64(_BITS - bits))
        variants = np.concatenate(
            [(centres[rows, None] ^ masks).ravel() for rows, masks in mask_groups]
        )
        source_rows = np.concatenate(
            [
                np.repeat(rows.astype(np.int32), len(masks))
                for rows, masks in mask_groups
            ]
        )
        is_candidate = _flag_possible_duplicates(variants)
        variants = variants[is_candidate]
        source_rows = source_rows[is_candidate]
        distances = np.bitwise_count(variants ^ fingerprints[source_rows])
        order = np.lexsort((fingerprints[source_rows], distances, variants))
        source_rows = source_rows[order]
        nearest_indices = get_run_start_indices(flag_run_starts(variants[order]))
        nearest_rows = source_rows[nearest_indices]
        is_match = (
            np.bitwise_count(fingerprints[source_rows] ^ fingerprints[nearest_rows])
            <= max_distance
        )
        is_match &= distances[order][nearest_indices] <= max_distance // 2
        roots = _find_local_roots(
            len(fingerprints), source_rows[is_match], nearest_rows[is_match]
        )
        has_edge = roots != np.arange(len(fingerprints))
        if has_edge.any():
            rotation = group["turn"][0].as_py()
            unrotated = (
                (fingerprints << np.uint64(rotation))
                | (fingerprints >> np.uint64(-rotation % _BITS))
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "fingerprint": unrotated[has_edge],
                    "other": unrotated[roots[has_edge]],
                }
            )


def _flag_possible_duplicates(values: np.ndarray) -> np.ndarray:
    """Flag all duplicate values, with a few false positives, at the cost of a plain sort."""
    sorted_values = np.sort(values)
    duplicate_filter = np.zeros(2**20, bool)
    duplicate_filter[
        (sorted_values[~flag_run_starts(sorted_values)] * GOLDEN_GAMMA) >> np.uint64(44)
    ] = True
    return duplicate_filter.take(
        ((values * GOLDEN_GAMMA) >> np.uint64(44)).view(np.int64)
    )


def _find_local_roots(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map each of ``count`` nodes to the smallest node in its connected component, leaving one edge per node."""
    roots = np.arange(count)
    while (is_unmerged := first != second).any():
        first = first[is_unmerged]
        second = second[is_unmerged]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        first, second = roots[first], roots[second]
    return roots
