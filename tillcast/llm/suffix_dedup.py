"""Exact substring deduplication using sharded suffix arrays.

Removes every byte covered by a long substring that occurred earlier. A single suffix array does not scale
to a whole corpus, so the corpus is sharded to co-locate equal substrings:

1. Every substring of length ``min_bytes`` has an *anchor* (minimizer), the minimum hash of its shorter
   substrings. Equal substrings have equal anchors, so text with a unique anchor is filtered out.
2. The remaining text is split into contiguous pieces and assigned to a *group* by where the anchor first
   occurs. Oversized groups are salted into parts, and parts are hash-partitioned into shards.
3. Each shard deduplicates identical pieces and sorts its suffixes in external memory. In each run of
   suffixes with a common prefix of ``min_bytes``, all but the first occurrence are duplicates.
4. The first occurrences in each part of an oversized group are compared across parts by a 128-bit hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flag_run_starts,
    flag_merged_interval_starts,
    concat_ranges,
    mix64,
    find_true_runs,
)
from tillcast.llm.batches import make_sliced_udf, get_text_buffer, slice_text_batches
from tillcast.llm.frames import skew_safe_join, deduplicate_by_id, total_text_bytes
from tillcast.llm.induced_sort import iter_sorted_suffixes
from tillcast.llm.marks import Marks, pair_with_first_occurrences
from tillcast.llm.spill import Workspace
from tillcast.llm.words import SpanHasher
from tillcast.tuning import get_shuffle_partitions

_PIECE_BYTES = 2**13
_PIECES_PER_PART = 2**9
_CORPUS_BYTES_PER_SHARD = 2**27
_SPANS_DDL = "array<struct<start: int, end: int>>"
_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_bytes: int = 100,
    part_bytes: int = 2**18,
    memory_bytes: int = 2**26,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each document.

    A byte is removed if it is covered by a substring of length ``min_bytes`` that also starts earlier, either
    in a document with a smaller id or at a lower offset in the same document. Substrings never cross document
    boundaries, may overlap, and are matched against the original input. Removal can split a UTF-8 character,
    so ``kept`` is binary. ``part_bytes`` is the size above which a group is split, and a task's arrays spill to
    disk above ``memory_bytes``; neither affects the result.

    Null text is treated as empty. Rows that share an id are deduplicated to the one with the smallest text.
    Rows with a null id keep their full text and are excluded from matching. Other columns are ignored, and
    empty input returns no rows.
    """
    input_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    corpus_bytes = total_text_bytes(input_df)
    texts_df = deduplicate_by_id(input_df)
    candidates_df = pair_with_first_occurrences(
        texts_df,
        partial(_compute_anchors, min_bytes=min_bytes),
        partial(_merge_adjacent_pieces, min_bytes=min_bytes),
        "doc_id long, start int, size int, group long",
        expected_marks=3 * corpus_bytes / min_bytes,
    )
    num_shards = max(
        get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(corpus_bytes / _CORPUS_BYTES_PER_SHARD),
    )
    search_partition = partial(
        _search_shard, min_bytes=min_bytes, memory_bytes=memory_bytes
    )
    matches_df = _shard_pieces(
        texts_df, candidates_df, part_bytes, num_shards
    ).mapInArrow(search_partition, "doc_id long, start int, end int, digest binary")
    # Matches with a null digest are confirmed duplicates; doc_id only salts their partition key to avoid skew.
    is_confirmed = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_confirmed, col("doc_id"))
    ).orderBy("doc_id", "start")
    duplicates_df = (
        matches_df.withColumn(
            "repeat", is_confirmed | (row_number().over(digest_window) > 1)
        )
        .filter("repeat")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("repeats"))
    )
    result = make_sliced_udf(_remove_spans, f"kept binary, spans {_SPANS_DDL}")(
        when(isnotnull("repeats"), col("text")), "repeats"
    )
    n_bytes = length("text").cast("long").alias("n_bytes")
    deduped_df = texts_df.join(duplicates_df, "doc_id", "left").select(
        "doc_id",
        n_bytes,
        result["spans"].alias("spans"),
        coalesce(result["kept"], "text").alias("kept"),
    )
    # With this union order, all three consumers of texts_df plan the same shuffle, so it runs only once.
    null_id_df = input_df.filter(isnull("doc_id")).select(
        "doc_id", n_bytes, array().cast(_SPANS_DDL), "text"
    )
    return null_id_df.toDF(*deduped_df.columns).union(deduped_df)


def _compute_anchors(batch: pa.RecordBatch, min_bytes: int) -> Marks:
    """Return one mark per run of consecutive substring start positions that share an anchor."""
    data, offsets = get_text_buffer(batch["text"])
    anchor_bytes = math.ceil(min_bytes / 3)
    hashes = SpanHasher(data)(slice(None, -anchor_bytes), slice(anchor_bytes, None))
    min_hashes, window_bytes = hashes, anchor_bytes
    while step := min(window_bytes - anchor_bytes + 1, min_bytes - window_bytes):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_bytes = window_bytes + step
    stops = offsets[1:] - min_bytes + 1
    piece_counts = np.maximum(-((offsets[:-1] - stops) // _PIECE_BYTES), 0)
    is_run_start = flag_run_starts(min_hashes)
    is_run_start[
        np.repeat(offsets[:-1], piece_counts)
        + concat_ranges(0, piece_counts) * _PIECE_BYTES
    ] = True
    # Periodic text repeats within a single run. Split the run where its anchor recurs so the key appears twice.
    recurrences = np.flatnonzero(
        (hashes[min_bytes - anchor_bytes :] == min_hashes) & ~is_run_start
    )
    is_run_start[
        recurrences[
            flag_run_starts(np.searchsorted(np.flatnonzero(is_run_start), recurrences))
        ]
    ] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.minimum(np.append(starts[1:], len(data)), stops[rows]) - starts
    return Marks(
        min_hashes[starts],
        batch["doc_id"].to_numpy()[rows],
        starts - offsets[rows],
        sizes,
    ).take(sizes > 0)


def _merge_adjacent_pieces(own: Marks, first: Marks, min_bytes: int) -> pa.RecordBatch:
    """Merge adjacent runs in the same group so that a duplicated passage is shuffled as one piece."""
    order = np.lexsort((own.start, own.doc))
    own, first = own.take(order), first.take(order)
    group_keys = mix64(
        first.doc.view(np.uint64) * GOLDEN_GAMMA
        + (first.start // _PIECE_BYTES).astype(np.uint64)
    )
    start_indices = np.flatnonzero(
        flag_merged_interval_starts(
            flag_run_starts(own.doc, group_keys, own.start // _PIECE_BYTES),
            own.start,
            own.end,
        )
    )
    sizes = np.add.reduceat(own.size, start_indices, dtype=np.int32) + np.int32(
        min_bytes - 1
    )
    columns = [
        own.doc[start_indices],
        own.start[start_indices],
        sizes,
        group_keys[start_indices].view(np.int64),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "size", "group"])


def _shard_pieces(
    texts: DataFrame, candidates_df: DataFrame, part_bytes: int, num_shards: int
) -> DataFrame:
    """Extract the pieces and partition them into shards in corpus order, flagging exact duplicates as ``copy``."""
    parts_needed = greatest(F.sum("size") / part_bytes, count("*") / _PIECES_PER_PART)
    part_counts_df = candidates_df.groupBy("group").agg(
        ceil(parts_needed).alias("parts")
    )
    salted_key = xxhash64("group", pmod(xxhash64("doc_id", "start"), "parts"))
    salted_df = skew_safe_join(
        candidates_df, part_counts_df.filter("parts > 1"), "group", "left"
    ).withColumn("part", salted_key)
    piece_text = expr("substring(text, start + 1, size)").alias("text")
    # Keep texts on the left side of the join so each text is deserialized once instead of once per piece.
    pieces_df = texts.join(salted_df, "doc_id").select(
        "part", "doc_id", "start", isnotnull("parts").alias("split"), piece_text
    )
    is_duplicate = (
        row_number().over(Window.partitionBy("part", "text").orderBy("doc_id", "start"))
        > 1
    )
    return (
        pieces_df.repartition(num_shards, "part")
        .withColumn("copy", is_duplicate)
        .sortWithinPartitions("doc_id", "start")
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    workspace = Workspace(memory_bytes)
    buffers = []
    piece_metadata = []
    for batch in slice_text_batches(batches, 2**22):
        duplicates, pieces = batch.filter(batch["copy"]), batch.filter(
            pc.invert(batch["copy"])
        )
        yield _make_matches_batch(
            duplicates["doc_id"],
            duplicates["start"],
            pc.add(duplicates["start"], pc.binary_length(duplicates["text"])),
        )
        data, piece_offsets = get_text_buffer(pieces["text"])
        fields = [
            pieces[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "start", "split")
        ]
        buffers.append(workspace.copy(data))
        piece_metadata.append(
            workspace.copy(np.array([*fields, np.diff(piece_offsets)], np.int64))
        )
    batch_offsets = sizes_to_offsets([len(buffer) for buffer in buffers])
    text = workspace.array(batch_offsets[-1] + min_bytes, np.uint8)
    is_valid_start = workspace.array(batch_offsets[-1], bool)
    for batch_start, batch_end, (*_, sizes) in zip(
        batch_offsets, batch_offsets[1:], piece_metadata
    ):
        text[batch_start:batch_end] = buffers.pop(0)
        run_lengths = np.column_stack(
            (sizes - min_bytes + 1, np.full(len(sizes), min_bytes - 1))
        )
        is_valid_start[batch_start:batch_end] = np.repeat(
            np.tile([True, False], len(sizes)), run_lengths.ravel()
        )
    is_first = _flag_first_occurrences(text, is_valid_start, min_bytes, workspace)
    for batch_start, batch_end, (doc_ids, piece_starts, is_split, sizes) in zip(
        batch_offsets, batch_offsets[1:], piece_metadata
    ):
        piece_offsets = sizes_to_offsets(sizes)
        batch_slice = slice(batch_start, batch_end)
        shifts = piece_starts - piece_offsets[:-1]
        starts, ends = find_true_runs(
            is_valid_start[batch_slice] & ~is_first[batch_slice]
        )
        rows = np.searchsorted(piece_offsets, starts, "right") - 1
        yield _make_matches_batch(
            doc_ids[rows], starts + shifts[rows], ends + shifts[rows] + min_bytes - 1
        )
        unresolved_starts, buffer = (
            np.flatnonzero(is_first[batch_slice] & np.repeat(is_split > 0, sizes)),
            text[batch_slice].tobytes(),
        )
        for page in workspace.pages(len(unresolved_starts)):
            starts = unresolved_starts[page]
            rows = np.searchsorted(piece_offsets, starts, "right") - 1
            digests = [
                xxhash.xxh3_128_digest(buffer[start : start + min_bytes])
                for start in starts.tolist()
            ]
            yield _make_matches_batch(
                doc_ids[rows],
                starts + shifts[rows],
                starts + shifts[rows] + min_bytes,
                digests,
            )


def _flag_first_occurrences(
    text: np.ndarray, is_valid_start: np.ndarray, min_bytes: int, workspace: Workspace
) -> np.ndarray:
    """Flag the first occurrence of each distinct substring, considering only those that fit within their piece."""
    sentinel = open_run_min = len(is_valid_start)
    is_first = workspace.array(sentinel + 1, bool)
    for positions, lcp in iter_sorted_suffixes(text, min_bytes, workspace):
        candidates = np.append(
            open_run_min, np.where(is_valid_start[positions], positions, sentinel)
        )
        first_positions = np.minimum.reduceat(
            candidates, np.flatnonzero(np.append(True, lcp < min_bytes))
        )
        is_first[first_positions[:-1]], open_run_min = True, first_positions[-1]
    is_first[open_run_min] = True
    return is_first[:-1]


def _make_matches_batch(
    doc_ids, starts, ends, digests: list[bytes] | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        [doc_ids, starts, ends, digests or pa.nulls(len(doc_ids), pa.binary())],
        schema=_MATCHES_SCHEMA,
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    spans = repeats.flatten()
    rows = np.repeat(
        np.arange(len(texts)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    order = np.lexsort((spans.field("start").to_numpy(), rows))
    starts = spans.field("start").to_numpy()[order]
    ends = spans.field("end").to_numpy()[order]
    start_indices = np.flatnonzero(
        flag_merged_interval_starts(flag_run_starts(rows), starts, ends)
    )
    endpoints = (
        np.column_stack(
            (starts[start_indices], np.maximum.reduceat(ends, start_indices))
        )
        .ravel()
        .tolist()
    )
    offsets = 2 * np.searchsorted(rows[start_indices], np.arange(len(texts) + 1))
    results = []
    for text, row_start, row_end in zip(texts.to_pylist(), offsets, offsets[1:]):
        row_endpoints = endpoints[row_start:row_end]
        kept_bytes = (
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *row_endpoints[1::2]], [*row_endpoints[::2], None]
                )
            )
            if row_endpoints
            else None
        )
        results.append((kept_bytes, list(zip(row_endpoints[::2], row_endpoints[1::2]))))
    return pa.array(results, _RESULT_TYPE)
