"""Distributed SentencePiece encoding and decoding that splits very large documents across tasks.

A long text is split into equal-sized chunks, whose boundaries may fall inside a word. Each chunk
produces a max-plus transfer matrix between the pieces that could span its two boundaries. An associative
scan over a document's matrices, a few numbers per chunk, selects the piece at every boundary, and each
chunk then computes its own part of the best path. A single-chunk text has only one state at each end,
so it is encoded in its input partition without a shuffle.

Token ids use more memory than their text, so both encoding and decoding lower the session's default
Arrow batch size.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.batches import (
    limit_arrow_batches,
    make_list_array,
    broadcast_by_value,
    make_sliced_udf,
    slice_text_batches,
)
from tillcast.llm.max_plus import find_best_states, align_to_char_boundary, transfer
from tillcast.llm.piece_model import PieceModel, get_default_model_path
from tillcast.tuning import get_shuffle_partitions

# Larger slices contain a higher proportion of repeated words.
_SLICE_BYTES = 2**21
_OFFSETS_TYPE = pa.list_(pa.int32())
_TRANSFER_TYPE = pa.struct(
    {"entries": _OFFSETS_TYPE, "exits": _OFFSETS_TYPE, "matrix": pa.binary()}
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CHUNK_TYPE = pa.struct(
    {
        "number": pa.int32(),
        "text": pa.binary(),
        "entry_cut": pa.int32(),
        "exit_cut": pa.int32(),
    }
)


def encode(
    docs: DataFrame, model_path: str | None = None, chunk_bytes: int = 2**14
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (Spark's ``xxhash64`` of the text) and ``token_ids`` for every row.

    The ids match the SentencePiece library's output for the whole text regardless of ``chunk_bytes``,
    except that ties between equally scored unigram paths may be broken differently. Null text produces
    null ids and empty text produces an empty array. Duplicate rows and rows with a null ``doc_id`` are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    piece_model = PieceModel(model_path or get_default_model_path())
    if chunk_bytes < 6 * piece_model.max_piece_bytes:
        raise ValueError(
            f"This model needs chunks of at least {6 * piece_model.max_piece_bytes} bytes"
        )
    limit_arrow_batches(docs.sparkSession)
    model = broadcast_by_value(docs.sparkSession, piece_model)

    def encode_unchunked(texts: pa.Array) -> pa.Array:
        return make_list_array(
            *model.value.segment(model.value.normalize(texts)), texts.is_null()
        )

    hashed_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    is_long = zeroifnull(octet_length("text")) > chunk_bytes
    token_ids = make_sliced_udf(encode_unchunked, "array<int>", _SLICE_BYTES)(
        "text"
    ).alias("token_ids")
    encoded_df = hashed_df.filter(~is_long).select("doc_id", "text_hash", token_ids)
    encoded_df = encoded_df.union(
        _encode_in_chunks(hashed_df.filter(is_long), model, chunk_bytes)
    )
    if piece_model.byte_fallback:
        return encoded_df
    collapse_unknowns_sql = f"filter(token_ids, (id, at) -> not (id = {piece_model.unknown_id} and id <=> get(token_ids, at - 1)))"
    return encoded_df.withColumn("token_ids", expr(collapse_unknowns_sql))


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, matching the SentencePiece library.

    A null array decodes to null. A null or out-of-vocabulary id decodes as the unknown piece.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    model = broadcast_by_value(
        encoded_df.sparkSession, PieceModel(model_path or get_default_model_path())
    )
    return encoded_df.withColumn(
        "text",
        make_sliced_udf(lambda ids: model.value.decode(ids), "string")("token_ids"),
    )


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``, true if decoding restores the text.

    The round trip fails when normalization is lossy; every model treats U+2581 as a space.
    """
    decoded_df = decode(encode(docs, model_path), model_path)
    round_trip = (xxhash64("text") == col("text_hash")).alias("round_trip")
    return decoded_df.select(
        "doc_id", array_size("token_ids").alias("n_tokens"), "token_ids", round_trip
    )


def _encode_in_chunks(docs: DataFrame, model: Broadcast, chunk_bytes: int) -> DataFrame:
    chunk_schema = "doc_id long, text_hash long, number int, text binary, entry_cut int, exit_cut int"
    chunk_key = struct(struct("doc_id", "text_hash").alias("doc"), "number").alias(
        "place"
    )
    chunks_df = (
        docs.mapInArrow(
            partial(_split_into_chunks, model=model, chunk_bytes=chunk_bytes),
            chunk_schema,
        )
        .select(chunk_key, "text", "entry_cut", "exit_cut")
        .repartition(get_shuffle_partitions(docs.sparkSession), "place")
        .groupBy("place", "text", "entry_cut", "exit_cut")
        .agg(count("*").alias("copies"))
    )
    matrix_schema = "entries array<int>, exits array<int>, matrix binary"
    transfer_udf = make_sliced_udf(
        partial(_compute_transfer_matrices, model=model), matrix_schema, _SLICE_BYTES
    )
    ranges_udf = make_sliced_udf(
        _resolve_chunk_ranges, "array<struct<start: int, end: int>>"
    )
    ranges_df = (
        chunks_df.select(
            "place.*", transfer_udf("text", "entry_cut", "exit_cut").alias("transfer")
        )
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("number", "transfer")))["transfer"].alias(
                "transfers"
            )
        )
        .select(
            "doc", posexplode_outer(ranges_udf("transfers")).alias("number", "stretch")
        )
        .select(struct("doc", "number").alias("place"), "stretch.*")
    )
    segment_udf = make_sliced_udf(
        lambda texts: make_list_array(*model.value.segment(texts)),
        "array<int>",
        _SLICE_BYTES,
    )
    ids = segment_udf(expr("substring(text, start + 1, end - start)")).alias("ids")
    return (
        chunks_df.join(ranges_df, "place")
        .select("place.*", "copies", ids)
        .repartition("doc")
        .groupBy("doc", "copies")
        .agg(
            flatten(sort_array(collect_list(struct("number", "ids")))["ids"]).alias(
                "token_ids"
            )
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc.*", "token_ids")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], model: Broadcast, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalize texts and split them into chunks, with enough overlap for any piece that spans a boundary."""
    overlap = model.value.max_piece_bytes + 4
    for batch in slice_text_batches(batches):
        row_indices, chunks = [], []
        for row_index, text in enumerate(
            model.value.normalize(batch["text"]).cast(pa.binary()).to_pylist()
        ):
            num_chunks = max(1, math.ceil(len(text) / chunk_bytes))
            boundaries = (
                align_to_char_boundary(text, len(text) * i // num_chunks)
                for i in range(num_chunks + 1)
            )
            for chunk_index, (entry_cut, exit_cut) in enumerate(pairwise(boundaries)):
                start = align_to_char_boundary(text, entry_cut - overlap)
                end = align_to_char_boundary(text, exit_cut + overlap)
                row_indices.append(row_index)
                chunks.append(
                    (chunk_index, text[start:end], entry_cut - start, exit_cut - start)
                )
        doc_keys = batch.select(["doc_id", "text_hash"]).take(row_indices)
        chunk_columns = pa.array(chunks, _CHUNK_TYPE).flatten()
        yield pa.record_batch(
            [*doc_keys.columns, *chunk_columns],
            [*doc_keys.column_names, *_CHUNK_TYPE.names],
        )


def _compute_transfer_matrices(
    texts: pa.Array, entry_cuts: pa.Array, exit_cuts: pa.Array, model: Broadcast
) -> pa.Array:
    # Memoize: a long run of one character has the most states, but its chunks are identical.
    cached_transfer = cache(partial(transfer, model.value))
    transfers = map(
        cached_transfer,
        texts.to_pylist(),
        entry_cuts.to_pylist(),
        exit_cuts.to_pylist(),
    )
    return pa.array(
        [(entries, exits, matrix.tobytes()) for entries, exits, matrix in transfers],
        _TRANSFER_TYPE,
    )


def _resolve_chunk_ranges(documents: pa.Array) -> pa.Array:
    """Return each chunk's byte range, delimited by the starts of the best-path pieces at its two boundaries."""
    ranges = []
    for chunks in documents.to_pylist():
        states = find_best_states(
            [
                np.frombuffer(chunk["matrix"]).reshape(len(chunk["entries"]), -1)
                for chunk in chunks
            ]
        )
        chunk_states = zip(chunks, pairwise(states))
        ranges.append(
            [
                (chunk["entries"][entry_state], chunk["exits"][exit_state])
                for chunk, (entry_state, exit_state) in chunk_states
            ]
        )
    return pa.array(ranges, _RANGES_TYPE)
