"""Benchmark decontamination: detect training documents that quote a benchmark's test items.

Items are indexed by word bigrams with BM25 weights. Each overlapping passage of each document is a query,
and block-max WAND retrieves all items for which it reaches a given fraction of the item's self-score. Each
candidate is then verified by measuring how much of its question and answer appears in the passage.
A second index holds the long n-grams of each item, and short items in full, so verbatim matches are found
regardless of score.

Documents are never shuffled. The index is broadcast in shards sized by word count, and each shard
requires one scan of the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode_outer,
    expr,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    search_sorted_indices,
    concat_ranges,
    find_true_runs,
)
from tillcast.llm.batches import (
    make_list_array,
    broadcast_by_value,
    make_sliced_udf,
    slice_text_batches,
)
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.frames import skew_safe_join
from tillcast.llm.words import (
    characters_per_word,
    rolling_hashes,
    tokenize_segmented,
    hash_shingles,
    translate,
)
from tillcast.storage.scratch import materialize, materialize_with_metrics

_WORDS_PER_TERM = 2
# The standard BM25 constants for term saturation and length normalization.
_K1, _B = 1.2, 0.75
# Weights are fixed-point fractions of an item's self-score, so sums do not depend on summation order.
_SCORE_SCALE = 2**30
_SLICE_BYTES = 2**20
_MAX_BROADCAST_IDS = 10**6
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "bm25_share": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that decide whether a passage leaks a benchmark item.

    An item is retrieved when the passage reaches ``min_bm25_share`` of its self-score. Its words are *matched*
    if they lie in an n-gram of ``run_words`` words that also occurs in the passage. It has leaked if at least
    ``min_words`` words are matched and they cover ``min_overlap`` of its question, or of an answer that is
    itself at least ``min_words`` long. Regardless of score, it has also leaked if the passage contains
    ``verbatim_words`` of its words consecutively, or the whole item.
    """

    min_bm25_share: float = 0.2
    run_words: int = 5
    min_words: int = 8
    min_overlap: float = 0.6
    passage_words: int = 128
    verbatim_words: int = 13

    def __post_init__(self):
        if (
            min(
                self.min_bm25_share,
                self.min_overlap,
                self.run_words,
                self.verbatim_words,
                self.min_words - 1,
            )
            <= 0
        ):
            raise ValueError(
                "Shares and lengths must be positive, and min_words at least 2"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = 2**21,
) -> DataFrame:
    """Return one row per document and leaked item, describing the passage with the highest overlap.

    ``items`` has ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose last quarter is treated
    as the answer. Words are lower-cased runs of letters and digits. The result has ``doc_id``, ``item_id``,
    ``question_overlap``, ``answer_overlap``, ``bm25_share`` and the match's code point range ``start:end``.
    Each index shard holds about ``shard_words`` words; this setting does not affect the result.

    In scripts without spaces each character is a word, but counts only as a fraction of one towards ``min_words``
    and ``verbatim_words``. An item shorter than ``min_words`` matches wherever it is quoted in full, however short.

    Null texts are treated as empty, and items with no words never match. Identical items are all reported.
    Duplicate rows produce one row, and a null id is treated like any other id. Other columns are ignored. If
    either input is empty, the result is empty.
    """
    tokenized_items, metrics = materialize_with_metrics(
        _tokenize_items(items).where(F.size("words") > 0),
        count=count("*"),
        words=zeroifnull(F.sum(F.size("words"))),
        longest=zeroifnull(F.max(F.size("words"))),
    )
    postings = materialize(
        _postings(
            tokenized_items, metrics["count"], metrics["words"] - metrics["count"]
        )
    )
    num_shards = max(1, math.ceil(metrics["words"] / shard_words))
    # Passages are two strides long, so a full quote of any item fits within a single passage.
    stride = max(rules.passage_words // 2, metrics["longest"], 1)
    texts = docs.select(col("doc_id").cast("long"), "text")
    shard_results = []
    for shard in range(num_shards):
        in_shard = pmod("item", lit(num_shards)) == shard
        index = _IndexShard(
            tokenized_items.where(in_shard).orderBy("item").toArrow(),
            postings.where(in_shard).toArrow(),
            rules,
        )
        search = partial(
            _search_index_shard,
            index=broadcast_by_value(docs.sparkSession, index),
            stride=stride,
            rules=rules,
        )
        shard_results.append(texts.mapInArrow(search, from_arrow_schema(_LEAKS_SCHEMA)))
    best_match = F.max(struct(*_LEAKS_SCHEMA.names[2:])).alias("best")
    return (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving all columns. See :func:`find_leaks`.

    Rows are filtered on text alone, so null and duplicate ids have no effect. Rows with null text are kept.
    """
    text_hash = xxhash64(docs["text"])
    leaks = find_leaks(docs.select(text_hash.alias("doc_id"), "text"), items, rules)
    contaminated, metrics = materialize_with_metrics(
        leaks.select("doc_id").distinct(), count=count("*")
    )
    join_side = (
        broadcast(contaminated)
        if metrics["count"] <= _MAX_BROADCAST_IDS
        else contaminated
    )
    return docs.join(join_side, text_hash == join_side["doc_id"], "anti")


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return the distinct items with a key ``item``, their hashed ``words`` and the question length ``asking``."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = tokenize_segmented(texts)
        return make_list_array(words.hashes().view(np.int64), words.bounds)

    hash_words_udf = make_sliced_udf(hash_words, "array<long>")
    item_id = col("item_id").cast("long")
    if {"question", "answer"} <= set(items.columns):
        qa_df = items.select(
            item_id,
            hash_words_udf("question").alias("question"),
            hash_words_udf("answer").alias("answer"),
        )
        tokenized_items = qa_df.selectExpr(
            "item_id", "concat(question, answer) as words", "size(question) as asking"
        )
    else:
        words_df = items.select(item_id, hash_words_udf("text").alias("words"))
        tokenized_items = words_df.withColumn(
            "asking", expr("int(size(words) - size(words) div 4)")
        )
    return tokenized_items.distinct().withColumn(
        "item", xxhash64("item_id", "words", "asking")
    )


def _postings(
    tokenized_items: DataFrame, num_items: int, total_terms: int
) -> DataFrame:
    """Compute the BM25 weight of each term in each item, normalized by the sum over the item's terms."""

    def hash_terms(words: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(*_to_ragged_array(words), _WORDS_PER_TERM)
        return make_list_array(hashes.view(np.int64), offsets)

    term = explode_outer(make_sliced_udf(hash_terms, "array<long>")("words")).alias(
        "term"
    )
    occurrences = tokenized_items.select(
        "item", (F.size("words") - 1).alias("length"), term
    )
    term_freqs = occurrences.groupBy("item", "length", "term").count()
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((num_items - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = _K1 * (
        1 - _B + _B * col("length") * (num_items / max(total_terms, 1))
    )
    weighted = skew_safe_join(term_freqs, doc_freqs, "term").withColumn(
        "bm25", idf * (_K1 + 1) / (1 + length_norm / col("count"))
    )
    weight = ceil(
        _SCORE_SCALE * col("bm25") / F.sum("bm25").over(Window.partitionBy("item"))
    )
    return weighted.select("item", "term", weight.alias("weight"))


def _to_ragged_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


class _IndexShard:
    """A shard of items sorted by key, with a term index and one verbatim n-gram index per n-gram length."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self.item_ids = items["item_id"].to_pylist()
        self.asking = items["asking"].to_numpy()
        self.words, self.bounds = _to_ragged_array(items["words"].combine_chunks())
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self.index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64),
            item_indices,
            postings["weight"].to_numpy(),
        )
        lengths = np.minimum(np.diff(self.bounds), rules.verbatim_words)
        self.runs = {
            size: self._run_index(np.flatnonzero(lengths == size), size)
            for size in set(lengths.tolist())
        }

    def _run_index(self, items: np.ndarray, length: int) -> BlockMaxIndex:
        counts = np.diff(self.bounds)[items] - length + 1
        ngrams = rolling_hashes(self.words, length)[
            concat_ranges(self.bounds[items], counts)
        ]
        items = np.repeat(items, counts)
        order = np.lexsort((items, ngrams))
        order = order[flag_run_starts(ngrams[order], items[order])]
        return BlockMaxIndex(ngrams[order], items[order], np.ones(len(order), np.int64))


def _retrieve_candidates(
    index: BlockMaxIndex,
    terms: np.ndarray,
    offsets: np.ndarray,
    stride: int,
    threshold: int,
) -> np.ndarray:
    """Return the (passage start, item) pairs whose score reaches the threshold."""
    positions, terms = index.term_numbers(terms)
    doc_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
    # Each term belongs to two passages: the one starting at its stride and the previous one.
    passage_starts = positions - (positions - doc_starts) % stride
    passage_starts = np.concatenate(
        (passage_starts, np.maximum(passage_starts - stride, doc_starts))
    )
    return index.search(passage_starts, np.tile(terms, 2), threshold)[:, :2]


def _search_index_shard(
    batches: Iterator[pa.RecordBatch], index: Broadcast, stride: int, rules: LeakRules
) -> Iterator[pa.RecordBatch]:
    shard = index.value
    threshold = math.ceil(rules.min_bm25_share * _SCORE_SCALE)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = tokenize_segmented(batch["text"])
        hashes = words.hashes()
        terms = rolling_hashes(hashes, _WORDS_PER_TERM)
        leaks = []
        candidates = [
            _retrieve_candidates(shard.index, terms, words.bounds, stride, threshold)
        ]
        for length, ngram_index in shard.runs.items():
            candidates.append(
                _retrieve_candidates(
                    ngram_index, rolling_hashes(hashes, length), words.bounds, stride, 1
                )
            )
        word_weights = 1 / np.maximum(
            translate(words.symbols[words.starts], characters_per_word), 1
        )
        for start, item in np.unique(np.concatenate(candidates), axis=0).tolist():
            row = np.searchsorted(words.bounds, start, "right") - 1
            end = min(start + 2 * stride, words.bounds[row + 1])
            item_words = shard.words[shard.bounds[item] : shard.bounds[item + 1]]
            if leak := _verify_leak(
                hashes[start:end],
                word_weights[start:end],
                item_words,
                shard.asking[item],
                rules,
            ):
                *overlaps, first_word, last_word = leak
                span = (
                    np.array(
                        [
                            words.starts[start + first_word],
                            words.ends[start + last_word],
                        ]
                    )
                    - words.symbol_bounds[row]
                )
                ids = batch["doc_id"][row].as_py(), shard.item_ids[item]
                score = (
                    shard.index.score(terms[start : end - 1], item)
                    if len(item_words) > 1
                    else _SCORE_SCALE
                )
                leaks.append((*ids, *overlaps, min(1, score / _SCORE_SCALE), *span))
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaks, pa.struct(_LEAKS_SCHEMA))
        )


def _verify_leak(
    passage: np.ndarray,
    word_weights: np.ndarray,
    item: np.ndarray,
    question_len: int,
    rules: LeakRules,
) -> tuple | None:
    """Return the question and answer overlaps and the passage's first and last matched word, or None if no leak.

    ``word_weights`` holds the fraction of a full word that each word in the passage counts as.
    """
    item_mask, passage_mask = _flag_shared_ngrams(
        item, passage, min(rules.run_words, rules.verbatim_words, len(item))
    )
    if 0 < (answer_len := len(item) - question_len) < rules.run_words:
        answer_mask, passage_answer_mask = _flag_shared_ngrams(
            item[question_len:], passage, answer_len
        )
        item_mask[question_len:] |= answer_mask
        passage_mask |= passage_answer_mask
    question_overlap, answer_overlap = (
        part.sum() / max(len(part), 1) for part in np.split(item_mask, [question_len])
    )
    best_overlap = max(
        question_overlap, answer_overlap if answer_len >= rules.min_words else 0
    )
    has_overlap = (
        best_overlap >= rules.min_overlap
        and item_mask.sum() * word_weights[passage_mask].mean() >= rules.min_words
    )
    if not has_overlap and not _has_verbatim_match(
        passage, word_weights, item, rules.verbatim_words
    ):
        return None
    return question_overlap, answer_overlap, *np.flatnonzero(passage_mask)[[0, -1]]


def _has_verbatim_match(
    passage: np.ndarray, word_weights: np.ndarray, item: np.ndarray, length: int
) -> bool:
    """Return whether the passage contains the whole item, or a span of it with a weighted word count of ``length`` or more."""
    full_mask, ngram_mask = (
        _flag_shared_ngrams(item, passage, size)[1] for size in (len(item), length)
    )
    return full_mask.any() or any(
        word_weights[start:end].sum() >= length
        for start, end in zip(*find_true_runs(ngram_mask))
    )


def _flag_shared_ngrams(
    first: np.ndarray, second: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return a mask for each of two word sequences, marking the words in shared n-grams of ``length`` words."""
    ngrams = [
        rolling_hashes(words, length)[: max(0, len(words) - length + 1)]
        for words in (first, second)
    ]
    masks = [np.zeros(len(words), bool) for words in (first, second)]
    for own_ngrams, other_ngrams, mask in zip(ngrams, reversed(ngrams), masks):
        mask[
            np.flatnonzero(
                search_sorted_indices(np.sort(other_ngrams), own_ngrams) >= 0
            )[:, None]
            + np.arange(length)
        ] = True
    return masks
