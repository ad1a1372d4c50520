"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Tokens are word shingles. Compact windows assign every window of ``min_words`` words one signature per
   band of hash functions.
2. Each window is paired with the first occurrence of its signature in the corpus, so a passage found in a
   million documents produces a million pairs rather than a trillion.
3. Pairs that overlap in both documents are merged, across all bands, into candidate passages.
4. Each candidate is verified against the exact shingles of both texts and trimmed to the shared span.
5. A first occurrence can be a false positive that masks the true source. A window that is not the first
   occurrence in any band but was not removed is therefore unresolved (``doubtful``). Unresolved windows are
   matched exactly, by a hash of all their words.
6. Near-duplicates can be masked too. Windows that have an earlier occurrence in any band, and are not exact
   copies of the text they were verified against, are merged into *excerpts*. Identical excerpts are deduplicated,
   and the rest are partitioned by the document with the first occurrence (``holder``). Within each group, an
   excerpt is verified against the earlier ones in turn until none could remove another word.

Any earlier occurrence of a signature can therefore be the source, even one that is itself removed. With the
defaults, windows with similarity 0.8 share a signature 98% of the time, longer or more similar spans almost
always, and identical ones always.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    flag_merged_interval_starts,
    search_sorted_indices,
    concat_ranges,
    find_true_runs,
)
from tillcast.llm.batches import make_sliced_udf, slices, iter_sorted_groups
from tillcast.llm.compact_windows import find_signature_runs
from tillcast.llm.excerpts import ExcerptIndex
from tillcast.llm.frames import (
    has_duplicate_ids,
    skew_safe_join,
    named,
    total_text_bytes,
    with_struct_fields,
)
from tillcast.llm.marks import Marks, concat_marks, pair_with_first_occurrences
from tillcast.llm.words import (
    SpanHasher,
    TokenizedTexts,
    hash_shingles,
    tokenize_whitespace,
)
from tillcast.tuning import get_shuffle_partitions

_BYTES_PER_WORD = 5
_CANDIDATES_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, every_band boolean"
_PASSAGES_DDL = (
    "array<struct<start: int, end: int, source_id: long, similarity: double>>"
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
# ``holder`` is the document with the first occurrence. ``kept`` is a per-word bitmask, or null if all are removed.
_EXCERPTS_DDL = (
    "array<struct<holder: long, start: int, end: int, hash: long, kept: binary>>"
)
_EXCERPT_TYPE = pa.struct(
    {
        "holder": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "hash": pa.int64(),
        "kept": pa.binary(),
    }
)
_VERIFIED_TYPE = pa.struct(
    {
        "passages": pa.list_(_PASSAGE_TYPE),
        "doubtful": pa.list_(pa.int64()),
        "excerpts": pa.list_(_EXCERPT_TYPE),
    }
)
_MATCHES_TYPE = pa.struct(
    {"doc_id": pa.int64(), "digest": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_RESULT_TYPE = pa.struct({"kept": pa.binary(), "passages": pa.list_(_PASSAGE_TYPE)})


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a duplicate passage, and the LSH banding parameters used to find one."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self):
        if not (0 < self.shingle_words <= self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                "A passage needs at least one shingle, and a similarity above 0 and at most 1"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of shingles shared by two similar windows of ``min_words`` words."""
        window_size = self.min_shingles
        return next(
            count
            for count in range(window_size + 1)
            if count >= self.similarity * (2 * window_size - count)
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each ``text`` the passages that also appear in a document with a smaller id, and list them.

    A passage has at least ``min_words`` words, and the Jaccard similarity of its shingles to those of the
    earlier passage is at least ``similarity``. Words are split on ASCII whitespace, with A-Z lowercased.
    The added ``passages`` column contains ``start`` and ``end`` (UTF-8 byte offsets into the original text),
    ``source_id`` and ``similarity``. Duplicates within a single document are kept.

    Every row is returned. Null, empty and short texts, and rows with a null id, are unchanged. Rows that
    share an id are never sources for each other; each is processed using its own text and retains its other
    columns. Empty input produces empty output.
    """
    docs = docs.drop("passages")
    with_id_df = docs.filter(col("doc_id").isNotNull())
    # Four joins reuse one shuffle of the texts. A redundant cast would add an alias that prevents exchange reuse.
    doc_id = (
        col("doc_id")
        if ("doc_id", "bigint") in docs.dtypes
        else col("doc_id").cast("long")
    )
    texts = with_id_df.select(doc_id, col("text").cast("binary"))
    marks_per_byte = (
        2 * rules.bands * rules.hashes_per_band / rules.min_shingles / _BYTES_PER_WORD
    )
    candidates = pair_with_first_occurrences(
        texts.sortWithinPartitions("doc_id", "text"),
        partial(_compute_signatures, rules=rules),
        partial(_build_candidates, rules=rules),
        _CANDIDATES_SCHEMA,
        total_text_bytes(texts) * marks_per_byte,
    )
    joined_df = _join_matches(
        with_id_df,
        texts,
        _aggregate_matches(texts, _verify_candidates(texts, candidates, rules), rules),
    )
    near_passages = flatten(_filter_by_text_digest("near")["passages"])
    remove_udf = make_sliced_udf(
        partial(_remove_passages_batch, rules=rules),
        f"kept binary, passages {_PASSAGES_DDL}",
    )
    deduplicated_df = with_struct_fields(
        joined_df,
        remove_udf(when(col("near").isNotNull(), col("text")), near_passages, "exact"),
    )
    cleaned_df = deduplicated_df.select(
        "rest.*", coalesce("kept", "text").cast("string").alias("text"), "passages"
    )
    null_id_df = docs.filter(col("doc_id").isNull()).withColumn(
        "passages", array().cast(_PASSAGES_DDL)
    )
    return null_id_df.union(cleaned_df.select(*map(named, null_id_df.columns)))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the ``digest``, similar ``passages``, ``doubtful`` hashes and ``excerpts`` per text with candidates."""
    source_text = expr(
        "substring(text, source_start + 1, source_end - source_start)"
    ).alias("earlier")
    candidate = struct("start", "end", "source_id", "every_band", source_text).alias(
        "candidate"
    )
    doc_candidates_df = (
        texts.join(
            candidates.withColumnRenamed("doc_id", "later_id"),
            expr("doc_id = source_id"),
        )
        .select(expr("later_id AS doc_id"), candidate)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set("candidate").alias("candidates"))
    )
    return_schema = (
        f"passages {_PASSAGES_DDL}, doubtful array<long>, excerpts {_EXCERPTS_DDL}"
    )
    verify_udf = make_sliced_udf(partial(_verify_batch, rules=rules), return_schema)
    verified_df = texts.join(doc_candidates_df, "doc_id").select(
        "doc_id",
        xxhash64("text").alias("digest"),
        verify_udf("text", "candidates").alias("outcome"),
    )
    # Unpack the struct after this small shuffle so consumers reuse the exchange and each text is verified once.
    return with_struct_fields(
        verified_df.repartition("doc_id", "digest"), col("outcome")
    ).drop("outcome")


def _aggregate_matches(
    texts: DataFrame, verified_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Collect, per id, the ``near`` duplicate passages of each of its texts and its ``exact`` duplicate windows."""
    similar_df = verified_df.select(*_MATCHES_TYPE.names).union(
        _find_excerpt_matches(texts, verified_df, rules)
    )
    near_df = similar_df.filter(size("passages") > 0).select(
        "doc_id", struct("digest", "passages").alias("near")
    )
    unresolved_df = verified_df.select("doc_id", explode("doubtful").alias("hash"))
    sources_df = unresolved_df.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("holders")
    )
    duplicates_df = skew_safe_join(
        unresolved_df, sources_df.filter("holders > 1"), "hash"
    ).filter("source_id < doc_id")
    exact_df = duplicates_df.select(
        "doc_id", struct("hash", "source_id").alias("exact")
    )
    matches_df = near_df.unionByName(exact_df, allowMissingColumns=True).repartition(
        "doc_id"
    )
    return matches_df.groupBy("doc_id").agg(
        collect_set("near").alias("near"), collect_set("exact").alias("exact")
    )


def _find_excerpt_matches(
    texts: DataFrame, verified_df: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return, by ``doc_id`` and ``digest``, the ``passages`` shared with earlier excerpts of the same ``holder``."""
    excerpts_df = verified_df.select("doc_id", "digest", inline("excerpts"))
    excerpts_df = excerpts_df.withColumn("hash", xxhash64("hash", "holder"))
    sources_df = excerpts_df.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    with_source_df = skew_safe_join(
        excerpts_df,
        sources_df.filter("source_id < last_id").drop("last_id"),
        "hash",
        "left",
    )
    full_match = array(
        struct("start", "end", "source_id", lit(1.0).alias("similarity"))
    ).alias("passages")
    exact_df = with_source_df.filter("source_id < doc_id AND kept IS NOT NULL").select(
        "doc_id", "digest", full_match
    )
    distinct_df = (
        with_source_df.filter("source_id IS NULL OR source_id = doc_id")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_set(struct("digest", "holder", "start", "end", "kept")).alias(
                "excerpts"
            )
        )
    )
    excerpt_texts_df = (
        texts.join(distinct_df, "doc_id")
        .select("doc_id", "text", inline(_filter_by_text_digest("excerpts")))
        .selectExpr(
            "holder",
            "doc_id",
            "digest",
            "start",
            "kept",
            "substring(text, start + 1, end - start) AS excerpt",
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "holder")
        .sortWithinPartitions("holder", "doc_id", "digest", "start", "excerpt")
    )
    search = partial(_search_excerpts, rules=rules)
    return exact_df.union(
        excerpt_texts_df.mapInArrow(
            search, f"doc_id long, digest long, passages {_PASSAGES_DDL}"
        )
    )


def _filter_by_text_digest(column_name: str) -> Column:
    """Filter an array column to the entries whose ``digest`` matches the hash of the row's text."""
    return F.filter(column_name, lambda entry: entry["digest"] == xxhash64("text"))


def _join_matches(
    docs: DataFrame, texts: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return each row's binary ``text``, the matches for its id, and its other columns in a ``rest`` struct.

    If ids are unique, the other columns are joined back by id, which reuses the shuffle of ``texts``.
    Otherwise they must be shuffled together with their text, which takes a separate shuffle.
    """
    other_columns = docs.drop("text").columns
    joined_df = texts.join(matches_df, "doc_id", "left")
    rest = struct(*map(named, other_columns)).alias("rest")
    if other_columns == ["doc_id"]:
        return joined_df.select("*", rest)
    if has_duplicate_ids(docs):
        return docs.select("doc_id", col("text").cast("binary"), rest).join(
            matches_df, "doc_id", "left"
        )
    return joined_df.join(docs.select("doc_id", rest), "doc_id", "left")


def _compute_signatures(batch: pa.RecordBatch, rules: PassageRules) -> Marks:
    words = tokenize_whitespace(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    shingles, offsets = hash_shingles(words.hashes(), words.bounds, rules.shingle_words)
    band_marks = []
    for band, hash_functions in enumerate(
        np.arange(rules.bands * rules.hashes_per_band).reshape(rules.bands, -1)
    ):
        signatures, first_shingles, last_shingles = find_signature_runs(
            shingles, offsets, rules.min_shingles, hash_functions
        )
        rows = np.searchsorted(offsets, first_shingles, "right") - 1
        word_shift = words.bounds[rows] - offsets[rows]
        starts = words.starts[first_shingles + word_shift]
        ends = words.ends[last_shingles + word_shift + rules.shingle_words - 1]
        # Encode the band in the key so it can be recovered as key % bands.
        keys = signatures // rules.bands * rules.bands + band
        band_marks.append(
            Marks(
                keys, doc_ids[rows], starts - words.symbol_bounds[rows], ends - starts
            )
        )
    return concat_marks(band_marks)


def _build_candidates(own: Marks, source: Marks, rules: PassageRules) -> pa.RecordBatch:
    has_earlier_occurrence = (source.doc != own.doc) | (source.start != own.start)
    own = own.take(has_earlier_occurrence)
    source = source.take(has_earlier_occurrence)
    return pa.concat_batches(
        [_merge_intervals(own, source), _find_all_band_ranges(own, rules.bands)]
    )


def _merge_intervals(own: Marks, source: Marks) -> pa.RecordBatch:
    """Merge span pairs that overlap on both sides. A source in the same document gets an empty range."""
    order = np.lexsort((own.start, source.doc, own.doc))
    own, source = own.take(order), source.take(order)
    is_cluster_start = flag_merged_interval_starts(
        flag_run_starts(own.doc, source.doc), own.start, own.end
    )
    order = np.lexsort((source.start, np.cumsum(is_cluster_start)))
    own, source = own.take(order), source.take(order)
    group_starts = np.flatnonzero(
        flag_merged_interval_starts(is_cluster_start, source.start, source.end)
    )
    source_ends = np.maximum.reduceat(source.end, group_starts)
    return pa.record_batch(
        {
            "doc_id": own.doc[group_starts],
            "start": np.minimum.reduceat(own.start, group_starts),
            "end": np.maximum.reduceat(own.end, group_starts),
            "source_id": source.doc[group_starts],
            "source_start": source.start[group_starts],
            "source_end": np.where(
                source.doc[group_starts] < own.doc[group_starts],
                source_ends,
                source.start[group_starts],
            ),
            "every_band": np.zeros(len(group_starts), bool),
        }
    )


def _find_all_band_ranges(marks: Marks, num_bands: int) -> pa.RecordBatch:
    """Return the ranges covered by marks in every band, as candidates with an empty source in the same document."""
    marks = marks.take(np.lexsort((marks.start, marks.key % num_bands, marks.doc)))
    group_starts = np.flatnonzero(
        flag_merged_interval_starts(
            flag_run_starts(marks.doc, marks.key % num_bands), marks.start, marks.end
        )
    )
    endpoints = np.append(
        np.maximum.reduceat(marks.end, group_starts), marks.start[group_starts]
    )
    endpoint_docs = np.tile(marks.doc[group_starts], 2)
    deltas = np.repeat([-1, 1], len(group_starts))
    order = np.lexsort((endpoints, endpoint_docs))
    covered_indices = np.flatnonzero(np.cumsum(deltas[order]) == num_bands)
    doc_ids = endpoint_docs[order[covered_indices]]
    starts = endpoints[order[covered_indices]]
    ends = endpoints[order[covered_indices + 1]]
    empty_source = {
        "source_id": doc_ids,
        "source_start": starts,
        "source_end": starts,
        "every_band": np.ones(len(doc_ids), bool),
    }
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends, **empty_source}
    )


def _verify_batch(
    texts: pa.Array, candidates: pa.Array, rules: PassageRules
) -> pa.Array:
    flat_candidates = candidates.flatten()
    words = tokenize_whitespace(texts)
    source_words = tokenize_whitespace(flat_candidates.field("earlier"))
    hashes = words.hashes()
    source_hashes = source_words.hashes()
    shingles, offsets = hash_shingles(hashes, words.bounds, rules.shingle_words)
    source_shingles, source_offsets = hash_shingles(
        source_hashes, source_words.bounds, rules.shingle_words
    )
    rows = np.repeat(
        np.arange(len(texts)), candidates.value_lengths().fill_null(0).to_numpy()
    )
    text_offsets = words.symbol_bounds[rows]
    first_words, end_words = (
        np.searchsorted(
            words.starts, text_offsets + flat_candidates.field(name).to_numpy()
        )
        for name in ("start", "end")
    )
    shingle_counts = np.maximum(
        np.minimum(end_words, words.bounds[rows + 1])
        - first_words
        - rules.shingle_words
        + 1,
        0,
    )
    passages_by_row = [set() for _ in range(len(texts))]
    keep_mask = np.ones(len(words.starts), bool)
    source_ids = flat_candidates.field("source_id").to_pylist()
    in_every_band = flat_candidates.field("every_band").to_numpy(zero_copy_only=False)
    window_counts = np.maximum(shingle_counts - rules.min_shingles + 1, 0)
    is_copied = np.zeros(len(keep_mask), bool)
    window_hashes, source_window_hashes = (
        _hash_windows(
            word_hashes, np.arange(len(word_hashes) - rules.min_words + 1), rules
        )
        for word_hashes in (hashes, source_hashes)
    )
    for index, source_id in enumerate(source_ids):
        row, first_word = rows[index], first_words[index]
        own_shingles = shingles[first_word - words.bounds[row] + offsets[row] :][
            : shingle_counts[index]
        ]
        earlier_shingles = source_shingles[
            source_offsets[index] : source_offsets[index + 1]
        ]
        if not len(earlier_shingles) or not (
            similar_spans := list(
                find_similar_spans(own_shingles, earlier_shingles, rules)
            )
        ):
            continue
        earlier_windows = source_window_hashes[source_words.bounds[index] :][
            : max(len(earlier_shingles) - rules.min_shingles + 1, 0)
        ]
        window_starts = slice(first_word, first_word + window_counts[index])
        is_copied[window_starts] |= (
            search_sorted_indices(
                np.sort(earlier_windows), window_hashes[window_starts]
            )
            >= 0
        )
        for left, right, similarity in similar_spans:
            left = first_word + left
            right = first_word + right + rules.shingle_words - 1
            start = words.starts[left] - text_offsets[index]
            end = words.ends[right - 1] - text_offsets[index]
            passages_by_row[row].add((int(start), int(end), source_id, similarity))
            keep_mask[left:right] = False
    window_starts = np.unique(
        concat_ranges(first_words[in_every_band], window_counts[in_every_band])
    )
    kept_prefix_sums = sizes_to_offsets(keep_mask)
    window_starts = window_starts[
        kept_prefix_sums[window_starts + rules.min_words]
        > kept_prefix_sums[window_starts]
    ]
    unresolved_hashes = np.split(
        _hash_windows(hashes, window_starts, rules),
        np.searchsorted(window_starts, words.bounds[1:-1]),
    )
    indices, lefts, rights = _merge_uncopied_ranges(
        first_words, window_counts * ~in_every_band, is_copied, rules
    )
    excerpts = [[] for _ in range(len(texts))]
    for index, left, right, excerpt_hash in zip(
        indices, lefts, rights, SpanHasher(hashes)(lefts, rights).view(np.int64)
    ):
        start = words.starts[left] - text_offsets[index]
        end = words.ends[right - 1] - text_offsets[index]
        bitmask = (
            np.packbits(keep_mask[left:right]).tobytes()
            if kept_prefix_sums[right] > kept_prefix_sums[left]
            else None
        )
        excerpts[rows[index]].append(
            (source_ids[index], start, end, excerpt_hash, bitmask)
        )
    return pa.array(
        list(
            zip(
                map(_drop_nested_passages, passages_by_row),
                map(np.unique, unresolved_hashes),
                excerpts,
            )
        ),
        _VERIFIED_TYPE,
    )


def _merge_uncopied_ranges(
    first_words: np.ndarray,
    window_counts: np.ndarray,
    is_copied: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each candidate's windows that are not exact copies, and return candidate indices and word ranges."""
    indices = np.repeat(np.arange(len(first_words)), window_counts)
    starts = concat_ranges(first_words, window_counts)
    indices = indices[~is_copied[starts]]
    starts = starts[~is_copied[starts]]
    is_range_start = flag_merged_interval_starts(
        flag_run_starts(indices), starts, starts + rules.min_words
    )
    return (
        indices[is_range_start],
        starts[is_range_start],
        starts[np.roll(is_range_start, -1)] + rules.min_words,
    )


def _search_excerpts(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, "holder"):
        if group["doc_id"][0] != group["doc_id"][-1] and group["kept"].null_count < len(
            group
        ):
            if matches := list(_find_passages_in_group(group, rules)):
                yield pa.RecordBatch.from_struct_array(pa.array(matches, _MATCHES_TYPE))


def _find_passages_in_group(
    group: pa.RecordBatch, rules: PassageRules
) -> Iterator[tuple]:
    """Verify each excerpt against those of earlier documents, yielding passages that remove additional words."""

    def compute_shingles(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = hash_shingles(
            words.hashes(), words.bounds, rules.shingle_words
        )
        return shingles, np.diff(offsets)

    texts = group["excerpt"]
    doc_ids = group["doc_id"].to_numpy()
    shingles, sizes = map(
        np.concatenate,
        zip(
            *(
                compute_shingles(tokenize_whitespace(texts[rows]))
                for rows in slices(texts)
            )
        ),
    )
    offsets = sizes_to_offsets(sizes)
    index = ExcerptIndex(
        shingles, offsets, doc_ids, rules.min_shingles, rules.min_shared
    )
    for row in index.hopeful().tolist():
        if (bitmask := group["kept"][row].as_py()) is None:
            continue
        words, excerpt_start, passages = (
            tokenize_whitespace(texts[row : row + 1]),
            group["start"][row].as_py(),
            [],
        )
        keep_mask = np.unpackbits(
            np.frombuffer(bitmask, np.uint8), count=len(words.starts)
        ).view(bool)
        for source_row in index.sources(row, keep_mask):
            own_shingles, earlier_shingles = (
                shingles[offsets[i] : offsets[i + 1]] for i in (row, source_row)
            )
            for left, right, similarity in find_similar_spans(
                own_shingles, earlier_shingles, rules
            ):
                right += rules.shingle_words - 1
                if keep_mask[left:right].any():
                    keep_mask[left:right] = False
                    start = excerpt_start + words.starts[left]
                    end = excerpt_start + words.ends[right - 1]
                    passages.append((start, end, doc_ids[source_row], similarity))
        if passages:
            yield doc_ids[row], group["digest"][row].as_py(), passages


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, rules: PassageRules
) -> np.ndarray:
    return SpanHasher(word_hashes)(starts, starts + rules.min_words).view(np.int64)


def find_similar_spans(
    own: np.ndarray, earlier: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, similarity)`` for spans of ``own`` shingles similar enough to a span of ``earlier``.

    Windows that share enough shingles are merged, then trimmed to start and end on a shared shingle. If a merged
    span is below the threshold, it is split at the unshared shingle nearest its midpoint and both halves are retried.
    """
    window_size = rules.min_shingles
    is_shared = search_sorted_indices(np.sort(earlier), own) >= 0
    prefix_sums = sizes_to_offsets(is_shared)
    shared_per_window = prefix_sums[window_size:] - prefix_sums[:-window_size]
    is_covered = np.zeros(len(own), bool)
    for run_start, run_end in zip(
        *find_true_runs(shared_per_window >= rules.min_shared)
    ):
        is_covered[run_start : run_end + window_size - 1] = True
    pending_spans = list(zip(*find_true_runs(is_covered)))
    while pending_spans:
        left, right = pending_spans.pop()
        shared_indices = left + np.flatnonzero(is_shared[left:right])
        if (
            not len(shared_indices)
            or shared_indices[-1] + 1 - shared_indices[0] < window_size
        ):
            continue
        left = shared_indices[0]
        right = shared_indices[-1] + 1
        similarity = _compute_best_similarity(
            own[left:right], earlier, rules.similarity
        )
        if similarity >= rules.similarity:
            yield left, right, similarity
        elif len(gaps := left + np.flatnonzero(~is_shared[left:right])):
            split_index = gaps[np.abs(2 * gaps - left - right).argmin()]
            pending_spans += [(left, split_index), (split_index, right)]


def _compute_best_similarity(
    own: np.ndarray, earlier: np.ndarray, threshold: float
) -> float:
    """Return the Jaccard similarity to the span of ``earlier`` that maximizes shared minus unshared shingles.

    A line that recurs in ``earlier`` can overextend that span, so if the similarity is below ``threshold``,
    spans of the same length as ``own`` are tried too.
    """
    own_distinct = np.unique(own)
    is_shared = search_sorted_indices(own_distinct, earlier) >= 0

    def compute_jaccard(left: int, right: int) -> float:
        earlier_distinct = np.unique(earlier[left:right])
        intersection_size = np.count_nonzero(
            search_sorted_indices(own_distinct, earlier_distinct) >= 0
        )
        return float(
            intersection_size
            / (len(own_distinct) + len(earlier_distinct) - intersection_size)
        )

    prefix_scores = sizes_to_offsets(2 * is_shared - 1)
    right = (prefix_scores - np.minimum.accumulate(prefix_scores)).argmax()
    if (
        best_similarity := compute_jaccard(prefix_scores[: right + 1].argmin(), right)
    ) >= threshold:
        return best_similarity
    shared_indices = np.flatnonzero(is_shared)
    prefix_sums = sizes_to_offsets(is_shared)
    run_starts = find_true_runs(is_shared)[0]
    end_sums = prefix_sums[np.minimum(run_starts + len(own), len(earlier))]
    is_dense = (end_sums - prefix_sums[run_starts]) / len(own) >= threshold
    return next(
        (
            score
            for score in map(
                compute_jaccard,
                run_starts[is_dense],
                shared_indices[end_sums[is_dense] - 1] + 1,
            )
            if score >= threshold
        ),
        best_similarity,
    )


def _remove_passages_batch(
    texts: pa.Array, near: pa.Array, exact: pa.Array, rules: PassageRules
) -> pa.Array:
    results = []
    for text, near_matches, exact_matches in zip(
        texts.to_pylist(), near.to_pylist(), exact.to_pylist()
    ):
        passages = [tuple(passage.values()) for passage in near_matches or []]
        if exact_matches:
            passages = _drop_nested_passages(
                [*passages, *_find_exact_passages(text, exact_matches, rules)]
            )
        results.append(
            (_remove_passages(text, passages) if passages else None, passages)
        )
    return pa.array(results, _RESULT_TYPE)


def _find_exact_passages(
    text: bytes | None, exact_matches: list[dict], rules: PassageRules
) -> Iterator[tuple]:
    """Find the windows whose hashes are in ``exact_matches``, and merge consecutive ones with the same source."""
    words = tokenize_whitespace(pa.array([text], pa.binary()))
    target_hashes, source_ids = np.array(
        sorted((match["hash"], match["source_id"]) for match in exact_matches), np.int64
    ).T
    window_hashes = _hash_windows(
        words.hashes(), np.arange(len(words.starts) - rules.min_words + 1), rules
    )
    match_indices = search_sorted_indices(target_hashes, window_hashes)
    starts = np.flatnonzero(match_indices >= 0)
    source_ids = source_ids[match_indices[starts]]
    is_run_start = flag_run_starts(source_ids, starts - np.arange(len(starts)))
    for first, last, source_id in zip(
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)],
        source_ids[is_run_start],
    ):
        yield int(words.starts[first]), int(
            words.ends[last + rules.min_words - 1]
        ), int(source_id), 1.0


def _drop_nested_passages(passages: Iterable[tuple]) -> list[tuple]:
    """Return the passages that are not contained in another, sorted by start offset."""
    outermost = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2], -passage[3])
    ):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _remove_passages(text: bytes, passages: list[tuple]) -> bytes:
    starts, ends, *_ = zip(*passages)
    return b"".join(
        text[end:start] for end, start in zip((0, *ends), (*starts, len(text)))
    )
