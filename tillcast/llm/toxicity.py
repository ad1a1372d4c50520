"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token-level tags. When only document-level labels are available, :func:`infer_spans`
derives the tags first. Scoring is a single pass with no shuffle: forward-backward computes each word's
probability of being toxic, consecutive likely toxic words are merged into spans, and a logistic regression
maps the density and peak of the probabilities to a document score. Words are lowercased alphanumeric runs,
and spans are code point ranges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, when, xxhash64, zeroifnull

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    flag_run_starts,
    search_sorted_indices,
    concat_ranges,
    sum_rows,
    offsets_to_row_indices,
)
from tillcast.llm.batches import (
    make_binary_array,
    make_list_array,
    broadcast_by_value,
    make_sliced_udf,
    make_struct_array,
    get_text_buffer,
    slice_text_batches,
)
from tillcast.llm.crf import LinearChainCRF, fit_crf, minimize_lbfgs
from tillcast.llm.fingerprints import sketch
from tillcast.llm.frames import sample_by_hash, with_struct_fields
from tillcast.llm.words import SpanHasher, TokenizedTexts, tokenize_alphanumeric
from tillcast.storage.scratch import materialize, materialize_with_metrics
from tillcast.tuning import get_shuffle_partitions

MAX_EXAMPLES = 20_000
_SPANS_DDL = "array<struct<start: int, end: int>>"
_STEM_LENGTHS = range(3, 8)
_SUFFIX_LENGTH = 4
_TOKEN_DTYPE = np.dtype([("features", np.int32, len(_STEM_LENGTHS) + 3), ("tag", bool)])
_BUCKET_BITS = 22
_SNIPPET_WORDS = 16
_SLICE_BYTES = 2**20
# Assumed fraction of a cue's occurrences in toxic documents, and the minimum likelihood ratio against chance.
_CUE_PURITY, _CUE_ODDS = 0.95, 2000
_MAX_CUES = 2**16
# Smoothing term added to the word count, so that one borderline word does not flag a short text as toxic.
_DENSITY_PRIOR_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights for the intercept, marginal density and peak marginal."""

    chain: LinearChainCRF
    curve: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and boolean ``toxic`` for a deterministic sample of up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null id, label or text are dropped.
    Near-duplicates are removed, since they would inflate the evidence for every word they share.
    """
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels_df = sample_by_hash(valid_labels_df, "doc_id", max_examples)
    labelled_df = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels_df), "doc_id")
    )
    fingerprinted_df = labelled_df.select(
        "text", "toxic", get(sketch("text", 2), 0).alias("family")
    )
    deduplicated_df = fingerprinted_df.groupBy("family", "toxic").agg(
        F.min("text").alias("text")
    )
    return materialize(
        deduplicated_df.repartition(
            get_shuffle_partitions(docs.sparkSession), "family"
        ).drop("family")
    )


def infer_spans(examples: DataFrame) -> DataFrame:
    """Add toxic ``spans`` to rows that have only ``text`` and a boolean ``toxic``.

    A word or prefix is a *cue* if it occurs in toxic documents far more often than expected by chance.
    Words that match a cue are tagged in toxic documents; nothing is tagged in other documents.
    """
    labelled_df = examples.select("text", "toxic").dropna()
    grouped_by_stem = labelled_df.mapInArrow(
        _count_stems, "stem long, toxic long, clean long"
    ).groupBy("stem")
    counts_df, totals = materialize_with_metrics(
        grouped_by_stem.agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        toxic=zeroifnull(F.sum("toxic")),
        clean=zeroifnull(F.sum("clean")),
    )
    base_rate = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)
    toxic_weight = math.log(_CUE_PURITY / base_rate)
    clean_weight = math.log((1 - base_rate) / (1 - _CUE_PURITY))
    log_likelihood_ratio = col("toxic") * toxic_weight - col("clean") * clean_weight
    top_cues_df = (
        counts_df.filter(log_likelihood_ratio >= math.log(_CUE_ODDS))
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(_MAX_CUES)
    )
    cues = np.sort(top_cues_df.toArrow()["stem"].to_numpy().view(np.uint64))

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        has_cue = [
            search_sorted_indices(cues, stems) >= 0
            for stems in _hash_prefixes(words, SpanHasher(words.symbols))
        ]
        return _merge_tagged_spans(words, np.any(has_cue, axis=0))

    return examples.withColumn(
        "spans",
        make_sliced_udf(find_cue_spans, _SPANS_DDL)(when(col("toxic"), col("text"))),
    )


def train_toxicity_model(
    examples: DataFrame, max_snippets: int = 12_000, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the tagger on the ``spans`` in each ``text``, and the document classifier on the boolean ``toxic``.

    The tagger is trained on a deterministic sample of up to ``max_snippets`` 16-word sequences that contain
    a toxic word, and up to as many that do not. The classifier is fitted on at most ``max_examples`` rows.
    Null spans are treated as empty, and rows with a null text or label are dropped. A model trained without
    toxic examples flags nothing as toxic.
    """
    examples = examples.select("text", "toxic", "spans").dropna(
        subset=["text", "toxic"]
    )
    crf = _fit_tagger(examples, max_snippets)
    return ToxicityModel(crf, _fit_document_classifier(examples, crf, max_examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and the toxic ``spans``.

    Null or empty text gets no spans and the same score as a text without toxic words. Rows are scored
    independently, so duplicates and null ids need no special handling, and empty input produces no rows.
    """
    broadcast_crf = broadcast_by_value(docs.sparkSession, model.chain)
    weights = model.curve

    def score_batch(texts: pa.Array) -> pa.Array:
        words, marginals, doc_features = _compute_marginal_stats(
            texts, broadcast_crf.value
        )
        # Round so that identical texts score the same: the last digits depend on how the batch is split into blocks.
        return make_struct_array(
            score=_sigmoid(doc_features @ weights).round(9),
            spans=_merge_tagged_spans(words, marginals >= 0.5),
        )

    return with_struct_fields(
        docs,
        make_sliced_udf(score_batch, f"score double, spans {_SPANS_DDL}", _SLICE_BYTES)(
            "text"
        ),
    )


def _fit_tagger(examples: DataFrame, max_snippets: int) -> LinearChainCRF:
    snippets_df = examples.mapInArrow(
        _build_training_sequences, "tagged boolean, draw long, tokens binary"
    )
    class_counts = dict(snippets_df.groupBy("tagged").count().collect())
    sample_rates = {
        tagged: min(1.0, max_snippets / class_counts.get(tagged, 1))
        for tagged in (False, True)
    }
    sample_rate = when(col("tagged"), sample_rates[True]).otherwise(sample_rates[False])
    sampled_df = (
        snippets_df.filter(col("draw") <= sample_rate * float(2**63))
        .orderBy("draw", "tokens")
        .limit(2 * max_snippets)
    )
    buffer, offsets = get_text_buffer(sampled_df.toArrow()["tokens"].combine_chunks())
    tokens = buffer.view(_TOKEN_DTYPE)
    crf = fit_crf(
        tokens["features"].T.copy(),
        tokens["tag"],
        offsets // _TOKEN_DTYPE.itemsize,
        2**_BUCKET_BITS,
    )
    # Correct the bias: stratified sampling inflated the odds of a toxic word by the ratio of the two rates.
    return crf._replace(
        bias=(
            crf.bias + math.log(sample_rates[False] / sample_rates[True])
            if True in class_counts
            else -math.inf
        )
    )


def _fit_document_classifier(
    examples: DataFrame, crf: LinearChainCRF, max_examples: int
) -> np.ndarray:
    broadcast_crf = broadcast_by_value(examples.sparkSession, crf)
    features_udf = make_sliced_udf(
        lambda texts: pa.array(
            list(_compute_marginal_stats(texts, broadcast_crf.value)[2])
        ),
        "array<double>",
        _SLICE_BYTES,
    )
    features_df = materialize(
        examples.select(
            xxhash64("text").alias("key"), "toxic", features_udf("text").alias("inputs")
        )
    )
    rows = sample_by_hash(features_df, "key", max_examples).collect()
    # Add one empty, non-toxic example so that the fit is defined even without training data.
    inputs = np.array([[1, 0, 0], *(row.inputs for row in rows)])
    labels = np.array([0, *(row.toxic for row in rows)])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum(), (
            _sigmoid(logits) - labels
        ) @ inputs

    return minimize_lbfgs(loss_and_gradient, inputs.shape[1], penalty=0.05)


def _hash_prefixes(words: TokenizedTexts, hasher: SpanHasher) -> np.ndarray:
    """Hash each word and its prefixes, returning one row for the full words and one per prefix length."""
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + length) for length in _STEM_LENGTHS),
    ]
    return np.array(
        [hasher(words.starts, end) + np.uint64(row) for row, end in enumerate(ends)]
    )


def _hash_bigrams(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with the previous word in the same text."""
    previous = np.append(np.uint64(0), hashes)
    previous[offsets] = 1
    return previous[:-1] * GOLDEN_GAMMA + hashes


def _feature_indices(words: TokenizedTexts) -> np.ndarray:
    """Return the hashed feature indices for each word's stems, suffix and bigram with the previous word."""
    hasher = SpanHasher(words.symbols)
    stems = _hash_prefixes(words, hasher)
    suffixes = hasher(
        np.maximum(words.starts, words.ends - _SUFFIX_LENGTH), words.ends
    ) - np.uint64(1)
    hashes = np.vstack((stems, suffixes, _hash_bigrams(stems[0], words.bounds)))
    return ((hashes * GOLDEN_GAMMA) >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _compute_marginal_stats(
    texts: pa.Array, crf: LinearChainCRF
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words, their marginals, and per-text features: intercept, marginal density and peak marginal."""
    words = tokenize_alphanumeric(texts)
    marginals = crf.marginals(_feature_indices(words), words.bounds)
    word_counts = np.diff(words.bounds)
    # Squaring suppresses the small marginals that every non-toxic word has.
    density = np.sqrt(
        _DENSITY_PRIOR_WORDS
        * sum_rows(marginals**2, words.bounds)
        / (word_counts + _DENSITY_PRIOR_WORDS)
    )
    peak = np.zeros(len(texts))
    peak[word_counts > 0] = np.maximum.reduceat(
        marginals, words.bounds[:-1][word_counts > 0]
    )
    return words, marginals, np.column_stack((np.ones(len(texts)), density, peak))


def _merge_tagged_spans(words: TokenizedTexts, is_tagged: np.ndarray) -> pa.Array:
    """Merge consecutive tagged words into spans within each text."""
    continues_span = np.zeros(len(is_tagged) + 1, bool)
    continues_span[1:-1] = is_tagged[1:] & is_tagged[:-1]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_tagged & ~continues_span[:-1])
    last_words = np.flatnonzero(is_tagged & ~continues_span[1:])
    span_offsets = np.searchsorted(first_words, words.bounds)
    text_starts = words.symbol_bounds[offsets_to_row_indices(span_offsets)]
    starts = (words.starts[first_words] - text_starts).astype(np.int32)
    ends = (words.ends[last_words] - text_starts).astype(np.int32)
    return make_list_array(make_struct_array(start=starts, end=ends), span_offsets)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each stem's occurrences in toxic and clean texts. A bigram repeated within a text counts once."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = tokenize_alphanumeric(batch["text"])
        row_indices = offsets_to_row_indices(words.bounds)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        all_stems = _hash_prefixes(words, SpanHasher(words.symbols))
        unique_indices = np.unique(
            _hash_bigrams(all_stems[0], words.bounds) + row_indices.view(np.uint64),
            return_index=True,
        )[1]
        for stems in all_stems.view(np.int64):
            order = unique_indices[np.argsort(stems[unique_indices])]
            offsets = np.append(
                np.flatnonzero(flag_run_starts(stems[order])), len(order)
            )
            toxic_counts = sum_rows(is_toxic[row_indices[order]], offsets, np.int64)
            clean_counts = np.diff(offsets) - toxic_counts
            yield pa.record_batch(
                {
                    "stem": stems[order[offsets[:-1]]],
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into short sequences of packed features and tags, each with a deterministic sampling key."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, spans = tokenize_alphanumeric(batch["text"]), batch["spans"].flatten()
        text_starts = np.repeat(
            words.symbol_bounds[:-1],
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            np.sort(text_starts + spans.field(field_name).to_numpy())
            for field_name in ("start", "end")
        )
        tags = np.searchsorted(starts, words.ends) > np.searchsorted(
            ends, words.starts, "right"
        )
        offsets = np.append(
            np.flatnonzero(
                concat_ranges(0, np.diff(words.bounds)) % _SNIPPET_WORDS == 0
            ),
            len(tags),
        )
        tokens = np.empty(len(tags), _TOKEN_DTYPE)
        tokens["features"], tokens["tag"] = _feature_indices(words).T, tags
        yield pa.record_batch(
            {
                "tagged": sum_rows(tags, offsets, bool),
                "draw": (
                    sum_rows(words.hashes(), offsets, np.uint64) >> np.uint64(1)
                ).view(np.int64),
                "tokens": make_binary_array(
                    tokens.view(np.uint8), offsets * _TOKEN_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
