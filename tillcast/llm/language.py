"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training takes a single scan: each task counts n-grams per language, and only those counts are shuffled.
The log-probability matrix has a fixed width and a bounded number of rows. It is broadcast, and scoring
multiplies each batch's sparse n-gram matrix by it, so inference needs no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillcast.llm.arrays import sum_rows
from tillcast.llm.batches import make_sliced_udf, slices, make_struct_array
from tillcast.llm.frames import with_struct_fields
from tillcast.llm.words import SPACE, to_code_points, translate

UNDETERMINED_LANGUAGE = "und"
# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities per language and n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int


def train_language_model(
    docs: DataFrame,
    max_order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model by counting n-grams of 1 to ``max_order`` characters in each full ``text``, per ``lang``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Empty
    input produces a model with no languages. To bound the matrix size, more than ``max_languages``
    distinct labels raise an error.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    schema = "lang string, texts long, counts binary"
    count_ngrams = partial(
        _count_ngrams,
        max_order=max_order,
        bits=bucket_bits,
        max_languages=max_languages,
    )
    totals_df = (
        labelled_df.mapInArrow(count_ngrams, schema)
        .groupBy("lang", pmod(xxhash64("counts"), lit(64)))
        .applyInArrow(_merge_counts, schema)
        .groupBy("lang")
        .applyInArrow(_merge_counts, schema)
    )
    rows = totals_df.orderBy("lang").limit(max_languages + 1).collect()
    _validate_language_count(len(rows), max_languages)
    doc_counts = np.array([row.texts for row in rows], float)
    ngram_counts = np.array(
        [np.frombuffer(row.counts, np.int64) for row in rows]
    ).reshape(len(rows), 2**bucket_bits)
    smoothed = ngram_counts + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # N-grams unseen in every language would otherwise favor the language with the least training text.
    log_probabilities[:, ~ngram_counts.any(axis=0)] = log_probabilities.min(initial=0)
    languages = [row.lang for row in rows]
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        max_order,
        bucket_bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its probability.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model has no
    languages. Texts in a script unseen during training also score 0. Ties are broken alphabetically.
    Rows are scored independently, so duplicate rows and null ids need no special handling.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = [*model.languages, UNDETERMINED_LANGUAGE]
    log_priors = model.log_priors
    max_order = model.max_order
    bits = model.bucket_bits

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        if len(log_priors):
            buckets_by_order, offsets, has_letters = _build_ngram_matrix(
                texts, max_order, bits
            )
            log_likelihoods = [
                sum_rows(
                    sum(row.take(buckets) for buckets in buckets_by_order), offsets
                )
                for row in broadcast_log_probs.value
            ]
            log_joint = np.column_stack(log_likelihoods)[has_letters] + log_priors
            label_indices[has_letters] = log_joint.argmax(axis=1)
            # All n-gram orders cover the same characters, so the unscaled posterior would be overconfident.
            scores[has_letters] = 1 / np.exp(
                (log_joint - log_joint.max(axis=1, keepdims=True)) / max_order
            ).sum(axis=1)
            unigram_log_probs = broadcast_log_probs.value[
                np.repeat(label_indices * has_letters, np.diff(offsets)),
                buckets_by_order[0],
            ]
            scores[
                sum_rows(unigram_log_probs, offsets)
                < np.diff(offsets) * np.log(0.5**bits)
            ] = 0
        return make_struct_array(
            lang_pred=pa.array(labels).take(label_indices), score=scores
        )

    return with_struct_fields(
        docs, make_sliced_udf(predict, "lang_pred string, score double")("text")
    )


def _build_ngram_matrix(
    texts: pa.Array, max_order: int, bits: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Build a sparse text-by-bucket matrix for each n-gram order.

    Returns the column indices per order, their shared row offsets, and a mask of texts that contain letters.
    Texts are lowercased, and each run of characters other than letters and marks collapses to one space.
    """
    code_points, offsets = to_code_points(texts)
    encoded = translate(code_points, _encode_char)
    has_letters = sum_rows(encoded & 1, offsets, np.uint32) > 0
    symbols = encoded >> 1
    keep_mask = symbols != SPACE
    keep_mask |= _lag_within_rows(keep_mask, offsets, False)
    symbols = symbols[keep_mask]
    offsets = np.searchsorted(np.flatnonzero(keep_mask), offsets)
    buckets_by_order = []
    hashes = np.zeros(len(symbols), np.uint32)
    for _ in range(max_order):
        hashes = (hashes ^ (hashes >> 15) ^ symbols) * _HASH_MULTIPLIER
        buckets_by_order.append((hashes >> (32 - bits)).astype(np.intp))
        symbols = _lag_within_rows(symbols, offsets, SPACE)
    return buckets_by_order, offsets, has_letters


def _encode_char(char: str) -> int:
    """Return the normalized code point shifted left by one bit, with the low bit set for letters."""
    category = unicodedata.category(char)[0]
    return 2 * (ord(char.lower()[0]) if category in "LM" else SPACE) + (category == "L")


def _lag_within_rows(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[offsets] = fill_value
    return shifted[:-1]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int, bits: int, max_languages: int
) -> Iterator[pa.RecordBatch]:
    doc_counts, ngram_counts = {}, {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            bucket_counts = ngram_counts.setdefault(lang, np.zeros(2**bits, np.int64))
            _validate_language_count(len(ngram_counts), max_languages)
            for row_slice in slices(lang_texts):
                buckets_by_order, _, has_letters = _build_ngram_matrix(
                    lang_texts[row_slice], max_order, bits
                )
                bucket_counts += np.bincount(
                    np.concatenate(buckets_by_order), minlength=len(bucket_counts)
                )
                doc_counts[lang] = doc_counts.get(lang, 0) + int(has_letters.sum())
    yield from (
        _make_counts_row(lang, doc_counts[lang], ngram_counts[lang])
        for lang in ngram_counts
        if doc_counts[lang]
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_count = ngram_counts = 0
    for batch in batches:
        lang = batch["lang"][0].as_py()
        doc_count += pc.sum(batch["texts"]).as_py()
        ngram_counts += sum(
            np.frombuffer(serialized.as_buffer(), np.int64)
            for serialized in batch["counts"]
        )
    yield _make_counts_row(lang, doc_count, ngram_counts)


def _make_counts_row(
    lang: str, doc_count: int, ngram_counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"lang": [lang], "texts": [doc_count], "counts": [ngram_counts.tobytes()]}
    )


def _validate_language_count(num_languages: int, max_languages: int) -> None:
    if num_languages > max_languages:
        raise ValueError(
            f"The lang column has more than max_languages={max_languages} values"
        )
