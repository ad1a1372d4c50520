"""Predefined ``(spark, data_dir)`` queries that run each operator on a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tillcast.llm.chat import format_conversations
from tillcast.llm.decontamination import find_leaks
from tillcast.llm.inputs import read_corpus_table, read_documents
from tillcast.llm.language import identify_language, train_language_model
from tillcast.llm.passages import remove_repeated_passages
from tillcast.llm.sharding import assign_shards
from tillcast.llm.simhash import find_near_duplicate_groups
from tillcast.llm.suffix_dedup import remove_repeated_bytes
from tillcast.llm.tokenizing import encode_and_verify
from tillcast.llm.toxicity import (
    infer_spans,
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)

NUM_SHARDS = 16


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier passages from each document and list the removed passages."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", size("passages").alias("n_repeated_passages"), "passages", "text"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that decoding the token ids reproduces the text."""
    return encode_and_verify(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs_df = read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = train_language_model(docs_df.filter("not held_out"))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item ids and overlap metrics."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    metric_cols = ["question_overlap", "answer_overlap", "bm25_share"]
    contaminated_df = leaks_df.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_cols)
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id")
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    joined_df = docs_df.join(contaminated_df, "doc_id", "left").fillna(0, metric_cols)
    return joined_df.select(
        "doc_id", isnotnull("item_ids").alias("contaminated"), item_ids, *metric_cols
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, skipping any that are snapshots of another."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by a previously seen 100-byte substring, and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, excluding the ``held_out`` labels from training."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(
            infer_spans(sample_labelled_docs(docs_df, train_labels_df))
        ),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, balanced by row count and stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(manifest_df, NUM_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "source",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
