"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
stages except the last preserve the input columns. Every stage accepts an empty table; see each
operator's documentation for how it handles null and duplicate IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.inputs import read_corpus_table
from tillcast.llm.language import identify_language, train_language_model
from tillcast.llm.passages import remove_repeated_passages
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.tokenizing import encode_and_verify
from tillcast.storage.scratch import resolve_output_path
from tillcast.tuning import ensure_min_parallelism

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep the documents it classifies confidently.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still scored, so fully unlabelled input returns no rows. Duplicate rows are kept or dropped together.
    """
    input_df = ensure_min_parallelism(docs).select(struct("*").alias("row"), "text")
    scored_df = identify_language(
        input_df, train_language_model(ensure_min_parallelism(docs))
    )
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Null and blank texts form a single cluster. One row is kept per duplicate ID, and all rows with a null ID are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts, and rows with a null ID, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_modified = size("passages") > 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_modified, length("text")).otherwise(col("row.n_chars")),
    }
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip. Null text yields null token IDs."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, with each stage reading the previous stage's Parquet output.

    Each stage writes to a directory named after it, under ``output`` if given, otherwise ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_path(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs
