import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tillcast.llm import fingerprints
from tillcast.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    estimate_jaccard,
    sketch,
)


def compare_sketches(documents, pairs):
    left_texts, right_texts = zip(*pairs)
    sketches_df = documents(left_texts, other=right_texts).select(
        "doc_id", sketch("text").alias("a"), sketch("other").alias("b")
    )
    metrics = (
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b"),
        estimate_distinct_shingles("a"),
    )
    return [
        tuple(row) for row in sketches_df.orderBy("doc_id").select(*metrics).collect()
    ]


def test_estimates_are_exact_for_short_and_edge_case_texts(documents):
    cases = {
        ("a b c d e f g", "A b c d\ne f x y"): (2 / 5, 2 / 3, 3),
        ("la " * 1000, "la " * 5): (1, 1, 1),
        ("two words", "two words"): (1, 1, 1),
        ("two words", "words two"): (0, 0, 1),
        (None, " "): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert compare_sketches(documents, cases) == list(cases.values())


def test_estimates_are_within_tolerance_for_long_texts(documents):
    pairs = [
        (
            generate_text(seed, 20_000),
            generate_text(seed, 10_000) + " " + generate_text(99, 20_000),
        )
        for seed in range(12)
    ]
    actual = compare_sketches(documents, pairs)
    for estimates, expected in zip(zip(*actual), (0.25, 0.5, 19_996)):
        assert sum(estimates) / len(estimates) == pytest.approx(expected, rel=0.12)
        assert list(estimates) == pytest.approx([expected] * len(estimates), rel=0.45)


def test_merged_chunk_sketches_equal_full_text_sketch(documents, with_clashing_columns):
    words = generate_text(1, 3000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3000, 100)]
    full_sketch = documents([" ".join(words)]).select(sketch("text")).first()[0]
    docs = with_clashing_columns(
        documents([*chunks, *chunks, None], book=["one"] * 60 + [None])
    )
    merged_df = fingerprints.merge_sketches(
        docs.withColumn("sketch", sketch("text")), ["book"]
    )
    assert dict(merged_df.collect()) == {"one": full_sketch, None: []}
    halves_df = documents([" ".join(words[:1504])], other=[" ".join(words[1500:])])
    assert (
        halves_df.select(fingerprints.merge(sketch("text"), sketch("other"))).first()[0]
        == full_sketch
    )


def test_sketches_round_trip_through_hex_and_are_deterministic(documents):
    sketches_df = documents([*EDGE_CASE_TEXTS, generate_text(1, 500)] * 2).withColumn(
        "own", sketch("text")
    )
    assert (
        sketches_df.filter(
            fingerprints.sketch_from_hex(fingerprints.sketch_to_hex("own"))
            == col("own")
        ).count()
        == 18
    )
    assert sketches_df.select("text", "own").distinct().count() == 9


def test_empty_input_returns_no_rows(documents):
    assert (
        fingerprints.merge_sketches(
            documents([]).withColumn("sketch", sketch("text")), ["doc_id"]
        ).collect()
        == []
    )
