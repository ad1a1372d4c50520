from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tillcast.llm import queries
from tillcast.llm.crf import forward_backward
from tillcast.llm.toxicity import (
    infer_spans,
    sample_labelled_docs,
    score_toxicity,
    train_toxicity_model,
)

# Made-up insults used as toxic terms in these tests.
INSULTS = ["grumbleton", "snarfwit zork"]


def generate_toxic_example(seed):
    prefix = generate_text(seed, 15) + " "
    insult = INSULTS[seed % 2]
    return f"{prefix}{insult}, {generate_text(seed + 500, 15)}", [
        (len(prefix), len(prefix) + len(insult))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(*generate_toxic_example(seed), True) for seed in range(30)] + [
        (generate_text(seed, 40), None, False) for seed in range(30, 99)
    ]
    schema = "text string, spans array<struct<start: int, end: int>>, toxic boolean"
    edge_case_rows = [(None, None, True), ("", [], False), ("x", [], None)]
    return train_toxicity_model(spark.createDataFrame(rows + edge_case_rows, schema))


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 1.5])
def test_forward_backward_matches_brute_force(coupling):
    lengths = [5, 0, 1, 8] * 40
    scores = np.random.default_rng(0).normal(0, 3, sum(lengths))
    offsets = np.cumsum([0, *lengths])
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        scores, coupling, offsets
    )
    for start, end in zip(offsets, offsets[1:]):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        adjacent_pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ scores[start:end] + coupling * adjacent_pairs.sum(axis=1)
        )
        assert unary_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[start:end] == pytest.approx(
            [0, *weights @ adjacent_pairs / weights.sum()][: end - start]
        )
        log_partition -= np.log(weights.sum())
    assert log_partition == pytest.approx(0, abs=1e-8)


def test_model_detects_toxic_spans_in_unseen_texts(documents, model):
    cases = [generate_toxic_example(seed) for seed in range(200, 210)]
    rows_by_id = collect_by_id(
        score_toxicity(documents([text for text, _ in cases]), model)
    )
    for doc_id, (_, spans) in enumerate(cases):
        assert [
            tuple(span.values()) for span in rows_by_id[doc_id]["spans"]
        ] == spans and rows_by_id[doc_id]["score"] > 0.5


def test_edge_case_and_clean_texts_are_not_toxic(
    documents, with_clashing_columns, model
):
    texts = [*EDGE_CASE_TEXTS, generate_text(300, 200_000), "same", "same"]
    rows = (
        score_toxicity(
            with_clashing_columns(documents(texts, [None] * 9 + [1, 1])), model
        )
        .drop("text")
        .collect()
    )
    assert len(rows) == len(texts) and all(
        0 <= row.score < 0.5 and row.spans == [] for row in rows
    )


def test_spans_are_inferred_from_document_labels(spark, documents):
    cases = [generate_toxic_example(seed) for seed in range(20)] + [
        (generate_text(seed, 40), []) for seed in range(20, 150)
    ]
    label_rows = [
        *((doc_id, int(doc_id < 20)) for doc_id in range(150)),
        (0, 1),
        (None, 1),
        (21, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    tagged_rows = infer_spans(
        sample_labelled_docs(documents([text for text, _ in cases]), labels_df)
    ).collect()
    assert sorted(
        (row.text, list(map(tuple, row.spans))) for row in tagged_rows
    ) == sorted(cases)
    assert (
        sample_labelled_docs(
            documents([text for text, _ in cases]), labels_df, max_examples=10
        ).count()
        == 10
    )


def test_scoring_and_training_handle_empty_input(spark, documents, model):
    assert score_toxicity(documents([]), model).collect() == []
    empty_df = sample_labelled_docs(
        documents([]), spark.createDataFrame([], "doc_id long, toxic int")
    )
    row = score_toxicity(
        documents([generate_toxic_example(1)[0]]),
        train_toxicity_model(infer_spans(empty_df)),
    ).first()
    assert row.score < 0.5 and row.spans == []


def test_f1_on_held_out_sample_documents_meets_threshold(spark, corpus_dir, sample):
    rows_by_id = collect_by_id(queries.toxic_spans(spark, corpus_dir))
    labelled_rows = [
        (label["toxic"], rows_by_id[label["doc_id"]]) for label in sample("labels")
    ]
    outcomes = [
        (toxic, row["predicted"]) for toxic, row in labelled_rows if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.75
