import zlib

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id
from tillcast.llm import queries
from tillcast.llm.language import identify_language, train_language_model

TEXTS = [
    "the weather is nice this morning",
    "das wetter ist heute schön",
    "сегодня хорошая погода",
    "123",
    "zzz",
]
LANGUAGES = ["en", "de", "ru", "digits", None]


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(documents(TEXTS, lang=LANGUAGES))


def test_accuracy_on_held_out_sample_documents(spark, corpus_dir, sample):
    predictions = collect_by_id(queries.document_languages(spark, corpus_dir))
    held_out = [
        doc
        for doc in sample("documents")
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )


def test_handles_edge_case_texts_and_ids(documents, with_clashing_columns, model):
    texts = [
        None,
        "",
        " 12 ½ !? ́",
        "THE MORNING",
        "THE MORNING",
        "погода",
        "schön heute " * 50_000,
    ]
    scored_df = identify_language(
        with_clashing_columns(documents(texts, [0, 1, 2, 3, 3, None, 4])), model
    )
    rows = scored_df.drop("text").orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == [
        "ru",
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )


def test_unseen_script_scores_zero(documents, model):
    row = identify_language(documents(["今日はとても良い天気ですね"]), model).first()
    assert row.lang_pred in model.languages and row.score == 0


def test_training_uses_only_labelled_texts_with_letters_and_is_partition_independent(
    documents, model
):
    assert model.languages == ["de", "en", "ru"]
    retrained_model = train_language_model(
        documents(TEXTS[2::-1], lang=LANGUAGES[2::-1]).coalesce(1)
    )
    assert np.array_equal(retrained_model.log_probabilities, model.log_probabilities)


def test_score_matches_smoothed_ngram_counts(documents):
    model = train_language_model(
        documents(["aab", "b"], lang=["x", "y"]),
        max_order=1,
        bucket_bits=4,
        smoothing=1,
    )
    likelihood_x = (3 / 19) ** 2 * 2 / 19
    likelihood_y = (1 / 17) ** 2 * 2 / 17
    assert identify_language(documents(["aba"]), model).first().score == pytest.approx(
        likelihood_x / (likelihood_x + likelihood_y), rel=1e-5
    )


def test_ties_are_broken_alphabetically(documents):
    model = train_language_model(documents(["same", "same"], lang=["b", "a"]))
    assert identify_language(documents(["same"]), model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_handles_empty_inputs(documents, model):
    assert identify_language(documents([]), model).collect() == []
    empty_model = train_language_model(documents([], lang=[]))
    assert (
        identify_language(documents(["text"]), empty_model).first().lang_pred == "und"
    )


def test_raises_when_max_languages_is_exceeded(documents):
    with pytest.raises(Exception, match="max_languages=2"):
        train_language_model(documents(TEXTS, lang=LANGUAGES), max_languages=2)
