import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    replace_words,
)
from tillcast.llm.tokenizing import decode
from tillcast.storage.scratch import materialize


def run_stages(spark, docs, corpus_dir):
    for _, stage in STAGES:
        yield (docs := materialize(stage(spark, docs, corpus_dir)))


def test_each_stage_affects_only_its_target_documents(
    spark, documents, with_clashing_columns, corpus_dir, sample
):
    long_text = generate_text(1, 5000)
    passage = generate_text(2, 60)
    benchmark_text = sample("benchmark")[0]["text"]
    texts = [
        long_text,
        replace_words(long_text, 9),
        f"{generate_text(3, 200)} {passage}",
        f"{passage} {generate_text(4, 200)}",
        passage,
        f"{generate_text(5, 200)} {benchmark_text}",
        *EDGE_CASE_TEXTS[:4],
        generate_text(6, 9),
        generate_text(6, 9),
        generate_text(7, 9),
    ]
    docs = documents(
        texts, [*range(11), 10, None], lang=["xx"] * 12 + [None], source=[None] * 13
    )
    docs = with_clashing_columns(
        docs.selectExpr("*", "bigint(length(text)) as n_chars")
    )
    *filtered_dfs, encoded_df = run_stages(spark, docs, corpus_dir)
    assert all(result.dtypes == docs.dtypes for result in filtered_dfs)
    retained_ids = [set(collect_by_id(result)) - {10, None} for result in filtered_dfs]
    assert retained_ids == [{*range(6)}, {0, 2, 3, 4, 5}, {0, 2, 3, 5}, {0, 2, 3}]
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "extra"
        for row in collect_by_id(filtered_dfs[-1]).values()
    )
    decoded_texts = {
        doc_id: row["text"] for doc_id, row in collect_by_id(decode(encoded_df)).items()
    }
    assert decoded_texts == {
        0: long_text,
        2: texts[2],
        3: " " + generate_text(4, 200),
        10: generate_text(6, 9),
        None: generate_text(7, 9),
    }
    assert encoded_df.count() == 5


@pytest.mark.parametrize("number, rows_kept", list(enumerate([6, 8, 13, 13, 13])))
def test_each_stage_handles_edge_cases_in_isolation(
    spark, documents, with_clashing_columns, corpus_dir, number, rows_kept
):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        None,
        generate_text(1, 100_000),
        generate_text(2, 80),
        generate_text(2, 80),
        generate_text(3, 80),
        "",
        "?",
    ]
    docs = documents(
        texts,
        [*range(9), 8, None, 11, 12],
        lang=["xx", None] * 6 + ["xx"],
        source=[None] * 13,
    )
    docs = with_clashing_columns(docs.selectExpr("*", "bigint(null) as n_chars"))
    assert STAGES[number][1](spark, docs, corpus_dir).toArrow().num_rows == rows_kept


def test_empty_input_returns_no_rows(spark, documents, corpus_dir):
    docs = documents([], lang=[], source=[]).selectExpr("*", "bigint(0) as n_chars")
    assert [result.count() for result in run_stages(spark, docs, corpus_dir)] == [
        0
    ] * len(STAGES)


def test_pipeline_retains_most_sample_documents_without_duplicates(
    spark, corpus_dir, sample
):
    texts = [
        row["text"] for row in collect_by_id(decode(run(spark, corpus_dir))).values()
    ]
    assert (
        len(set(texts))
        == len(texts)
        == pytest.approx(0.85 * len(sample("documents")), rel=0.1)
    )
