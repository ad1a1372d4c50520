"""Check how often operators shuffle document text, which dominates their cost on a large corpus."""

import pytest

from corpus_pipeline import cut_repeated_passages
from tests.llm.corpus import generate_text
from tillcast.llm import queries
from tillcast.llm.passages import remove_repeated_passages
from tillcast.storage.scratch import stage_as_parquet


def iter_exchanges(plan):
    """Yield the Exchange nodes of an executed plan. A reused exchange is yielded again with the same ID."""
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan
    if node_name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif node_name.endswith("QueryStage"):
        children = [plan.plan()]
    elif node_name == "ReusedExchange":
        children = [plan.child()]
    else:
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
    for child in children:
        yield from iter_exchanges(child)


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.repeated_passages, "documents"),
        (queries.repeated_bytes, "documents"),
        (queries.chat_transcripts, "conversations"),
    ],
)
def test_text_is_shuffled_only_once(spark, corpus_dir, sample, configure, query, table):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = query(spark, corpus_dir)
    result.collect()
    shuffle_sizes = {
        exchange.id(): exchange.metrics().apply("dataSize").value()
        for exchange in iter_exchanges(result._jdf.queryExecution().executedPlan())
        if "address" not in exchange.schema().fieldNames()
    }
    text_bytes = sum(len(row["text"].encode()) for row in sample(table))
    assert sum(size >= text_bytes for size in shuffle_sizes.values()) == 1


@pytest.mark.parametrize("as_stage", [False, True])
def test_near_and_exact_passage_dedup_share_one_shuffle_and_one_verification(
    spark, documents, configure, as_stage
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        text
        for seed in range(20)
        for text in (
            f"{generate_text(seed, 49)} other",
            generate_text(seed, 50),
            generate_text(seed, 50),
        )
    ]
    docs = stage_as_parquet(
        documents([*texts, generate_text(99, 80), generate_text(99, 80)])
    )
    result = (
        cut_repeated_passages(spark, docs, "")
        if as_stage
        else remove_repeated_passages(docs)
    )
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    exchange_columns = {
        exchange.id(): list(exchange.schema().fieldNames())
        for exchange in iter_exchanges(plan)
    }.values()
    assert any("hash" in names for names in exchange_columns)
    assert [
        sum(name in names for names in exchange_columns) for name in ("text", "outcome")
    ] == [1, 1]
