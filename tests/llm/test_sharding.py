import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id
from tillcast.llm import queries
from tillcast.llm.sharding import assign_shards, write_shards

SOURCES = (
    ["hot"] * 700
    + ["warm"] * 201
    + [None] * 50
    + [f"single{index}" for index in range(52)]
)


def assert_balanced_and_stratified(rows, num_shards):
    shard_sizes = Counter(row["shard"] for row in rows)
    source_counts = Counter(row["source"] for row in rows)
    assert (
        sorted(shard_sizes) == list(range(num_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    for shard, size in shard_sizes.items():
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(size))
        shard_source_counts = Counter(row["source"] for row in shard_rows)
        for source, count in source_counts.items():
            assert (
                abs(shard_source_counts[source] - count / num_shards)
                <= 2 + 0.05 * count / num_shards
            )


def test_shards_are_stratified_by_source_and_deterministic_per_seed(documents):
    docs = documents(["text"] * len(SOURCES), source=SOURCES)
    rows_by_id = collect_by_id(assign_shards(docs, 7))
    assert_balanced_and_stratified(rows_by_id.values(), 7)
    assert (
        len(
            {
                row["shard"]
                for row in rows_by_id.values()
                if str(row["source"]).startswith("single")
            }
        )
        == 7
    )
    assert collect_by_id(assign_shards(docs.repartition(5), 7, blocks=3)) == rows_by_id
    assert collect_by_id(assign_shards(docs, 7, seed=1)) != rows_by_id


def test_assigns_a_slot_to_every_edge_case_row(documents, with_clashing_columns):
    texts = [*EDGE_CASE_TEXTS, "x" * 10**6, "same"] * 2
    docs = with_clashing_columns(documents(texts, [None, 1] * 10, source=["a"] * 20))
    sharded_df = assign_shards(docs, 3)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    rows = sharded_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert_balanced_and_stratified(rows, 3)


def test_fewer_rows_than_shards(documents):
    assert assign_shards(documents([], source=[]), 4).collect() == []
    rows = (
        assign_shards(documents(["a", "b"], source=["s", "s"]), 4)
        .select("shard", "slot")
        .collect()
    )
    assert sorted(rows) == [(0, 0), (2, 0)]


def test_shards_are_written_in_slot_order(documents, output):
    write_shards(
        assign_shards(documents(["text"] * len(SOURCES), source=SOURCES), 2), output
    )
    files = sorted(Path(output, "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(501))


def test_mixture_shards_query_on_sample_documents(spark, corpus_dir, sample):
    rows_by_id = collect_by_id(queries.mixture_shards(spark, corpus_dir))
    assert_balanced_and_stratified(rows_by_id.values(), 16)
    for doc in sample("documents"):
        row = rows_by_id[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
        )
