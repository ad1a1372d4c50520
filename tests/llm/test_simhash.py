import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import asc, col, desc

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    replace_words,
)
from tests.llm.test_plans import iter_exchanges
from tillcast.llm import queries, simhash
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillcast.storage.scratch import materialize


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component, comparing all pairs."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_simhash_groups_query_matches_brute_force(spark, corpus_dir, sample):
    docs = sorted(sample("documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [plain_simhash(doc["text"]) for doc in docs]
    rows_by_id = collect_by_id(queries.simhash_groups(spark, corpus_dir))
    for doc, fingerprint, root_index in zip(
        docs, fingerprints, brute_force_components(fingerprints, 3)
    ):
        assert list(rows_by_id[doc["doc_id"]].values()) == [
            doc["doc_id"],
            f"{fingerprint:016x}",
            docs[root_index]["doc_id"],
        ]


def test_fingerprints_of_edge_case_and_very_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "la " * 70_000, generate_text(1, 70_000)]
    rows_by_id = collect_by_id(find_near_duplicate_groups(documents(texts)))
    assert [rows_by_id[n]["fingerprint"] % 2**64 for n in range(len(texts))] == list(
        map(plain_simhash, texts)
    )
    assert [rows_by_id[n]["component_id"] for n in range(4)] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    "max_distance, cell_variants", [(3, 2**21), (3, 20_000), (2, 2**21)]
)
def test_chains_and_dense_clusters_match_brute_force(
    documents, monkeypatch, max_distance, cell_variants
):
    monkeypatch.setattr(simhash, "simhash", lambda text, _: col(text).cast("long"))
    rng, fingerprints = random.Random(0), [0]
    random_mask = lambda count, bits=64: sum(
        1 << bit for bit in rng.sample(range(bits), count)
    )
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1] ^ random_mask(rng.choice([1, 2, 3, 3, 3, 4]))
        )
    cluster_centre = rng.getrandbits(64)
    fingerprints += [
        cluster_centre ^ random_mask(rng.randint(1, 5)) for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    docs = documents(
        [str(fingerprint - 2**64 * (fingerprint >> 63)) for fingerprint in fingerprints]
    )
    rows_by_id = collect_by_id(
        find_near_duplicate_groups(
            docs, max_distance=max_distance, cell_variants=cell_variants
        )
    )
    assert [
        rows_by_id[n]["component_id"] for n in range(len(fingerprints))
    ] == brute_force_components(fingerprints, max_distance)


def create_fingerprint_df(spark, fingerprints):
    return materialize(
        spark.createDataFrame(
            pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
        )
    )


@pytest.mark.parametrize("corpus_size", [10**4, 10**7])
def test_shuffles_four_records_per_fingerprint_regardless_of_corpus_size(
    spark, corpus_size
):
    rng = random.Random(2)
    edges_df = simhash._build_edges(
        create_fingerprint_df(spark, [rng.getrandbits(64) for _ in range(50)]),
        corpus_size,
        3,
        2**21,
    )
    assert edges_df.collect() == []
    (exchange,) = iter_exchanges(edges_df._jdf.queryExecution().executedPlan())
    assert exchange.metrics().apply("shuffleRecordsWritten").value() == 4 * 50


def test_rotated_flip_masks_cover_hamming_ball():
    sector_masks = simhash._build_flip_masks(0, 64, 3)[0].tolist()
    hamming_ball = {
        (mask << rotation | mask >> (64 - rotation)) % 2**64
        for mask in sector_masks
        for rotation in range(0, 64, 16)
    }
    assert (
        len(hamming_ball) == 2081
        and max(mask.bit_count() for mask in hamming_ball) == 2
    )


@pytest.mark.parametrize("max_distance", range(6))
def test_finds_pairs_within_max_distance_at_any_bit_positions(spark, max_distance):
    rng = random.Random(3)
    if max_distance <= 3:
        near_flips = [
            bits
            for size in range(1, max_distance + 1)
            for bits in combinations(range(64), size)
        ]
    else:
        near_flips = [rng.sample(range(64), max_distance) for _ in range(500)]
    far_flips = [rng.sample(range(64), max_distance + 1) for _ in range(50)]
    pairs = [
        {
            (fingerprint := rng.getrandbits(64)),
            fingerprint ^ sum(1 << bit for bit in bits),
        }
        for bits in near_flips + far_flips
    ]
    fingerprints = [fingerprint for pair in pairs for fingerprint in pair]
    edges_df = simhash._build_edges(
        create_fingerprint_df(spark, fingerprints),
        len(fingerprints),
        max_distance,
        2**21,
    )
    assert {
        frozenset(vertex % 2**64 for vertex in row) for row in edges_df.collect()
    } == {*map(frozenset, pairs[: len(near_flips)])}


def test_grouping_handles_null_ids_duplicate_ids_and_blank_texts(documents):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    docs = documents(
        [first, first, first, second, third, None, "", " "],
        [4, 4, None, 4, None, 9, 8, 7],
    )
    rows = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .orderBy("doc_id", "component_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (None, None),
        (None, 4),
        *[(4, 4)] * 3,
        (7, 7),
        (8, 7),
        (9, 7),
    ]


def test_dedup_keeps_one_document_per_group(documents, with_clashing_columns):
    text = generate_text(1, 3000)
    texts = [
        replace_words(text, 7),
        text,
        text,
        text,
        generate_text(2, 50),
        None,
        "",
        text,
    ]
    ids = [9, 5, 5, 7, 8, 2, 3, None]
    docs = with_clashing_columns(documents(texts, ids))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "2",
        "5",
        "8",
        "None",
    ]


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
        (None, 3),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(documents):
    docs = documents(
        [generate_text(1, 40)] * 3, [7] * 3, source=["news", "books", "web"]
    ).selectExpr("*", "map(1, 2) as tags")
    sorted_dfs = [
        materialize(docs.coalesce(1).sortWithinPartitions(sort_order("source")))
        for sort_order in (asc, desc)
    ]
    asc_rows, desc_rows = (drop_near_duplicates(df).collect() for df in sorted_dfs)
    assert asc_rows == desc_rows and len(asc_rows) == 1
