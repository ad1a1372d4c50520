import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    replace_words,
)
from tillcast.llm import queries
from tillcast.llm.arrays import mix64
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.decontamination import drop_contaminated, find_leaks

# Synthetic benchmark items.
QUESTION = generate_text(1, 30)
LONG_ITEM = generate_text(2, 400)


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, LONG_ITEM),
        (None, LONG_ITEM),
        (3, None),
        (4, "two words"),
    ]
    return spark.createDataFrame(
        [*rows, (5, generate_text(3, 20))], "item_id long, text string"
    )


@pytest.mark.parametrize("block_size", [1, 3, 32])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_wand_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(threshold)
    weights = rng.geometric(0.03, (40, 200)) * (
        rng.random((40, 200)) < rng.random((40, 1)) ** 3
    )
    hashes = mix64(np.arange(1, 51, dtype=np.uint64))
    query_term_mask = rng.random((60, 50)) < 0.3
    terms, item_ids = np.nonzero(weights)
    index = BlockMaxIndex(hashes[terms], item_ids, weights[terms, item_ids], block_size)
    query_ids, query_terms = np.nonzero(query_term_mask)
    in_vocabulary, term_ids = index.term_numbers(hashes[query_terms])
    scores = query_term_mask[:, :40] @ weights
    expected = [
        [*pair, scores[tuple(pair)]]
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        expected
        and sorted(index.search(query_ids[in_vocabulary], term_ids, threshold).tolist())
        == expected
    )


def test_detects_leaks_regardless_of_offset_and_sharding(documents, items):
    contaminated_texts = [
        f"{generate_text(10 + offset, offset)} {QUESTION} {generate_text(9, 900)}"
        for offset in range(0, 900, 37)
    ]
    reformatted_question = QUESTION.replace("ba", "BA").replace(" ", ", ")
    variant_texts = [
        reformatted_question,
        replace_words(QUESTION, 9),
        f"{generate_text(7, 90_000)} {LONG_ITEM}",
    ]
    control_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(reversed(QUESTION.split())),
        " ".join(QUESTION.split()[:7]),
    ]
    docs = documents([*variant_texts, *contaminated_texts, *control_texts])
    leaks = find_leaks(docs, items).collect()
    expected = {
        (0, 1),
        (1, 1),
        (2, 2),
        (2, None),
        *((3 + i, 1) for i in range(len(contaminated_texts))),
    }
    expected.add(
        (
            len(variant_texts)
            + len(contaminated_texts)
            + EDGE_CASE_TEXTS.index("Two WORDS"),
            4,
        )
    )
    assert (
        len(leaks) == len(expected)
        and {(leak.doc_id, leak.item_id) for leak in leaks} == expected
    )
    for leak in leaks:
        if 3 <= leak.doc_id < 3 + len(contaminated_texts):
            assert contaminated_texts[leak.doc_id - 3][
                leak.start : leak.end
            ] == QUESTION and leak[2:5] == (1, 1, 1)
    assert set(find_leaks(docs, items, shard_words=300).collect()) == set(leaks)


def test_verifies_questions_and_answers_separately(spark, documents):
    rows = [
        (1, QUESTION, "forty two"),
        (2, generate_text(5, 12), generate_text(6, 15)),
        (3, generate_text(8, 12), None),
    ]
    items_df = spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    )
    texts = [
        f"Q: {QUESTION}? Answer: Forty-two.",
        f"{QUESTION} nobody knows",
        "forty two",
        generate_text(6, 15),
        generate_text(8, 12),
    ]
    actual = {
        leak.doc_id: leak[1:4]
        for leak in find_leaks(documents(texts), items_df).collect()
    }
    assert actual == {0: (1, 1, 1), 1: (1, 1, 0), 3: (2, 0, 1), 4: (3, 1, 0)}


def test_short_items_require_full_match(spark, documents):
    short_items = [
        " ".join(f"w{num_words}x{position}" for position in range(num_words))
        for num_words in range(1, 8)
    ]
    items_df = spark.createDataFrame(
        list(enumerate(short_items)), "item_id long, text string"
    )
    full_matches = [
        f"{generate_text(4, 126)} {text.upper()}, {generate_text(5, 20)}"
        for text in short_items
    ]
    partial_matches = [" ".join(text.split()[:-1]) + " other" for text in short_items]
    leaks = sorted(
        find_leaks(documents([*full_matches, *partial_matches]), items_df).collect()
    )
    assert [leak[:3] for leak in leaks] == [(i, i, 1) for i in range(7)]
    assert [
        full_matches[leak.doc_id][leak.start : leak.end].lower() for leak in leaks
    ] == short_items


def test_detects_long_verbatim_match_regardless_of_bm25_share(spark, documents):
    items_df = spark.createDataFrame(
        [(1, generate_text(3, 59)), (2, LONG_ITEM)], "item_id long, text string"
    )
    excerpts = [
        generate_text(3, 59).split()[19:53],
        LONG_ITEM.split()[100:113],
        LONG_ITEM.split()[100:112],
    ]
    texts = [
        f"{generate_text(4, 795)} {' '.join(excerpt)} {generate_text(5, 20)}"
        for excerpt in excerpts
    ]
    leaks = sorted(find_leaks(documents(texts), items_df).collect())
    assert [leak[:2] for leak in leaks] == [(0, 1), (1, 2)] and 0 < leaks[
        1
    ].bm25_share < 0.2
    assert [
        texts[leak.doc_id][leak.start : leak.end].split() for leak in leaks
    ] == excerpts[:2]


def test_detects_embedded_leaks_in_scripts_without_spaces(spark, documents):
    # The benchmark items and surrounding text are synthetic.
    long_cjk = "".join(map(chr, range(0x4E00, 0x4E64)))
    short_cjk = "日本の首都はどこ"
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    items_df = spark.createDataFrame(
        [(1, long_cjk), (2, short_cjk), (3, thai)], "item_id long, text string"
    )
    texts = [
        f"他说{long_cjk}等等",
        f"他说{long_cjk[10:36]}等等",
        f"では{short_cjk}ですか",
        f"ถามว่า{thai}นะ",
        long_cjk[:14],
        thai[:21],
    ]
    assert sorted(
        leak[:2] for leak in find_leaks(documents(texts), items_df).collect()
    ) == list(enumerate([1, 1, 2, 3]))


def test_drops_contaminated_rows_by_text_not_id(
    documents, with_clashing_columns, items
):
    docs = with_clashing_columns(
        documents([QUESTION, "clean", "clean", QUESTION, None], [1, 1, 1, None, None])
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "clean",
        "clean",
    ]


def test_empty_inputs_return_no_leaks(documents, items):
    assert find_leaks(documents([]), items).collect() == []
    assert find_leaks(documents([QUESTION]), items.limit(0)).collect() == []


def test_query_flags_exactly_the_contaminated_sample_documents(
    spark, corpus_dir, sample
):
    normalize = lambda text: " ".join(re.findall(r"[^\W_]+", text.lower()))
    actual = collect_by_id(queries.benchmark_leaks(spark, corpus_dir))
    item_texts = {
        item["item_id"]: normalize(item["text"]) for item in sample("benchmark")
    }
    for doc in sample("documents"):
        text = normalize(doc["text"])
        expected_ids = sorted(
            item_id for item_id, item_text in item_texts.items() if item_text in text
        )
        assert (
            actual[doc["doc_id"]]["contaminated"],
            actual[doc["doc_id"]]["item_ids"],
        ) == (bool(expected_ids), expected_ids)
