import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    replace_words,
)
from tillcast.llm import marks, queries
from tillcast.llm.arrays import sizes_to_offsets, mix64
from tillcast.llm.compact_windows import (
    build_compact_windows,
    find_signature_runs,
    compute_token_sort_keys,
)
from tillcast.llm.passages import remove_repeated_passages

TOKEN_LISTS = st.lists(st.lists(st.integers(1, 12), max_size=40), max_size=4)


def flatten_tokens(token_lists):
    return mix64(np.array(sum(token_lists, []), np.uint64)), sizes_to_offsets(
        np.array([len(tokens) for tokens in token_lists], int)
    )


@settings(deadline=None)
@given(TOKEN_LISTS, st.integers(1, 9))
def test_compact_windows_match_cartesian_subtrees_of_min_width(token_lists, width):
    tokens, offsets = flatten_tokens(token_lists)
    sort_keys = compute_token_sort_keys(tokens, 0)

    def find_subtrees(left, right):
        if right - left < width:
            return []
        root = left + int(sort_keys[left:right].argmin())
        return [
            *find_subtrees(left, root),
            [left, root, right],
            *find_subtrees(root + 1, right),
        ]

    assert build_compact_windows(sort_keys, offsets, width).tolist() == sum(
        map(find_subtrees, offsets, offsets[1:]), []
    )


@settings(deadline=None)
@given(TOKEN_LISTS, st.integers(1, 9))
def test_subsequence_signatures_match_iff_minhashes_match(token_lists, width):
    tokens, offsets = flatten_tokens(token_lists)
    runs = zip(*find_signature_runs(tokens, offsets, width, [0, 1]))
    signatures = [
        (start, signature)
        for signature, first, last in runs
        for start in range(first, last - width + 2)
    ]
    expected_starts = [
        start
        for left, right in zip(offsets, offsets[1:])
        for start in range(left, right - width + 1)
    ]
    assert [start for start, _ in signatures] == expected_starts
    keys_by_hash = [
        compute_token_sort_keys(tokens, hash_index) for hash_index in (0, 1)
    ]
    pairs = {
        (
            signature,
            tuple(
                tokens[start + keys[start : start + width].argmin()]
                for keys in keys_by_hash
            ),
        )
        for start, signature in signatures
    }
    assert (
        len(pairs)
        == len({signature for signature, _ in pairs})
        == len({minhashes for _, minhashes in pairs})
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence_and_unique_texts(
    documents, with_clashing_columns
):
    passage = generate_text(0, 120)
    long_text = generate_text(50, 60_000)
    passage_prefix = lambda num_words: " ".join(passage.split()[:num_words])
    cases = [
        (f"{generate_text(1, 70)} {passage} {generate_text(2, 70)}", None),
        (f"before {passage}\nafter", "before \nafter"),
        (
            f"{generate_text(3, 90)} {replace_words(passage, 40, 80)} end",
            f"{generate_text(3, 90)}  end",
        ),
        (f"x {passage_prefix(50)} y", "x  y"),
        (f"v {passage_prefix(49)} w", None),
        (replace_words(passage, *range(5, 120, 12)), None),
        (passage.replace("ba", "BA").replace(" ", "\t "), ""),
        (f"{generate_text(4, 60)} {generate_text(4, 60)}", None),
        ("la " * 5000, None),
        ("la " * 60 + "fin", " fin"),
        (long_text, None),
        (f"again {long_text}", "again "),
        *((text, None) for text in EDGE_CASE_TEXTS * 2),
    ]
    docs = with_clashing_columns(documents([text for text, _ in cases]))
    deduped_df = remove_repeated_passages(docs)
    actual = collect_by_id(deduped_df)
    assert [actual[doc_id]["text"] for doc_id in range(len(cases))] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert actual[1]["passages"] == [
        {"start": 7, "end": 7 + len(passage.encode()), "source_id": 0, "similarity": 1}
    ]
    assert actual[2]["passages"][0]["similarity"] == 106 / 126
    assert (
        sorted(deduped_df.columns) == sorted(docs.columns)
        and actual[1]["source_id"] == "extra"
    )


def test_removes_both_passages_when_not_adjacent_in_source(documents):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    actual = collect_by_id(
        remove_repeated_passages(
            documents([f"{first} {generate_text(3, 40)} {second}", f"{first} {second}"])
        )
    )
    assert actual[1]["text"] == " "


def test_detects_hot_passage_and_borderline_near_duplicates_regardless_of_batch_size(
    documents, monkeypatch
):
    hot_passage_texts = [
        f"{generate_text(seed, 20)} {generate_text(0, 55)} {generate_text(seed + 1000, 20)}"
        for seed in range(1, 301)
    ]
    originals = [generate_text(seed, 50) for seed in range(2000, 2200)]
    docs = documents(
        [
            *hot_passage_texts,
            *originals,
            *(replace_words(text, 25) for text in originals),
        ]
    )
    actual = collect_by_id(remove_repeated_passages(docs))
    assert [doc_id for doc_id in range(500) if actual[doc_id]["passages"]] == list(
        range(1, 300)
    )
    assert (
        sum(bool(actual[doc_id]["passages"]) for doc_id in range(500, 700))
        >= 0.95 * 200
    )
    monkeypatch.setattr(marks, "MARKS_AT_ONCE", 50)
    assert collect_by_id(remove_repeated_passages(docs.repartition(7))) == actual


@pytest.mark.parametrize("decoy_stands_alone", [True, False])
def test_removes_exact_duplicate_despite_earlier_partial_match(
    documents, decoy_stands_alone
):
    texts, expected = [], []
    for seed in range(40):
        passage = generate_text(seed, 50 + seed % 4)
        partial_match = (
            f"{' '.join(passage.split()[:49])} {generate_text(seed + 100, 60)}"
        )
        earlier_texts = (
            [partial_match, passage]
            if decoy_stands_alone
            else ["", f"{partial_match} {passage}"]
        )
        texts += [*earlier_texts, f"x {passage} y"]
        expected += [*earlier_texts, "x  y"]
    actual = collect_by_id(remove_repeated_passages(documents(texts)))
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected
    for doc_id in range(2, len(texts), 3):
        assert {
            (span["source_id"], span["similarity"])
            for span in actual[doc_id]["passages"]
        } == {(doc_id - 1, 1)}


@pytest.mark.parametrize(
    "decoys, decoy_stands_alone", [(1, True), (12, True), (12, False)]
)
def test_removes_near_duplicate_despite_common_line_in_earlier_texts(
    documents, decoys, decoy_stands_alone
):
    texts, baseline_texts, duplicate_ids = [], [], []
    for seed in range(60):
        common_line = generate_text(seed, 40)
        source = f"{common_line} {generate_text(seed + 100, 10)}"
        earlier_texts = [
            f"{common_line} {generate_text(1000 * (i + 1) + seed, 30)}"
            for i in range(decoys)
        ] + [source]
        earlier_texts = (
            earlier_texts if decoy_stands_alone else [" ".join(earlier_texts)]
        )
        # This synthetic edit gives a Jaccard similarity of 41 / 51.
        texts += [*earlier_texts, replace_words(source, 44)]
        baseline_texts += [
            *[""] * (len(earlier_texts) - 1),
            source,
            replace_words(source, 44),
        ]
        duplicate_ids.append(len(texts) - 1)
    actual, baseline = (
        collect_by_id(remove_repeated_passages(documents(corpus)))
        for corpus in (texts, baseline_texts)
    )
    expected_ids = [doc_id for doc_id in duplicate_ids if baseline[doc_id]["passages"]]
    assert len(expected_ids) >= 0.95 * len(duplicate_ids)
    assert (
        set(expected_ids)
        <= {doc_id for doc_id, row in actual.items() if row["passages"]}
        <= set(duplicate_ids)
    )
    for doc_id in expected_ids:
        assert (
            actual[doc_id]["text"] == ""
            and actual[doc_id]["passages"][0]["source_id"] == doc_id - 1
        )


def test_removed_passage_still_counts_as_source(documents):
    # Synthetic edits: each text is a near-duplicate of the previous one, but the third does not match the first.
    texts = [
        replace_words(generate_text(seed, 50), *positions)
        for seed in range(60)
        for positions in ([], [15], [15, 35])
    ]
    actual = collect_by_id(remove_repeated_passages(documents(texts)))
    assert (
        sum(actual[doc_id]["text"] == "" for doc_id in range(2, len(texts), 3))
        >= 0.95 * 60
    )


def test_no_duplicate_50_grams_remain_across_documents(documents):
    rng = random.Random(0)
    lines = [
        generate_text(seed, length)
        for seed, length in enumerate([3, 6, 12, 25, 40, 47, 49] * 2)
    ]
    texts = [" ".join(rng.choices(lines, k=4)) for _ in range(150)]
    actual = collect_by_id(remove_repeated_passages(documents(texts)))
    seen_ngrams = set()
    for doc_id, text in enumerate(texts):
        words, removed_spans = (
            list(re.finditer(rb"\S+", text.encode())),
            actual[doc_id]["passages"],
        )
        masked_words = [
            (
                None
                if any(
                    span["start"] <= word.start() < span["end"]
                    for span in removed_spans
                )
                else word[0]
            )
            for word in words
        ]
        ngrams = {
            tuple(masked_words[i : i + 50])
            for i in range(len(masked_words) - 49)
            if None not in masked_words[i : i + 50]
        }
        assert not ngrams & seen_ngrams
        seen_ngrams |= ngrams


def test_rows_with_same_or_null_id_are_not_used_as_sources(documents):
    text = generate_text(1, 80)
    docs = documents(
        [text, text, "other", text, text], [1, 1, 1, None, 2], source=list("aaabc")
    )
    rows = sorted(
        (row.source, row.text) for row in remove_repeated_passages(docs).collect()
    )
    assert rows == sorted(
        [("a", text), ("a", text), ("a", "other"), ("b", text), ("c", "")]
    )


def test_rows_with_duplicate_ids_are_processed_independently(documents):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 90)
    docs = documents(
        [passage, *[f"a {passage}"] * 3000, f"{passage} b", unique_text, None],
        [0, *[1] * 3003],
    )
    text_counts = Counter(row.text for row in remove_repeated_passages(docs).collect())
    assert text_counts == {passage: 1, "a ": 3000, " b": 1, unique_text: 1, None: 1}


def test_rows_with_duplicate_ids_preserve_other_columns(
    documents, with_clashing_columns
):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 90)
    texts = [passage, f"a {passage}", f"a {passage}", unique_text, None]
    sources = ["first", "web", "news", None, "void"]
    docs = with_clashing_columns(documents(texts, [0, 1, 1, 1, 1], source=sources))
    row_counts = Counter(
        (row.source, row.text) for row in remove_repeated_passages(docs).collect()
    )
    assert row_counts == Counter(zip(sources, [passage, "a ", "a ", unique_text, None]))


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_query_flags_sample_documents_with_duplicate_passages(
    spark, corpus_dir, sample
):
    actual = collect_by_id(queries.repeated_passages(spark, corpus_dir))
    seen_ngrams = set()
    seen_shingles = set()
    for doc in sorted(sample("documents"), key=lambda doc: doc["doc_id"]):
        words = doc["text"].encode().lower().split()
        ngrams, shingles = (
            {hash(tuple(words[i : i + n])) for i in range(len(words) - n + 1)}
            for n in (50, 5)
        )
        if ngrams & seen_ngrams:
            assert actual[doc["doc_id"]]["n_repeated_passages"] > 0
        elif len(shingles & seen_shingles) < 10:
            assert actual[doc["doc_id"]]["text"] == doc["text"]
        seen_ngrams |= ngrams
        seen_shingles |= shingles
