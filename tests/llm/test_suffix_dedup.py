import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tillcast.llm import marks, queries
from tillcast.llm.induced_sort import iter_sorted_suffixes
from tillcast.llm.spill import SpillQueue, Workspace
from tillcast.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(texts, min_bytes):
    """Return each text's removed spans and retained bytes by tracking every ``min_bytes``-long substring."""
    seen, results = set(), []
    for text in texts:
        text_bytes = (text or "").encode()
        removal_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_bytes + 1):
            if (substring := text_bytes[start : start + min_bytes]) in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(substring)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text_bytes, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def sort_suffixes(text, max_prefix, workspace):
    batches = list(
        iter_sorted_suffixes(
            np.frombuffer(text + bytes(max_prefix), np.uint8), max_prefix, workspace
        )
    )
    return [
        (int(position), int(lcp)) for batch in batches for position, lcp in zip(*batch)
    ]


def naive_suffix_sort(text, max_prefix):
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    pairs = zip(suffix_array, [len(text), *suffix_array])
    return [
        (
            start,
            len(os.path.commonprefix([text[start:][:max_prefix], text[prev_start:]])),
        )
        for start, prev_start in pairs
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 6),
    st.sampled_from([1, 4, 100]),
    st.sampled_from([0, 2**20]),
)
def test_induced_sort_matches_naive_sort(pattern, repeats, max_prefix, memory_bytes):
    text = pattern * repeats
    assert sort_suffixes(
        text, max_prefix, Workspace(memory_bytes)
    ) == naive_suffix_sort(text, max_prefix)


def test_sort_spills_to_disk_when_text_exceeds_memory_limit():
    text = (
        generate_text(1, 900) + generate_text(2, 200) + generate_text(1, 700)
    ).encode()
    workspace = Workspace(2**13)
    assert sort_suffixes(text, 100, workspace) == naive_suffix_sort(text, 100)
    assert workspace.spilled_bytes > 100 * 2**13


def test_spill_queue_pops_in_stable_priority_order():
    queue = SpillQueue(Workspace(2**12))
    priorities = np.random.default_rng(0).integers(0, 50, 3000)
    for values in np.split(np.arange(3000), 150):
        queue.push(priorities[values], values)
    popped = []
    while queue:
        popped += queue.pop(7)[1].tolist()
    assert popped == np.argsort(priorities, kind="stable").tolist()


@pytest.mark.parametrize(
    "min_bytes, part_bytes, memory_bytes",
    [(100, 2**18, 2**26), (100, 500, 2**19), (7, 900, 2**26)],
)
def test_dedup_matches_brute_force(
    documents, with_clashing_columns, monkeypatch, min_bytes, part_bytes, memory_bytes
):
    monkeypatch.setattr(marks, "MARKS_AT_ONCE", 100)
    shared_text = generate_text(0, 40)
    rng = random.Random(0)
    threshold_text = "".join(rng.choices("qwxyz", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed % 9)} {shared_text[seed % 5 :]} {generate_text(-seed - 99, 20)}"
            for seed in range(1, 60)
        ),
        *[generate_text(100, 30)] * 5,
        threshold_text,
        threshold_text[:99],
        f"<{threshold_text}>",
        threshold_text[:50],
        threshold_text[50:],
        "ab" * 300,
        "é" * 600,
        generate_text(200, 2500),
        "shifted " + generate_text(200, 2500),
        "".join(rng.choices("ab", k=2000)),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_bytes(
            with_clashing_columns(documents(texts)), min_bytes, part_bytes, memory_bytes
        )
    )
    assert [
        (rows_by_id[n]["spans"], rows_by_id[n]["kept"]) for n in range(len(texts))
    ] == brute_force_dedup(texts, min_bytes)


def test_handles_duplicate_and_null_ids(documents):
    text = generate_text(1, 30)
    rows = remove_repeated_bytes(
        documents([text, text, "z" + text, text, text], [-1, -1, -1, None, 2])
    ).collect()
    assert sorted((str(row.doc_id), row.kept.decode()) for row in rows) == [
        ("-1", min(text, "z" + text, key=str.encode)),
        ("2", ""),
        ("None", text),
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_bytes(documents([])).collect() == []


def test_repeated_bytes_query_on_sample_documents(spark, corpus_dir, sample):
    docs = sorted(sample("documents"), key=lambda doc: doc["doc_id"])
    rows_by_id = collect_by_id(queries.repeated_bytes(spark, corpus_dir))
    for doc, (spans, retained_bytes) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 100), strict=True
    ):
        size = len(doc["text"].encode())
        expected = [
            doc["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
        assert list(rows_by_id[doc["doc_id"]].values()) == expected
