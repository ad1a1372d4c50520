import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, replace_words
from tillcast.llm.excerpts import ExcerptIndex
from tillcast.llm.passages import PassageRules, find_similar_spans
from tillcast.llm.words import hash_shingles, tokenize_whitespace

RULES = PassageRules()
SHINGLE_OVERLAP = RULES.shingle_words - 1


def build_excerpt_index(texts):
    words = tokenize_whitespace(pa.array(texts))
    shingles, offsets = hash_shingles(words.hashes(), words.bounds, RULES.shingle_words)
    index = ExcerptIndex(
        shingles, offsets, np.arange(len(texts)), RULES.min_shingles, RULES.min_shared
    )
    return index, np.split(shingles, offsets[1:-1])


@pytest.mark.parametrize("seed", range(4))
def test_index_removes_same_words_as_brute_force(seed):
    # The lines and their edits are synthetic.
    rng = random.Random(seed)
    lines = [
        generate_text(*seed_and_length)
        for seed_and_length in enumerate([1, 2, 6, 12, 25, 40, 47, 49, 60])
    ]
    texts = [
        " ".join([*rng.choices(lines, k=2), lines[7], *rng.choices(lines, k=2)])
        for _ in range(100)
    ]
    texts = [
        replace_words(text, *rng.sample(range(len(text.split())), rng.randrange(4)))
        for text in texts
    ]
    index, shingles_by_row = build_excerpt_index(texts)
    for row, shingles in enumerate(shingles_by_row):
        actual_mask, expected_mask = np.ones((2, len(shingles) + SHINGLE_OVERLAP), bool)
        candidate_sources = (
            index.sources(row, actual_mask) if row in index.hopeful() else []
        )
        for keep_mask, sources in (
            (actual_mask, candidate_sources),
            (expected_mask, range(row)),
        ):
            for source in sources:
                for start, end, _ in find_similar_spans(
                    shingles, shingles_by_row[source], RULES
                ):
                    keep_mask[start : end + SHINGLE_OVERLAP] = False
        assert actual_mask.tolist() == expected_mask.tolist()


def test_common_line_below_min_passage_length_yields_no_candidates():
    index, _ = build_excerpt_index(
        [f"before{i} {generate_text(0, 49)} after{i}" for i in range(500)]
    )
    assert not len(index.hopeful())
