"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

VOCABULARY = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ko", "mi", "tré", "su", "ße", "lo", "na", "vi"], repeat=4
    )
]
# Covers null, empty, blank, non-alphabetic, very short and mixed-script text, and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !!!",
    "one",
    "Two WORDS",
    "日本語のテキスト 😀 ÀÉ",
    "a b\vc\fd\re\x00f",
]


def generate_text(seed, num_words):
    """Generate deterministic random text. Texts from different seeds share no passages."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
