"""Synthetic text data and helpers for the corpus tests."""

import random
import re
from collections import Counter


def generate_text(seed, n_words):
    """Generate deterministic text of ``n_words`` pseudo-words with occasional punctuation."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra so ti vu ze ön ça".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "It's 12 o'clock, isn't it?\n\n  Größe 日本語 🙂🙂 \x00 x<|endoftext|> y "),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(8, 30)),
    (None, generate_text(7, 40)),
    (None, generate_text(9, 30)),
    (None, None),
    (-(2**63), "É É É"),
    (2**63 - 1, "é é é"),
    (10, generate_text(10, 60_000)),
    (11, "x" * 20_000),
]
