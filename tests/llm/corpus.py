"""Made-up documents for the tests: random words in sentences."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n_words string, _words int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(("ta", "ri", "on", "es", "lu", "mé", "ko", "an")) for _ in range(rng.randint(1, 4)))
        out.append(word + (". " if i % 9 == 8 else " "))
    return "".join(out).strip()


def edited(text: str, at: int) -> str:
    words = text.split(" ")
    words[at] = "changed"
    return " ".join(words)


def documents(spark, rows):
    """Rows of (doc_id, text), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], SCHEMA)
