"""Phrases against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm import phrases
from tidemark.llm.phrases import mine_phrases, phrase_counts

ODD = [None, "", " \t ", "...", "A a. a A", "a\tb  c\x0bd", "é É\xa0x y", "a\x01 b", "a\x00b c", "x" * 70_000]


def texts(seed, n):
    """Made-up texts in which some words often stand together."""
    rng = random.Random(seed)
    runs = ["a b c d", "New York", "New York City", "of the", "e\tf", "g, h", "i  j k", "the", "a", "b", "c é", "m n o p q r"]
    return [" ".join(rng.choice(runs) + rng.choice(["", "", "", ".", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def by_hand(rows, least, top):
    f: dict = {}
    for lang, text in rows:
        found = f.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in f.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * found[p[i : i + m]]}
        scored = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, found[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("group", [1_000_000, 300, 40])
def test_phrases_match_plain_python(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "SUFFIXES_AT_ONCE", 50)
    monkeypatch.setattr(phrases, "GROUP_BITS", 4)
    rows = [(lang, t) for k, lang in enumerate(("en", None, "fr")) for t in texts(k, 90 - 40 * k) + ODD]
    rows += [("en", "a b c d")] * 40
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = sorted(tuple(r) for r in mine_phrases(docs, top=12).collect())
    assert got == by_hand(rows, 30, 12)
    assert len(got) > 20


def test_texts_without_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "one two")], "lang string, text string")
    assert mine_phrases(docs).count() == 0
    assert [tuple(r) for r in phrase_counts(docs).collect()] == [("und", "", 0, 2)]
    assert mine_phrases(docs.limit(0)).count() == 0


def test_suffixes_end_before_rare_phrases(spark):
    """All pairs of these made-up texts are frequent, and no longer phrase is."""
    rng = random.Random(7)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(40))) for _ in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    tables: list = []
    for _ in range(4):
        tables.append(phrases._count_places(docs, tables, 30))
    found = phrases._suffixes(docs, tables, 4).collect()
    assert max(len(r["phrase"].split()) for r in found) == 2
    assert sum(r["n"] for r in found) == 80 * 40


def test_phrases_are_read_from_few_texts(spark):
    """Each phrase of these made-up texts is in every task, and few tasks hand it on."""
    rng = random.Random(7)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(40))) for _ in range(800)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(16)
    counts: list = []
    for _ in range(4):
        counts.append(phrases._count_places(docs, counts, 30))
    found = [r["phrase"] for r in phrases._suffixes(docs, counts, 4).collect() if r["phrase"]]
    assert len(found) < 3 * len(set(found))
