"""Quality measures and rules, secrets and mixtures against plain Python. All
texts, keys and passwords are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log2

import pytest

from tests.llm.corpus import documents, prose
from tidemark.llm import mixing
from tidemark.llm.quality_rules import drop_low_quality, judge_quality, text_measures
from tidemark.llm.secret_scan import WINDOW, find_secrets, window_entropy

TEXTS = [None, "", " \n\t ", "a", "a b", "a b c a b c", "x x x x x", "one two\none two\n\n \none two", "###$$$ é | ü b", "a\x0bb\x0cc\rd", prose(1, 3000), prose(2, 80) * 2]


def measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    count = Counter(windows)
    covered = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    docs = documents(spark, [*enumerate(TEXTS), (None, "a b"), (4, "a b")])
    got = Counter((r["text"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in text_measures(docs).collect())
    assert got == Counter((t, *measures(t)) for t in [*TEXTS, "a b", "a b"])


def test_windows_with_partly_equal_hashes_are_not_repeated(spark):
    # the 64-bit hashes of "599341 b c" and "2279309 b c" have equal upper halves
    text = "599341 b c one 2279309 b c two r s t r s t"
    assert text_measures(documents(spark, [(1, text)])).first()["n_repeat_words"] == 6 == measures(text)[-1]


def test_learned_rules_reject_what_the_labels_mark(spark):
    rows = [(i, prose(i, 90) if i % 3 else prose(i, 90).replace(" ", "$$$ ")) for i in range(240)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, quality int")
    held_out = judge_quality(docs, labels).where("doc_id >= 120").collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in held_out)
    assert drop_low_quality(docs, labels).columns == docs.columns
    assert drop_low_quality(docs, labels).count() == 160
    assert drop_low_quality(docs.limit(0), labels).count() == 0
    assert judge_quality(docs, labels.limit(0)).where("kept").count() == 240


KEY = "AKIA" + "Q7Z2" * 5
SECRETS = [
    None, "", 'password = "hunter22" Token:abc API_KEY=sk_live_12', f"é {KEY} x AKIASHORT", "0123456789abcdef" * 2 + " deadbeef",
    "key kR9x2LmQ7vTz4WpB8nYc3HdF here", "aaaaaaaaaa1aaaaaaaaaaaaaaa", "passwordpassword=secret=token=abcdefgh", 'secret:"x" apikey  = abcdef',
]


def test_secret_spans_match_plain_python(spark):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = {r["doc_id"]: r for r in find_secrets(documents(spark, enumerate(SECRETS))).collect()}
    for i, text in enumerate(SECRETS):
        text = text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{k}:{a}:{z}" for a, _, k, z in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert [i for i, r in got.items() if r["n_entropy"]] == [5] and got[5]["spans"] == "entropy:4:28"


def test_window_entropy_equals_a_full_count(spark):
    values = ["kR9x2LmQ7vTz4WpB8nYc3HdF", "a" * 25, "abcdefghij" * 3, "aaaaabbbbbcccccdddddeeeeefghij"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")

    def entropy(w):
        return -sum(n / WINDOW * log2(n / WINDOW) for n in Counter(w).values())

    for v, e in rows.select("v", window_entropy(rows["v"])).collect():
        assert e == pytest.approx(max(entropy(v[i : i + WINDOW]) for i in range(len(v) - WINDOW + 1)))


def test_temperature_meets_limit_and_entropy():
    tokens = {"a": 1000, "b": 100, "c": 10, "empty": 0}
    fit = mixing.fit_temperature(tokens, repetition_limit=3.0)
    assert mixing.most_repeated(tokens, fit.weights) == pytest.approx(3.0) and sum(fit.weights.values()) == pytest.approx(1)
    assert mixing.entropy(mixing.fit_temperature(tokens, None, 0.9).weights) == pytest.approx(0.9)


def test_mixture_reads_every_row_and_meets_its_weights(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else ("small" if i % 20 else None)) for i in range(4000)] + [(9000, None, "none"), (9001, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, repetition_limit=2.0).collect()
    times = Counter(r["doc_id"] for r in mixed)
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 2
    by_source = Counter(r["source"] for r in mixed if r["text"])
    assert by_source["big"] == 3600 and 390 <= by_source["small"] <= 400 and 390 <= by_source[None] <= 400
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_paths_are_no_secrets(spark):
    path = "a" + "/b1" * 350_000
    rows = find_secrets(documents(spark, [(1, path), (2, path[:30_001] + "=="), (3, None)])).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows][::2] == ["", ""] and len(rows) == 3
    assert find_secrets(documents(spark, [])).count() == 0
