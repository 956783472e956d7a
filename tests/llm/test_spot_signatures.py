"""Signatures, the order of the texts and their likeness against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose
from tidemark.llm.spot_signatures import common_words, compare_with_edits, likeness, with_next, with_signatures, word_hashes


def running_text(seed, words):
    """Random words with a common one before every third."""
    return " ".join(w if i % 3 else f"the {w}" for i, w in enumerate(re.findall(r"\w+", prose(seed, words))))


def chains(text, common):
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", text.lower())
    content = [(w, i) for i, w in enumerate(words) if w not in common]
    return {
        tuple(w for w, _ in content[j : j + 3])
        for j, (_, i) in enumerate(content)
        if (i and words[i - 1] in common) or not common & set(words[max(0, i - 8) : i])
    }


def test_signatures_are_chains_behind_common_words(spark):
    texts = ["the quick fox of the old den", "no such word", "", "!?", "a b c d e f g h i j k l the m n", running_text(1, 3000), prose(2, 500)]
    docs = documents(spark, list(enumerate(texts)))
    common = [r[0] for r in spark.range(1).select(F.explode(word_hashes(F.lit("the of")))).collect()]
    got = {r["doc_id"]: r["s"] for r in with_signatures(docs, common, "text", "s").collect()}
    for i, text in enumerate(texts):
        want = chains(text, {"the", "of"})
        assert len(got[i]) == max(1, len(want)) and got[i] == sorted(set(got[i]))
        if want:
            hashed = spark.createDataFrame([(list(c),) for c in want], "c array<string>").select(F.transform("c", lambda w: F.xxhash64(w)).alias("h"))
            assert {r[0] for r in hashed.select(F.hash(*(F.get("h", F.lit(k)) for k in range(3)))).collect()} == set(got[i])


def test_common_words_are_counted_over_all_texts(spark):
    docs = documents(spark, [(1, "the the the a"), (2, "the b c d"), (3, None)])
    the = spark.range(1).select(word_hashes(F.lit("the"))).first()[0]
    assert common_words(docs, share=0.5) == the
    assert common_words(docs.limit(0)) == []


@pytest.mark.parametrize("ids", [[], [7], list(range(60)), [*range(0, 900, 13), None, None, 13, 13]])
def test_next_row_is_that_of_the_next_lower_id(spark, ids):
    rows = with_next(documents(spark, [(i, f"text {k}") for k, i in enumerate(ids)]), "doc_id", ["text", "doc_id"], "next").collect()
    assert len(rows) == len(ids)
    rank = lambda i: -1 if i is None else i
    follows = Counter((rank(r["doc_id"]), rank(r["next"]["doc_id"])) for r in rows)
    order = sorted(map(rank, ids), reverse=True)
    assert follows == Counter(zip(order, order[1:] + order[:1], strict=True))
    assert len({r["next"]["text"] for r in rows}) == len(ids)


def test_edited_texts_stay_near_and_others_do_not(spark):
    texts = [running_text(i, 300) for i in range(12)] + [None, "", "é", running_text(3, 300), running_text(20, 20_000)]
    rows = compare_with_edits(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    for r in rows:
        text, after = texts[r["doc_id"]] or "", texts[r["doc_id"] - 1] or ""
        cut = len(text) // 3
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert all(r["near_edited"] > 0.4 > 0.1 > r["near_next"] for r in rows[1:12])
    assert rows[3]["fingerprint"] == rows[15]["fingerprint"] and rows[12]["fingerprint"] == rows[13]["fingerprint"]
    assert rows[13]["near_next"] == 1.0 and rows[13]["near_edited"] == 1.0
    assert compare_with_edits(documents(spark, [])).count() == 0


def test_sets_of_far_sizes_are_not_compared(spark):
    a, b = F.array(*map(F.lit, (1, 2))), F.array(*map(F.lit, range(1, 11)))
    assert spark.range(1).select(likeness(a, b), likeness(a, b, 0.5), likeness(a, a, 0.5)).first()[:] == (0.2, 0.0, 1.0)
