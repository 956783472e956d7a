"""Cuts at token boundaries against a plain regular expression."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose
from tidemark.llm.boundaries import CHUNK, PositionSet, _Array, _Bitmap, _Runs
from tidemark.llm.infill import fill_in_middle, restored_text

TEXTS = [None, "", " ", "word", "a1 b2", "é", "日本 go!go", "x<P>y", "x<S", "<", "a <M> b", "\n\n\ttab\x00", prose(1, 40), prose(2, 30_000), "w" * 200_000, "- " * 90_000, prose(1, 40)]


@pytest.mark.parametrize(("share", "kind"), [(0.001, _Array), (0.5, _Bitmap), (1.0, _Runs)])
def test_position_sets_select_what_a_scan_finds(share, kind):
    inside = np.random.default_rng(3).random(3 * CHUNK + 77) < share
    inside[CHUNK : 2 * CHUNK] = False
    places = PositionSet(inside)
    assert isinstance(places.containers[0], kind)
    members = np.flatnonzero(inside)
    assert len(places) == len(members)
    asked = [*range(0, len(members), 997), len(members) - 1]
    assert [places.select(k) for k in asked] == members[asked].tolist()
    with pytest.raises(IndexError):
        places.select(len(members))


def by_hand(key, text):
    """(n, form, prefix_chars, middle_chars, output)"""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_plain_python_and_texts_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(5 * len(TEXTS))] + [(None, "no id"), (3, TEXTS[3])]
    out = fill_in_middle(documents(spark, rows)).withColumn("back", restored_text(F.col("form"), F.col("output")))
    assert out.columns[:4] == ["doc_id", "source", "n_words", "_words"]
    got = sorted(((r["doc_id"] is None, r["doc_id"] or 0), r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"]) for r in out.collect())
    want = sorted(((i is None, i or 0), *by_hand(i, t), t or "") for i, t in rows)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_rows_give_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
