"""Duplicate removal against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, edited, prose
from tidemark.llm import near_duplicates, repeated_strings
from tidemark.llm.components import connected_components
from tidemark.llm.sentence_spans import remove_repeated_spans, sentences
from tidemark.llm.words import hash_words

BASE, SHARED = prose(1, 200), prose(99, 60)
ROWS = [
    (1, BASE), (2, BASE.upper()), (3, edited(BASE, 50)), (4, edited(edited(BASE, 50), 120)), (5, prose(5, 150)), (6, prose(6, 150)),
    (7, prose(7, 80) + " " + SHARED + " " + prose(8, 80)), (8, prose(9, 70) + " " + SHARED + " " + prose(10, 90)),
    (9, None), (10, ""), (11, "..."), (12, "two words"), (13, "Two words!"), (None, prose(5, 150)), (5, prose(5, 150)), (6, prose(11, 40)), (14, prose(12, 9000)),
]


def test_near_duplicates(spark):
    docs = documents(spark, ROWS)
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    groups = defaultdict(set)
    for r in classes:
        groups[r["class_id"]].add(r["doc_id"])
    assert len(classes) == len(ROWS)
    assert groups[1] == {1, 2, 3, 4} and groups[12] == {12, 13} and groups[5] == {5, None}
    assert all(groups[i] == {i} for i in (7, 8, 9, 10, 11, 14))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 11
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_large_group_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 20)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    docs = documents(spark, [(0, BASE), *((i, edited(BASE, i)) for i in range(1, 120))])
    assert {r["class_size"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == {120}


def test_pairs_of_a_large_bucket_grow_with_its_texts(spark):
    # all texts agree on 17 of 27 draws, as texts with a common form do
    draws = np.random.default_rng(1).integers(0, 1 << 16, (300, near_duplicates.DRAWS)).astype(np.uint16)
    draws[:, :17] = 7
    rows = [(1, 0, 0, b"%03d" % i, x.tobytes()) for i, x in enumerate(draws)]
    buckets = spark.createDataFrame(rows, "band long, part long, block long, content binary, draws binary")
    assert 299 <= near_duplicates._compare_in_buckets(buckets).count() < 600


def test_leaders_meet_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 20)
    leaders = spark.createDataFrame([(1, b"%03d" % i, b"") for i in range(200)], "band long, content binary, draws binary")
    parts = defaultdict(set)
    for r in near_duplicates._blocks_of_leaders(leaders).collect():
        parts[r["part"]].add(bytes(r["content"]))
    assert len(parts) == 55 and max(map(len, parts.values())) < 80
    assert len({(a, b) for p in parts.values() for a in p for b in p}) == 200 * 200


def test_texts_with_a_common_form_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", 20)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    form = prose(40, 120)
    texts = [f"{form} {prose(1000 + i, 80)}" for i in range(60)]
    docs = documents(spark, [*enumerate(texts), *((100 + i, edited(t, 150)) for i, t in enumerate(texts))])
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert all(r["class_id"] == r["doc_id"] % 100 and r["class_size"] == 2 for r in classes)


def test_similarities_in_a_block_match_brute_force():
    texts = [BASE, edited(BASE, 9), "a b c d e f " * 30, "a b c d e f " * 20 + "x", "", "one", SHARED]
    rarity = np.random.default_rng(1).integers(1, 40, near_duplicates.WORD_SLOTS).astype(np.uint8)
    text, shingle, weight = near_duplicates.weighted_shingles(hash_words(pa.array(texts, pa.large_string())), rarity)
    bags = [dict(zip(shingle[text == i].tolist(), weight[text == i].tolist())) for i in range(len(texts))]

    def brute(a, b):
        both = sum(min(w, b.get(k, 0)) for k, w in a.items())
        return both / max(sum(a.values()) + sum(b.values()) - both, 1e-9)

    left = np.arange(len(texts))
    got = near_duplicates._similarities(pa.array(texts + texts, pa.large_string()), left, left + len(texts), rarity)
    assert np.allclose(got, [[brute(a, b) for b in bags] for a in bags])


def test_links_between_groups_of_a_bucket(spark):
    words = BASE.split(" ")
    changed = lambda first: " ".join(f"new{i}" if i % 40 == first else w for i, w in enumerate(words))
    rows = [(1, b"0", b"g", changed(3)), (1, b"1", b"g", BASE), (1, b"2", b"2", changed(20)), (1, b"3", b"3", prose(77, 200)), (2, b"4", b"4", BASE)]
    table = spark.createDataFrame(rows, "band long, content binary, component binary, text string")
    found = near_duplicates._links_between_groups(table, np.full(near_duplicates.WORD_SLOTS, 8, np.uint8), 0.7)
    assert [(bytes(r["a"]), bytes(r["b"])) for r in found.collect()] == [(b"2", b"1")]


def test_components(spark):
    links = [(1, 2), (2, 3), (5, 4), (5, 5), (7, 8), (8, 9), (9, 10), (10, 11), (3, 1), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 8: 7, 9: 7, 10: 7, 11: 7}


def test_sentence_spans_keep_the_first(spark):
    docs = documents(spark, ROWS)
    got = {(r["doc_id"], r["n_sentences"]): r for r in remove_repeated_spans(docs).collect()}
    texts = {k[0]: r["text"] for k, r in got.items()}
    assert texts[1] == BASE and texts[2] == "" and texts[9] is None and texts[12] == "two words"
    passage = sentences(SHARED)[1:-1]
    assert all(s in texts[7] for s in passage) and not any(s in texts[8] for s in passage if len(s.split()) > 5)
    assert prose(10, 90)[-40:] in texts[8] and texts[6] is not None
    assert "".join(sentences("a.\nb, c\n\nd")) == "a.\nb, c\n\nd"


def without_repeated_runs(texts):
    """Every run of each text in turn, held against all runs before it."""
    seen, out = set(), []
    for text in texts:
        parts = sentences(text)
        full = [(i, tuple(re.findall(r"\w+", s.lower()))) for i, s in enumerate(parts) if re.search(r"\w", s)]
        runs, gone, own = [], set(), set()
        for a in range(len(full)):
            ends = (z for z in range(a + 3, len(full) + 1) if sum(len(words) for _, words in full[a:z]) >= 25)
            if (z := next(ends, None)) is not None:
                runs.append((a, z))
        if runs and runs[-1][1] < len(full):
            runs.append((runs[-1][0], len(full)))
        for a, z in runs:
            run = tuple(words for _, words in full[a:z])
            if run in seen or run in own:
                gone.update(range(full[a][0], full[z - 1][0] + 1))
            own.add(run)
        seen |= own
        out.append("".join(s for i, s in enumerate(parts) if i not in gone))
    return out


def test_sentence_spans_match_brute_force(spark):
    passage, line = prose(30, 45), prose(31, 9)
    texts = [f"{prose(i, 30 + i)} {passage if i % 3 else line} {prose(100 + i, 40)}" for i in range(40)]
    texts += [passage, f"{passage} {passage}", f"{line} " * 30, "", "?!", prose(32, 20), prose(32, 20), prose(33, 20_000), prose(3, 33)]
    got = remove_repeated_spans(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == without_repeated_runs(texts)
    assert remove_repeated_spans(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_passages_without_punctuation_are_found(spark):
    plain = lambda seed, words: prose(seed, words).replace(".", "")
    passage = plain(50, 60)
    docs = documents(spark, [(i, f"{plain(60 + i, 40)} {passage} {plain(80 + i, 40)}") for i in range(6)])
    texts = {r["doc_id"]: r["text"] for r in remove_repeated_spans(docs).collect()}
    windows = {" ".join(passage.split()[k : k + 25]) for k in range(36)}
    assert passage in texts[0]
    for i in range(1, 6):
        assert not any(w in texts[i] for w in windows)
        assert texts[i].startswith(plain(60 + i, 40)) and texts[i].endswith(plain(80 + i, 40))


@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_strings, "MANY", many)
    rows = [*ROWS, (15, "ab" * 150), (16, "\0" * 250), (17, "x" * 199), (18, "y" * 200)]
    data = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    expected = Counter()
    for i, b in data:
        gone = {x for k in range(len(b) - 199) if count[b[k : k + 200]] > 1 for x in range(k, k + 200)}
        spans = sum(x - 1 not in gone for x in gone)
        expected[i, len(b), len(gone), spans, hashlib.sha256(bytes(c for x, c in enumerate(b) if x not in gone)).hexdigest()] += 1
    assert Counter(map(tuple, repeated_strings.remove_repeated_strings(documents(spark, rows)).drop("kept").collect())) == expected
