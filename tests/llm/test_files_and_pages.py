"""Token files, archives, leaks and page text: round trips and exact results.
Texts and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest

from tests.llm.corpus import documents, edited, prose
from tidemark.llm import decontamination
from tidemark.llm.decontamination import drop_leaked, find_leaks
from tidemark.llm.key_index import KeyIndex
from tidemark.llm.main_text import Weights, extract_main_text, main_text
from tidemark.llm.queries import write_and_read_tokens
from tidemark.llm.web_archive import LoserTree, capture_history, url_key, write_archives
from tidemark.llm.workspace import new_folder


def test_key_index_finds_its_keys_and_no_others():
    keys = np.random.default_rng(1).permutation(200_000)[:5000].astype(np.int64) - 100_000
    index = KeyIndex.from_bytes(KeyIndex.build(keys, np.arange(5000)).to_bytes())
    assert (index.find(keys) == np.arange(5000)).all()
    assert (index.find(np.arange(300_000, 310_000)) == -1).all()
    assert (KeyIndex.build(keys[:0], keys[:0]).find(keys) == -1).all()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "It's THE end... isn't it?!", "a b c İstanbul ΣΑΣ été", "x1y2 don't_stop '' 've", "日本語 テスト 👍🏽", prose(1, 4000), "<|endoftext|> here", "tab\tand\x1cfs"]
    rows = [(i * 3 - 6, t) for i, t in enumerate(texts)] + [(None, "no key"), (0, "again"), (0, "again")]
    got = sorted(write_and_read_tokens(documents(spark, rows)).collect(), key=lambda r: r["start"])
    at = 0
    for r, (key, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (key, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert write_and_read_tokens(documents(spark, rows).limit(0)).count() == 0


def test_leaks_are_found_with_edits(spark):
    items = spark.createDataFrame([(1, prose(1, 40)), (2, prose(2, 15)), (3, "tiny"), (4, None), (5, "...")], "item_id long, text string")
    docs = documents(spark, [
        (1, prose(3, 90) + " " + prose(1, 40).upper() + " " + prose(4, 50)), (2, prose(5, 300) + "\n" + prose(2, 15)), (3, edited(prose(1, 40), 1)),
        (4, prose(6, 500)), (5, None), (6, ""), (None, prose(2, 15)), (7, "tiny"),
    ])
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 2), (3, 1), (None, 2), (7, 3)}
    assert {r["doc_id"] for r in drop_leaked(docs, items).collect()} == {4, 5, 6}
    assert find_leaks(docs, items.limit(0)).count() == 0 == find_leaks(docs.limit(0), items).count()


def test_leaks_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    passage = prose(20, 50)
    items = spark.createDataFrame([(i, f"{passage} {prose(30 + i, 9)}") for i in range(5)], "item_id long, text string")
    docs = documents(spark, [(1, f"{prose(3, 40)} {passage} {prose(32, 9)}"), (2, prose(7, 200) * 40)])
    leaks = []
    for block in (20_000, 2, 1):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", block)
        leaks.append(sorted(map(tuple, find_leaks(docs, items).collect())))
    assert leaks[0] == leaks[1] == leaks[2] and (1, 2) in {r[:2] for r in leaks[0]}


def test_edited_copies_of_repeated_and_related_items_are_found(spark):
    passage = prose(20, 50)
    texts = [prose(1, 59)] * 5 + [f"{passage} {prose(30 + i, 9)}" for i in range(5)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = documents(spark, [(1, edited(texts[0], 30)), (2, edited(texts[5], 25)), (3, prose(7, 200))])
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_leaks(docs, items).collect()}
    assert set(found) == {(1, i) for i in range(5)} | {(2, 5)}
    assert found[1, 0] == pytest.approx(50 / 60)


PAGE = (
    "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/x'>menu one</a></nav><div class='ad'>buy this now or never</div>"
    "<article><h1>Head &amp; line</h1><p>First   <b>bold</b>\n text.<p>A &lt;tag&gt;<br>here<form>mail me</form><aside>aside</aside><ul><li>item</li></ul>"
    "<div class='comments'>reader says</div></article><footer>&copy; us, all rights</footer></body></html>"
)


def test_main_text(spark):
    expected = "Head & line\nFirst bold text.\nA <tag> here\nitem"
    assert main_text(PAGE, Weights()) == expected
    pages = spark.createDataFrame([(1, PAGE, "u", "old"), (2, None, None, None), (None, "", "u", ""), (4, "<nav>only</nav>", "u", ""), (5, "plain words", "u", "")], "page_id long, html string, url string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r["page_id"] or 0, r["text"]) for r in got.collect()) == [(0, ""), (1, expected), (2, ""), (4, ""), (5, "plain words")]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["site no-sidebar", "layout right-sidebar", "share"])
def test_a_wrapper_named_like_a_side_part_keeps_its_text(wrapper):
    story, side = prose(1, 60), "<div class='sidebar'>" + prose(2, 20) + "</div>"
    for inner in (f"<article><p>{story}</p></article>", f"<main><p>{story}</p></main>", f"<p>{story}</p>"):
        assert main_text(f"<body><div class='{wrapper}'>{inner}{side}</div></body>", Weights()) == story
    # longer comments beside an article stay out
    assert main_text(f"<body><article>{story}</article><div class='comments'>{prose(3, 200)}</div></body>", Weights()) == story


@pytest.mark.parametrize("part", ["<nav>{}</nav>", "<div class='share'>{}</div>", "<select>{}</select>", "<svg></svg>{}"])
def test_tags_of_left_out_parts_part_nothing(part):
    inner = "<svg></svg>" * 120 if part.startswith("<svg") else "<option>x</option>" * 120
    page = f"<article><h1>Short head</h1>{part.format(inner)}<p>{prose(1, 60)}</p>{part.format(inner)}<p>The end.</p></article>"
    assert main_text(page, Weights()).split("\n") == ["Short head", prose(1, 60), "The end."]


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 13])
def test_loser_tree_merges(runs):
    rng = random.Random(runs)
    lists = [sorted(b"%03d" % rng.randrange(200) for _ in range(rng.choice([0, 1, 30]))) for _ in range(runs)]
    assert list(LoserTree([iter(x) for x in lists])) == sorted(x for one in lists for x in one)


def test_archives_round_trip_in_order(spark, scratch_dir):
    long = "é" * 60
    rows = [(i, f"https://www.Site{i % 7}.example.com/p/{i % 5}?q={i}#f", f"<p>{i}</p>" * 20) for i in range(300)]
    rows += [(900, "http://a.example", long), (901, None, long), (902, "not a url \n", "short"), (903, "http://[bad", "short"), (904, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = capture_history(write_archives(pages, scratch_dir).cache(), scratch_dir, captures_a_range=40).collect()
    by_id = {r["page_id"]: r for r in got}
    assert len(got) == len(rows) == len(by_id)
    for i, _, html in rows:
        data = (html or "").encode()
        assert (by_id[i]["payload_bytes"], by_id[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
    assert [(r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"] == [(901, 900)]
    keys = [r["url_key"] for r in sorted(got, key=lambda r: (r["range"], r["place"]))]
    assert keys == sorted(keys) and max(r["range"] for r in got) > 2
    assert url_key("https://www.Example.com/a?b=1#c") == "com,example)/a?b=1"


def test_odd_hosts_and_repeated_or_missing_ids_reach_the_index(spark):
    pages = spark.createDataFrame([(1, "http://a b/x", "p" * 200), (2, "http://a\xa0b c/ y", None), (3, None, "p" * 200), (3, "http://a b/x", "")], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    got = capture_history(write_archives(pages, folder), folder).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in got) == [(1, 200, "response"), (2, 0, "response"), (3, 0, "response"), (3, 200, "revisit")]
    assert all(" " not in r["url_key"] for r in got)


def test_cells_and_divisions_without_end_tags():
    cells = "<table>" + "".join(f"<td class=c{i}>word {i}" for i in range(20_000)) + "</table>"
    started = time.process_time()
    assert main_text(f"<body>{cells}<article>{prose(1, 50)}</article>", Weights()).endswith(prose(1, 50))
    assert main_text("<div id=x>" * 20_000 + prose(2, 50), Weights()) == prose(2, 50)
    assert time.process_time() - started < 20
