"""Find benchmark items in documents, though a few words differ.

Every window of a document's words gets a 64-bit SimHash. Windows are as long
as the items, rounded down to a few sizes; an item is looked up by its first
and by its last words. Four tables, one for each 16-bit quarter of the
fingerprints, hold the items' quarters and all values one bit away: two
fingerprints that differ in at most seven bits agree on a quarter up to one
bit, so every such pair is found. The exact weighted similarity of five-word
shingles then decides each candidate.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, chain, hash_words, shingles, text_blocks
from tidemark.llm.workspace import stored

SHINGLE_WORDS = 5
RADIUS = 7
SIZES = (1, 2, 3, 4, 5, 8, 12, 16, 24, 32, 48, 64, 96)
ITEMS_AT_ONCE = 20_000

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits over the words, for all 64 bits: eight
    numbers a word, each of eight one-byte counters. Counters may run over,
    but the difference of two entries at most 127 words apart is exact."""
    total = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
    for lane in range(8):
        np.cumsum((hashes >> np.uint64(lane)) & _ONES, out=total[lane, 1:])
    return total


def simhash(total: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice, size: int) -> np.ndarray:
    """Fingerprints of windows of ``size`` words: bit b is set if it is set in
    more than half of the words."""
    out = 0
    for lane in range(8):
        counts = total[lane, last] - total[lane, first] + _ONES * np.uint64(127 - size // 2)
        out = out | ((counts & _HIGH) >> np.uint64(7 - lane))
    return out


class _Tables:
    """The fingerprints of the items for one window size."""

    def __init__(self, prints: np.ndarray, item: np.ndarray, offset: np.ndarray):
        self.prints, self.item, self.offset = prints, item, offset
        flips = np.append(0, 1 << np.arange(16)).astype(np.int64)
        self.quarters = []
        for q in range(4):
            near = (((prints >> np.uint64(16 * q)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            begin = np.searchsorted(near[order], np.arange((1 << 16) + 1))
            self.quarters.append((np.diff(begin) > 0, begin, order // len(flips)))

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, entry) of all pairs within RADIUS bits."""
        found = []
        for q, (some, begin, entry) in enumerate(self.quarters):
            value = prints.view(np.uint16)[q::4]
            window = np.flatnonzero(some[value])
            at, n = begin[value[window]], begin[value[window].astype(np.int64) + 1] - begin[value[window]]
            window = np.repeat(window, n)
            which = entry[np.repeat(at - np.cumsum(n) + n, n) + np.arange(len(window))]
            near = np.bitwise_count(prints[window] ^ self.prints[which]) <= RADIUS
            found.append(window[near] * len(self.prints) + which[near])
        return np.divmod(np.unique(np.concatenate(found)), len(self.prints))


class ItemMatcher:
    """Finds the items, given as texts, in blocks of documents. ``shared`` says
    for each item how many different items hold one of its shingles, where more
    than this one do."""

    def __init__(self, texts: list[str], shared: list[dict[int, int]], similarity: float):
        self.similarity = similarity
        words = hash_words(pa.array(texts, pa.large_string()))
        self.words = [words.hashes[a:z] for a, z in zip(words.first[:-1], words.first[1:], strict=True)]
        self.shingles = [self._shingles(w) for w in self.words]
        # what many different items share says less about each of them
        self.weight = [{s: 1 / n for s, n in held.items()} for held in shared]
        # A shingle that the item doesn't hold, as an edit makes them, weighs as much as its own do on average.
        self.mean = [sum(self.weight[i].get(s, 1.0) * n for s, n in item.items()) / max(1, item.total()) for i, item in enumerate(self.shingles)]
        by_size: dict[int, list] = {}
        for i, w in enumerate(self.words):
            if len(w):
                size = max(s for s in SIZES if s <= len(w))
                by_size.setdefault(size, []).extend({(i, 0), (i, len(w) - size)})
        self.tables = {}
        for size, entries in by_size.items():
            prints = [simhash(bit_counts(self.words[i][o : o + size]), np.array([0]), np.array([size]), size)[0] for i, o in entries]
            self.tables[size] = _Tables(np.array(prints, np.uint64), *np.array(entries).T)

    @staticmethod
    def _shingles(words: np.ndarray) -> Counter:
        """Hashes of the runs of five words with their counts; a shorter text is one run."""
        return Counter(shingles(Words(words, np.array([0, len(words)])), SHINGLE_WORDS)[2].view(np.int64).tolist())

    def _similarity(self, item: int, window: np.ndarray) -> float:
        a, b = self.shingles[item], self._shingles(window)
        weight, mean = self.weight[item], self.mean[item]
        both = sum(weight.get(s, 1.0) * min(n, b[s]) for s, n in a.items() if s in b)
        other = sum((weight.get(s, 1.0) if s in a else mean) * n for s, n in b.items())
        return both / (mean * a.total() + other - both)

    def find(self, words: Words) -> list[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of each item in each text, at the place where it is most similar."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        total = bit_counts(words.hashes)
        n = len(words.hashes)
        for size, table in self.tables.items():
            if n < size:
                continue
            window, entry = table.find(simhash(total, slice(0, n - size + 1), slice(size, n + 1), size))
            text = np.searchsorted(words.first, window, side="right") - 1
            item = table.item[entry]
            places = {(t, i, max(w - o, words.first[t])) for t, i, w, o in zip(text.tolist(), item.tolist(), window.tolist(), table.offset[entry].tolist(), strict=True)}
            for t, i, at in places:
                found = self._similarity(i, words.hashes[at : min(at + len(self.words[i]), words.first[t + 1])])
                if found >= self.similarity and (found, -at) > best.get((t, i), (0.0, 0)):
                    best[t, i] = found, -at
        return [(t, i, s, int(-at - words.first[t])) for (t, i), (s, at) in sorted(best.items())]


def _with_shared_shingles(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, text, shared): ``shared`` lists the shingles of an item that
    other items hold as well, with the number of different items."""
    kind = items.schema[item_col].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                words = hash_words(texts)
                text, _, found = shingles(words, SHINGLE_WORDS)
                content = pa.array(chain(words.hashes, words.first[:-1], words.first[1:]).view(np.int64))
                held = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns, content, held], ["item", "text", "content", "held"])

    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    rows = stored(rows.mapInArrow(cut, f"item {kind}, text string, content long, held array<long>"), "items")
    held = rows.select("content", F.explode("held").alias("shingle")).distinct()
    often = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = held.join(often, "shingle").groupBy("content").agg(F.collect_list(F.struct("shingle", "n")).alias("shared"))
    return rows.join(shared, "content", "left").select("item", "text", "shared")


def _matchers(items: DataFrame, item_col: str, text_col: str, similarity: float):
    """A matcher, and the item ids, for each block of items."""
    rows, block = _with_shared_shingles(items, item_col, text_col).toLocalIterator(), []
    matcher = lambda: ([r["item"] for r in block], ItemMatcher([r["text"] for r in block], [dict(r["shared"] or []) for r in block], similarity))
    for row in rows:
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            yield matcher()
            block = []
    if block:
        yield matcher()


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(id, item, similarity, first_word) for each item that a document holds.

    Items are read in blocks, each of which is held against all documents.
    Items and documents without a word match nothing; an item of fewer than
    five words matches only itself. Repeated rows are reported as often as
    they occur. Without items or documents the result is empty."""
    kinds = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {items.schema[item_col].dataType.simpleString()}, similarity double, first_word long"
    out = docs.sparkSession.createDataFrame([], kinds)
    for names, matcher in _matchers(items, item_col, text_col, similarity):

        def find(batches, names=names, matcher=matcher):
            for batch in batches:
                rows = []
                for row, texts in text_blocks(batch.column(1)):
                    rows += [(row + t, names[i], s, at) for t, i, s, at in matcher.find(hash_words(texts))]
                at, name, score, first = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(name, item_type), pa.array(score, pa.float64()), pa.array(first, pa.int64())],
                    [id_col, item_col, "similarity", "first_word"],
                )

        item_type = pa.string() if isinstance(next((x for x in names if x is not None), 0), str) else pa.int64()
        out = out.union(docs.select(id_col, text_col).mapInArrow(find, kinds))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold an item; all columns stay."""
    out, at = docs, docs.columns.index(text_col)
    for _, matcher in _matchers(items, item_col, text_col, similarity):

        def clean(batches, matcher=matcher):
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for row, texts in text_blocks(batch.column(at)):
                    for found in matcher.find(hash_words(texts)):
                        keep[row + found[0]] = False
                yield batch.filter(pa.array(keep))

        out = out.mapInArrow(clean, docs.schema)
    return out
