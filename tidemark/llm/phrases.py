"""Fixed phrases: runs of words that occur together more than their parts do.

Phrases are counted by length: words first, then pairs, and so on. A phrase is
counted only if all shorter phrases in it are frequent, since no phrase is
frequent if it holds a rare one. Counts go by a 64-bit hash of the words, so the
words themselves are not moved about. Among a billion different phrases, the
chance that a given one shares its hash with another is one in 18 billion.

A last pass over the texts finds the words of the frequent phrases. Most phrases
stand in many texts, and one is enough. So texts are dealt into groups, each half
as large as the one before, and a phrase is read only from the texts of the last
group in which it occurs, which are one or two as a rule.

What is frequent is looked up in tables in which phrases share places. A shared
place can only make a rare phrase look frequent for a while, never the reverse.
The tables grow with the number of frequent phrases, so that few places are shared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import hash_slices, mix, text_blocks, text_bytes
from tidemark.llm.workspace import stored

TABLE_BITS = 24
# A table of this many bits takes 32 MB in each task.
MOST_TABLE_BITS = 28
# Texts are in group 0 to GROUP_BITS, by the zeros at the end of a hash. Below 64, as groups take six bits of a place.
GROUP_BITS = 32
# Runs of words that a task gathers before it counts them.
GROUP_SUFFIXES = 4_000_000
# Different phrases that a task gathers before it hands them on.
SUFFIXES_AT_ONCE = 400_000

_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\x0a\x0b\x0c\x0d", np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class _Block:
    """Words of some texts: their bytes with one space between two words, where
    each begins and ends, its hash, the words left in its piece of text, and the
    group of its text."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    left: np.ndarray
    group: np.ndarray


def split_words(texts: pa.Array, seed: int) -> _Block:
    """Words between white space, in pieces between punctuation marks. A-Z are
    lower-cased. ``seed`` goes into the hashes."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~(_BREAK[data] | _SPACE[data])
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[:-1][np.diff(offsets) > 0]
    begins[cut] = inside[cut]
    ends[cut[cut > 0] - 1] = inside[cut[cut > 0] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = mix(hash_slices(data, starts, stops) ^ np.uint64(seed))
    # a piece ends with its text and at each mark
    text = np.searchsorted(offsets, starts, side="right")
    breaks = np.cumsum(_BREAK[data], dtype=np.int64)[starts] + text
    end = np.searchsorted(breaks, breaks, side="right")
    lengths = stops - starts
    words = np.full(int(lengths.sum()) + len(starts), 32, dtype=np.uint8)
    to = np.cumsum(lengths + 1) - lengths - 1
    within = np.repeat(to - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
    words[within] = data[inside]
    return _Block(words.tobytes(), to, to + lengths, hashes, end - np.arange(len(starts)), _groups(hashes, text))


def _groups(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Group of each word's text. It depends on the words of the text alone, so
    every pass over the texts finds the same."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(first):
        return np.zeros(0, np.int8)
    bits = mix(np.add.reduceat(hashes, first)) | np.uint64(1 << GROUP_BITS)
    group = (np.frexp(bits & (~bits + np.uint64(1)))[1] - 1).astype(np.int8)
    return np.repeat(group, np.diff(first, append=len(text)))


@dataclass
class _Places:
    """Table with a bit for each place, set where a phrase is frequent."""

    frequent: np.ndarray
    bits: int

    def holds(self, hashes: np.ndarray, group: np.ndarray | int = 0) -> np.ndarray:
        place = (hashes >> np.uint64(64 - self.bits)).astype(np.int64) ^ (np.asarray(group, np.int64) << (self.bits - 6))
        return (self.frequent[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


@dataclass
class _Counts:
    """Frequent phrases of one length: (run, count, last_group), by their hash,
    and the table of their places."""

    rows: DataFrame
    places: _Places


def _places(counts: DataFrame, group: Column) -> _Places:
    """Table of the phrases in ``counts``, each in its ``group``."""
    bits = min(max(TABLE_BITS, (32 * counts.count()).bit_length()), MOST_TABLE_BITS)
    place = F.shiftrightunsigned("run", 64 - bits).bitwiseXOR(F.shiftleft(group.cast("long"), bits - 6))
    # 64 places a row, so the driver gets a quarter of a byte for each place at most
    packed = counts.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
    frequent = np.zeros(1 << (bits - 6), np.int64)
    frequent[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    return _Places(frequent.view(np.uint8), bits)


def _frequent_runs(block: _Block, tables: list[_Places], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, hash) of the runs of 1 to ``size`` words that can be
    frequent, by ``tables`` and by the runs of one word less in them."""
    at, runs = np.arange(len(block.hashes)), block.hashes
    for k in range(1, size + 1):
        if k > 1:
            good = np.zeros(len(block.hashes) + 1, dtype=bool)
            good[at] = True
            both = good[at + 1] & (block.left[at] >= k)
            at = at[both]
            runs = mix(runs[both] * np.uint64(0x9E3779B97F4A7C15) + block.hashes[at + k - 1])
        if k <= len(tables):
            held = tables[k - 1].holds(runs)
            at, runs = at[held], runs[held]
        yield at, runs


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Array]]:
    """(language, hash seed, texts) for each language and block of texts."""
    names = batch.column(0)
    for name in pc.unique(names).to_pylist():
        seed = int(hash_slices(np.frombuffer(b"x" + name.encode(), np.uint8), np.array([0]), np.array([1 + len(name.encode())]))[0])
        for _, texts in text_blocks(batch.column(1).filter(pc.equal(names, name))):
            yield name, seed, texts


def _count_places(rows: DataFrame, shorter: list[_Counts], least: int) -> _Counts:
    """Count the runs of one word more than in ``shorter``."""
    tables, size = [c.places for c in shorter], len(shorter) + 1

    def counted(runs: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(runs)
        runs = runs[order]
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        columns = runs[first].view(np.int64), np.diff(first, append=len(runs)), np.maximum.reduceat(group[order], first)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "count", "last_group"])

    def count(batches):
        found, held = [], 0
        for batch in batches:
            for _, seed, texts in _by_language(batch):
                block = split_words(texts, seed)
                *_, (at, runs) = _frequent_runs(block, tables, size)
                found.append((runs, block.group[at]))
                held += len(runs)
                if held > GROUP_SUFFIXES:
                    yield counted(*map(np.concatenate, zip(*found, strict=True)))
                    found, held = [], 0
        if held:
            yield counted(*map(np.concatenate, zip(*found, strict=True)))

    counts = rows.mapInArrow(count, "run long, count long, last_group byte").groupBy("run").agg(F.sum("count").alias("count"), F.max("last_group").alias("last_group"))
    counts = stored(counts.where(F.col("count") >= least), "phrase-counts")
    return _Counts(counts, _places(counts, F.lit(0)))


def _suffixes(rows: DataFrame, counts: list[_Counts], most_words: int) -> DataFrame:
    """(run, lang, phrase, words, n): suffixes of the texts, cut to frequent
    phrases, with their hash. A few may be rare, and a few come more than once.
    The empty phrase has the number of words in ``n``; for others it is 0."""
    tables = [c.places for c in counts]
    wanted = _places(reduce(DataFrame.unionByName, [c.rows for c in counts]), F.col("last_group"))

    def find(batches):
        found: dict[int, tuple] = {}
        words: Counter = Counter()

        def hand_on(rows: list[tuple]):
            kinds = {"run": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()}
            for i in range(0, len(rows), 50_000):
                columns = zip(*rows[i : i + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

        for batch in batches:
            for lang, seed, texts in _by_language(batch):
                block = split_words(texts, seed)
                words[lang] += len(block.hashes)
                for k, (at, runs) in enumerate(_frequent_runs(block, tables, most_words), 1):
                    here = wanted.holds(runs, block.group[at])
                    runs, first = np.unique(runs[here].view(np.int64), return_index=True)
                    at = at[here][first]
                    for run, a, z in zip(runs.tolist(), block.starts[at].tolist(), block.stops[at + k - 1].tolist(), strict=True):
                        found[run] = (run, lang, block.data[a:z], k, 0)
                if len(found) > SUFFIXES_AT_ONCE:
                    yield from hand_on(list(found.values()))
                    found.clear()
        yield from hand_on([*found.values(), *((None, lang, b"", 0, n) for lang, n in words.items() if n)])

    return rows.mapInArrow(find, "run long, lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_words: int = 4, least: int = 30) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``most_words`` words
    that occurs ``least`` times or more in the texts of its language. The empty
    phrase has the number of all words. A null language is ``und``."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts: list[_Counts] = []
    for _ in range(most_words):
        counts.append(_count_places(rows, counts, least))
    phrases = _suffixes(rows, counts, most_words).groupBy("run", "lang", "phrase", "words").agg(F.sum("n").alias("n"))
    phrases = phrases.join(reduce(DataFrame.unionByName, [c.rows for c in counts]), "run", "left")
    return phrases.select("lang", "phrase", "words", F.coalesce("count", "n").alias("n")).where("n > 0")


def _part(first: Column | int, count: Column | int) -> Column:
    """Words ``first`` to ``first + count - 1``, from 1, of the phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_words: int = 4, least: int = 30, cover_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more of each language: lang, rank,
    phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and behind a cut,
    and ``n`` all words. The score is 2,000,000 a / (l + r), rounded down, at the
    cut where it is lowest, the first of several. A phrase is left out if a longer
    one holds it and occurs ``cover_percent`` as often. Ties go by count, then by
    phrase. Texts without a phrase, and empty tables, give no rows."""
    counts = stored(phrase_counts(docs, lang_col, text_col, most_words, least), "phrases")
    phrases = counts.where("words > 1")
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> struct(i, m))))")
    held = phrases.where("words > 2").select("lang", "phrase", "n", F.explode(inner).alias("at"))
    held = held.select("lang", _part(F.col("at.i"), F.col("at.m")).alias("phrase"), F.col("n").alias("longer"))
    kept = phrases.select("lang", "phrase", "words", "n", F.lit(0).cast("long").alias("longer")).unionByName(held.withColumn("words", F.lit(None).cast("int")).withColumn("n", F.lit(None).cast("long")), True)
    kept = kept.groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.max("n").alias("a"), F.max("longer").alias("longer"))
    kept = kept.where(100 * F.col("longer").cast("decimal(20,0)") < cover_percent * F.col("a").cast("decimal(20,0)"))
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words")).alias("rest"))
    of = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("at"))
    scored = lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each share of the phrases first, so that no task gets all phrases of a language
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    scored = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(of("_all", "n").where("_all = ''").drop("_all"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
