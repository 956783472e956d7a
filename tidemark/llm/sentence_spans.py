"""Remove passages that repeat, by runs of consecutive sentences.

Each run of consecutive sentences, at least three and at least 25 words, has
a hash. Of equal runs, the first in the order of document and place stays; the
sentences of all others go. A sentence ends at a full stop, a question or
exclamation mark, or a line end. Text that has none of these for long counts as
several sentences, cut after words that a checksum picks, so that a passage in
it is cut alike wherever it lies.

A task settles repeats among its own rows and passes on one row for each run,
so a passage that a large part of all documents share makes no large group.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import BLOCK_BYTES, chain, hash_words, text_blocks

RUN, LEAST_WORDS = 3, 25
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
# Spaces from which a sentence is cut within; one word in so many ends a part of it.
LONG, WORDS_PER_CUT, MOST_WORDS = 30, 5, 16
WORD, MARKS = re.compile(r"\S+\s*"), re.compile(r"[\W_]+")


def sentences(text: str) -> list[str]:
    """The text in pieces; joined, they are the text."""
    return [part for s in SENTENCE.findall(text) if s for part in (_parts(s) if s.count(" ") >= LONG else (s,))]


def _parts(sentence: str) -> list[str]:
    """A long sentence, cut after the words that the checksum of their letters
    picks, and after MOST_WORDS words without one."""
    parts, begin, n = [], 0, 0
    for word in WORD.finditer(sentence):
        n += 1
        if n == MOST_WORDS or crc32(MARKS.sub("", word[0]).lower().encode()) % WORDS_PER_CUT == 0:
            parts.append(sentence[begin : word.end()])
            begin, n = word.end(), 0
    return [*parts, sentence[begin:]] if begin < len(sentence) else parts


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, hash) of every run: from each sentence with a word, as
    many as make RUN sentences and LEAST_WORDS words, and from the last of these
    sentences also all up to the end of the text. The place holds the numbers of
    the first and the last sentence, in 32 bits each."""
    parts = [sentences(t) for t in texts.to_pylist()]
    words = hash_words(pa.array([s for p in parts for s in p], pa.large_string()))
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    full = np.flatnonzero(np.diff(words.first))
    hashes = chain(words.hashes, words.first[full], words.first[full + 1])
    owner, number, before = owner[full], number[full], words.first[full]
    end = np.maximum(np.arange(len(full)) + RUN, np.searchsorted(words.first[full + 1], before + LEAST_WORDS) + 1)
    stop = np.searchsorted(owner, owner, side="right")
    first = np.flatnonzero(end <= stop)
    last = first[np.append(owner[first][1:] != owner[first][:-1], True)[: len(first)]]
    last = last[end[last] < stop[last]]
    runs = np.append(chain(hashes, first, end[first]), chain(hashes, last, stop[last]))
    first, end = np.append(first, last), np.append(end[first], stop[last])
    return owner[first], (number[first] << 32) | number[end - 1], runs


def _find(batches):
    """A row for each run: (run, id, mark, at); ``run`` is null where the same
    task has seen the run earlier in the order, which settles it."""
    for batch in batches:
        for row, texts in text_blocks(batch.column(2), 8 * BLOCK_BYTES):
            text, at, run = _runs(texts)
            ids, marks = (batch.column(i).slice(row, len(texts)).take(pa.array(text)) for i in (0, 1))
            place = np.rec.fromarrays([ids.fill_null(-(1 << 63)).to_numpy(), marks.to_numpy(), at])
            order = np.lexsort((place.f2, place.f1, place.f0, run))
            again = np.zeros(len(run), dtype=bool)
            again[order] = _not_first(run[order], place[order])
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64), mask=again), ids, marks, pa.array(at)], ["run", "id", "mark", "at"])


def _not_first(run: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of sorted rows, those at another place than the first row of their run."""
    new = np.append(True, run[1:] != run[:-1])[: len(run)]
    return place != place[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))]


def _later(batches):
    """The rows, sorted by run, id, mark and place, without the first of each run."""
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        settled = batch.column(0).is_null().to_numpy(zero_copy_only=False)
        run = batch.column(0).fill_null(0).to_numpy()
        place = np.rec.fromarrays([batch.column(1).fill_null(-(1 << 63)).to_numpy(), batch.column(2).to_numpy(), batch.column(3).to_numpy()])
        again = _not_first(run, place)
        if first is not None and not settled[0]:  # the run of the last batch may go on
            same = run == first[0]
            again[same] = place[same] != first[1]
        begin = int(np.searchsorted(run[~settled], run[-1])) + int(settled.sum())
        if not settled[-1] and (first is None or first[0] != run[-1]):
            first = run[-1], place[begin]
        yield pa.RecordBatch.from_arrays(batch.columns[1:], ["id", "mark", "at"]).filter(pa.array(again | settled))


def _cut(batches):
    for batch in batches:
        texts, counts, removed = batch.column(1).to_pylist(), [], []
        for i, places in enumerate(batch.column(2).to_pylist()):
            parts = sentences(texts[i] or "")
            gone = {k for at in places or () for k in range(at >> 32, (at & 0xFFFFFFFF) + 1)}
            if gone:
                texts[i] = "".join(s for k, s in enumerate(parts) if k not in gone)
            counts.append(len(parts))
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["id", "text", "n_sentences", "n_removed"])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_sentences, n_removed) of every row: the text without the
    sentences of repeated runs.

    Documents are ordered by id, null first. Rows that are equal in id and
    text count as one document and are treated alike. A null text stays null;
    texts of fewer than three sentences or 25 words hold no run and stay
    whole. Other columns are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_find, "run long, id long, mark long, at long")
    # settled rows go anywhere
    found = found.repartition(F.coalesce("run", F.xxhash64("id", "at"))).sortWithinPartitions("run", "id", "mark", "at")
    later = found.mapInArrow(_later, "id long, mark long, at long")
    places = later.groupBy(F.col("id").alias("id_"), F.col("mark").alias("mark_")).agg(F.collect_set("at").alias("places"))
    joined = rows.join(places, rows["id"].eqNullSafe(places["id_"]) & (rows["mark"] == places["mark_"]), "left")
    cut = joined.select("id", "text", "places").mapInArrow(_cut, "id long, text string, n_sentences long, n_removed long")
    return cut.withColumnsRenamed({"id": id_col, "text": text_col})
