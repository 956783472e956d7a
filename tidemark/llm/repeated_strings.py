"""Remove every string of 200 bytes or more that occurs twice.

All 200-byte windows of a text fall into segments: neighbours whose smallest
50-byte hash, the anchor, is the same one. Equal windows have equal anchors, so
a window can only repeat within the segments of one anchor.

1. Segments that are equal as a whole repeat in all their windows.
2. For the other segments of a repeated anchor, which repeat in part, the
   Burrows-Wheeler transform of their bytes tells the repeated windows: common
   prefixes of neighbouring suffixes are derived by increasing length, one
   backward step for all intervals at once, up to 200. What is then still
   undecided has a common prefix of at least 200 bytes.
3. Where thousands of different segments share an anchor (a line that many
   documents hold), their single windows are compared by hash instead, which
   spreads them over all tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import BLOCK_BYTES, SEED, chain, text_blocks, text_bytes
from tidemark.llm.workspace import stored

LENGTH, ANCHOR = 200, 50
STEPS = LENGTH - ANCHOR + 1
# Segments of one anchor beyond which windows are compared by hash; bytes that one transform takes.
MANY, TRANSFORM_BYTES = 2000, 1 << 18

_VALUES = np.random.default_rng(SEED + 1).integers(1, 1 << 63, (2, 256), dtype=np.uint64) | np.uint64(1)


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, anchor hash, segment hash) of a block of texts."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(data) - ANCHOR + 1)
    grams = chain(_VALUES[0][data], at, at + ANCHOR)
    # the smallest hash of each window, the first of equal ones: the high half of the hash with its place
    order = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    rows = np.pad(order, (0, -len(order) % STEPS), constant_values=np.uint64((1 << 64) - 1)).reshape(-1, STEPS)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[STEPS - 1 : STEPS - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    size = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(size)), size)
    window = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + offsets[:-1][text]
    anchor = anchor[window]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(text)])
    count = np.diff(np.append(new, len(text)))
    first, text = window[new], text[new]
    whole = chain(_VALUES[1][data], first, first + count - 1 + LENGTH)
    return text, first - offsets[text], count, grams[anchor[new]], whole


def _find(batches):
    """A row for each segment. ``anchor`` is null where the task has seen an
    equal segment: that settles it."""
    for batch in batches:
        for row, texts in text_blocks(batch.column(2)):
            data, offsets = text_bytes(texts)
            step = 4 * BLOCK_BYTES
            for begin in range(0, max(1, len(data)), step) if len(texts) == 1 else (0,):
                part = data[begin : begin + step + LENGTH - 1] if len(texts) == 1 else data
                text, first, count, anchor, whole = _segments(part, offsets if len(texts) > 1 else np.array([0, len(part)]))
                order = np.lexsort((whole, anchor))
                same = (anchor[order[1:]] == anchor[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]])
                again, repeated = np.zeros(len(text), bool), np.zeros(len(text), bool)
                again[order[1:]] = repeated[order[1:]] = same
                repeated[order[:-1]] |= same
                ids, marks = (batch.column(i).take(pa.array(text + row)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64), mask=again), pa.array(whole.view(np.int64)), ids, marks, pa.array(((first + begin) << 8) | (count - 1)), pa.array(repeated)],
                    ["anchor", "whole", "id", "mark", "at", "repeated"],
                )


def _compare_whole(batches):
    """Of segments sorted by anchor and content: those that repeat, and one of
    each content (``one``) of an anchor that more than one row has."""

    def judge(batch: pa.RecordBatch, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
        settled = batch.column(0).is_null().to_numpy(zero_copy_only=False)
        anchor, whole = batch.column(0).fill_null(0).to_numpy(), batch.column(1).to_numpy()
        link = lambda a, b: a is not None and b is not None and a[0] == b[0] and a[0] is not None
        same_anchor = (anchor[1:] == anchor[:-1]) & ~settled[1:] & ~settled[:-1]
        same = same_anchor & (whole[1:] == whole[:-1])
        first, last = (batch.column(0)[0].as_py(), whole[0]), (batch.column(0)[-1].as_py(), whole[-1])
        a0, a1 = link(before, first), link(last, after)
        s0, s1 = a0 and before[1] == first[1], a1 and after[1] == last[1]
        up, down = np.append(s0, same), np.append(same, s1)
        repeated = batch.column(5).to_numpy(zero_copy_only=False) | up | down | settled
        one = ~up & ~settled & (np.append(a0, same_anchor) | np.append(same_anchor, a1))
        out = pa.RecordBatch.from_arrays([*batch.columns[:5][:1], *batch.columns[2:5], pa.array(repeated), pa.array(one)], ["anchor", "id", "mark", "at", "repeated", "one"])
        return out.filter(pa.array(repeated | one))

    held, before = None, None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield judge(held, before, (batch.column(0)[0].as_py(), batch.column(1)[0].as_py()))
                before = held.column(0)[-1].as_py(), held.column(1)[-1].as_py()
            held = batch
    if held is not None:
        yield judge(held, before, None)


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text``, whose values are small. Each round
    sorts by twice as many characters, and only those that are still equal."""
    n, bits = len(text), int(text.max()).bit_length()
    step = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = (key << bits) | np.roll(text, -k)
    order = np.argsort(key)
    slots, rank, rows = np.arange(n), np.empty(n, np.int64), order
    key = key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[rows] = slots[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        equal = ~(new & np.append(new[1:], True))
        slots, rows = slots[equal], rows[equal]
        if not len(rows):
            return order
        key = rank[rows] * n + rank[(rows + step) % n]
        sort = np.argsort(key)
        rows, key = rows[sort], key[sort]
        order[slots] = rows
        step *= 2


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, the places at which a string of ``length`` bytes begins
    that begins at another place of these pieces too."""
    n = len(pieces)
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes) - 1
    text = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.int64) + n
    text[ends] = np.arange(n)  # each piece ends in a character of its own
    order = _suffix_array(text)
    bwt = text[order - 1]
    # suffix j begins with a character c, and its rest is suffix rest[j]
    rest = np.argsort(bwt, kind="stable").astype(np.int32)
    known = np.append(True, bwt[rest[1:]] != bwt[rest[:-1]])  # common prefix with the suffix before: 0
    open_ = np.flatnonzero(~known)
    # most suffixes and the one before have rests that are neighbours too: there, one place tells
    side = rest[open_] == rest[open_ - 1] + 1
    beside, apart = open_[side], open_[~side]
    for _ in range(1, length):
        # one character more in front: suffixes part where, between their rests, shorter ones part
        parted = np.cumsum(known, dtype=np.int32)
        now = beside[known[rest[beside]]], apart[parted[rest[apart]] > parted[rest[apart - 1]]]
        if not len(now[0]) + len(now[1]):
            break
        known[now[0]] = known[now[1]] = True
        beside, apart = beside[~known[beside]], apart[~known[apart]]
    open_ = np.flatnonzero(~known)
    starts = np.sort(np.unique(np.concatenate([order[open_], order[open_ - 1]])))
    piece = np.searchsorted(ends, starts)
    at = starts - (ends - sizes + 1)[piece]
    return np.split(at, np.searchsorted(piece, np.arange(1, n)))


def _ranges(starts: np.ndarray) -> np.ndarray:
    """Runs of neighbouring places as (first << 8) | (places - 1), of at most 256 places each."""
    if not len(starts):
        return starts
    new = np.append(True, np.diff(starts) != 1)
    run = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    first = np.flatnonzero(run % 256 == 0)
    return (starts[first] << 8) | (np.diff(np.append(first, len(starts))) - 1)


def _transform(batches):
    """Segments sorted by anchor go into transforms with all others of their anchor."""

    def solve(rows: list) -> pa.RecordBatch:
        out = ([], [], [])
        if rows:
            for (_, id_, mark, at, repeated, _), starts in zip(rows, repeated_starts([r[5] for r in rows]), strict=True):
                if not repeated:
                    found = _ranges(starts + (at >> 8))
                    for values, value in zip(out, (id_, mark), strict=False):
                        values.extend([value] * len(found))
                    out[2].extend(found.tolist())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["id", "mark", "at"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > TRANSFORM_BYTES and row[0] != rows[-1][0]:
                yield solve(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[5])
    yield solve(rows)


def _windows(batches):
    """A row for each single window of a segment, as in ``_find``."""
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        digests, place = [], []
        for i, (_, _, _, at, _, piece) in enumerate(rows):
            for k in range((at & 255) + 1):
                digests.append(hashlib.blake2b(piece[k : k + LENGTH], digest_size=16).digest())
                place.append((i, ((at >> 8) + k) << 8))
        keys = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        same = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
        again, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        again[order[1:]] = repeated[order[1:]] = same
        repeated[order[:-1]] |= same
        owner = pa.array([p[0] for p in place], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0], mask=again), pa.array(keys[:, 1]), batch.column(1).take(owner), batch.column(2).take(owner), pa.array([p[1] for p in place], pa.int64()), pa.array(repeated)],
            ["anchor", "whole", "id", "mark", "at", "repeated"],
        )


def _pieces(batches):
    """The bytes of the listed segments."""
    for batch in batches:
        out = []
        for text, segments in zip(batch.column(2).cast(pa.large_binary()).to_pylist(), batch.column(3).to_pylist(), strict=True):
            out.append([text[s["at"] >> 8 : (s["at"] >> 8) + (s["at"] & 255) + LENGTH] for s in segments])
        owner = pa.array(np.repeat(np.arange(len(out)), [len(x) for x in out]))
        flat = batch.column(3).flatten()
        yield pa.RecordBatch.from_arrays(
            [pc.struct_field(flat, "anchor"), batch.column(0).take(owner), batch.column(1).take(owner), pc.struct_field(flat, "at"), pc.struct_field(flat, "repeated"), pa.array([p for x in out for p in x], pa.binary()), pc.struct_field(flat, "many")],
            ["anchor", "id", "mark", "at", "repeated", "piece", "many"],
        )


def _remove(batches):
    """What is left of each text without the windows' bytes."""
    for batch in batches:
        out = []
        for text, places in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text = text or b""
            kept, end, removed, spans = [], 0, 0, 0
            last = -1
            for at in sorted(places or ()):
                a, z = at >> 8, (at >> 8) + (at & 255) + LENGTH
                if a > last:
                    kept.append(text[end:a])
                    spans += 1
                removed += max(0, z - max(a, last))
                last = end = max(last, z)
            kept.append(text[end:])
            out.append((len(text), removed, spans, b"".join(kept)))
        sizes, removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(digests, pa.string()), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


_SEGMENT = "anchor long, whole long, id long, mark long, at long, repeated boolean"
_JUDGED = "anchor long, id long, mark long, at long, repeated boolean, one boolean"


def _judge(segments: DataFrame) -> DataFrame:
    spread = F.coalesce("anchor", F.xxhash64("id", "at"))
    return segments.repartition(spread).sortWithinPartitions("anchor", "whole").mapInArrow(_compare_whole, _JUDGED)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row.

    ``kept`` is the text's UTF-8 bytes without each byte of a 200-byte string
    that begins anywhere else too, in the same text or in another; the first
    occurrence goes as well. ``n_spans`` counts the runs of removed bytes.
    Repeated rows repeat each other. A null text counts as empty, and texts
    under 200 bytes stay whole. Other columns are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).cast("string").alias("text"))
    judged = stored(_judge(rows.mapInArrow(_find, _SEGMENT)), "segments")

    ones = judged.where("one").drop("one")
    anchors = ones.groupBy("anchor").agg(F.count("*").alias("n"), F.min("repeated").alias("all")).where("n > 1 and not all")
    open_ = ones.join(anchors, "anchor").select("id", "mark", F.struct("anchor", "at", "repeated", (F.col("n") > MANY).alias("many")).alias("s"))
    open_ = open_.groupBy(F.col("id").alias("id_"), F.col("mark").alias("mark_")).agg(F.collect_list("s").alias("segments"))
    same = rows["id"].eqNullSafe(F.col("id_")) & (rows["mark"] == F.col("mark_"))
    texts = rows.join(open_, same).dropDuplicates(["id", "mark"]).select("id", "mark", "text", "segments")
    piece = "anchor long, id long, mark long, at long, repeated boolean, piece binary"
    pieces = stored(texts.mapInArrow(_pieces, piece + ", many boolean"), "pieces")
    parted = pieces.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_transform, "id long, mark long, at long")
    single = _judge(pieces.where("many").drop("many").mapInArrow(_windows, _SEGMENT)).where("repeated")

    found = judged.where("repeated").select("id", "mark", "at").union(parted).union(single.select("id", "mark", "at"))
    found = found.groupBy(F.col("id").alias("id_"), F.col("mark").alias("mark_")).agg(F.collect_list("at").alias("places"))
    out = rows.join(found, same, "left").select("id", "text", "places")
    out = out.mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out.withColumnRenamed("id", id_col)
