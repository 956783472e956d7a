"""Near-duplicate groups by consistent weighted sampling.

Each text is a set of five-word shingles, each weighted by its count in the
text times the mean inverse document frequency of its words. Improved
consistent weighted sampling draws shingles so that two texts draw the same
one with a probability equal to their weighted Jaccard similarity. Texts that
agree on a whole band of draws become candidates, and the exact weighted
Jaccard similarity decides each pair. A group is a connected component of the
pairs that pass.

Large groups stay cheap: equal texts count once, and within a large bucket a
text is at first compared with one or two leading texts only. Once the links to
the leaders have formed groups, a second pass sets the texts outside a bucket's
largest group against all texts of the bucket, by matrix products, and reports
one link for each group that a text belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.workspace import stored
from tidemark.llm.words import SEED, Words, hash_words, mix, shingles, text_blocks

SHINGLE_WORDS = 5
BANDS, DRAWS_PER_BAND = 9, 3
DRAWS = BANDS * DRAWS_PER_BAND
WORD_SLOTS = 1 << 16
BLOCK_TEXTS = 1 << 12
# Buckets of more texts are dealt into parts; up to the second size all pairs are looked at.
BUCKET_PART, SMALL_BUCKET = 2048, 64
# Share of equal draws from which a pair is compared, and from which a text follows a leader.
WORTH_COMPARING, FOLLOWS = 0.55, 0.75
# Texts and bytes of text in each side of a block of the second pass, and shingles in one matrix.
BLOCK_SIDE, SIDE_BYTES, COLUMNS = 512, 1 << 24, 2048
# Pairs handed on at once.
PAIRS_AT_ONCE = 1 << 14

_random = np.random.default_rng(SEED)
_SCALE = _random.gamma(2.0, 1.0, (DRAWS, 1 << 14)).astype(np.float32)
_SHIFT = _random.random((DRAWS, 1 << 14), dtype=np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, (DRAWS, 1 << 14))).astype(np.float32)
_STREAM = _random.integers(1, 1 << 63, DRAWS, dtype=np.uint64) | np.uint64(1)


def _blocks(column: pa.Array) -> Iterator[tuple[int, pa.Array, Words]]:
    for row, texts in text_blocks(column):
        for i in range(0, len(texts), BLOCK_TEXTS):
            part = texts.slice(i, BLOCK_TEXTS)
            yield row + i, part, hash_words(part)


def word_rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency over all texts by word slot (a hash of the
    word), in quarters. The number of slots is fixed, so the table stays small
    at any corpus size; rare words that share a slot look slightly less rare."""

    def count(batches):
        total, texts = np.zeros(WORD_SLOTS, np.int64), 0
        for batch in batches:
            for _, _, words in _blocks(batch.column(0)):
                slot = words.hashes & np.uint64(WORD_SLOTS - 1)
                seen = np.unique((words.text_of().astype(np.uint64) << np.uint64(16)) | slot)
                total += np.bincount((seen & np.uint64(WORD_SLOTS - 1)).astype(np.int64), minlength=WORD_SLOTS)
                texts += words.texts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], ["slot", "n"])

    rows = docs.select(text_col).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts, texts = np.zeros(WORD_SLOTS), 0
    for slot, n in rows:
        if slot < 0:
            texts = n
        else:
            counts[slot] = n
    return np.clip(np.rint(4 * (1 + np.log((texts + 1) / (counts + 1)))), 1, 63).astype(np.uint8)


def weighted_shingles(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of the distinct shingles of a block, by text.
    A shingle carries its mean word rarity in its last six bits."""
    text, first, hashes = shingles(words, SHINGLE_WORDS)
    rare = np.append(np.cumsum(np.append(0, rarity[words.hashes & np.uint64(WORD_SLOTS - 1)])), 0)
    stop = np.minimum(first + SHINGLE_WORDS, words.first[1:][text])
    mean = np.rint((rare[stop] - rare[first]) / np.maximum(stop - first, 1)).astype(np.uint64)
    key = (text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(18) << np.uint64(6)) | mean
    key.sort()
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(key)))
    key = key[new]
    weight = count * (key & np.uint64(63)).astype(np.float64) / 4
    return (key >> np.uint64(52)).astype(np.int64), key & np.uint64((1 << 52) - 1), weight


def draws(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The consistent weighted samples of each text: texts x DRAWS values; two
    values are equal where the same shingle was drawn at the same weight level."""
    out = np.zeros((texts, DRAWS), dtype=np.uint64)
    if not len(text):
        return out
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    counts = np.diff(np.append(begin, len(text)))
    log_w, own = np.log(weight).astype(np.float32), mix(shingle)
    for k in range(DRAWS):
        at = (own * _STREAM[k]) >> np.uint64(50)
        r, beta = _SCALE[k][at], _SHIFT[k][at]
        level = np.floor(log_w / r + beta)
        log_a = _LOG_C[k][at] - r * (level - beta + 1)
        least = np.flatnonzero(log_a == np.repeat(np.minimum.reduceat(log_a, begin), counts))
        drawn = mix((own[least] ^ _STREAM[k]) + level[least].astype(np.int64).astype(np.uint64))
        # equal minima are rare; the smallest value decides
        who = text[least]
        first = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
        out[who[first], k] = np.minimum.reduceat(drawn, first)
    return out


def _signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(id, content, bands, draws) of every text; ``content`` is a digest of
    its words, null if it has none."""

    def sign(batches):
        for batch in batches:
            for row, texts, words in _blocks(batch.column(1)):
                drawn = draws(*weighted_shingles(words, rarity), words.texts)
                bands = np.zeros((words.texts, BANDS), dtype=np.uint64)
                for b in range(BANDS):
                    for k in range(b * DRAWS_PER_BAND, (b + 1) * DRAWS_PER_BAND):
                        bands[:, b] = mix(bands[:, b] + drawn[:, k] + np.uint64(b + 1))
                content = [
                    hashlib.blake2b(words.hashes[a:z].tobytes(), digest_size=16).digest() if z > a else None
                    for a, z in zip(words.first[:-1], words.first[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        batch.column(2).slice(row, len(texts)),
                        pa.array(content, pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel())),
                        pa.array([x.tobytes() for x in (drawn & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary()),
                    ],
                    ["id", "mark", "content", "bands", "draws"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "mark").mapInArrow(sign, f"id {kind}, mark long, content binary, bands array<long>, draws binary")


def _compare_in_buckets(buckets: DataFrame) -> DataFrame:
    """(band, a, b) pairs worth comparing among the texts of each (band, part).
    Where a part holds two blocks, only texts of different blocks are paired.

    The texts lead in the order of their centrality, the mean share of draws
    that they have in common with the bucket: the original of many edited
    copies comes first. In small buckets, all pairs that agree on enough draws
    are compared. In others a text is compared with the first leader that it
    agrees with on enough draws, and with the first that it agrees with on most
    draws; it follows the latter and meets no later leader. So the pairs grow
    with the texts and not with their square; what is left out is up to
    ``_links_between_groups``. A row with a = b marks a follower."""

    def of(rows: list) -> Iterator[tuple]:
        band = rows[0][0]
        drawn = np.frombuffer(b"".join(x[4] for x in rows), dtype=np.uint16).reshape(len(rows), DRAWS)
        central = np.zeros(len(rows))
        for k in range(DRAWS):
            _, at, n = np.unique(drawn[:, k], return_inverse=True, return_counts=True)
            central += n[at]
        order = np.argsort(-central, kind="stable")
        drawn, names, block = drawn[order], [rows[i][3] for i in order], np.array([rows[i][2] for i in order])
        two, small = block.min() < block.max(), len(rows) <= SMALL_BUCKET
        free, met = np.ones(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
        for i in range(len(rows)):
            if free[i]:
                rest = i + 1 + np.flatnonzero(free[i + 1 :] & (block[i + 1 :] != block[i]) if two else free[i + 1 :])
                alike = (drawn[rest] == drawn[i]).mean(axis=1)
                follows = alike >= FOLLOWS
                near = rest[(alike >= WORTH_COMPARING) & (small | follows | ~met[rest])]
                yield from ((band, names[i], names[x]) for x in near)
                if not small:
                    met[near] = True
                    free[rest[follows]] = False
                    yield from ((band, names[x], names[x]) for x in rest[follows])

    def pair(batches):
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        pairs = (p for _, rows in groupby(lines, key=lambda line: line[:2]) for p in of(list(rows)))
        while some := list(islice(pairs, PAIRS_AT_ONCE)):
            band, a, b = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(band, pa.int64()), pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["band", "a", "b"])

    rows = buckets.select("band", "part", "block", "content", "draws").repartition("band", "part").sortWithinPartitions("band", "part", "content")
    return rows.mapInArrow(pair, "band long, a binary, b binary")


def _blocks_of_leaders(leaders: DataFrame) -> DataFrame:
    """``leaders`` dealt into blocks of about BUCKET_PART texts of a band, with
    a part for each block and for each two blocks, so that all leaders of a
    band meet and no part grows with the band."""
    among = leaders.groupBy("band").agg(F.ceil(F.count("*") / BUCKET_PART).alias("blocks"))
    # another seed than for the parts of the bucket, so that leaders of different parts share a block
    rows = leaders.join(among, "band").withColumn("block", F.pmod(F.xxhash64("content", F.lit(1)), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.select("band", "block", "blocks", "content", "draws", other.alias("other"))
    return rows.withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))


def _distances(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``pairs`` (a, b) with ``distance``: 1 - weighted Jaccard similarity."""

    def compare(batches):
        for batch in batches:
            out = np.ones(batch.num_rows)
            for row, left, words in _blocks(batch.column(2)):
                for at, right, other in _blocks(batch.column(3).slice(row, len(left))):
                    xt, xs, xw = weighted_shingles(words, rarity)
                    yt, ys, yw = weighted_shingles(other, rarity)
                    keys = np.concatenate([(xt.astype(np.uint64) << np.uint64(52)) | xs, ((yt + at).astype(np.uint64) << np.uint64(52)) | ys])
                    order = np.argsort(keys, kind="stable")
                    keys, weight = keys[order], np.concatenate([xw, yw])[order]
                    twice = np.flatnonzero(keys[1:] == keys[:-1])
                    shared = np.bincount((keys[twice] >> np.uint64(52)).astype(np.int64), np.minimum(weight[twice], weight[twice + 1]), minlength=len(left))
                    both = np.bincount(xt, xw, minlength=len(left)) + np.bincount(yt + at, yw, minlength=len(left))
                    here = slice(at, at + len(right))
                    out[row + at : row + at + len(right)] = 1 - shared[here] / np.maximum(both - shared, 1e-9)[here]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out)], ["a", "b", "distance"])

    left = pairs.join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")
    both = left.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary, distance double")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(id, class_id, class_size, keeps) for every row of ``docs``.

    ``class_id`` is the smallest id of the row's group of equal and similar
    texts, ``class_size`` its number of rows, and ``keeps`` is true for one
    row of each group, the first by id and text. Texts without a word (null
    and empty ones too) are similar to nothing: each such row is a group of
    its own. Rows with a null or a repeated id are grouped by their texts like
    all others; of equal rows, all or none have ``keeps``. Other columns are
    not read."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    rarity = word_rarity(docs, "text")
    signed = stored(_signatures(docs, rarity), "signatures")
    # equal contents have equal draws: from here on, each content counts once
    once = signed.where("content is not null").groupBy("content").agg(
        F.min(F.struct("id", "mark")).alias("row"), F.min("id").alias("least"), F.count("*").alias("n"), F.first("bands").alias("bands"), F.first("draws").alias("draws")
    )
    once = stored(once, "contents")

    groups = _groups(docs, once, rarity, similarity)
    once = once.select("content", "row", "least", "n").join(groups.withColumnRenamed("node", "content"), "content", "left")
    once = once.withColumn("component", F.coalesce("component", "content"))
    classes = once.groupBy("component").agg(F.min(F.struct("row.id", "row.mark", "content")).alias("first"), F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    classes = once.select("content", "component").join(classes, "component").select("content", "first", "class_id", "class_size")
    found = signed.select("id", "mark", "content").join(classes, "content", "left")
    keeps = F.col("content").isNull() | (F.struct("id", "mark", "content") == F.col("first"))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        keeps.alias("keeps"),
        "mark",
    )


def _groups(docs: DataFrame, once: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(node, component) of the contents that are similar to others."""
    bands = once.select("content", F.posexplode("bands").alias("at", "band")).select("content", F.xxhash64("at", "band").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is dealt into parts, whose leaders then meet.
    part = F.pmod(F.xxhash64("content"), F.ceil(F.col("n") / BUCKET_PART))
    buckets = bands.join(shared, "band").select("content", "band", part.alias("part"), F.lit(0).cast("long").alias("block"), "n")
    buckets = stored(buckets.join(once.select("content", "draws"), "content"), "buckets")
    compared = stored(_compare_in_buckets(buckets), "candidates")
    followers = compared.where("a = b").select("band", F.col("a").alias("content"))
    leaders = buckets.where(F.col("n") > BUCKET_PART).join(followers, ["band", "content"], "left_anti").select("band", "content", "draws")
    compared = stored(compared.union(_compare_in_buckets(_blocks_of_leaders(leaders))), "candidates")

    pairs = compared.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    texts = _texts(pairs.select(F.col("a").alias("content")).union(pairs.select("b")), docs, once)
    links = _distances(pairs, texts, rarity).where(F.col("distance") <= 1 - similarity + 1e-9).select("a", "b")
    groups = connected_components(links)

    large = buckets.where(F.col("n") > SMALL_BUCKET).join(compared.select("band").distinct(), "band", "left_semi").select("band", "content")
    apart = large.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    between = _links_between_groups(apart.join(_texts(apart.select("content"), docs, once), "content"), rarity, similarity)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(between))


def _texts(contents: DataFrame, docs: DataFrame, once: DataFrame) -> DataFrame:
    """(content, text) of the ``contents``, each once."""
    wanted = once.select("content", F.col("row.id").alias("id_"), F.col("row.mark").alias("mark")).join(contents.distinct(), "content")
    found = docs.join(wanted, (docs["mark"] == wanted["mark"]) & docs["id"].eqNullSafe(wanted["id_"]))
    return found.groupBy("content").agg(F.first("text").alias("text"))


def _links_between_groups(rows: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(a, b) similar contents of one band but different components, at least
    one for each text and component. ``rows``: band, content, component, text."""
    sizes = rows.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    sizes = sizes.groupBy("band").agg(
        F.max_by("component", "n").alias("largest"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), (F.sum("n") - F.max("n")).alias("n_rest"), (F.sum("bytes") - F.max_by("bytes", "n")).alias("rest_bytes")
    )
    sides = lambda n, size: F.ceil(F.greatest(F.col(n) / BLOCK_SIDE, F.col(size) / SIDE_BYTES, F.lit(1)))
    sizes = sizes.where("n_rest > 0").select("band", "largest", sides("n", "bytes").alias("parts"), sides("n_rest", "rest_bytes").alias("slices"))
    rows = stored(rows.join(sizes, "band"), "apart")
    dealt = lambda among: F.pmod(F.xxhash64("content"), F.col(among))
    each = lambda among: F.explode(F.sequence(F.lit(0).cast("long"), F.col(among) - 1))
    side = lambda df, part, slice_, rest: df.select("band", part.alias("part"), slice_.alias("slice"), F.lit(rest).alias("rest"), "content", "component", "text")
    blocks = side(rows, dealt("parts"), each("slices"), False).union(side(rows.where("component <> largest"), each("parts"), dealt("slices"), True))

    def link(batches):
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, block in groupby(lines, key=lambda line: line[:3]):
            rest, names, components, texts = zip(*(line[3:] for line in block), strict=True)
            left, right = np.flatnonzero(rest), np.flatnonzero(~np.array(rest))
            if len(left) and len(right):
                _, group = np.unique(np.array([c.hex() for c in components]), return_inverse=True)
                alike = _similarities(pa.array(texts, pa.large_string()), left, right, rarity) >= similarity - 1e-6
                found = []
                for i, near in zip(left, alike & (group[left][:, None] != group[right]), strict=True):
                    _, one = np.unique(group[right[near]], return_index=True)
                    found.extend((names[i], names[x]) for x in right[near][one])
                a, b = zip(*found, strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    blocks = blocks.repartition("band", "part", "slice").sortWithinPartitions("band", "part", "slice")
    return blocks.mapInArrow(link, "a binary, b binary")


def _similarities(texts: pa.Array, left: np.ndarray, right: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text at ``left`` with each at ``right``."""
    found = []
    for row, _, words in _blocks(texts):
        text, shingle, weight = weighted_shingles(words, rarity)
        once = (shingle & np.uint64(63)).astype(np.float64) / 4
        # a shingle that occurs n times counts as n different ones
        times = np.rint(weight / once).astype(np.int64)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found.append((np.repeat(text + row, times), mix(np.repeat(shingle, times)) + nth.astype(np.uint64), np.repeat(once, times)))
    text, shingle, weight = map(np.concatenate, zip(*found, strict=True))
    total = np.bincount(text, weight, minlength=len(texts))
    _, column, holders = np.unique(shingle, return_inverse=True, return_counts=True)
    several = holders > 1
    keep = np.flatnonzero(several[column])
    column = (np.cumsum(several) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    column, text, weight = column[order], text[keep][order], weight[keep][order]
    shared = np.zeros((len(left), len(right)))
    for at in range(0, int(several.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [at, at + COLUMNS]))
        holds, worth = np.zeros((len(texts), COLUMNS), np.float32), np.zeros(COLUMNS, np.float32)
        holds[text[here], column[here] - at] = 1
        worth[column[here] - at] = weight[here]
        shared += (holds[left] * worth) @ holds[right].T
    return shared / np.maximum(total[left][:, None] + total[right] - shared, 1e-9)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group; all columns stay.
    Texts without a word stay, once where id and text are equal."""
    mark = F.xxhash64(text_col)
    keep = near_duplicate_classes(docs, id_col, text_col).where("keeps").select(F.col(id_col).alias("_id"), F.col("mark").alias("_mark"))
    rows = docs.withColumn("_of", mark)
    rows = rows.join(keep, rows[id_col].eqNullSafe(keep["_id"]) & (rows["_of"] == keep["_mark"]), "left_semi")
    return rows.dropDuplicates([id_col, "_of"]).drop("_of")
