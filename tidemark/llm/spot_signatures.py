"""Fingerprints of texts from the words that follow very common words.

Running text is full of common words such as "the" and "of"; menus, lists and
code hold few. Each chain of three other words behind a common word is a
signature, and the set of a text's signatures is its fingerprint. Texts are
alike as far as these sets overlap (Jaccard similarity), and two sets of very
different sizes need no comparison.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored

CHAIN_WORDS = 3
# Behind this many words without a common one, every further word starts a chain, until the next common word.
LONGEST_GAP = 8
# Share of all words at which a word is common; 1 / share bounds their number.
COMMON_SHARE = 0.002

_NO_WORD = r"[\x00-/:-@\[-`{-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of letters and digits in lower case, where
    every non-ASCII character counts as a letter."""
    return F.transform(F.array_remove(F.split(F.lower(text), _NO_WORD), ""), lambda w: F.xxhash64(w))


def common_words(docs: DataFrame, text_col: str = "text", share: float = COMMON_SHARE) -> list[int]:
    """Hashes of the words that make up ``share`` or more of all words in all
    texts; none for texts without words."""
    counts = stored(docs.select(F.explode(word_hashes(F.col(text_col))).alias("word")).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r["word"] for r in counts.where(F.col("count") >= share * total).select("word").collect())


def with_signatures(docs: DataFrame, common: list[int], text_col: str, out: str) -> DataFrame:
    """``docs`` with ``out``, the sorted set of the text's signatures. A text
    without a word has one signature, that of the whole text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    placed = F.transform(word_hashes(text), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    df = docs.withColumn("_words", F.filter(placed, lambda w: ~w["word"].isin(common)) if common else placed)
    word = lambda j: F.get("_words", j)

    def chain(w: Column, j: Column) -> Column:
        # places ahead of the text count as words that are not common
        earlier = F.coalesce(word(j - LONGEST_GAP)["at"], j - LONGEST_GAP)
        behind_common = w["at"] - F.coalesce(word(j - 1)["at"], F.lit(-1)) > 1
        follows = [word(j + k)["word"] for k in range(1, CHAIN_WORDS)]
        return F.when(behind_common | (w["at"] - earlier == LONGEST_GAP), F.hash(w["word"], *follows))

    signatures = F.array_sort(F.array_distinct(F.array_compact(F.transform("_words", chain))))
    return df.withColumn(out, F.when(F.size("_words") > 0, signatures).otherwise(F.array(F.hash(text)))).drop("_words")


def fingerprint(signatures: Column) -> Column:
    """The signatures as text, 8 hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit((1 << 32) - 1))), 8, "0")), ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets. Where their sizes alone keep
    it below ``least``, the sets are not compared and it counts as 0."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(small < least * large, 0.0).otherwise(F.coalesce(both / (F.size(a) + F.size(b) - both), F.lit(1.0)))


def with_next(docs: DataFrame, id_col: str, cols: list[str], out: str) -> DataFrame:
    """``docs`` with ``out``: a struct of ``cols`` from the next row by
    descending id, then descending hash of the first of ``cols``. The row after
    the last is the first, so a single row follows itself.

    Rows are cut into ranges of ids. The top row of each range is copied into
    the range above, where it stands last, so no row needs another range."""
    order = F.struct(F.col(id_col).alias("id"), F.xxhash64(cols[0]).alias("hash"))
    df = docs.withColumn("_order", order)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select("_order").repartitionByRange(ranges, "_order")
    ends = keys.groupBy(F.spark_partition_id().alias("range")).agg(F.min("_order").alias("low"), F.max("_order").alias("high")).orderBy("range").collect()
    if not ends:
        return docs.withColumn(out, F.struct(*cols))
    kind = df.schema["_order"].dataType
    edge = lambda name: F.array(*(F.struct(F.lit(r[name]["id"]).cast(kind["id"].dataType).alias("id"), F.lit(r[name]["hash"]).alias("hash")) for r in ends))
    lows, highs = edge("low"), edge("high")
    # binary search for the last range that begins at or before the row
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(ceil(log2(len(ends))) + 1))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(lows, at + step) <= F.col("_order"), at + step).otherwise(at))
    df = df.withColumn("_range", found)
    here = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    above = F.struct(((F.col("_range") + 1) % len(ends)).alias("range"), F.lit(True).alias("copy"))
    is_top = F.get(highs, F.col("_range")) == F.col("_order")
    df = df.withColumn("_place", F.explode(F.when(is_top, F.array(here, above)).otherwise(F.array(here))))
    window = Window.partitionBy("_place.range").orderBy("_place.copy", F.desc("_order"))
    return df.withColumn(out, F.lead(F.struct(*cols)).over(window)).where("not _place.copy").drop("_order", "_range", "_place")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How firmly fingerprints hold on to a text, and keep it apart from others.

    Each text is compared with an edited one, whose last third is replaced by
    the beginning of the next text, and with the next text itself. Returns the
    id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (0 to 1). A null text counts as empty. The next text is that of
    the next lower id; after the last comes the first. Rows with equal ids follow
    each other by the hash of their texts."""
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    common = common_words(rows, "_text")
    rows = with_next(with_signatures(rows, common, "_text", "_signatures"), "_id", ["_text", "_signatures"], "_next")
    n = F.length("_text")
    cut = F.floor(n / 3).cast("int")
    rows = rows.withColumn("_edited", F.concat(F.substr("_text", F.lit(1), n - cut), F.substr("_next._text", F.lit(1), cut)))
    rows = with_signatures(rows, common, "_edited", "_edited_signatures")
    return rows.select(
        F.col("_id").alias(id_col),
        n.cast("long").alias("n_chars"),
        F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint(F.col("_signatures")).alias("fingerprint"),
        fingerprint(F.col("_edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("_signatures"), F.col("_edited_signatures")).alias("near_edited"),
        likeness(F.col("_signatures"), F.col("_next._signatures")).alias("near_next"),
    )
