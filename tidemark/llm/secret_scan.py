"""Secrets in texts: known forms, and strings of high local entropy.

Everything is a Spark SQL expression. Positions are code points from 0, with
the end exclusive.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
# Runs long enough to hold a random key, letters and digits both.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Bits per character that a window must reach, by the class of the whole candidate.
HEX_BITS, ALNUM_BITS, BASE64_BITS = 3.0, 3.6, 3.8
# Candidates that are no secrets: placeholders, UUIDs, paths and plain numbers with separators.
ALLOWED = r"(?i)(example|sample|dummy|placeholder|changeme|xxxx|your[_-])|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9+/_=-]+$|^[a-z]++(?:[/_-]++[a-z0-9]{1,12}+)++$"

_SPAN = "array<struct<start:long,rank:int,end:long,value:string>>"


def _spans(text: Column, pattern: str, rank: int, keep=None) -> Column:
    """Spans of the leftmost matches that don't overlap. The pieces between
    the matches, and the matches, add up to each position."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("i"), F.array().cast(_SPAN).alias("out"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(F.get(between, state["i"]))
        end = begin + F.length(match)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), match.alias("value"))
        return F.struct(end.alias("at"), (state["i"] + 1).alias("i"), F.concat(state["out"], F.array(span)).alias("out"))

    spans = F.aggregate(found, start, step, lambda s: s["out"])
    return F.filter(spans, lambda s: keep(s["value"])) if keep else spans


def _term(count: Column) -> Column:
    """c log2 c, 0 for none."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(value: Column) -> Column:
    """Highest Shannon entropy (bits per character) of any WINDOW characters
    in a row. Each step takes one character out of the counts and one in, so
    only the terms of these two characters change. ``value`` is ASCII."""
    count = lambda window, char: F.length(window) - F.length(F.replace(window, char, F.lit("")))
    # of bytes, as Spark finds a place in them without counting from the start
    part = lambda at, size: F.substr(value.cast("binary"), at, F.lit(size)).cast("string")
    first = F.substring(value, 1, WINDOW)
    chars = F.array_distinct(F.split(first, ""))
    total = F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(_term(count(first, c))))

    # what one more of a character adds to the sum, by how many there are; a table, as Spark works out repeated terms anew
    added = F.array(*(F.lit((n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)) for n in range(WINDOW)))

    def step(state: Column, i: Column) -> Column:
        rest = part(i + 1, WINDOW - 1)
        more = lambda char: F.get(added, WINDOW - 1 - F.length(F.replace(rest, char, F.lit(""))))
        now = state["sum"] - more(part(i, 1)) + more(part(i + WINDOW, 1))
        return F.struct(now.alias("sum"), F.least(state["least"], now).alias("least"))

    steps = F.when(F.length(value) > WINDOW, F.sequence(F.lit(1), F.length(value) - WINDOW)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("sum"), total.alias("least")), step, lambda s: s["least"])
    return F.lit(log2(WINDOW)) - least / WINDOW


def _random_looking(value: Column) -> Column:
    limit = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).when(value.rlike("^[A-Za-z0-9]+$"), ALNUM_BITS).otherwise(BASE64_BITS)
    return ~value.rlike(ALLOWED) & (window_entropy(value) >= limit)


def _listed(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with n_assign, n_access, n_hex, n_entropy,
    ``base_sha256`` (digest of the list of the first three kinds) and
    ``spans``: kind:start:end of all, by start. An entropy span is left out
    where a span of another kind covers a part of it. A null text has no
    spans. Columns of these names in ``docs`` are replaced."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast(_SPAN)
    # a cheap test first: most texts hold nothing of a kind
    value = lambda match: F.regexp_extract(match, ASSIGN, 2)
    base = {
        "assign": F.when(text.rlike(r"(?i)(passw|secret|token|api_?key)"), _spans(text, ASSIGN, 0, lambda m: F.length(value(m)) >= 6)),
        "access": F.when(text.contains("AKIA"), _spans(text, ACCESS, 1, lambda m: F.length(m) >= 20)),
        "hex": F.when(text.rlike(HEX), _spans(text, HEX, 2)),
        "entropy": F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, 3, _random_looking)),
    }
    out = docs
    for kind, spans in base.items():
        out = out.withColumn(f"_{kind}", F.coalesce(spans, none))
    out = out.withColumn("_base", F.array_sort(F.concat("_assign", "_access", "_hex")))
    alone = F.filter("_entropy", lambda e: ~F.exists("_base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    out = out.withColumn("_entropy", alone).withColumn("_all", F.array_sort(F.concat("_base", "_entropy")))
    for kind in base:
        out = out.withColumn(f"n_{kind}", F.size(f"_{kind}").cast("long"))
    out = out.withColumn("base_sha256", F.sha2(_listed(F.col("_base")), 256)).withColumn("spans", _listed(F.col("_all")))
    return out.drop(text_col, "_base", "_all", *(f"_{kind}" for kind in base))
