"""Quality measures of texts, and rules for them learned from labelled rows.

The rules are a decision list: an ordered list of conjunctions of thresholds,
each of which marks low quality. Sequential covering learns them. It grows a
conjunction on one part of the labelled rows, prunes it on the other, removes
what it covers and goes on. The list then runs as one conditional expression.
"""

from __future__ import annotations

from collections import Counter
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of regular expression classes.
WHITE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
FEATURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "letters_per_word": "try_divide(word_chars, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "length": "n_words",
}
# Too short, or mostly repetition.
BASE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

Condition = tuple[str, str, float]


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of the whole text; a null text has none of each. Columns of
    these names in ``docs`` are replaced."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    out = docs.withColumn("_words", F.array_remove(F.split(text, f"[{WHITE}]+"), ""))
    out = out.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]")))
    out = out.withColumn("n_words", F.size("_words").cast("long"))
    out = out.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
    out = out.withColumn("n_symbols", F.when(text.rlike(f"[{SYMBOLS}]"), symbols).otherwise(0).cast("long"))
    out = out.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    return _count_repeated(out).drop("_words", "_lines", "_windows", "_keys")


def _count_repeated(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in three-word windows that occur twice or
    more. Only where some windows are equal are they sorted, which brings
    equal ones side by side."""
    pair = lambda values, f: F.zip_with(values, F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), f)
    df = df.withColumn("_windows", F.transform("_words", lambda x: F.xxhash64(x)))
    df = df.withColumn("_windows", pair("_windows", lambda a, b: F.xxhash64(a, b, F.lit(1))))
    # (word 1, word 2) with (word 2, word 3) stands for the three words; the last two pairs are incomplete
    df = df.withColumn("_windows", F.slice(pair("_windows", lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    key = F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.cast("long").alias("at")))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_keys", F.when(some, F.sort_array(key)).otherwise(F.array().cast("array<struct<window:bigint,at:bigint>>")))
    equal = lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"]))
    repeated = F.array_distinct(F.flatten(F.filter(pair("_keys", equal), lambda x: x.isNotNull())))
    words = F.flatten(F.transform(repeated, lambda at: F.array(at, at + 1, at + 2)))
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(words)).cast("long"))


def feature(name: str) -> Column:
    return F.coalesce(F.expr(FEATURES[name]).cast("double"), F.lit(0.0))


def labelled_statistics(docs: DataFrame, labels: DataFrame, rows: int, cuts: int = 24) -> tuple[dict[str, list[float]], Counter]:
    """Thresholds of each feature, and the number of labelled rows by (part,
    label, feature levels). ``labels`` has doc_id and quality (0 or 1); at
    most ``rows`` of them, taken by a hash of the id, are looked up."""
    picked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # at most ``rows`` ids and labels, so every task can hold them and the texts stay where they are
    found = text_measures(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    # persisted before the filter, which Spark would else compute from the texts a second time
    found = found.select("quality", F.expr(BASE).alias("failed"), F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)).alias("part"), *(feature(n).alias(n) for n in FEATURES)).persist()
    judged = found.where("not failed")
    at = [i / cuts for i in range(1, cuts)]
    quantiles = judged.groupBy("quality").agg(*(F.percentile_approx(n, at, 1000).alias(n) for n in FEATURES)).collect()
    thresholds = {n: sorted({x for r in quantiles for x in r[n] or []}) for n in FEATURES}
    levels = [sum((F.when(F.col(n) >= t, 1).otherwise(0) for t in thresholds[n]), F.lit(0)).alias(n) for n in FEATURES]
    counts = Counter()
    for part, quality, *level, n in judged.select(F.expr("part = 0").alias("part"), "quality", *levels).groupBy("part", "quality", *FEATURES).count().collect():
        counts[part, quality, tuple(level)] = n
    found.unpersist()
    return thresholds, counts


def learn_rules(thresholds: dict[str, list[float]], counts: Counter, precision: float = 0.95, most: int = 8, support: int = 5) -> list[list[Condition]]:
    """Conjunctions that mark low quality, in the order learned. A rule must
    reach ``precision`` on rows that it wasn't grown on."""
    names = list(thresholds)
    tests = [(f, op, k) for f, name in enumerate(names) for k in range(1, len(thresholds[name]) + 1) for op in (">=", "<")]

    def passes(level: tuple, test: tuple) -> bool:
        return level[test[0]] >= test[2] if test[1] == ">=" else level[test[0]] < test[2]

    def tally(rows: Counter, rule: list) -> tuple[int, int]:
        bad = good = 0
        for (_, quality, level), n in rows.items():
            if all(passes(level, t) for t in rule):
                bad, good = bad + n * (quality == 0), good + n * (quality == 1)
        return bad, good

    rules: list[list[Condition]] = []
    while len(rules) < most:
        grow, prune = Counter({k: n for k, n in counts.items() if not k[0]}), Counter({k: n for k, n in counts.items() if k[0]})
        rule: list[tuple] = []
        bad, good = tally(grow, rule)
        while good and bad and len(rule) < 4:
            best, gain = None, 0.0
            for test in tests:
                b, g = tally(grow, [test])
                if b and (x := b * (log2(b / (b + g)) - log2(bad / (bad + good)))) > gain:
                    best, gain = test, x
            if best is None:
                break
            rule.append(best)
            grow = Counter({k: n for k, n in grow.items() if passes(k[2], best)})
            bad, good = tally(grow, [])
        worth = lambda r: (x := tally(prune, r)) and (x[0] - x[1]) / max(1, sum(x))
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        b, g = tally(prune, rule)
        if not rule or b < support or b < precision * (b + g):
            break
        rules.append([(names[f], op, thresholds[names[f]][k - 1]) for f, op, k in rule])
        counts = Counter({k: n for k, n in counts.items() if not all(passes(k[2], t) for t in rule)})
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """False where a rule applies, else true, as one conditional expression."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        fits = F.lit(True)
        for name, op, at in rule:
            fits = fits & (feature(name) >= at if op == ">=" else feature(name) < at)
        out = out.when(fits, False)
    return out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` (under 50 words, or over
    half of them in repeated three-word windows) and ``kept``: false if
    base_failed or if a learned rule marks low quality. ``labelled_rows``
    bounds what the rules are fitted on; without labels only the base holds."""
    return _judge(docs, learn_rules(*labelled_statistics(docs, labels, labelled_rows)))


def _judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    return text_measures(docs).withColumn("base_failed", F.expr(BASE)).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def drop_low_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects; all columns stay."""
    # The row number holds the filter above the measures; below them, Spark would work each out again and again.
    rules = learn_rules(*labelled_statistics(docs, labels, labelled_rows))
    rest = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text"))
    judged = _judge(docs.select("text", rest.alias("_document")), rules).withColumn("_row", F.monotonically_increasing_id())
    return judged.where("kept and _row >= 0").select(*(c if c == "text" else F.col("_document")[c].alias(c) for c in docs.columns))
