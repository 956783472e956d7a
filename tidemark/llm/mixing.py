"""Mix sources by temperature, and order the mixture in balanced blocks.

A source with share p of all tokens gets the weight p^t, normalised. The
exponent t is found by bisection: as low (as even a mixture) as the limit on
repetition allows, or where the weights reach a wanted entropy.

The token budget is one whole pass over the source that is read least, so that
no text is lost; each source is read in full passes, each pass in its own random order, and the last pass stops at the
budget. The passes of all sources are laid along one line from 0 to 1, which
is cut into blocks: each block holds every source at its weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024
# A plan of so many sources is a few megabytes.
BROADCAST_SOURCES = 50_000


@dataclass(frozen=True)
class Temperature:
    exponent: float
    weights: dict


def weights_at(tokens: dict, exponent: float) -> dict:
    """Normalised powers of the token shares; empty sources weigh nothing."""
    total = sum(tokens.values()) or 1
    powers = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    norm = sum(powers.values()) or 1
    return {s: w / norm for s, w in powers.items()}


def entropy(weights: dict) -> float:
    return -sum(w * log(w) for w in weights.values() if w)


def most_repeated(tokens: dict, weights: dict) -> float:
    """Passes over the most repeated source while each source is read once."""
    rates = [weights[s] / n for s, n in tokens.items() if n]
    return max(rates) / min(rates) if rates else 1.0


def fit_temperature(tokens: dict, repetition_limit: float | None = 2.0, target_entropy: float | None = None) -> Temperature:
    """Bisect the exponent in [0, 1]. Both the entropy and the repetition fall
    as it grows. With a target entropy, the exponent that reaches it, or the
    nearest; the repetition limit holds in any case if it is given."""

    def even_enough(t: float) -> bool:
        w = weights_at(tokens, t)
        if repetition_limit is not None and most_repeated(tokens, w) > repetition_limit:
            return False
        return target_entropy is None or entropy(w) <= target_entropy

    low, high = 0.0, 1.0
    if even_enough(low):
        high = low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if even_enough(middle) else (middle, high)
    return Temperature(high, weights_at(tokens, high))


def count_tokens(text: Column) -> Column:
    """Words between white space, the unit of shares and budgets."""
    return F.size(F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\s+"), "")).cast("long")


def mix_sources(
    docs: DataFrame, source_col: str = "source", text_col: str = "text", repetition_limit: float = 2.0, target_entropy: float | None = None, blocks: int = 64, seed: int = 17
) -> DataFrame:
    """``docs`` as often as the mixture reads them, with ``mix_pass`` (from 0),
    ``mix_place`` (0 to 1 along the mixture) and ``mix_block`` (from 0).

    Every row is read at least once, and none more than ``repetition_limit``
    times, rounded up. Rows with a null source form a source of their own; a
    text without words counts no tokens and is read once. Rows that
    are equal in id, source and text take the same place. An empty table gives
    no rows. Columns of the three names are replaced."""
    identity = [F.col(c) for c in ("doc_id", source_col, text_col) if c in docs.columns]
    draw = lambda n, *more: F.pmod(F.xxhash64(*identity, *more, F.lit(seed + n)), F.lit(1 << 52)) / float(1 << 52)
    rows = docs.withColumn("_draw", draw(0) * PARTS).withColumn("_source", F.col(source_col))
    parts = rows.groupBy("_source", F.floor("_draw").alias("part")).agg(F.sum(count_tokens(F.col(text_col))).alias("tokens")).persist()
    tokens = {r[0]: r[1] for r in parts.groupBy("_source").agg(F.sum("tokens")).collect()}
    weights = fit_temperature(tokens, repetition_limit, target_entropy).weights
    # one whole pass over the source that is read least
    budget = max((n / weights[s] for s, n in tokens.items() if n), default=0)
    passes = {s: max(1.0, budget * weights[s] / n) if n else 1.0 for s, n in tokens.items()}
    kind = docs.schema[source_col].dataType.simpleString()
    small = lambda rows, names: docs.sparkSession.createDataFrame(rows, f"source {kind}, {names}")
    # The last pass takes a source's parts in their order while the tokens fit, and a share of the part at the edge.
    extra = small([(s, (p - int(p)) * (tokens[s] or 0)) for s, p in passes.items()], "extra double")
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("part")) - F.col("tokens")
    edge = parts.withColumn("left", before).join(extra, F.col("_source").eqNullSafe(F.col("source"))).withColumn("left", F.col("extra") - F.col("left"))
    edge = edge.where("left > 0 and tokens > 0").groupBy("_source").agg(F.max(F.col("part") + F.least(F.lit(1.0), F.expr("left / tokens"))))
    upto = {r[0]: r[1] for r in edge.collect()}
    parts.unpersist()

    plan = small([(s, p, upto.get(s, 0.0)) for s, p in passes.items()], "_passes double, _upto double")
    if len(passes) <= BROADCAST_SOURCES:  # else a large source would meet its plan in few tasks
        plan = F.broadcast(plan)
    rows = rows.join(plan, F.col("_source").eqNullSafe(plan["source"])).drop(plan["source"])
    whole = F.floor("_passes")
    times = whole + F.when(F.col("_draw") < F.col("_upto"), 1).otherwise(0)
    rows = rows.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), times.cast("int") - 1)))
    width = F.when(F.col("mix_pass") < whole, 1.0).otherwise(F.col("_passes") - whole)
    rows = rows.withColumn("mix_place", (F.col("mix_pass") + draw(1, F.col("mix_pass")) * width) / F.col("_passes"))
    return rows.withColumn("mix_block", F.floor(F.col("mix_place") * blocks).cast("int")).drop("_draw", "_source", "_passes", "_upto")
