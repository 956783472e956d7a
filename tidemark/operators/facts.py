"""Joins of fact rows to the customer dimension: current or as of the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null
from tidemark.operators.scan import next_greater, running_max
from tidemark.operators.sizing import may_broadcast
from tidemark.spec import Dimension

# Most versions per key for which the as-of join compares a fact with all of
# its key's versions.
DEFAULT_AS_OF_PAIR_LIMIT = 256


def enrich_current(facts: DataFrame, current: DataFrame, dim: Dimension, columns: list[str]) -> DataFrame:
    """Left equi-join of facts to the current table; a duplicated key gives
    several rows, a fact without a match one row with NULL attributes.

    The dimension is broadcast when it is proven small; otherwise the join
    shuffles and adaptive execution splits a hot fact key (such as a shared
    walk-in customer) across tasks."""
    dim_side = current.select(*dim.keys, *columns)
    if may_broadcast(dim_side):
        dim_side = F.broadcast(dim_side)
    return facts.join(dim_side, list(dim.keys), "left")


def versions_in_window(history: DataFrame, facts: DataFrame, dim: Dimension, ts: str) -> DataFrame:
    """History rows whose interval meets the facts' time span; others can
    never match a fact, so they are pruned before the join."""
    span = facts.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    if span is None or span["lo"] is None:
        return history.limit(0)
    lo = F.lit(span["lo"].isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(span["hi"].isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col(dim.start) <= hi) & (F.col(dim.end) > lo))


def as_of_pair_limit(df: DataFrame) -> int:
    """Most versions per key for which the as-of join compares each fact with
    every version of its key, ``tidemark.asOfPairLimit``."""
    value = df.sparkSession.conf.get("tidemark.asOfPairLimit", None)
    return int(value) if value else DEFAULT_AS_OF_PAIR_LIMIT


def as_of_join(facts: DataFrame, history: DataFrame, dim: Dimension, ts: str, columns: list[str]) -> DataFrame:
    """Join each fact to the versions of its key valid at the fact's time
    (``start <= ts < end``).  A fact without a valid version gives one row
    with NULL version columns; overlapping versions give several rows.

    A range join on the key compares every fact of a key with every version
    of it.  That is used only when no key has more than
    ``as_of_pair_limit`` versions in the facts' time span (one aggregate
    checks it), so each fact costs a bounded number of comparisons and
    adaptive execution splits a hot key's facts across tasks.  Beyond the
    limit, ``as_of_join_scan`` avoids the product."""
    keys = list(dim.keys)
    versions = versions_in_window(history, facts, dim, ts).where(
        all_not_null([*keys, dim.start, dim.end])
    ).select(*keys, dim.start, dim.end, *columns)
    # Several passes read the versions; checkpoint them (to the cluster's
    # checkpoint folder) so an upstream history job runs once.
    versions = versions.checkpoint(eager=True)
    longest = versions.groupBy(*keys).count().agg(F.max("count").alias("n")).first()["n"] or 0
    if longest <= as_of_pair_limit(versions):
        return _as_of_range_join(facts, versions, dim, ts, columns)
    return as_of_join_scan(facts, versions, dim, ts, columns)


def _as_of_range_join(facts: DataFrame, versions: DataFrame, dim: Dimension, ts: str, columns: list[str]) -> DataFrame:
    keys = list(dim.keys)
    v = versions.select(*[F.col(k).alias(f"_tm_v_{k}") for k in keys], F.col(dim.start).alias("version_start"),
                        F.col(dim.end).alias("_tm_end"), *columns)
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_tm_v_{k}") for k in keys])
    cond = cond & (F.col("version_start") <= F.col(ts)) & (F.col(ts) < F.col("_tm_end"))
    return facts.join(v, cond, "left").drop(*[f"_tm_v_{k}" for k in keys], "_tm_end")


def as_of_join_scan(facts: DataFrame, versions: DataFrame, dim: Dimension, ts: str, columns: list[str]) -> DataFrame:
    """The as-of join without comparing a key's facts with all its versions.
    ``versions`` have non-NULL keys, starts and ends.

    1. one skew-safe ordered scan over facts and versions per key gives each
       fact the latest version start at or before it, and the greatest end
       among versions started by then; the fact has a match exactly when
       that end is later than the fact;
    2. the version starting at that latest start is found by an equi-join on
       (key, start), which spreads a hot key over its versions;
    3. only versions that overlap a later version of their key (dirty
       history) can match a fact besides that one; they are range-joined
       on their own.
    """
    keys = list(dim.keys)
    t, latest, reach = "_tm_t", "_tm_latest", "_tm_reach"
    fact_cols = facts.columns
    usable = all_not_null([*keys, ts])

    events = facts.where(usable).select(*fact_cols, F.col(ts).alias(t), F.lit(1).alias("_tm_f"),
                                        F.lit(None).cast(versions.schema[dim.start].dataType).alias("_tm_s"),
                                        F.lit(None).cast(versions.schema[dim.end].dataType).alias("_tm_e"))
    starts = versions.select(*keys, F.col(dim.start).alias(t), F.lit(0).alias("_tm_f"),
                             F.col(dim.start).alias("_tm_s"), F.col(dim.end).alias("_tm_e"))
    scanned = running_max(
        events.unionByName(starts, allowMissingColumns=True), keys,
        [F.col(t).asc(), F.col("_tm_f").asc()], {latest: F.col("_tm_s"), reach: F.col("_tm_e")},
    ).where(F.col("_tm_f") == 1).select(*fact_cols, latest, reach)
    hit = F.coalesce(F.col(reach) > F.col(ts), F.lit(False))

    out_cols = [*fact_cols, "version_start", *columns]
    v = versions.select(*[F.col(k).alias(f"_tm_v_{k}") for k in keys], F.col(dim.start).alias("version_start"),
                        F.col(dim.end).alias("_tm_end"), *columns)
    same_key = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_tm_v_{k}") for k in keys])
    matched = scanned.where(hit)
    at_latest = matched.join(v, same_key & (F.col("version_start") == F.col(latest)), "inner").where(
        F.col(ts) < F.col("_tm_end"))

    nxt = next_greater(versions, keys, dim.start, "_tm_next")
    overlapping = nxt.where(F.col(dim.end) > F.col("_tm_next")).select(
        *[F.col(k).alias(f"_tm_v_{k}") for k in keys], F.col(dim.start).alias("version_start"),
        F.col(dim.end).alias("_tm_end"), *columns)
    earlier = matched.join(
        overlapping,
        same_key & (F.col("version_start") < F.col(latest)) & (F.col("version_start") <= F.col(ts))
        & (F.col(ts) < F.col("_tm_end")),
        "inner",
    )
    nulls = [F.lit(None).cast(v.schema[c].dataType).alias(c) for c in ("version_start", *columns)]
    unmatched = scanned.where(~hit).select(*fact_cols, *nulls).unionByName(
        facts.where(~usable).select(*fact_cols, *nulls))
    return at_latest.select(*out_cols).unionByName(earlier.select(*out_cols)).unionByName(unmatched)
