"""Skew-safe ordered scans within key groups: running sums, positions, next
and previous values.

A window partitioned by key sends every row of a key to one task, so one hot
key (say the shared walk-in customer holding a third of all rows) would be
scanned by a single task.  These scans instead cut the globally ordered rows
into range chunks:

1. ``repartitionByRange`` on (keys, order) splits the data into ranges of
   similar size; a hot key's rows are spread over consecutive ranges, and each
   range becomes a chunk (its partition id, monotone in the order).
2. The window runs per (keys, chunk), so every task holds at most one range.
3. Only keys that straddle a chunk boundary need a correction from the
   neighbouring chunk.  A boundary splits at most one key, so the corrections
   number fewer than the chunk count: a bounded table that is broadcast back.

The chunked frame feeds both the window and the correction table; it is
checkpointed once, so the chunk a row lands in is decided once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_tm_chunk"


def _chunk_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunk_by_range(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Range-partition on (keys, order) and tag each row with its chunk id.

    The tagged rows are checkpointed to the cluster's checkpoint folder, so
    the window and the correction table read the same chunk of every row
    even if Spark plans their inputs separately or recomputes them."""
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = df.repartitionByRange(_chunk_count(df), *sort).withColumn(CHUNK, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def _attach(df: DataFrame, fixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a bounded per-(key, chunk) correction table by broadcast."""
    renamed = fixes.select(
        *[F.col(k).alias(f"_tm_fk_{k}") for k in keys],
        F.col(CHUNK).alias("_tm_fchunk"),
        *[c for c in fixes.columns if c not in (*keys, CHUNK)],
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(k).eqNullSafe(F.col(f"_tm_fk_{k}")) for k in keys],
        F.col(CHUNK) == F.col("_tm_fchunk"),
    )
    joined = df.join(F.broadcast(renamed), cond, "left")
    return joined.drop(*[f"_tm_fk_{k}" for k in keys], "_tm_fchunk")


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per key in ``order``.

    Rows tied in ``order`` stay in one chunk; among them the split of the sum
    is arbitrary, but every tie group's total is exact.
    """
    c = chunk_by_range(df, keys, order)
    part = [*keys, CHUNK]
    local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_tm_v", value).withColumn("_tm_local", F.sum("_tm_v").over(local))
    totals = c.groupBy(*part).agg(F.sum("_tm_v").alias("_tm_total"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("_tm_offset", F.sum("_tm_total").over(before))
        .where(F.col("_tm_offset").isNotNull())
        .select(*part, "_tm_offset")
    )
    res = _attach(c, offsets, keys)
    res = res.withColumn(out, F.col("_tm_local") + F.coalesce(F.col("_tm_offset"), F.lit(0)))
    return res.drop("_tm_v", "_tm_local", "_tm_offset", CHUNK)


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: dict[str, Column]
) -> DataFrame:
    """Add one column per ``values`` entry: the running maximum of its value
    per key in ``order``, NULLs ignored (NULL until a value is seen).

    Rows tied in ``order`` stay in one chunk, but among them the running
    value is taken in an arbitrary order."""
    c = chunk_by_range(df, keys, order)
    part = [*keys, CHUNK]
    local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    names = list(values)
    for i, name in enumerate(names):
        c = c.withColumn(f"_tm_v{i}", values[name]).withColumn(f"_tm_l{i}", F.max(f"_tm_v{i}").over(local))
    totals = c.groupBy(*part).agg(*[F.max(f"_tm_v{i}").alias(f"_tm_t{i}") for i in range(len(names))])
    offsets = totals.select(*part, *[F.max(f"_tm_t{i}").over(before).alias(f"_tm_o{i}") for i in range(len(names))])
    offsets = offsets.where(reduce(lambda a, b: a | b, [F.col(f"_tm_o{i}").isNotNull() for i in range(len(names))]))
    res = _attach(c, offsets, keys)
    for i, name in enumerate(names):
        res = res.withColumn(name, F.greatest(F.col(f"_tm_l{i}"), F.col(f"_tm_o{i}")))
    helpers = [f"_tm_{x}{i}" for i in range(len(names)) for x in ("v", "l", "o")]
    return res.drop(*helpers, CHUNK)


def position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: 1-based position of each row within its key in ``order``."""
    return running_sum(df, keys, order, F.lit(1).cast("long"), out).withColumn(out, F.col(out).cast("int"))


def next_greater(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the smallest ``value`` of the same key strictly greater
    than the row's own, or NULL.  Equal values get equal results; NULL keys
    form one group; a NULL value gets NULL."""
    d = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    c = chunk_by_range(d, keys, [F.col(value).asc()])
    part = [*keys, CHUNK]
    c = c.withColumn("_tm_next", F.lead(value).over(Window.partitionBy(*part).orderBy(value)))
    firsts = c.groupBy(*part).agg(F.min(value).alias("_tm_first"))
    fixes = (
        firsts.withColumn("_tm_after", F.lead("_tm_first").over(Window.partitionBy(*keys).orderBy(CHUNK)))
        .where(F.col("_tm_after").isNotNull())
        .select(*part, "_tm_after")
    )
    nexts = _attach(c, fixes, keys).select(
        *[F.col(k).alias(f"_tm_nk_{k}") for k in keys],
        F.col(value).alias("_tm_nv"),
        F.coalesce("_tm_next", "_tm_after").alias(out),
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(k).eqNullSafe(F.col(f"_tm_nk_{k}")) for k in keys],
        F.col(value) == F.col("_tm_nv"),
    )
    return df.join(nexts, cond, "left").drop(*[f"_tm_nk_{k}" for k in keys], "_tm_nv")


def previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], out: str
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the same key,
    ordering ascending by ``order`` with NULLs first; NULL for a key's first
    row.  ``cols`` must be equal on rows tied in ``order``."""
    sort = [F.col(o).asc_nulls_first() for o in order]
    c = chunk_by_range(df, keys, sort)
    part = [*keys, CHUNK]
    packed = F.struct(*[F.col(x) for x in cols])
    c = c.withColumn(out, F.lag(packed).over(Window.partitionBy(*part).orderBy(*sort)))
    lasts = c.groupBy(*part).agg(F.max_by(packed, F.struct(*[F.col(o) for o in order])).alias("_tm_last"))
    fixes = (
        lasts.withColumn("_tm_before", F.lag("_tm_last").over(Window.partitionBy(*keys).orderBy(CHUNK)))
        .where(F.col("_tm_before").isNotNull())
        .select(*part, "_tm_before")
    )
    res = _attach(c, fixes, keys)
    return res.withColumn(out, F.coalesce(F.col(out), F.col("_tm_before"))).drop("_tm_before", CHUNK)
