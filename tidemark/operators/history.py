"""Type 2 history: change sets built from a netted feed, and their apply.

A change set has the history columns plus ``dml_type``:

* ``I`` rows are new versions (from plain inserts and update after images);
* ``U`` rows close the open version an update replaces;
* ``D`` rows close the open version of a deleted key.

``U`` and ``D`` rows carry NULL attributes and name the version they close by
(key, start_time).  The apply closes those versions and inserts ``I`` rows
that match no existing version.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null
from tidemark.functions.timefn import open_end
from tidemark.operators.changes import net_changes
from tidemark.operators.scan import next_greater
from tidemark.spec import ACTION, IS_UPDATE, Dimension


def open_versions(history: DataFrame, dim: Dimension) -> DataFrame:
    """Versions still valid: ``is_current`` true."""
    return history.where(F.col(dim.current_flag) == F.lit(True))


def closed_versions(history: DataFrame, dim: Dimension) -> DataFrame:
    """Versions superseded or deleted: ``is_current`` false."""
    return history.where(F.col(dim.current_flag) == F.lit(False))


def _typed_nulls(dim: Dimension, schema) -> list[Column]:
    return [F.lit(None).cast(schema[a].dataType).alias(a) for a in dim.attributes]


def _keyed(feed: DataFrame, dim: Dimension) -> DataFrame:
    return feed.where(all_not_null(dim.keys))


def validity_intervals(rows: DataFrame, dim: Dimension, ts: str) -> DataFrame:
    """Chain each key's row images into versions: ``start_time`` = ``ts``,
    ``end_time`` = the key's next greater ``ts`` (or the open end) and
    ``is_current`` when there is none.  Equal stamps get equal ends."""
    chained = next_greater(rows, dim.keys, ts, "_tm_next")
    return chained.select(
        *dim.keys,
        *dim.attributes,
        F.col(ts).alias(dim.start),
        F.coalesce(F.col("_tm_next"), open_end()).alias(dim.end),
        F.col("_tm_next").isNull().alias(dim.current_flag),
    )


def insert_rows(feed: DataFrame, dim: Dimension, chain: bool = True) -> DataFrame:
    """``I`` rows for plain inserts, chained among the key's plain inserts.
    History is not consulted.  A feed known to hold at most one plain insert
    per key (such as that of a Type 1 merge) needs no chaining."""
    ins = _keyed(feed, dim).where((F.col(ACTION) == "INSERT") & ~F.col(IS_UPDATE))
    if not chain:
        return ins.select(
            *dim.keys, *dim.attributes, F.col(dim.stamp).alias(dim.start), open_end().alias(dim.end),
            F.lit(True).alias(dim.current_flag), F.lit("I").alias("dml_type"),
        )
    return validity_intervals(ins, dim, dim.stamp).withColumn("dml_type", F.lit("I"))


def _update_starts(feed: DataFrame, opened: DataFrame, dim: Dimension, at: Column, close_later: bool) -> DataFrame:
    """Per update after image, the start of its new version: the image's
    stamp, or ``at`` when an open version does not start before it."""
    news = _keyed(feed, dim).where((F.col(ACTION) == "INSERT") & F.col(IS_UPDATE))
    latest_open = opened.groupBy(*dim.keys).agg(F.max(dim.start).alias("_tm_open_start"))
    news = news.join(latest_open, list(dim.keys), "left")
    stale = F.coalesce(F.col("_tm_open_start") >= F.col(dim.stamp), F.lit(False))
    start = F.when(stale, checked(at, F.col("_tm_open_start"), at, close_later)).otherwise(F.col(dim.stamp))
    return news.withColumn("_tm_s", start)


def update_rows(feed: DataFrame, history: DataFrame, dim: Dimension, at: Column, close_later: bool = False) -> DataFrame:
    """``I`` rows for update after images and ``U`` rows closing each open
    version of an updated key at the new version's start."""
    opened = open_versions(history, dim)
    news = _update_starts(feed, opened, dim, at, close_later)
    i_rows = news.select(
        *dim.keys, *dim.attributes, F.col("_tm_s").alias(dim.start), open_end().alias(dim.end),
        F.lit(True).alias(dim.current_flag), F.lit("I").alias("dml_type"),
    )
    olds = _keyed(feed, dim).where((F.col(ACTION) == "DELETE") & F.col(IS_UPDATE)).select(*dim.keys).distinct()
    ends = news.groupBy(*dim.keys).agg(F.min("_tm_s").alias("_tm_end"))
    closing = opened.join(olds, list(dim.keys), "left_semi").join(ends, list(dim.keys), "left")
    u_rows = closing.select(
        *dim.keys, *_typed_nulls(dim, history.schema), F.col(dim.start),
        checked(at, F.col(dim.start), F.col("_tm_end"), close_later).alias(dim.end),
        F.lit(False).alias(dim.current_flag), F.lit("U").alias("dml_type"),
    )
    return i_rows.unionByName(u_rows).distinct()


def delete_rows(feed: DataFrame, history: DataFrame, dim: Dimension, at: Column, close_later: bool = False) -> DataFrame:
    """``D`` rows: each open version of a deleted key ends at ``at``, or at
    the key's re-insert stamp when the same interval inserts it again."""
    keyed = _keyed(feed, dim)
    dels = keyed.where((F.col(ACTION) == "DELETE") & ~F.col(IS_UPDATE)).select(*dim.keys)
    reins = (
        keyed.where((F.col(ACTION) == "INSERT") & ~F.col(IS_UPDATE))
        .groupBy(*dim.keys)
        .agg(F.min(dim.stamp).alias("_tm_re"))
    )
    closing = open_versions(history, dim).join(dels, list(dim.keys), "inner").join(reins, list(dim.keys), "left")
    return closing.select(
        *dim.keys, *_typed_nulls(dim, history.schema), F.col(dim.start),
        checked(at, F.col(dim.start), F.coalesce(F.col("_tm_re"), at), close_later).alias(dim.end),
        F.lit(None).cast("boolean").alias(dim.current_flag), F.lit("D").alias("dml_type"),
    )


def checked(at: Column, start: Column, value: Column, close_later: bool = False) -> Column:
    """``value``, or a failure when ``at`` is not later than the open version
    ``start`` it changes (a NULL start cannot be compared and passes).  The
    check sits in a CASE branch, so it runs only
    on a violating row whatever order the optimizer evaluates filters in.

    With ``close_later`` only equal times fail: a new version from ``at`` on
    could not be told from the one it replaces."""
    fail = F.raise_error(F.lit("load time must be later than every open version it changes"))
    return F.when(start.isNull() | (at > start) | ((at != start) & F.lit(close_later)), value).otherwise(fail.cast("timestamp_ntz"))


def change_set(
    feed: DataFrame, history: DataFrame, dim: Dimension, at: Column, chain_inserts: bool = True, close_later: bool = False
) -> DataFrame:
    """The Type 2 change set of one interval: the distinct union of insert,
    update and delete rows.  It fails when ``at`` is not later than every
    open version of a key in the feed.

    Recurring loads, whose load times are given, set ``close_later``: a version
    that starts after ``at`` is closed like any other. It then ends before it
    starts, so it was never valid."""
    parts = insert_rows(feed, dim, chain_inserts).unionByName(update_rows(feed, history, dim, at, close_later)).unionByName(
        delete_rows(feed, history, dim, at, close_later)
    )
    return parts.unionByName(_late_versions(feed, history, dim, at, parts, close_later)).distinct()


def _late_versions(feed: DataFrame, history: DataFrame, dim: Dimension, at: Column, like: DataFrame, close_later: bool) -> DataFrame:
    """No rows, or a failure where an open version of a key in the feed
    starts at ``at`` or, without ``close_later``, after it."""
    is_late = F.col(dim.start) == at if close_later else F.col(dim.start) >= at
    rows = _keyed(feed, dim).groupBy(*dim.keys).agg(F.count("*").alias("_tm_rows"))
    late = open_versions(history, dim).where(is_late).join(rows, list(dim.keys))
    # The failing expression reads both sides of the join, so that only joined rows reach it.
    fail = F.raise_error(F.lit("load time must be later than every open version of a key in the feed"))
    failed = F.when((F.col("_tm_rows") > 0) & is_late, fail.cast("boolean")).otherwise(False)
    return late.where(failed).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema))


def apply_change_set(history: DataFrame, changes: DataFrame, dim: Dimension, effect: str | None = None) -> DataFrame:
    """Type 2 apply.  A history row named by a ``U`` or ``D`` row (equal,
    non-NULL key and start) takes its end and is closed; an ``I`` row naming
    no existing version is inserted; all other rows stay, repeats included.
    ``effect`` names a column to add: closed, opened or kept.
    """
    on = [*dim.keys, dim.start]
    closes = (
        changes.where(F.col("dml_type").isin("U", "D") & all_not_null(on))
        .groupBy(*on)
        .agg(F.min(dim.end).alias("_tm_close"), F.max(F.lit(True)).alias("_tm_hit"))
    )
    kept = history.join(closes, on, "left")
    hit = F.coalesce(F.col("_tm_hit"), F.lit(False))
    kept = kept.select(
        *dim.keys, *dim.attributes, F.col(dim.start),
        F.when(hit, F.col("_tm_close")).otherwise(F.col(dim.end)).alias(dim.end),
        F.when(hit, F.lit(False)).otherwise(F.col(dim.current_flag)).alias(dim.current_flag),
        *([F.when(hit, "closed").otherwise("kept").alias(effect)] if effect else []),
    )
    inserts = changes.where(F.col("dml_type") == "I").join(
        history.select(*on).where(all_not_null(on)), on, "left_anti"
    )
    return kept.unionByName(inserts.select(*dim.history_columns, *([F.lit("opened").alias(effect)] if effect else [])))


def hourly_steps(log: DataFrame, dim: Dimension, hour: str) -> DataFrame:
    """Per key its ``steps``: the net changes of each ``hour`` of ``log``, in time
    order, with the end of the hour as load time ``at``. A step has the new image of an
    ``updated`` row, whether the row was ``deleted``, and the rows ``added``."""
    feed = net_changes(log, replace(dim, keys=(*dim.keys, hour)))
    image = F.struct(dim.stamp, *dim.attributes)
    is_insert = F.col(ACTION) == "INSERT"
    steps = feed.where(all_not_null(dim.keys)).groupBy(*dim.keys, hour).agg(
        F.max(F.when(is_insert & F.col(IS_UPDATE), image)).alias("updated"),
        F.max(~is_insert & ~F.col(IS_UPDATE)).alias("deleted"),
        F.collect_list(F.when(is_insert & ~F.col(IS_UPDATE), image)).alias("added"),
    )
    step = F.struct((F.col(hour) + F.expr("INTERVAL 1 HOUR")).alias("at"), "updated", "deleted", "added")
    return steps.groupBy(*dim.keys).agg(F.sort_array(F.collect_list(step)).alias("steps"))


def apply_steps(history: DataFrame, steps: DataFrame, dim: Dimension) -> DataFrame:
    """The versions of the keys in ``steps`` after all their steps: what
    ``change_set`` with ``close_later`` and ``apply_change_set`` give, run once per
    step. The versions and steps of one key are held together in a row."""
    keys = list(dim.keys)

    def version(image: Column, start: Column, end: Column, is_current: Column) -> Column:
        return F.struct(*(image[a].alias(a) for a in dim.attributes), start.alias(dim.start), end.alias(dim.end), is_current.alias(dim.current_flag))

    def starts(versions: Column) -> Column:
        return F.filter(F.transform(versions, lambda v: v[dim.start]), lambda s: s.isNotNull())

    def once(value: Column, use) -> Column:
        """``use(value)``, with ``value`` computed once."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def take(versions: Column, step: Column) -> Column:
        opened = starts(F.filter(versions, lambda v: v[dim.current_flag]))
        stamps = F.transform(step["added"], lambda i: i[dim.stamp])
        lists = F.struct(opened.alias("opened"), starts(versions).alias("known"), stamps.alias("stamps"))
        return once(lists, lambda found: applied(versions, step, found["opened"], found["known"], found["stamps"]))

    def applied(versions: Column, step: Column, opened: Column, known: Column, stamps: Column) -> Column:
        at, updated = step["at"], step["updated"]
        start = F.when(F.array_max(opened) >= updated[dim.stamp], at).otherwise(updated[dim.stamp])
        end = F.when(updated.isNotNull(), start).otherwise(F.coalesce(F.array_min(stamps), at))
        closes = updated.isNotNull() | step["deleted"]
        kept = F.transform(versions, lambda v: F.when(closes & F.array_contains(opened, v[dim.start]), version(v, v[dim.start], end, F.lit(False))).otherwise(v))

        def chained(image: Column) -> Column:
            following = F.array_min(F.filter(stamps, lambda s: s > image[dim.stamp]))
            return version(image, image[dim.stamp], F.coalesce(following, open_end()), following.isNull())

        changed = F.filter(F.array(updated), lambda i: i.isNotNull())
        news = F.array_distinct(F.concat(F.transform(changed, lambda i: version(i, start, open_end(), F.lit(True))), F.transform(step["added"], chained)))
        news = F.filter(news, lambda v: ~F.coalesce(F.array_contains(known, v[dim.start]), F.lit(False)))
        fail = F.raise_error(F.lit("load time must differ from the start of every open version of a key in the feed"))
        return F.when(F.array_contains(opened, at), fail).otherwise(F.concat(kept, news))

    row = F.struct(*dim.attributes, dim.start, dim.end, dim.current_flag)
    versions = history.join(steps.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.collect_list(row).alias("versions"))
    # a given number of tasks, as little data can hold much work here
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = steps.join(versions, keys, "left").repartition(tasks, *keys)
    none = F.filter(F.array(F.struct(*(F.lit(None).cast(history.schema[c].dataType).alias(c) for c in dim.history_columns if c not in keys))), lambda v: F.lit(False))
    after = packed.select(*keys, F.explode_outer(F.aggregate("steps", F.coalesce("versions", none), take)).alias("v"))
    return after.where("v is not null").select(*keys, "v.*").select(*dim.history_columns)


def repaired_history(history: DataFrame, current: DataFrame, dim: Dimension, at: Column) -> DataFrame:
    """One chain of versions per key, without overlaps.

    The key's newest ``current`` row is its last, open version, and versions
    that start at its stamp or later are dropped. A key without a current row
    has its last open version closed at ``at``. Of versions with equal starts the
    greatest by end, then attributes, stays, and each ends no later than the next
    begins. Rows without a key, start or stamp are left out."""
    known = history.where(all_not_null([*dim.keys, dim.start]))
    end = F.when(F.col(dim.end) > F.col(dim.start), F.col(dim.end)).otherwise(open_end())
    attributes = F.struct(*dim.attributes)
    versions = known.groupBy(*dim.keys, F.col(dim.start).alias("_tm_start")).agg(F.max(F.struct(end.alias("end"), attributes.alias("row"))).alias("_tm_v"))
    newest = current.where(all_not_null([*dim.keys, dim.stamp])).groupBy(*dim.keys).agg(F.max(F.struct(F.col(dim.stamp).alias("stamp"), attributes.alias("row"))).alias("_tm_c"))
    earlier = versions.join(newest, list(dim.keys), "left").where("_tm_c is null or _tm_start < _tm_c.stamp")
    earlier = earlier.select(*dim.keys, "_tm_start", F.col("_tm_v.end").alias("_tm_end"), F.col("_tm_v.row").alias("_tm_row"), F.lit(False).alias("_tm_live"))
    last = newest.select(*dim.keys, F.col("_tm_c.stamp").alias("_tm_start"), open_end().alias("_tm_end"), F.col("_tm_c.row").alias("_tm_row"), F.lit(True).alias("_tm_live"))
    chained = next_greater(earlier.unionByName(last), dim.keys, "_tm_start", "_tm_next")
    is_gone = F.col("_tm_next").isNull() & ~F.col("_tm_live") & (F.col("_tm_end") == open_end())
    chained = chained.withColumn("_tm_end", F.when(is_gone, at).otherwise(F.least("_tm_end", "_tm_next")))
    return chained.select(
        *dim.keys, *(F.col("_tm_row")[a].alias(a) for a in dim.attributes), F.col("_tm_start").alias(dim.start),
        F.col("_tm_end").alias(dim.end), (F.col("_tm_end") == open_end()).alias(dim.current_flag),
    )


def version_numbers(history: DataFrame, dim: Dimension) -> DataFrame:
    """Number each key's versions from 1, oldest first (start, end, the
    attributes with NULLs first, then the current flag)."""
    from tidemark.operators.scan import position

    keyed = history.where(all_not_null(dim.keys))
    order = [F.col(c).asc_nulls_first() for c in (dim.start, dim.end, *dim.attributes, dim.current_flag)]
    return position(keyed, dim.keys, order, "version")
