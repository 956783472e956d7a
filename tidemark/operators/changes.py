"""Row-level change feeds: snapshot diffs, netting of a change log, applying
a feed, and classification of change rows.

A feed row carries a row image plus ``change_action`` (INSERT or DELETE) and
``is_update``.  An update is a pair: DELETE/true with the old image and
INSERT/true with the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null, any_null
from tidemark.operators.scan import running_sum
from tidemark.spec import ACTION, IS_UPDATE, Dimension


def feed_columns(dim: Dimension) -> list[str]:
    return [*dim.current_columns, ACTION, IS_UPDATE]


def classify_changes(log: DataFrame) -> DataFrame:
    """Add ``kind``: insert, update_new, update_old or delete."""
    action, upd = F.col(ACTION), F.col(IS_UPDATE)
    kind = (
        F.when((action == "INSERT") & ~upd, F.lit("insert"))
        .when((action == "INSERT") & upd, F.lit("update_new"))
        .when((action == "DELETE") & upd, F.lit("update_old"))
        .when((action == "DELETE") & ~upd, F.lit("delete"))
    )
    return log.withColumn("kind", kind)


def _mark_updates(diff: DataFrame, dim: Dimension) -> DataFrame:
    """Set ``is_update`` on feed rows whose key has both a DELETE and an
    INSERT row.  The per-key flags come from a map-side combined aggregate."""
    flags = (
        diff.where(all_not_null(dim.keys))
        .groupBy(*dim.keys)
        .agg(
            F.max((F.col(ACTION) == "DELETE").cast("int")).alias("_tm_d"),
            F.max((F.col(ACTION) == "INSERT").cast("int")).alias("_tm_i"),
        )
    )
    out = diff.join(flags, list(dim.keys), "left")
    upd = F.coalesce((F.col("_tm_d") == 1) & (F.col("_tm_i") == 1), F.lit(False))
    return out.select(*dim.current_columns, ACTION, upd.alias(IS_UPDATE))


def multiset_delta(before: DataFrame, after: DataFrame, cols: list[str]) -> DataFrame:
    """Whole-row multiset difference: ``_tm_delta`` = copies in ``after``
    minus copies in ``before``, per distinct row (NULL equal to NULL); rows
    whose counts agree are dropped.  One aggregation, no join."""
    tagged = before.select(*cols, F.lit(-1).alias("_tm_w")).unionByName(after.select(*cols, F.lit(1).alias("_tm_w")))
    return tagged.groupBy(*cols).agg(F.sum("_tm_w").alias("_tm_delta")).where(F.col("_tm_delta") != 0)


def _expand_delta(delta: DataFrame, cols: list[str]) -> DataFrame:
    """One DELETE row per missing copy and one INSERT row per extra copy."""
    copies = F.explode(F.sequence(F.lit(1), F.abs(F.col("_tm_delta")).cast("int")))
    action = F.when(F.col("_tm_delta") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    return delta.select(*cols, action.alias(ACTION), copies.alias("_tm_copy")).drop("_tm_copy")


def change_feed(before: DataFrame, after: DataFrame, dim: Dimension) -> DataFrame:
    """Row changes between two states of a current table.

    Rows are compared whole (keys, attributes and stamp, NULL equal to NULL)
    as multisets: a row of ``before`` without an equal row in ``after`` is a
    DELETE, the reverse an INSERT.  ``is_update`` marks rows of a non-NULL
    key that has both.  Applying the feed to ``before`` gives ``after``.
    """
    cols = dim.current_columns
    return _mark_updates(_expand_delta(multiset_delta(before, after, cols), cols), dim)


def feed_from_tagged(tagged: DataFrame, dim: Dimension) -> DataFrame:
    """The change feed of a Type 1 merge, from its tagged output.

    Unchanged rows are common to both states and cancel in a diff, so the
    diff of the two tables equals the diff of the old images of updated rows
    against the new images of updated and inserted rows.  Only changed rows
    are shuffled, not the whole table.
    """
    cols = dim.current_columns
    changed = tagged.where(F.col("_tm_tag") != "keep")
    new_images = changed.select(*cols)
    old_images = changed.where(F.col("_tm_old").isNotNull()).select(*[F.col("_tm_old")[c].alias(c) for c in cols])
    return _mark_updates(_expand_delta(multiset_delta(old_images, new_images, cols), cols), dim)


def apply_feed(before: DataFrame, feed: DataFrame, dim: Dimension) -> DataFrame:
    """Apply a feed to a table state: remove one row per DELETE image and add
    one per INSERT image (multisets, whole rows)."""
    cols = dim.current_columns
    weighted = before.select(*cols, F.lit(1).alias("_tm_w")).unionByName(
        feed.select(*cols, F.when(F.col(ACTION) == "INSERT", 1).otherwise(-1).alias("_tm_w"))
    )
    counts = weighted.groupBy(*cols).agg(F.sum("_tm_w").alias("_tm_n")).where(F.col("_tm_n") > 0)
    return counts.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_tm_n").cast("int"))).alias("_tm_copy")).drop(
        "_tm_copy"
    )


def multiset_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """One row, ``equal``: whether two frames hold the same rows as multisets."""
    delta = multiset_delta(left, right, cols)
    return delta.agg((F.count(F.lit(1)) == 0).alias("equal"))


def dedupe_log(log: DataFrame) -> DataFrame:
    """Rows of a change log equal in every column except ``logged_at`` count once."""
    cols = [c for c in log.columns if c != "logged_at"]
    return log.select(*cols).distinct()


def net_changes(log: DataFrame, dim: Dimension, seq: str = "commit_seq") -> DataFrame:
    """Collapse a change log to its net effect per row.

    A key's rows are ordered by ``seq`` with DELETE before INSERT inside a
    commit and split into lives, each plain INSERT starting a new life.  Per
    life the before image is the first row's if it is a DELETE, the after
    image the last row's if it is an INSERT; the output is nothing (neither,
    or both equal), a plain DELETE, a plain INSERT, or an update pair.  Rows
    with a NULL key pass through unchanged.

    Lives come from a chunked running count (no key is scanned by a single
    task), and the first and last rows of a life from ``min_by``/``max_by``,
    which combine map-side.
    """
    rows = dedupe_log(log)
    image_cols = [*dim.attributes, dim.stamp]
    out_cols = feed_columns(dim)
    passthrough = rows.where(any_null(dim.keys)).select(*out_cols)
    keyed = rows.where(all_not_null(dim.keys))
    rank = F.when(F.col(ACTION) == "DELETE", 0).otherwise(1)
    keyed = keyed.withColumn("_tm_rank", rank).withColumn(
        "_tm_start", ((F.col(ACTION) == "INSERT") & ~F.col(IS_UPDATE)).cast("long")
    )
    order = [F.col(seq).asc_nulls_first(), F.col("_tm_rank").asc(), F.col(IS_UPDATE).asc_nulls_first(),
             F.col(dim.stamp).asc_nulls_first()]
    keyed = running_sum(keyed, dim.keys, order, F.col("_tm_start"), "_tm_life")
    entry = F.struct(F.col(ACTION).alias("a"), F.struct(*[F.col(c) for c in image_cols]).alias("img"))
    pos = F.struct(F.col(seq), F.col("_tm_rank"), F.col(IS_UPDATE), F.col(dim.stamp))
    lives = keyed.groupBy(*dim.keys, "_tm_life").agg(
        F.min_by(entry, pos).alias("_tm_first"), F.max_by(entry, pos).alias("_tm_last")
    )
    before = F.when(F.col("_tm_first.a") == "DELETE", F.col("_tm_first.img"))
    after = F.when(F.col("_tm_last.a") == "INSERT", F.col("_tm_last.img"))
    lives = lives.select(*dim.keys, before.alias("b"), after.alias("f"))
    same = F.lit(True)
    for c in image_cols:
        same = same & F.col("b")[c].eqNullSafe(F.col("f")[c])
    both = F.col("b").isNotNull() & F.col("f").isNotNull()
    del_row = F.when(F.col("b").isNotNull() & ~(both & same),
                     F.struct(F.col("b").alias("img"), F.lit("DELETE").alias("a"), both.alias("u")))
    ins_row = F.when(F.col("f").isNotNull() & ~(both & same),
                     F.struct(F.col("f").alias("img"), F.lit("INSERT").alias("a"), both.alias("u")))
    exploded = lives.select(*dim.keys, F.explode(F.filter(F.array(del_row, ins_row), lambda x: x.isNotNull())).alias("r"))
    netted = exploded.select(
        *dim.keys, *[F.col("r.img")[c].alias(c) for c in image_cols],
        F.col("r.a").alias(ACTION), F.col("r.u").alias(IS_UPDATE),
    )
    return netted.unionByName(passthrough)
