"""Merges of a keyed source into a current-state table, expressed as joins.

``MERGE`` is not available on plain Parquet tables, so each merge is a join of
the target with one source row per key, followed by one projection that
decides, row by row, what the new table holds.

Source rows are reduced to one per key with an aggregate (``max_by`` over the
delivery order), which Spark combines map-side: a key carried by a third of
the staged rows costs one partial row per task, not one giant group.

The target (the large current table) is never shuffled when the source is
proven small: it is left-joined to a broadcast source, and the new keys are
found by a semi-join of the target's key column against the broadcast source
keys.  Beyond the limit the same two joins are shuffled.  Target rows without a
key then skip the join, since all of them would meet in one task, and new keys
are found against distinct target keys.  The row-by-row part is a left join, so
adaptive execution can split a key that many target rows share; it could not in
a full outer join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null, any_differs, any_differs_null_safe, any_null
from tidemark.functions.timefn import batch_label_digits
from tidemark.operators.sizing import may_broadcast
from tidemark.spec import Dimension

LABEL = "_tm_label"
DELIVERY_ORDER = (LABEL, "file_path", "file_row")


def with_batch_label(staged: DataFrame) -> DataFrame:
    """Add the batch label taken from ``file_path`` (``customer_<14 digits>``)."""
    return staged.withColumn(LABEL, batch_label_digits(F.col("file_path")))


def latest_per_key(
    staged: DataFrame,
    dim: Dimension,
    order: Sequence[str] = DELIVERY_ORDER,
    carry: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """One row per non-NULL key: the attributes (and ``carry`` columns) of
    the row that is greatest in ``order``.  ``count_as`` adds the number of
    rows the key had, repeats included.  Rows with a NULL key are left out.
    """
    packed = F.struct(*[F.col(c) for c in (*dim.attributes, *carry)])
    aggs = [F.max_by(packed, F.struct(*[F.col(o) for o in order])).alias("_tm_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = staged.where(all_not_null(dim.keys)).groupBy(*dim.keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*dim.keys, "_tm_latest.*", *extra)


def latest_staged(staged: DataFrame, dim: Dimension, **kw) -> DataFrame:
    """``latest_per_key`` over staged CSV rows in delivery order: batch
    label, then file path, then row number within the file."""
    return latest_per_key(with_batch_label(staged), dim, DELIVERY_ORDER, **kw)


def null_key_rows(staged: DataFrame, dim: Dimension) -> DataFrame:
    """Staged rows whose key is (partly) NULL; they can never match a target row."""
    return staged.where(any_null(dim.keys))


def source_is_small(staged: DataFrame) -> bool:
    """Whether a merge source derived from ``staged`` may be broadcast.

    The source holds at most one row per staged row, so bounding the staged
    rows and their bytes bounds the broadcast side.
    """
    return may_broadcast(staged)


def match_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], broadcast_source: bool) -> DataFrame:
    """Pair target rows with source rows on equal keys (NULL never matches).

    Output: the key columns (from whichever side exists), ``t`` (the target
    row as a struct, NULL when absent) and ``s`` (the source row, NULL when
    absent).  A duplicated target key gives one pair per target row; the
    source must hold at most one row per key.
    """
    t = target.select(*[F.col(k).alias(f"_tm_t_{k}") for k in keys], F.struct(*target.columns).alias("t"))
    s = source.select(*[F.col(k).alias(f"_tm_s_{k}") for k in keys], F.struct(*source.columns).alias("s"))
    cond = None
    for k in keys:
        term = F.col(f"_tm_t_{k}") == F.col(f"_tm_s_{k}")
        cond = term if cond is None else cond & term
    no_s = F.lit(None).cast(s.schema["s"].dataType).alias("s")
    no_t = F.lit(None).cast(t.schema["t"].dataType).alias("t")
    if broadcast_source:
        joined = t.join(F.broadcast(s), cond, "left")
        present = target.select(*keys).join(F.broadcast(source.select(*keys)), list(keys), "left_semi").distinct()
        fresh = source.join(F.broadcast(present), list(keys), "left_anti")
    else:
        has_key = all_not_null([f"_tm_t_{k}" for k in keys])
        joined = t.where(has_key).join(s, cond, "left")
        joined = joined.unionByName(t.where(~has_key).select("*", *[F.lit(None).cast(source.schema[k].dataType).alias(f"_tm_s_{k}") for k in keys], no_s))
        fresh = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    joined = joined.unionByName(fresh.select(
        *[F.lit(None).cast(target.schema[k].dataType).alias(f"_tm_t_{k}") for k in keys],
        *[F.col(k).alias(f"_tm_s_{k}") for k in keys], no_t, F.struct(*source.columns).alias("s"),
    ))
    keycols = [F.coalesce(F.col(f"_tm_t_{k}"), F.col(f"_tm_s_{k}")).alias(k) for k in keys]
    return joined.select(*keycols, "t", "s")


def side_of(matched: DataFrame) -> Column:
    return (
        F.when(F.col("t").isNotNull() & F.col("s").isNotNull(), F.lit("both"))
        .when(F.col("t").isNotNull(), F.lit("target"))
        .otherwise(F.lit("source"))
    )


def _attr_pairs(dim: Dimension):
    return [F.col("t")[a] for a in dim.attributes], [F.col("s")[a] for a in dim.attributes]


# Row tags produced by the merges: what happened to each output row.
KEEP, UPDATE, INSERT = "keep", "update", "insert"


def scd1_tagged(
    current: DataFrame,
    source: DataFrame,
    dim: Dimension,
    at: Column,
    *,
    null_safe: bool = False,
    broadcast_source: bool = False,
    null_key_inserts: DataFrame | None = None,
) -> DataFrame:
    """Type 1 upsert with each output row tagged.

    A matched target row changes when some attribute differs (with both
    values non-NULL, or NULL-safely when ``null_safe``); it then takes every
    source attribute, NULLs included, and the stamp ``at``.  Other target
    rows are kept.  Source keys missing from the target are inserted with
    ``at``, as is every row of ``null_key_inserts``.

    Output: the current-table columns, ``_tm_tag`` (keep, update or insert)
    and ``_tm_old`` (the previous image of an updated row).
    """
    m = match_rows(current, source.select(*dim.keys, *dim.attributes), dim.keys, broadcast_source)
    t_attrs, s_attrs = _attr_pairs(dim)
    differs = any_differs_null_safe(t_attrs, s_attrs) if null_safe else any_differs(t_attrs, s_attrs)
    has_t, has_s = F.col("t").isNotNull(), F.col("s").isNotNull()
    tag = F.when(~has_t, F.lit(INSERT)).when(has_s & differs, F.lit(UPDATE)).otherwise(F.lit(KEEP))
    m = m.withColumn("_tm_tag", tag)
    take = F.col("_tm_tag") != KEEP
    cols = [F.col(k) for k in dim.keys]
    cols += [F.when(take, F.col("s")[a]).otherwise(F.col("t")[a]).alias(a) for a in dim.attributes]
    cols.append(F.when(take, at).otherwise(F.col("t")[dim.stamp]).alias(dim.stamp))
    old = F.when(F.col("_tm_tag") == UPDATE, F.col("t"))
    out = m.select(*cols, "_tm_tag", old.alias("_tm_old"))
    if null_key_inserts is not None:
        extra = null_key_inserts.select(
            *dim.keys, *dim.attributes, at.alias(dim.stamp), F.lit(INSERT).alias("_tm_tag"),
            F.lit(None).cast(out.schema["_tm_old"].dataType).alias("_tm_old"),
        )
        out = out.unionByName(extra)
    return out


def scd1_merge(current: DataFrame, source: DataFrame, dim: Dimension, at: Column, **kw) -> DataFrame:
    """The new current table of a Type 1 upsert (see ``scd1_tagged``)."""
    return scd1_tagged(current, source, dim, at, **kw).select(*dim.current_columns)


def scd1_merge_with_delete(
    current: DataFrame, snapshot: DataFrame, dim: Dimension, at: Column, *, broadcast_source: bool = False
) -> DataFrame:
    """Type 1 merge of a full snapshot that also deletes: target rows whose
    key is NULL or absent from the snapshot are removed."""
    m = match_rows(current, snapshot.select(*dim.keys, *dim.attributes), dim.keys, broadcast_source)
    m = m.where(F.col("s").isNotNull())
    t_attrs, s_attrs = _attr_pairs(dim)
    take = F.col("t").isNull() | any_differs(t_attrs, s_attrs)
    cols = [F.col(k) for k in dim.keys]
    cols += [F.when(take, F.col("s")[a]).otherwise(F.col("t")[a]).alias(a) for a in dim.attributes]
    cols.append(F.when(take, at).otherwise(F.col("t")[dim.stamp]).alias(dim.stamp))
    return m.select(*cols)


@dataclass(frozen=True)
class Clause:
    """One guarded clause of a general merge.

    ``action`` is ``delete`` or ``update`` (for matched rows) or ``insert``
    (for source rows without a target).  ``guard`` receives the target and
    source row structs and returns a condition; NULL counts as false.  An
    update takes every source attribute and the stamp.
    """

    action: str
    guard: Callable[[Column, Column], Column] | None = None


def merge_with_clauses(
    current: DataFrame,
    source: DataFrame,
    dim: Dimension,
    clauses: Sequence[Clause],
    at: Column,
    *,
    broadcast_source: bool = False,
) -> DataFrame:
    """General merge: for each pair the first clause whose kind applies and
    whose guard holds decides; rows no clause takes are left as they are
    (unmatched source rows are then not inserted)."""
    m = match_rows(current, source.select(*dim.keys, *dim.attributes), dim.keys, broadcast_source)
    t, s = F.col("t"), F.col("s")
    matched, source_only = t.isNotNull() & s.isNotNull(), t.isNull()
    decision = None
    for clause in clauses:
        applies = source_only if clause.action == "insert" else matched
        guard = F.coalesce(clause.guard(t, s), F.lit(False)) if clause.guard is not None else F.lit(True)
        cond = applies & guard
        decision = (F.when(cond, F.lit(clause.action)) if decision is None
                    else decision.when(cond, F.lit(clause.action)))
    decision = (decision.otherwise(F.lit(KEEP)) if decision is not None else F.lit(KEEP))
    m = m.withColumn("_tm_do", decision)
    m = m.where((F.col("_tm_do") != "delete") & ~(source_only & (F.col("_tm_do") == KEEP)))
    take = F.col("_tm_do").isin("update", "insert")
    cols = [F.col(k) for k in dim.keys]
    cols += [F.when(take, s[a]).otherwise(t[a]).alias(a) for a in dim.attributes]
    cols.append(F.when(take, at).otherwise(t[dim.stamp]).alias(dim.stamp))
    return m.select(*cols)


def scd3_merge(
    current: DataFrame,
    source: DataFrame,
    dim: Dimension,
    column: str,
    at: Column,
    *,
    broadcast_source: bool = False,
) -> DataFrame:
    """Type 3 merge on ``column``: keep ``current_<column>`` and the value
    it replaced, ``old_<column>``, in one row per target row.

    ``current`` holds the keys, ``current_<column>``, ``old_<column>`` and
    the stamp.  A matched row whose value differs from the source (both
    non-NULL) shifts its current value to old and takes the source value
    with stamp ``at``; new source keys are inserted with an empty old value.
    """
    cur, old = f"current_{column}", f"old_{column}"
    m = match_rows(current, source.select(*dim.keys, column), dim.keys, broadcast_source)
    t, s = F.col("t"), F.col("s")
    changed = t.isNotNull() & s.isNotNull() & F.coalesce(t[cur] != s[column], F.lit(False))
    fresh = t.isNull()
    return m.select(
        *dim.keys,
        F.when(fresh | changed, s[column]).otherwise(t[cur]).alias(cur),
        F.when(fresh, F.lit(None).cast("string")).when(changed, t[cur]).otherwise(t[old]).alias(old),
        F.when(fresh | changed, at).otherwise(t[dim.stamp]).alias(dim.stamp),
    )


def changed_pairs(current: DataFrame, source: DataFrame, dim: Dimension, broadcast_source: bool = False) -> DataFrame:
    """Matched (target, source) pairs with their change flags.

    ``changed`` uses SQL inequality (a change to or from NULL is missed),
    ``changed_null_safe`` treats NULL as a value, and ``changed_columns``
    lists the null-safely differing attributes in column order.
    """
    from tidemark.functions.compare import differing_names

    m = match_rows(current, source.select(*dim.keys, *dim.attributes), dim.keys, broadcast_source)
    m = m.where(F.col("t").isNotNull() & F.col("s").isNotNull())
    t_attrs, s_attrs = _attr_pairs(dim)
    return m.select(
        *dim.keys,
        F.col("t")[dim.stamp].alias(f"target_{dim.stamp}"),
        any_differs(t_attrs, s_attrs).alias("changed"),
        any_differs_null_safe(t_attrs, s_attrs).alias("changed_null_safe"),
        differing_names(dim.attributes, t_attrs, s_attrs).alias("changed_columns"),
    )


def new_keys(staged: DataFrame, current: DataFrame, dim: Dimension, count_as: str = "staged_rows") -> DataFrame:
    """Distinct non-NULL staged keys absent from ``current``, with the number
    of staged rows carrying each.  The staged side is aggregated first, so
    the anti-join sees one row per key."""
    counts = staged.where(all_not_null(dim.keys)).groupBy(*dim.keys).agg(F.count(F.lit(1)).alias(count_as))
    return counts.join(current.select(*dim.keys), list(dim.keys), "left_anti")


def one_per_key_or_fail(staged: DataFrame, dim: Dimension) -> DataFrame:
    """Reject a source holding several rows for one key.

    The check runs inside the plan: a duplicated key raises when the result
    is computed, with no extra pass over the data.
    """
    counted = staged.where(all_not_null(dim.keys)).groupBy(*dim.keys).agg(
        F.count(F.lit(1)).alias("_tm_n"), F.first(F.struct(*staged.columns)).alias("_tm_row")
    )
    checked = counted.withColumn(
        "_tm_ok",
        F.when(F.col("_tm_n") > 1, F.raise_error(F.lit("merge source has several rows for one key")))
        .otherwise(F.lit(True)),
    )
    return checked.where(F.col("_tm_ok")).select("_tm_row.*")
