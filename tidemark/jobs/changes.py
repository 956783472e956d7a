"""Change-feed jobs: snapshot diffs, the change log and direct DML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null
from tidemark.functions.timefn import DEFAULT_AT, ts_literal
from tidemark.jobs import current as type1
from tidemark.operators import changes as C
from tidemark.operators.dml import EditedTable
from tidemark.operators.dml import delete_where as _delete_where
from tidemark.operators.dml import insert_rows as _insert_rows
from tidemark.operators.dml import update_where as _update_where
from tidemark.plans.loads import EditLoad, TableCopy
from tidemark.plans.store import TableStore, shared_root
from tidemark.sources.tables import read_table
from tidemark.spec import ACTION, CUSTOMER, IS_UPDATE

DIM = CUSTOMER


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_changes")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_current").select(*DIM.current_columns)


def change_feed(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Row changes between the current table and its Type 1 merge with staging."""
    before = _current(spark, tables_dir)
    after = type1.scd1_merge(spark, tables_dir, at)
    return C.change_feed(before, after, DIM)


def feed_apply_roundtrip(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Check that applying the feed of a merge to the old state gives the new one."""
    before = _current(spark, tables_dir)
    after = type1.scd1_merge(spark, tables_dir, at)
    feed = C.change_feed(before, after, DIM)
    applied = C.apply_feed(before, feed, DIM)
    delta = C.multiset_delta(applied, after, DIM.current_columns)
    tagged = (
        before.select(F.lit("b").alias("_tm_t"))
        .unionByName(after.select(F.lit("a").alias("_tm_t")))
        .unionByName(feed.select(F.lit("f").alias("_tm_t")))
        .unionByName(applied.select(F.lit("p").alias("_tm_t")))
        .unionByName(delta.select(F.lit("d").alias("_tm_t")))
    )
    t = F.col("_tm_t")
    return tagged.agg(
        F.count(F.when(t == "b", 1)).alias("before_rows"),
        F.count(F.when(t == "a", 1)).alias("after_rows"),
        F.count(F.when(t == "f", 1)).alias("feed_rows"),
        F.count(F.when(t == "p", 1)).alias("applied_rows"),
        (F.count(F.when(t == "d", 1)) == 0).alias("equal"),
    )


def net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log collapsed to its net effect per row."""
    return C.net_changes(_log(spark, tables_dir), DIM)


def changes_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-log row with its kind."""
    return C.classify_changes(_log(spark, tables_dir)).select("commit_seq", *DIM.keys, ACTION, IS_UPDATE, "kind")


def distinct_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with at least one update before-image in the change log."""
    log = _log(spark, tables_dir)
    return (
        log.where((F.col(ACTION) == "DELETE") & F.col(IS_UPDATE) & all_not_null(DIM.keys))
        .select(*DIM.keys)
        .distinct()
    )


def change_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily inserts, updates, deletes and customers touched, by commit date."""
    log = C.dedupe_log(_log(spark, tables_dir)).withColumn("day", F.to_date("commit_ts"))
    action, upd = F.col(ACTION), F.col(IS_UPDATE)
    return log.groupBy("day").agg(
        F.count(F.when((action == "INSERT") & ~upd, 1)).alias("inserts"),
        F.count(F.when((action == "INSERT") & upd, 1)).alias("updates"),
        F.count(F.when((action == "DELETE") & ~upd, 1)).alias("deletes"),
        F.count_distinct(*DIM.keys).alias("customers"),
    )


def insert_rows(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Append the logged plain inserts to the current table by column list;
    the omitted stamp takes the load time."""
    log = _log(spark, tables_dir)
    rows = log.where((F.col(ACTION) == "INSERT") & ~F.col(IS_UPDATE)).select(*DIM.keys, *DIM.attributes)
    return _insert_rows(_current(spark, tables_dir), rows, DIM, ts_literal(at))


def update_where(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, stamp: bool = True) -> DataFrame:
    """Set a missing state to 'UNKNOWN', stamping the rows when asked."""
    return _update_where(
        _current(spark, tables_dir), F.col("state").isNull(), {"state": F.lit("UNKNOWN")}, DIM,
        ts_literal(at) if stamp else None,
    )


def delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete rows whose email lacks an '@'; a NULL email keeps its row."""
    return _delete_where(_current(spark, tables_dir), ~F.col("email").contains("@"))


def hand_edits(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> EditedTable:
    """The current table after three statements in turn: the insert, the
    update and the delete of the jobs above."""
    log, now = _log(spark, tables_dir), ts_literal(at)
    rows = log.where((F.col(ACTION) == "INSERT") & ~F.col(IS_UPDATE)).select(*DIM.keys, *DIM.attributes)
    edited = EditedTable.of(_current(spark, tables_dir), DIM).insert(rows, now)
    return edited.update(F.col("state").isNull(), {"state": F.lit("UNKNOWN")}, now).delete(~F.col("email").contains("@"))


def hand_edit_changes(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Edit the current table by direct statements and return the change rows.
    The new table, the change rows and the history that they give are written
    under one batch."""
    edits = hand_edits(spark, tables_dir, at)
    load = EditLoad(TableStore(spark, shared_root(spark, "hand_edits")), DIM, read_table(spark, tables_dir, "customer_history"))
    return load.run(1, edits, ts_literal(at))


def current_from_change_log(spark: SparkSession, tables_dir: str, t: str = DEFAULT_AT) -> DataFrame:
    """The current table brought up to ``t`` from the change log, late rows included."""
    log = _log(spark, tables_dir).unionByName(read_table(spark, tables_dir, "late_changes"))
    copy = TableCopy(TableStore(spark, shared_root(spark, "current_from_change_log")), DIM, _current(spark, tables_dir))
    return copy.advance(1, log.where(F.col("commit_ts") <= ts_literal(t)))
