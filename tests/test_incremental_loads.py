"""Loads that write only what they change, over change rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tidemark.functions.timefn import ts_literal
from tidemark.jobs import changes
from tidemark.operators.changes import apply_feed
from tidemark.operators.dml import EditedTable
from tidemark.plans.buckets import BucketedHistory
from tidemark.plans.store import TableStore
from tidemark.spec import Dimension

DIM = Dimension(keys=("id",), attributes=("city",))
HISTORY = "id long, city string, start_time timestamp_ntz, end_time timestamp_ntz, is_current boolean"
LOG = "commit_seq long, commit_ts timestamp_ntz, logged_at timestamp_ntz, id long, city string, update_timestamp timestamp_ntz, change_action string, is_update boolean"


def frame(spark, rows, schema):
    """Rows whose times are given as text."""
    plain = schema.replace("timestamp_ntz", "string")
    names = [c.split() for c in schema.split(", ")]
    return spark.createDataFrame(rows, plain).select(*(F.col(n).cast(t) for n, t in names))


def day(n, hour=0):
    return f"2024-05-{n:02d} {hour:02d}:00:00"


def history(spark):
    rows = [(k, f"city {k}", day(1), "9999-12-31 00:00:00", True) for k in range(60)] + [(None, "nowhere", day(1), day(2), False)] * 2
    return frame(spark, rows, HISTORY)


def update(seq, n, key, old, new, hour=1, stamp_before=None):
    at = day(n, hour)
    return [(seq, at, at, key, old, stamp_before or day(1), "DELETE", True), (seq, at, at, key, new, at, "INSERT", True)]


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("history/**/*.parquet")}


def test_a_batch_writes_only_the_buckets_it_changes(spark, scratch_dir):
    load = BucketedHistory(TableStore(spark, scratch_dir), DIM, history(spark), 8)
    log = frame(spark, [*update(1, 3, 5, "city 5", "Rome"), (2, day(3), day(3), None, "x", day(3), "INSERT", False)], LOG)
    assert load.run(1, log.limit(0), ts_literal(day(2)))["opened"] == 0
    before = files(scratch_dir)
    done = load.run(2, log, ts_literal(day(4)))
    assert (done["closed"], done["opened"], done["keys"], done["versions"]) == (1, 1, 1, 63)
    after = files(scratch_dir)
    assert before.items() <= after.items()
    assert len({p.parent.name for p in after.keys() - before.keys()}) == 1
    assert load.read().where("batch = 2").select("bucket").distinct().count() == 1
    assert load.store.read("quarantine", 2).count() == 1
    # the same rows, logged once more, write nothing
    again = load.run(3, log.withColumn("logged_at", ts_literal(day(9))), ts_literal(day(10)))
    assert (again["closed"], again["opened"], again["versions"]) == (0, 0, 63) and files(scratch_dir) == after
    assert load.run(2, log, ts_literal(day(4))) == done


def test_edits_give_the_rows_that_make_the_new_table(spark, small_dir):
    edits = changes.hand_edits(spark, small_dir)
    before, new = changes._current(spark, small_dir), edits.table()
    assert Counter(spark_rows(apply_feed(before, edits.changes(), changes.DIM))) == Counter(spark_rows(new))
    table = frame(spark, [(1, "a", day(1))] * 2 + [(None, None, None)], "id long, city string, update_timestamp timestamp_ntz")
    edited = EditedTable.of(table, DIM).delete(F.col("city") == "a").update(F.lit(True), {"city": F.lit("z")}, None)
    assert Counter((r["id"], r["city"], r["change_action"], r["is_update"]) for r in edited.changes().collect()) == Counter(
        [(1, "a", "DELETE", False)] * 2 + [(None, None, "DELETE", True), (None, "z", "INSERT", True)]
    )


def test_an_open_version_that_starts_after_the_load_time_does_not_stop_the_load(spark, scratch_dir):
    ahead = frame(spark, [(5, "Faro", day(9), "9999-12-31 00:00:00", True)], HISTORY)
    load = BucketedHistory(TableStore(spark, scratch_dir), DIM, history(spark).unionByName(ahead), 4)
    done = load.run(1, frame(spark, update(1, 3, 5, "city 5", "Rome"), LOG), ts_literal(day(4)))
    assert (done["closed"], done["opened"], done["keys"], done["versions"]) == (2, 1, 1, 64)
    assert [(r["city"], str(r["start_time"])) for r in load.read().where("id = 5 and is_current").collect()] == [("Rome", day(4))]
    done = load.run(2, frame(spark, update(2, 4, 5, "Rome", "Oslo", 5, day(3, 1)), LOG), ts_literal(day(5)))
    assert (done["closed"], done["opened"]) == (1, 1)
    assert [r["city"] for r in load.read().where("id = 5 and is_current").collect()] == ["Oslo"]
