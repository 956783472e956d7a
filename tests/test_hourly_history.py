"""The hourly Type 2 stream against hour-by-hour batch loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tidemark.functions.compare import all_not_null
from tidemark.functions.timefn import ts_literal
from tidemark.operators import changes as C
from tidemark.operators import history as H
from tidemark.operators.changes import multiset_delta
from tidemark.spec import CUSTOMER
from tidemark.streaming.history import HourlyHistoryLoad, commit_hour

LOG_SCHEMA = (
    "commit_seq bigint, commit_ts timestamp_ntz, logged_at timestamp_ntz, customer_id bigint, "
    "first_name string, last_name string, email string, street string, city string, state string, "
    "country string, update_timestamp timestamp_ntz, change_action string, is_update boolean"
)
HISTORY_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, street string, city string, "
    "state string, country string, start_time timestamp_ntz, end_time timestamp_ntz, is_current boolean"
)
OPEN = dt.datetime(9999, 12, 31)


def t(day, hour, minute=0):
    return dt.datetime(2024, 5, day, hour, minute)


def person(name, city):
    return (name, "Doe", f"{name.lower()}@example.test", "1 Main St", city, "ST", "Testland")


# Made-up customers and changes for the test.
BASE = [
    (1, *person("Ann", "Avon"), dt.datetime(2024, 4, 1), OPEN, True),
    (2, *person("Bob", "Bath"), dt.datetime(2024, 4, 2), OPEN, True),
    (3, *person("Cat", "Cork"), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), False),
    (6, *person("Eve", "Ely"), dt.datetime(2024, 4, 3), OPEN, True),
]


def change(seq, commit, logged, key, who, stamp, action, upd):
    return (seq, commit, logged, key, *who, stamp, action, upd)


def log_rows():
    ann, ann2, ann3, ann4 = (person("Ann", c) for c in ("Avon", "Bury", "Cove", "Dale"))
    bob, dan, dan2, cat, fay = person("Bob", "Bath"), person("Dan", "Derby"), person("Dan", "Dover"), \
        person("Cat", "Cork"), person("Fay", "Fife")
    rows = [
        # Hour 1 May 00:00: an update of key 1 and an insert of key 4.
        change(1, t(1, 0, 10), t(1, 0, 11), 1, ann, t(1, 0, 10), "DELETE", True),
        change(1, t(1, 0, 10), t(1, 0, 11), 1, ann2, t(1, 0, 10), "INSERT", True),
        change(2, t(1, 0, 20), t(1, 0, 21), 4, dan, t(1, 0, 20), "INSERT", False),
        # Hour 01:00: key 1 again, key 2 deleted, a NULL-key row.
        change(3, t(1, 1, 5), t(1, 1, 6), 1, ann2, t(1, 0, 10), "DELETE", True),
        change(3, t(1, 1, 5), t(1, 1, 6), 1, ann3, t(1, 1, 5), "INSERT", True),
        change(4, t(1, 1, 30), t(1, 1, 31), 2, bob, t(1, 1, 30), "DELETE", False),
        change(5, t(1, 1, 40), t(1, 1, 41), None, fay, t(1, 1, 40), "INSERT", False),
        # Hour 02:00: key 4 deleted and inserted again, key 2 inserted again,
        # and one row reaching the log twice.
        change(6, t(1, 2, 10), t(1, 2, 11), 4, dan, t(1, 0, 20), "DELETE", False),
        change(7, t(1, 2, 15), t(1, 2, 16), 2, bob, t(1, 2, 15), "INSERT", False),
        change(8, t(1, 2, 40), t(1, 2, 41), 4, dan2, t(1, 2, 40), "INSERT", False),
        change(8, t(1, 2, 40), t(1, 3, 41), 4, dan2, t(1, 2, 40), "INSERT", False),
        # Hour 05:00: an update of key 1 logged 30 hours late, and key 5 on time.
        change(9, t(1, 5, 5), t(2, 11, 0), 1, ann3, t(1, 1, 5), "DELETE", True),
        change(9, t(1, 5, 5), t(2, 11, 0), 1, ann4, t(1, 5, 5), "INSERT", True),
        change(10, t(1, 5, 30), t(1, 5, 31), 5, fay, t(1, 5, 30), "INSERT", False),
        # Two days later: key 1 back to its first city, key 3 inserted again,
        # and key 6 updated twice inside one hour.
        change(11, t(3, 12, 0), t(3, 12, 1), 1, ann4, t(1, 5, 5), "DELETE", True),
        change(11, t(3, 12, 0), t(3, 12, 1), 1, ann, t(3, 12, 0), "INSERT", True),
        change(12, t(3, 12, 30), t(3, 12, 31), 3, cat, t(3, 12, 30), "INSERT", False),
        change(13, t(3, 12, 40), t(3, 12, 41), 6, person("Eve", "Ely"), t(3, 12, 40), "DELETE", True),
        change(13, t(3, 12, 40), t(3, 12, 41), 6, person("Eve", "Eton"), t(3, 12, 40), "INSERT", True),
        change(14, t(3, 12, 50), t(3, 12, 51), 6, person("Eve", "Eton"), t(3, 12, 40), "DELETE", True),
        change(14, t(3, 12, 50), t(3, 12, 51), 6, person("Eve", "Epsom"), t(3, 12, 50), "INSERT", True),
        # Four days later: key 5 updated.
        change(15, t(7, 9, 0), t(7, 9, 2), 5, fay, t(1, 5, 30), "DELETE", True),
        change(15, t(7, 9, 0), t(7, 9, 2), 5, person("Fay", "Fowey"), t(7, 9, 0), "INSERT", True),
    ]
    return rows


def hour_by_hour(spark, base, log):
    """Run the batch Type 2 load once per commit hour, in time order, each
    over that hour's rows with the load time at the end of the hour."""
    history = base
    keyed = log.where(all_not_null(["customer_id"])).withColumn("_h", commit_hour(log["commit_ts"]))
    hours = [r["_h"] for r in keyed.select("_h").distinct().orderBy("_h").collect()]
    for h in hours:
        rows = keyed.where(keyed["_h"] == ts_literal(h)).drop("_h")
        at = ts_literal(h + dt.timedelta(hours=1))
        feed = C.net_changes(rows, CUSTOMER)
        history = H.apply_change_set(history, H.change_set(feed, history, CUSTOMER, at), CUSTOMER)
        history = spark.createDataFrame(history.collect(), HISTORY_SCHEMA)
    return history


def by_day(log):
    """The log as micro-batches: one per day the rows reached the log."""
    days = sorted({r["logged_at"].date() for r in log.collect()})
    return [log.where(log["logged_at"].cast("date") == d.isoformat()) for d in days]


def same(a, b):
    return multiset_delta(a, b, CUSTOMER.history_columns).count() == 0


@pytest.fixture(scope="module")
def inputs(spark):
    base = spark.createDataFrame(BASE, HISTORY_SCHEMA)
    log = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    return base, log, hour_by_hour(spark, base, log)


@pytest.fixture(scope="module")
def streamed(spark, inputs):
    """The whole log streamed one day per micro-batch, then closed."""
    base, log, _ = inputs
    root = tempfile.mkdtemp(prefix="tidemark-hourly-")
    load = HourlyHistoryLoad(root, CUSTOMER, base)
    parts = by_day(log)
    for b, part in enumerate(parts):
        load.step(b, part)
    return load, root, load.close(), len(parts)


def test_stream_equals_hour_by_hour_loads(spark, inputs, streamed):
    _, _, expected = inputs
    _, root, got, _ = streamed
    assert same(got, expected)
    # Key 1 was changed in four different hours.
    assert got.where("customer_id = 1").count() == 5
    quarantined = spark.read.parquet(os.path.join(root, "held", "rows"))
    assert quarantined.where("kind = 'quarantine'").count() == 1


def test_replay_and_restart_give_the_same_history(spark, inputs, scratch_dir):
    base, log, expected = inputs
    parts = by_day(log)
    root = os.path.join(scratch_dir, "b")
    first = HourlyHistoryLoad(root, CUSTOMER, base)
    for b, part in enumerate(parts[:3]):
        first.step(b, part)
    first.step(2, parts[2])  # the same micro-batch again, as after a failure
    restarted = HourlyHistoryLoad(root, CUSTOMER, base)
    for b, part in enumerate(parts[3:], start=3):
        restarted.step(b, part)
    assert same(restarted.close(), expected)


def test_a_running_stream_folds_rows_later_than_promised(spark, inputs, streamed):
    base, log, _ = inputs
    load, root, _, n = streamed
    # Made-up row committed on 1 May, reaching the log a week later.
    stray = spark.createDataFrame(
        [change(99, t(1, 0, 30), t(8, 0, 0), 7, person("Gus", "Gore"), t(1, 0, 30), "INSERT", False)], LOG_SCHEMA)
    load.step(n + 1, stray)  # closing the log took a batch
    assert same(load.history(), hour_by_hour(spark, base, log.union(stray)))
    rows = spark.read.parquet(os.path.join(root, "held", "rows"))
    assert rows.where("kind = 'late' AND customer_id = 7").count() == 1


def test_late_rows_redo_their_hours(spark, scratch_dir):
    base = spark.createDataFrame(BASE, HISTORY_SCHEMA)
    log = spark.createDataFrame([x for x in log_rows() if x[0] in (1, 3, 12)], LOG_SCHEMA)
    # Made-up rows: key 1 moves between two folded hours, key 7 is new.
    stray = spark.createDataFrame([
        change(99, t(1, 3, 30), t(9, 0), 1, person("Ann", "Cove"), t(1, 1, 5), "DELETE", True),
        change(99, t(1, 3, 30), t(9, 0), 1, person("Ann", "Hull"), t(1, 3, 30), "INSERT", True),
        change(98, t(1, 3, 10), t(9, 0), 7, person("Gus", "Gore"), t(1, 3, 10), "INSERT", False),
    ], LOG_SCHEMA)
    load = HourlyHistoryLoad(scratch_dir, CUSTOMER, base)
    load.step(0, log)
    load.close()
    load.step(load.store.committed()[-1], stray)
    assert same(load.close(), hour_by_hour(spark, base, log.union(stray)))


def test_versions_that_start_after_their_hour_do_not_stop_the_stream(spark, scratch_dir):
    # Made-up second open versions of keys 1 and 2, which start after the first changes of these keys.
    ahead = [(1, *person("Ann", "Faro"), t(2, 7, 30), OPEN, True), (2, *person("Bob", "Faro"), t(9, 7, 30), OPEN, True)]
    load = HourlyHistoryLoad(scratch_dir, CUSTOMER, spark.createDataFrame([*BASE, *ahead], HISTORY_SCHEMA))
    log = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    load.step(0, log.where("commit_seq != 3"))
    load.close()
    load.step(load.store.committed()[-1], log.where("commit_seq = 3"))
    rows = load.history().where("customer_id in (1, 2)").collect()
    assert sorted((r["customer_id"], r["city"]) for r in rows if r["is_current"]) == [(1, "Avon"), (2, "Bath")]
    assert {(r["start_time"], r["end_time"]) for r in rows if r["city"] == "Faro"} == {(t(2, 7, 30), t(1, 1)), (t(9, 7, 30), t(1, 2))}


def test_a_key_changed_in_many_hours_takes_one_pass(spark, scratch_dir):
    # Made-up customer who moves in each of twelve hours.
    moves = [("Avon", dt.datetime(2024, 4, 1)), *((f"Town {h}", t(1, h, 5)) for h in range(12))]
    log = [
        change(i, now, now, 1, person("Ann", c), s, action, True)
        for i, (old, (new, now)) in enumerate(zip(moves, moves[1:], strict=False))
        for action, c, s in (("DELETE", *old), ("INSERT", new, now))
    ]
    load = HourlyHistoryLoad(scratch_dir, CUSTOMER, spark.createDataFrame(BASE, HISTORY_SCHEMA))
    load.step(0, spark.createDataFrame(log, LOG_SCHEMA))
    rows = load.close().where("customer_id = 1").orderBy("start_time").collect()
    ends = [*(s for _, s in moves[1:]), OPEN]
    assert [(r["city"], r["start_time"], r["end_time"]) for r in rows] == [(c, s, e) for (c, s), e in zip(moves, ends, strict=True)]
    assert sorted(os.listdir(os.path.join(scratch_dir, "tables"))) == ["_commits", "history", "hours"]  # nothing written per hour
