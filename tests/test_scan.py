"""Chunked ordered scans against brute force, with one key holding most rows
so that it spans several chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.scan import next_greater, position, previous_row, running_max, running_sum


def make_rows(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, None])
        rows.append((key, rnd.randint(0, 400), i, rnd.choice(["x", "y", None])))
    return rows, spark.createDataFrame(rows, "k long, t long, id long, v string")


def test_running_sum_and_position(spark):
    rows, df = make_rows(spark)
    got = {r["id"]: r["rs"] for r in running_sum(df, ["k"], [F.col("t").asc(), F.col("id").asc()],
                                                   F.col("t"), "rs").collect()}
    pos = {r["id"]: r["p"] for r in position(df, ["k"], [F.col("t").asc(), F.col("id").asc()], "p").collect()}
    by_key = {}
    for k, t, i, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        acc, count = by_key.get(k, (0, 0))
        acc, count = acc + t, count + 1
        by_key[k] = (acc, count)
        assert got[i] == acc and pos[i] == count


def test_next_greater_with_ties_and_nulls(spark):
    rows, df = make_rows(spark)
    got = {r["id"]: r["nx"] for r in next_greater(df, ["k"], "t", "nx").collect()}
    for k, t, i, _ in rows:
        later = [t2 for k2, t2, _, _ in rows if k2 == k and t2 > t]
        assert got[i] == (min(later) if later else None)


def test_previous_row(spark):
    rows, df = make_rows(spark)
    got = {r["id"]: r["prev"] for r in previous_row(df, ["k"], ["t", "id"], ["id", "v"], "prev").collect()}
    last = {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        prev = last.get(k)
        assert (got[i]["id"] if got[i] else None) == (prev[0] if prev else None)
        last[k] = (i, v)


def test_running_max_of_two_values_with_nulls(spark):
    rows, df = make_rows(spark)
    maybe = F.when(F.col("v").isNotNull(), F.col("t") * 7 % 101)
    got = {r["id"]: (r["mt"], r["mv"]) for r in running_max(
        df, ["k"], [F.col("t").asc(), F.col("id").asc()], {"mt": -F.col("t"), "mv": maybe}).collect()}
    seen = {}
    for k, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        mt, mv = seen.get(k, (None, None))
        mt = -t if mt is None else max(mt, -t)
        if v is not None:
            mv = t * 7 % 101 if mv is None else max(mv, t * 7 % 101)
        seen[k] = (mt, mv)
        assert got[i] == (mt, mv)
