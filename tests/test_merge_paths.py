"""Merges of small and of large sources give the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import merge as M
from tidemark.operators.sizing import may_broadcast

TARGET = "k long, part string, city string"
KEYS = ("k", "part")


def brute_force(target, source):
    by_key = {row[:2]: row for row in source if None not in row[:2]}
    pairs = [(t, by_key.get(t[:2])) for t in target]
    held = {t[:2] for t in target}
    return Counter(pairs + [(None, s) for s in source if s[:2] not in held or None in s[:2]])


@pytest.mark.parametrize("is_small", [True, False])
@pytest.mark.parametrize("empty", [None, "target", "source"])
def test_pairs_equal_brute_force(spark, is_small, empty):
    # Made-up rows: a hot key, keys that are partly or wholly null, and repeated rows.
    target = [(1, "a", f"c{i % 3}") for i in range(400)] + [(None, "a", "x")] * 300 + [(None, None, None), (2, None, "y"), (2, "b", "z"), (3, "c", None)]
    source = [(1, "a", "new"), (2, "b", None), (9, "z", "fresh"), (None, "a", "lost")]
    target, source = ([] if empty == name else rows for name, rows in (("target", target), ("source", source)))
    pairs = M.match_rows(spark.createDataFrame(target, TARGET), spark.createDataFrame(source, TARGET), KEYS, is_small)
    got = Counter((r.t and tuple(r.t), r.s and tuple(r.s)) for r in pairs.collect())
    assert got == brute_force(target, source)
    assert all((r.k, r.part) == (r.t or r.s)[:2] for r in pairs.collect())


def test_target_rows_without_a_key_are_not_joined(spark):
    rows = spark.createDataFrame([(1, "a", "c")], TARGET)
    plan = M.match_rows(rows, rows, KEYS, False)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan
    assert "isnotnull" in plan


def test_wide_rows_are_not_broadcast(spark):
    rows = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("ids"))
    assert may_broadcast(rows)
    spark.conf.set("tidemark.broadcastBytes", "100000")
    try:
        assert not may_broadcast(rows)
        assert may_broadcast(rows.limit(0))
    finally:
        spark.conf.unset("tidemark.broadcastBytes")
