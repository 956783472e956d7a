"""The as-of join against a brute-force interval match."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tidemark.operators.facts import as_of_join
from tidemark.spec import Dimension

DIM = Dimension(keys=("k",), attributes=("city",))
T0 = dt.datetime(2024, 5, 1)


def make(spark, seed=11):
    """Made-up facts and versions: key 0 holds most facts and a long chain,
    a few versions overlap, and some rows carry NULLs."""
    rnd = random.Random(seed)
    versions = []
    for k in range(6):
        n = 300 if k == 0 else rnd.randint(1, 4)
        starts = sorted(rnd.sample(range(0, 40_000), n))
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < n else 10**6
            if rnd.random() < 0.05:
                end += rnd.randint(1, 3000)  # overlaps the next version
            versions.append((k, f"c{k}_{i}", T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=end)))
    versions += [(None, "nokey", T0, T0 + dt.timedelta(days=90)), (1, "nostart", None, T0 + dt.timedelta(days=9)),
                 versions[3]]
    facts = []
    for i in range(4000):
        k = 0 if rnd.random() < 0.7 else rnd.choice([1, 2, 3, 4, 5, 9, None])
        ts = None if rnd.random() < 0.01 else T0 + dt.timedelta(minutes=rnd.randint(-100, 41_000))
        facts.append((i % 3500, k, ts))
    return facts, versions


@pytest.mark.parametrize("pair_limit", [None, "1000"])
def test_as_of_join_matches_brute_force(spark, pair_limit):
    """Key 0 has 300 versions: over the default limit the ordered-scan plan
    runs, under a raised limit the range join."""
    if pair_limit:
        spark.conf.set("tidemark.asOfPairLimit", pair_limit)
    else:
        spark.conf.unset("tidemark.asOfPairLimit")
    facts, versions = make(spark)
    fdf = spark.createDataFrame(facts, "fid long, k long, ts timestamp_ntz")
    vdf = spark.createDataFrame(versions, "k long, city string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = Counter(tuple(r) for r in as_of_join(fdf, vdf, DIM, "ts", ["city"]).collect())
    expected = Counter()
    for fid, k, ts in facts:
        hits = [(s, c) for vk, c, s, e in versions
                if k is not None and vk == k and ts is not None and s is not None and e is not None and s <= ts < e]
        for s, c in hits or [(None, None)]:
            expected[(fid, k, ts, s, c)] += 1
    spark.conf.unset("tidemark.asOfPairLimit")
    assert got == expected
