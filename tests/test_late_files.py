"""Overtaken files, counted without pairing them, against every pair."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidemark.operators.ingest import late_files

START = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("n", [0, 1, 300])
def test_counts_equal_every_pair(spark, n):
    rnd = random.Random(n)
    files = []
    for i in range(n):  # made-up files: equal labels, equal arrivals, some before their label
        label = START + dt.timedelta(minutes=30 * rnd.randrange(60))
        files.append((f"/{i}/customer_{label:%Y%m%d%H%M%S}.csv", label, label + dt.timedelta(minutes=30 * rnd.randrange(-3, 20))))
    rows = [(path, 1, at) for path, _, at in files] + [("/other.csv", 1, START)] * (n > 1)
    got = late_files(spark.createDataFrame(rows, "file_path string, size_bytes long, modified_at timestamp_ntz"), 3600)
    want = {
        path: sum(other_label > label and other_at < at for _, other_label, other_at in files)
        for path, label, at in files if at - label > dt.timedelta(hours=1)
    }
    assert {r.file_path: r.overtaken_by for r in got.collect()} == want
