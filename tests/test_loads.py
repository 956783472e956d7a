"""Load plans: exactly-once batches, replay, recovery and the merge loop."""

from __future__ import annotations

import os

import pytest

from tidemark.functions.timefn import ts_literal
from tidemark.jobs.generate import generate_customer_batches
from tidemark.operators.changes import multiset_delta
from tidemark.sources.generate import read_batch_file
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMER

def AT():
    return ts_literal("2024-06-01 00:00:00")


def same(a, b, cols):
    return multiset_delta(a, b, cols).count() == 0


def history_jobs_scd1(spark, small_dir):
    from tidemark.jobs.current import scd1_merge

    # Staged NULL-key rows are quarantined by the load instead of inserted.
    return scd1_merge(spark, small_dir).where(
        "NOT (customer_id IS NULL AND update_timestamp = TIMESTAMP_NTZ '2024-06-01 00:00:00')")


def test_generated_batch_round_trips(spark, small_dir, scratch_dir):
    rows = generate_customer_batches(spark, small_dir, n=500, seed=3, folder=scratch_dir)
    again = generate_customer_batches(spark, small_dir, n=500, seed=3, folder=os.path.join(scratch_dir, "again"))
    cols = ["customer_id", *CUSTOMER.attributes]
    assert same(rows.select(*cols), again.select(*cols), cols)
    back = read_batch_file(spark, os.path.join(scratch_dir, "customer_20240601000000.csv"))
    assert same(rows.select(*cols), back, cols)
    pools = read_table(spark, small_dir, "customer_current")
    for a in CUSTOMER.attributes:
        assert rows.join(pools.select(a).distinct(), a, "left_anti").count() == 0
