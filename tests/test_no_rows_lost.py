"""Loads take every row exactly once, whenever it arrives. All rows are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.functions.timefn import ts_literal
from tidemark.operators import history as H
from tidemark.spec import CUSTOMER

TEXT = ", ".join(f"{a} string" for a in CUSTOMER.attributes)
HISTORY = f"customer_id long, {TEXT}, start_time timestamp_ntz, end_time timestamp_ntz, is_current boolean"
LOG = f"commit_seq long, commit_ts timestamp_ntz, logged_at timestamp_ntz, customer_id long, {TEXT}, update_timestamp timestamp_ntz, change_action string, is_update boolean"
VALUES = ("a", "b", "c", "d", "e", "f", "g")
NOON = dt.datetime(2024, 5, 1, 12)
AT = "2024-05-02 00:00:00"


def staged(spark, *rows):
    return spark.createDataFrame([(k, *VALUES, path, i) for i, (k, path) in enumerate(rows, 1)], f"customer_id long, {TEXT}, file_path string, file_row int")


def ids(df):
    return sorted(r["customer_id"] for r in df.collect())


def empty_current(spark):
    return spark.createDataFrame([], f"customer_id long, {TEXT}, update_timestamp timestamp_ntz")


def logged(spark, *keys):
    return spark.createDataFrame([(k, NOON, NOON, k, *VALUES, NOON, "INSERT", False) for k in keys], LOG)


def test_change_set_fails_for_an_insert_under_a_later_open_version(spark):
    later = dt.datetime(2024, 5, 3)
    history = spark.createDataFrame([(1, *VALUES, later, dt.datetime(9999, 12, 31), True)], HISTORY)
    with pytest.raises(Exception, match="load time must be later"):
        H.change_set(logged(spark, 1), history, CUSTOMER, ts_literal(AT)).collect()
    assert H.change_set(logged(spark, 2), history, CUSTOMER, ts_literal(AT)).count() == 1
