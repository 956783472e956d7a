"""Type 1 and Type 2 loads on a two-column key with numeric, decimal and
time attributes, against a pandas computation of the same history."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pandas as pd

from tidemark.jobs.generic import NO_CHANNEL, load_weekly, weekly_spend_changes
from tidemark.sources.tables import read_table

OPEN = dt.datetime(9999, 12, 31)


def expected_history(purchases: pd.DataFrame) -> Counter:
    """Every (customer, channel) gets one version per week it bought in,
    holding its totals up to that week's end and starting there; the last
    one is open.  Purchases without a customer are left out."""
    p = purchases.drop_duplicates("purchase_id")
    p = p[p["customer_id"].notna()].copy()
    p["channel"] = p["channel"].map(lambda c: (c or "").strip(" \t\n\x0b\f\r").lower() or NO_CHANNEL)
    monday = p["purchased_at"].dt.normalize() - pd.to_timedelta(p["purchased_at"].dt.weekday, unit="D")
    p["week"] = monday + pd.Timedelta(days=7)
    out = Counter()
    for (cid, ch), g in p.groupby(["customer_id", "channel"]):
        weeks = sorted(g["week"].unique())
        for i, w in enumerate(weeks):
            upto = g[g["week"] <= w]
            end = weeks[i + 1] if i + 1 < len(weeks) else None
            out[(
                int(cid), ch, len(upto), sum(upto["amount"], Decimal("0")), upto["purchased_at"].max().to_pydatetime(),
                pd.Timestamp(w).to_pydatetime(), OPEN if end is None else pd.Timestamp(end).to_pydatetime(), end is None,
            )] += 1
    return out


def test_weekly_loads_version_each_changed_profile(spark, small_dir, scratch_dir):
    purchases = read_table(spark, small_dir, "purchases")
    load = load_weekly(spark, weekly_spend_changes(purchases), os.path.join(scratch_dir, "spend"))
    last = load.store.committed()[-1]
    got = Counter(tuple(r) for r in load.history(last).collect())
    assert got == expected_history(purchases.toPandas())
    # The current table holds the open versions with their load times.
    current = Counter(tuple(r) for r in load.current(last).collect())
    opened = Counter(k[:5] + (k[5],) for k, n in got.items() for _ in range(n) if k[7])
    assert current == opened
