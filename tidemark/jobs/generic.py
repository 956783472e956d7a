"""Type 1 and Type 2 loads on a dimension other than the customer table.

The loads take any ``Dimension``: a composite key and tracked columns of any
type.  This job keeps a customer-by-channel spend profile, keyed by
(customer_id, channel), with a purchase count, a decimal total and the time
of the last purchase, and loads it once per week of purchases.  Each load
stages the profiles that the week changed (cumulative up to the week's end),
merges them into the current profile table (Type 1), derives the merge's
change feed and versions the changed profiles in history (Type 2), all with
the week's end as the load time.  Purchases with a NULL customer are
quarantined by the loads, as any NULL-key row is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.loads import CdcLoad
from tidemark.plans.store import TableStore, shared_root
from tidemark.sources.tables import read_table
from tidemark.spec import Dimension

# The spend profile: a two-column key and numeric, decimal and time attributes.
SPEND = Dimension(keys=("customer_id", "channel"), attributes=("purchases", "amount", "last_purchase_at"))
SNAPSHOT_AT = "snapshot_at"
# Channel of a purchase without one, or with a blank one.
NO_CHANNEL = "(none)"
# Leading and trailing ASCII whitespace (space, tab, LF, VT, FF, CR).
EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def week_end(ts) -> F.Column:
    """The Monday 00:00 that ends the week a time falls in."""
    return (F.date_trunc("week", ts) + F.expr("INTERVAL 7 DAYS")).cast("timestamp_ntz")


def weekly_spend_changes(purchases: DataFrame) -> DataFrame:
    """Per week and per (customer, channel) bought from in that week, the
    profile as of the week's end: purchases, total amount and last purchase
    time since the start of the data.

    Purchase copies (equal ``purchase_id``) count once.  Channels are
    compared without edge whitespace and in lower case.  The running totals
    run over one row per key and week, so even the busiest customer's window
    is a few rows per week."""
    unique = purchases.dropDuplicates(["purchase_id"])
    stripped = F.lower(F.regexp_replace(F.col("channel"), EDGE_SPACE, ""))
    channel = F.when(stripped == "", F.lit(None)).otherwise(stripped)
    channel = F.coalesce(channel, F.lit(NO_CHANNEL))
    weekly = (
        unique.select("customer_id", channel.alias("channel"), "amount", "purchased_at",
                      week_end(F.col("purchased_at")).alias(SNAPSHOT_AT))
        .groupBy("customer_id", "channel", SNAPSHOT_AT)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("purchased_at").alias("last"))
    )
    upto = Window.partitionBy("customer_id", "channel").orderBy(SNAPSHOT_AT).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "customer_id", "channel",
        F.sum("n").over(upto).alias("purchases"),
        F.sum("total").over(upto).cast("decimal(22,2)").alias("amount"),
        F.max("last").over(upto).alias("last_purchase_at"),
        SNAPSHOT_AT,
    )


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_weekly(spark: SparkSession, changes: DataFrame, root: str) -> CdcLoad:
    """Run one Type 1 + Type 2 load per week end, oldest first, into a
    store under ``root``; batch ``i`` is the ``i``-th week.  The week list
    is metadata (one row per week) and drives the loop on the driver."""
    base_current = _empty(spark, "customer_id bigint, channel string, purchases bigint, amount decimal(22,2), "
                                 "last_purchase_at timestamp_ntz, update_timestamp timestamp_ntz")
    base_history = _empty(spark, "customer_id bigint, channel string, purchases bigint, amount decimal(22,2), "
                                 "last_purchase_at timestamp_ntz, start_time timestamp_ntz, "
                                 "end_time timestamp_ntz, is_current boolean")
    load = CdcLoad(TableStore(spark, root), SPEND, base_current, base_history, order=(SNAPSHOT_AT,))
    weeks = [r[SNAPSHOT_AT] for r in changes.select(SNAPSHOT_AT).distinct().orderBy(SNAPSHOT_AT).collect()]
    done = load.store.committed()
    for i, week in enumerate(weeks, start=1):
        if i in done:
            continue
        at = F.lit(week.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        load.run(i, changes.where(F.col(SNAPSHOT_AT) == at), at)
    return load


def scd_generic_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the weekly customer-by-channel spend profile after the
    last week's load."""
    changes = weekly_spend_changes(read_table(spark, tables_dir, "purchases"))
    load = load_weekly(spark, changes, shared_root(spark, "scd_generic_dimension"))
    return load.history(load.store.committed()[-1])
