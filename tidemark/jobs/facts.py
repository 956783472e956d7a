"""Fact jobs: purchases enriched with the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.history import scd2_merge
from tidemark.operators import facts as FX
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMER

DIM = CUSTOMER
PURCHASE_COLUMNS = ["purchase_id", "customer_id", "purchased_at", "amount", "channel"]


def fact_dimension_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with the current city, state and country of their customer."""
    purchases = read_table(spark, tables_dir, "purchases").select(*PURCHASE_COLUMNS)
    current = read_table(spark, tables_dir, "customer_current")
    joined = FX.enrich_current(purchases, current, DIM, ["city", "state", "country"])
    return joined.select(*PURCHASE_COLUMNS, "city", "state", "country")


def as_of_fact_join(spark: SparkSession, tables_dir: str, at: str = "2024-06-01 00:00:00") -> DataFrame:
    """Purchases joined to the customer version valid at purchase time, using
    history brought up to date from the change log."""
    purchases = read_table(spark, tables_dir, "purchases").select("purchase_id", "customer_id", "purchased_at", "amount")
    history = scd2_merge(spark, tables_dir, at)
    joined = FX.as_of_join(purchases, history, DIM, "purchased_at", ["city", "country"])
    return joined.select("purchase_id", "customer_id", "purchased_at", "amount", "version_start", "city", "country")


def revenue_by_country_as_of(spark: SparkSession, tables_dir: str, at: str = "2024-06-01 00:00:00") -> DataFrame:
    """Purchases and revenue per customer country as it was at purchase time.

    Repeated purchase rows are copies and count once; when several versions
    are valid, the latest-starting one decides the country."""
    purchases = (
        read_table(spark, tables_dir, "purchases")
        .groupBy("purchase_id")
        .agg(F.any_value(F.struct("customer_id", "purchased_at", "amount")).alias("_tm_p"))
        .select("purchase_id", "_tm_p.*")
    )
    history = scd2_merge(spark, tables_dir, at)
    joined = FX.as_of_join(purchases, history, DIM, "purchased_at", ["country"])
    per_purchase = joined.groupBy("purchase_id").agg(
        F.any_value("amount").alias("amount"),
        F.max_by(F.struct(F.col("country"), F.col("version_start").isNotNull().alias("m")),
                 F.col("version_start")).alias("_tm_v"),
    )
    matched = F.coalesce(F.col("_tm_v.m"), F.lit(False))
    return per_purchase.groupBy(F.col("_tm_v.country").alias("country"), matched.alias("matched")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")
    )
