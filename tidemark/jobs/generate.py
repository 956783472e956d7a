"""Generation of a stand-in customer batch written as one CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timefn import DEFAULT_AT, ts_literal
from tidemark.plans.store import shared_root
from tidemark.sources.generate import generate_batch, value_pools, write_batch_file
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMER

DIM = CUSTOMER


def generate_customer_batches(
    spark: SparkSession, tables_dir: str, n: int = 10_000, seed: int = 42, at: str = DEFAULT_AT,
    folder: str | None = None,
) -> DataFrame:
    """Generate ``n`` stand-in customers from the value pools of the current
    table, write them as one headed CSV file named by the batch label, and
    return the generated rows."""
    pools = value_pools(read_table(spark, tables_dir, "customer_current"), list(DIM.attributes))
    batch = generate_batch(spark, pools, n, seed, ts_literal(at), DIM)
    name = batch.select("file_name").first()["file_name"]
    write_batch_file(batch, folder or shared_root(spark, "generated"), name, DIM)
    return batch
