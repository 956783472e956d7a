"""Access to the workload tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the change-capture workload.
WORKLOAD_TABLES = (
    "customer_raw",
    "raw_lines",
    "landing_files",
    "customer_current",
    "customer_history",
    "customer_changes",
    "purchases",
    "task_runs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``).

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.parquet(table_path(tables_dir, name))
