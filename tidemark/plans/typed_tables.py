"""Typed catalog tables whose time columns have a default.

The tables are Parquet tables in the session's catalog. A row inserted without
its stamp, or a version without its start or end, takes the load time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null, any_null
from tidemark.functions.timefn import open_end
from tidemark.operators import merge as M
from tidemark.plans.loads import pending_ingests
from tidemark.plans.store import TableStore
from tidemark.spec import Dimension


@dataclass
class Warehouse:
    """The tables ``<name>_current`` and ``<name>_history``, whose files lie
    under the folder of ``store``. ``types`` gives the SQL type of each key and attribute."""

    store: TableStore
    dim: Dimension
    types: dict[str, str]
    name: str

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def create(self, batch: int, at: str) -> None:
        """Create both tables empty, each in a new folder. A table of the same
        name leaves the catalog; its files stay. A managed table, whose files the
        catalog would delete, is an error."""
        dim, time = self.dim, f"timestamp_ntz default timestamp_ntz'{at}'"
        columns = {**self.types, dim.stamp: time, dim.start: time, dim.end: time, dim.current_flag: "boolean"}
        for table, names in (("current", dim.current_columns), ("history", dim.history_columns)):
            full = f"{self.name}_{table}"
            if self.spark.catalog.tableExists(full):
                if self.spark.catalog.getTable(full).tableType == "MANAGED":
                    raise ValueError(f"{full} is a managed table; drop it first")
                self.spark.sql(f"drop table `{full}`")
            listed = ", ".join(f"`{c}` {columns[c]}" for c in names)
            self.spark.sql(f"create table `{full}` ({listed}) using parquet location '{self.store.path(table, batch)}'")

    def insert(self, table: str, rows: DataFrame) -> None:
        """Append ``rows``; columns that they lack take their default."""
        rows.createOrReplaceTempView("_tidemark_rows")
        listed = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"insert into `{self.name}_{table}` ({listed}) select {listed} from _tidemark_rows")
        self.spark.catalog.dropTempView("_tidemark_rows")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{table}")

    def initial_load(self, staging_root: str, at: str) -> DataFrame:
        """Create both tables and fill them from all finished ingests in
        staging, which are then consumed: the latest delivery of each key, and an
        open version for it. Returns the history. Rows with a NULL key are quarantined."""
        dim, batch = self.dim, max(self.store.committed(), default=0) + 1
        self.create(batch, at)
        taken = pending_ingests(self.store, staging_root)
        if taken:
            staged = self.spark.read.parquet(*taken.values())
            self.store.write("quarantine", batch, staged.where(any_null(dim.keys)))
            source = M.latest_staged(staged.where(all_not_null(dim.keys)), dim).select(*dim.keys, *dim.attributes)
            self.insert("current", source)
            opened = self.table("current").select(*dim.keys, *dim.attributes)
            self.insert("history", opened.select("*", open_end().alias(dim.end), F.lit(True).alias(dim.current_flag)))
        self.store.commit(batch, {"batch": batch, "consumed": list(taken)})
        return self.table("history")
