"""Committed table snapshots for exactly-once loads on plain Parquet.

Layout under a root folder (any Hadoop path shared by the cluster)::

    <root>/<table>/batch=<id>/      one Parquet snapshot per table and batch
    <root>/_commits/batch=<id>/     completion marker, written last

A load for batch ``n`` reads the newest committed batch below ``n``,
overwrites only its own ``batch=<n>`` folders and writes its marker last.
Readers follow the markers, so a half-written batch is never seen, and a
replay of batch ``n`` rewrites the same folders with the same content.
Writing and reading back the tables also cuts the lineage between batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# A completion marker: its JSON payload, and the batch id from the folder name.
MARKER_SCHEMA = "info string, batch int"


def shared_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job run under the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose writer has finished (it leaves
    ``_SUCCESS`` last), in order of their paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent()) for f in found or ())


class TableStore:
    """Batch-versioned tables with completion markers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}  # of the tables written here, to read them without a look into the files

    def path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def committed(self) -> list[int]:
        """Committed batch ids, ascending, from the names of their markers."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/batch=*/part-*")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted({int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or ()})

    def _markers(self) -> DataFrame | None:
        """The marker rows; the schema is given, so no inference pass runs."""
        try:
            return self.spark.read.schema(MARKER_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def is_committed(self, batch: int) -> bool:
        return batch in self.committed()

    def freeze(self, table: str, batch: int, rows: DataFrame) -> DataFrame:
        """The input rows of ``batch``: written by its first attempt and read
        back by every later one, so that a replay takes the same rows though
        more have arrived.  The writer's own marker tells a whole copy."""
        path = self.path(table, batch)
        if not finished_folders(self.spark, path):
            rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def marker(self, batch: int) -> dict | None:
        try:
            rows = self.spark.read.schema("info string").json(f"{self.root}/_commits/batch={batch}").collect()
        except AnalysisException:
            return None
        return json.loads(rows[0]["info"]) if rows else None

    def markers(self) -> dict[int, dict]:
        """Every committed batch's marker, read in one pass."""
        markers = self._markers()
        if markers is None:
            return {}
        rows = markers.select("batch", "info").collect()
        return {int(r["batch"]): json.loads(r["info"]) for r in rows}

    def latest_before(self, batch: int) -> int | None:
        ids = [b for b in self.committed() if b < batch]
        return ids[-1] if ids else None

    def read(self, table: str, batch: int) -> DataFrame:
        path = self.path(table, batch)
        reader = self.spark.read.schema(self._schemas[path]) if path in self._schemas else self.spark.read
        return reader.parquet(path)

    def write(self, table: str, batch: int, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` at ``batch`` and return the written snapshot."""
        df.write.mode("overwrite").parquet(self.path(table, batch))
        self._schemas[self.path(table, batch)] = df.schema
        return self.read(table, batch)

    def commit(self, batch: int, info: dict) -> None:
        """Write the completion marker of ``batch``; call after every table write."""
        payload = json.dumps(info, sort_keys=True, default=str)
        self.spark.range(1, numPartitions=1).select(F.lit(payload).alias("info")).write.mode("overwrite").json(f"{self.root}/_commits/batch={batch}")

    def commit_parts(self, infos: dict[int, dict]) -> None:
        """Write the markers of several batches that have no tables of their own."""
        rows = self.spark.createDataFrame([(json.dumps(i, sort_keys=True), b) for b, i in infos.items()], MARKER_SCHEMA)
        rows.coalesce(1).write.mode("append").partitionBy("batch").json(f"{self.root}/_commits")
