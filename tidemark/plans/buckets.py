"""Type 2 history in key buckets, so that a load writes only what it changes.

All versions of a key lie in one bucket, and each bucket is a folder of Parquet
files. A load reads the buckets of the keys in its change rows, and writes those
in which it closes or opens a version to new folders. Its marker, written last,
names the current folder of every bucket. Readers follow the newest marker, so
they never see half a load, and the files of all other buckets stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null, any_null
from tidemark.operators import changes as C
from tidemark.operators import history as H
from tidemark.plans.store import TableStore
from tidemark.spec import Dimension

BUCKET, EFFECT = "bucket", "effect"


@dataclass
class BucketedHistory:
    """``base`` is the history before the first load; it is laid out in
    ``buckets`` folders by the first run, as batch 0. Rows with a NULL key are
    spread over all buckets."""

    store: TableStore
    dim: Dimension
    base: DataFrame
    buckets: int = 256

    def _bucket(self) -> Column:
        by_key = F.xxhash64(*self.dim.keys)
        return F.pmod(F.when(all_not_null(self.dim.keys), by_key).otherwise(F.xxhash64(*self.dim.history_columns)), F.lit(self.buckets)).cast("int")

    def _markers(self) -> dict[int, dict]:
        """The markers of all batches; lays the base out if there is none."""
        markers = self.store.markers()
        if not markers:
            written = self._write(0, self.base.select(*self.dim.history_columns, F.lit("kept").alias(EFFECT)).withColumn(BUCKET, self._bucket()))
            markers = {0: {"folders": {str(k): 0 for k in written}, "versions": sum(r["versions"] for r in written.values())}}
            self.store.commit(0, markers[0])
        return markers

    def _write(self, batch: int, rows: DataFrame) -> dict[int, dict]:
        """Write the buckets in ``rows``, each to one or more files of even
        size, and return what the batch did to each."""
        path = self.store.path("history", batch)
        rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        is_effect = lambda name: F.count(F.when(F.col(EFFECT) == name, 1)).alias(name)
        changed = F.when(F.col(EFFECT) != "kept", F.struct(*self.dim.keys))
        found = self.store.spark.read.schema(rows.schema).parquet(path).groupBy(BUCKET)
        found = found.agg(is_effect("closed"), is_effect("opened"), F.count_distinct(changed).alias("keys"), F.count("*").alias("versions"))
        return {r[BUCKET]: r.asDict() for r in found.collect()}

    def read(self) -> DataFrame:
        """The history, with ``bucket`` and the ``batch`` that wrote the bucket last."""
        markers = self._markers()
        return self._read(markers[max(markers)]["folders"])

    def _read(self, folders: dict[str, int], only: Iterable[int] | None = None) -> DataFrame:
        paths = [f"{self.store.path('history', b)}/{BUCKET}={k}" for k, b in sorted(folders.items()) if only is None or int(k) in only]
        names = [*self.dim.history_columns, BUCKET, "batch"]
        schema = self.base.select(*self.dim.history_columns).withColumn(BUCKET, F.lit(0)).withColumn("batch", F.lit(0)).schema
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).option("basePath", f"{self.store.root}/history").parquet(*paths).select(*names)

    def _unseen(self, batch: int, rows: DataFrame, earlier: Iterable[int]) -> DataFrame:
        """Log rows that none of the ``earlier`` batches has applied. Rows count as equal
        whatever their ``logged_at``; only commits in the range of ``rows`` are compared."""
        rows = rows.withColumn("row_hash", F.xxhash64(*(c for c in rows.columns if c != "logged_at")))
        low, high = rows.agg(F.min("commit_seq"), F.max("commit_seq")).first()
        paths = [self.store.path("applied", b) for b in earlier if b]
        if paths and low is not None:
            applied = self.store.spark.read.schema("commit_seq long, row_hash long").parquet(*paths).where(F.col("commit_seq").between(low, high))
            rows = rows.join(applied, ["commit_seq", "row_hash"], "left_anti")
        self.store.write("applied", batch, rows.select("commit_seq", "row_hash").distinct())
        return rows.drop("row_hash")

    def run(self, batch: int, log: DataFrame, at: Column, info: dict | None = None) -> dict:
        """Fold the rows of ``log`` into the history as batch ``batch`` (from 1)
        and return its marker: ``closed``, ``opened`` and ``keys`` count the
        versions and keys changed, ``versions`` all rows afterwards.

        A committed batch is left as it is, and a failed one starts again from
        the rows that its first attempt stored. Rows with a NULL key are
        quarantined; rows that an earlier batch applied change nothing."""
        markers = self._markers()
        if batch in markers:
            return markers[batch]
        dim, earlier = self.dim, [b for b in markers if b < batch]
        previous = markers[max(earlier)]
        pending = self.store.freeze("pending", batch, log)
        self.store.write("quarantine", batch, pending.where(any_null(dim.keys)))
        feed = self.store.write("feed", batch, C.net_changes(self._unseen(batch, pending.where(all_not_null(dim.keys)), earlier), dim))
        history = self._read(previous["folders"], self._buckets_in(feed))
        changes = H.change_set(feed, history.select(*dim.history_columns), dim, at, close_later=True)
        version = [*dim.keys, dim.start]
        known = changes.where("dml_type = 'I'").join(history.select(*version), version, "left_anti").select(*changes.columns)
        changes = self.store.write("changes", batch, known.unionByName(changes.where(F.col("dml_type").isin("U", "D") & F.col(dim.start).isNotNull())))
        written = {}
        if touched := self._buckets_in(changes):
            rows = H.apply_change_set(history.where(F.col(BUCKET).isin(touched)), changes, dim, EFFECT)
            written = self._write(batch, rows.withColumn(BUCKET, self._bucket()))
        total = {name: sum(r[name] for r in written.values()) for name in ("closed", "opened", "keys")}
        folders = previous["folders"] | {str(k): batch for k in written}
        marker = {"folders": folders, "versions": previous["versions"] + total["opened"]} | total | (info or {})
        self.store.commit(batch, marker)
        return marker

    def _buckets_in(self, rows: DataFrame) -> list[int]:
        by_key = F.pmod(F.xxhash64(*self.dim.keys), F.lit(self.buckets)).cast("int")
        return [r[0] for r in rows.select(by_key).distinct().collect()]
