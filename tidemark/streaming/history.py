"""Recurring Type 2 load over a change log that arrives as a stream.

Load intervals are the clock hours of the commit time.  One hour's run nets
that hour's log rows, builds their change set with the load time at the end
of the hour and applies it to history, exactly as the batch Type 2 load does.
Rows may reach the log up to ``lateness`` after their commit, so an hour is
held until the log has moved past its end by that much (or the log is
closed), and only then folded into history.

Keys never interact in a Type 2 load, so the hours sealed by one micro-batch
are folded in one pass: the log is netted per key and hour, and the versions of
each touched key go through its hours in time order, each with its own load
time. The work grows with the rows, not with the hours that a key appears in.

Layout under ``root``::

    held/rows/batch=<b>/kind=log         keyed log rows of micro-batch b, with their hour
    held/rows/batch=<b>/kind=quarantine  its NULL-key rows
    held/rows/batch=<b>/kind=late        its rows for hours already folded
    held/_commits/batch=<b>    log position and hours of micro-batch b
    tables/history/batch=<2b>      history after the hours folded by micro-batch b
    tables/history/batch=<2b + 1>  history after the hours that its late rows affect
    tables/_commits/batch=<n>      the last hour folded, written last

Rows for hours already folded make ``redo_late`` fold those hours again, from the
history before them, for the keys concerned. Every micro-batch ends with that.

A replayed micro-batch rewrites the same folders from the same prior state,
so a restart on the same checkpoint neither loses nor repeats an hour.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.compare import all_not_null, any_null
from tidemark.functions.timefn import ts_literal
from tidemark.operators import history as H
from tidemark.plans.store import TableStore
from tidemark.spec import Dimension

HOUR = "_tm_hour"
TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def commit_hour(ts) -> F.Column:
    """The clock hour a commit time falls in."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _text(value: _dt.datetime) -> str:
    return value.strftime(TS_FORMAT)


def _time(text: str) -> _dt.datetime:
    return _dt.datetime.strptime(text, TS_FORMAT)


@dataclass
class HourlyHistoryLoad:
    """Fold a change log into history one commit hour at a time.

    ``base_history`` is the history before the first hour.  ``commit_ts``
    assigns a log row to its hour and ``logged_at`` is the log position."""

    root: str
    dim: Dimension
    base_history: DataFrame
    lateness: _dt.timedelta = _dt.timedelta(hours=48)
    commit_ts: str = "commit_ts"
    logged_at: str = "logged_at"
    held: TableStore = field(init=False)
    store: TableStore = field(init=False)

    def __post_init__(self) -> None:
        spark: SparkSession = self.base_history.sparkSession
        self.held = TableStore(spark, f"{self.root.rstrip('/')}/held")
        self.store = TableStore(spark, f"{self.root.rstrip('/')}/tables")

    # -- state -------------------------------------------------------------

    def _folded_before(self, batch: int) -> tuple[int | None, str | None]:
        """The history batch committed before ``batch`` and its last hour."""
        prev = self.store.latest_before(batch)
        if prev is None:
            return None, None
        return prev, (self.store.marker(prev) or {}).get("through")

    def _state(self, batch: int | None) -> DataFrame:
        """History after committed ``batch``, or the base history for None."""
        if batch is None:
            return self.base_history.select(*self.dim.history_columns)
        return self.store.read("history", batch).select(*self.dim.history_columns)

    def history(self) -> DataFrame:
        """History after the newest committed batch."""
        done = self.store.committed()
        return self._state(done[-1] if done else None)

    # -- one micro-batch ---------------------------------------------------

    def step(self, batch_id: int, rows: DataFrame) -> None:
        """Hold the rows of micro-batch ``batch_id``, then fold every hour
        that the log position has sealed, and those that late rows affect."""
        batch = batch_id + 1
        _, through = self._folded_before(2 * batch)
        self.hold(batch, rows, through)
        self.fold(batch, close=False)
        self.redo_late(batch)

    def hold(self, batch: int, rows: DataFrame, through: str | None) -> None:
        keys = list(self.dim.keys)
        rows = rows.withColumn(HOUR, commit_hour(F.col(self.commit_ts)))
        stats = rows.agg(
            F.max(self.logged_at).alias("position"),
            F.array_sort(F.collect_set(F.when(all_not_null(keys), F.col(HOUR)))).alias("hours"),
        ).first()
        late = F.lit(False) if through is None else F.col(HOUR) <= ts_literal(through)
        kind = F.when(any_null(keys), F.lit("quarantine")).when(late, F.lit("late")).otherwise(F.lit("log"))
        rows.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(
            self.held.path("rows", batch))
        position = None if stats["position"] is None else _text(stats["position"])
        hours = [_text(h) for h in stats["hours"] or [] if through is None or _text(h) > through]
        late_hours = [_text(h) for h in stats["hours"] or [] if through is not None and _text(h) <= through]
        self.held.commit(batch, {"batch": batch, "position": position, "hours": hours, "late": late_hours})

    def close(self) -> DataFrame:
        """The log is complete: fold every hour still held, and those that late rows affect again."""
        done = self.store.committed()
        held = self.held.committed()
        batch = max(done[-1] // 2 if done else 0, held[-1] if held else 0) + 1
        self.fold(batch, close=True)
        return self.history()

    # -- folding -----------------------------------------------------------

    def fold(self, batch: int, close: bool) -> None:
        """Fold the held hours sealed as of ``batch`` into history."""
        prev, through = self._folded_before(2 * batch)
        marks = {b: m for b, m in self.held.markers().items() if b <= batch}
        positions = [m["position"] for m in marks.values() if m.get("position")]
        if not positions:
            return
        horizon = _time(max(positions)) - self.lateness
        pending = sorted({h for m in marks.values() for h in m.get("hours", []) if through is None or h > through})
        sealed = [h for h in pending if close or _time(h) + _dt.timedelta(hours=1) <= horizon]
        if not sealed:
            return
        first, last = sealed[0], sealed[-1]
        sources = [
            f"{self.held.path('rows', b)}/kind=log" for b, m in sorted(marks.items())
            if any(first <= h <= last for h in m.get("hours", []))
        ]
        spark = self.base_history.sparkSession
        log = spark.read.parquet(*sources).where(
            (F.col(HOUR) >= ts_literal(first)) & (F.col(HOUR) <= ts_literal(last))
        )
        if through is not None:
            log = log.where(F.col(HOUR) > ts_literal(through))
        before = self._state(prev)
        after = self._fold_hours(2 * batch, before, log)
        self.store.write("history", 2 * batch, after)
        self.store.commit(2 * batch, {"batch": 2 * batch, "through": last, "hours": len(sealed)})

    def redo_late(self, batch: int) -> None:
        """Fold the hours again that late rows up to ``batch`` affect. Only keys
        with late rows change. They start from the newest history that lacks
        no late row of its own hours."""
        held = {b: m for b, m in self.held.markers().items() if b <= batch}
        if not any(m.get("late") for m in held.values()):
            return
        batch = 2 * batch + 1
        done = {b: m for b, m in sorted(self.store.markers().items()) if b < batch}
        late = {b: m["late"] for b, m in held.items() if m.get("late")}
        redone, start, since = 0, None, None
        for b, m in done.items():
            redone = max(redone, m.get("redone", 0))
            if all(h > m["through"] for x, hours in late.items() if x > redone for h in hours):
                start, since = b, m["through"]
        waiting = [b for b in late if b > redone]
        if not waiting:
            return
        keys = list(self.dim.keys)
        prev, through = self._folded_before(batch)
        read = self.base_history.sparkSession.read
        touched = read.parquet(*(f"{self.held.path('rows', b)}/kind=late" for b in waiting)).select(*keys).distinct()
        sources = [f"{self.held.path('rows', b)}/kind=log" for b, m in held.items() if m.get("hours")]
        log = read.parquet(*sources, *(f"{self.held.path('rows', b)}/kind=late" for b in late))
        log = log.where(F.col(HOUR) <= ts_literal(through)).join(touched, keys, "left_semi")
        if since is not None:
            log = log.where(F.col(HOUR) > ts_literal(since))
        again = self._fold_hours(batch, self._state(start).join(touched, keys, "left_semi"), log)
        rest = self._state(prev).join(touched, keys, "left_anti")
        self.store.write("history", batch, rest.unionByName(again))
        self.store.commit(batch, {"batch": batch, "through": through, "redone": max(waiting)})

    def _fold_hours(self, batch: int, history: DataFrame, log: DataFrame) -> DataFrame:
        """History after all hours of ``log``, each with its own load time."""
        keys = list(self.dim.keys)
        hours = self.store.write("hours", batch, H.hourly_steps(log, self.dim, HOUR))
        untouched = history.join(hours.select(*keys), keys, "left_anti")
        return untouched.select(*self.dim.history_columns).unionByName(H.apply_steps(history, hours, self.dim))


def stream_history(
    spark: SparkSession, load: HourlyHistoryLoad, log_dir: str, schema, checkpoint: str,
    available_now: bool = True, every: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Read the change log (Parquet files arriving in ``log_dir``, in log
    order) as a stream and fold each sealed hour into history."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(log_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load.step(batch_id, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
