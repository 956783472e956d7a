"""Reports on the run log of the scheduled loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefn import exact_seconds_between, seconds_between
from tidemark.operators.scan import next_greater


def upcoming_runs(runs: DataFrame, now: Column, name: str | None = None) -> DataFrame:
    """Runs in state SCHEDULED with the whole seconds left until each (negative
    when overdue), newest first, ties by task name."""
    sel = runs.where(F.col("state") == "SCHEDULED")
    if name is not None:
        sel = sel.where(F.col("task_name") == F.lit(name))
    out = sel.select(
        seconds_between(now, F.col("scheduled_time")).alias("next_run"),
        F.col("scheduled_time"),
        now.alias("current_time"),
        F.col("task_name").alias("name"),
        F.col("state"),
    )
    return out.orderBy(F.col("scheduled_time").desc(), F.col("name").asc())


def newest_first(runs: DataFrame) -> DataFrame:
    """The whole log, most recently scheduled first, ties by run id descending."""
    return runs.select("run_id", "task_name", "state", "scheduled_time").orderBy(
        F.col("scheduled_time").desc(), F.col("run_id").desc()
    )


def most_recent_per_task(runs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most recent runs of every task with their recency (1 = newest).

    ``row_number() <= k`` lets Spark cut each task to ``k`` rows before the
    shuffle, so a task with a huge log costs ``k`` rows per task partition.
    """
    w = Window.partitionBy("task_name").orderBy(F.col("scheduled_time").desc(), F.col("run_id").desc())
    ranked = runs.select("run_id", "task_name", "state", "scheduled_time").withColumn("recency", F.row_number().over(w))
    return ranked.where(F.col("recency") <= k)


def run_latency(runs: DataFrame) -> DataFrame:
    """Start delay and duration statistics per task."""
    started = F.col("query_start_time").isNotNull()
    finished = started & F.col("completed_time").isNotNull()
    delay = F.when(started, exact_seconds_between(F.col("scheduled_time"), F.col("query_start_time")))
    duration = F.when(finished, exact_seconds_between(F.col("query_start_time"), F.col("completed_time")))
    return runs.groupBy("task_name").agg(
        F.count(F.when(started, 1)).alias("started_runs"),
        F.avg(delay).alias("avg_start_delay_s"),
        F.max(delay).alias("max_start_delay_s"),
        F.count(F.when(delay > 60, 1)).alias("late_starts"),
        F.count(F.when(finished, 1)).alias("finished_runs"),
        F.avg(duration).alias("avg_duration_s"),
    )


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Per task and day: run counts by outcome, failure rate and last error."""
    state = F.col("state")
    failed = state == "FAILED"
    last_error = F.max_by(F.col("error_message"), F.when(failed, F.struct("scheduled_time", "run_id")))
    return (
        runs.withColumn("day", F.to_date("scheduled_time"))
        .groupBy("task_name", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(state == "SUCCEEDED", 1)).alias("succeeded"),
            F.count(F.when(failed, 1)).alias("failed"),
            F.count(F.when(state == "SKIPPED", 1)).alias("skipped"),
            F.count(F.when(state == "CANCELLED", 1)).alias("cancelled"),
            last_error.alias("last_error"),
        )
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("runs").cast("double"))
        .select("task_name", "day", "runs", "succeeded", "failed", "skipped", "cancelled", "failure_rate", "last_error")
    )


def suspension_gaps(runs: DataFrame, threshold_s: int) -> DataFrame:
    """Stretches longer than ``threshold_s`` between neighbouring distinct
    scheduled times of a task."""
    times = runs.select("task_name", "scheduled_time").where(F.col("scheduled_time").isNotNull()).distinct()
    paired = next_greater(times, ["task_name"], "scheduled_time", "_tm_next")
    gaps = paired.where(F.col("_tm_next").isNotNull()).select(
        "task_name",
        F.col("scheduled_time").alias("gap_start"),
        F.col("_tm_next").alias("gap_end"),
        seconds_between(F.col("scheduled_time"), F.col("_tm_next")).alias("gap_seconds"),
    )
    return gaps.where(
        F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) > F.lit(threshold_s * 1_000_000)
    )
