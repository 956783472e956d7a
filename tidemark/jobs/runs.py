"""Jobs on the run log of the scheduled loads and on change-log latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefn import DEFAULT_AT, exact_seconds_between, ts_literal
from tidemark.operators import runs as R
from tidemark.sources.tables import read_table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_runs")


def run_history(spark: SparkSession, tables_dir: str, now: str = DEFAULT_AT, name: str | None = None) -> DataFrame:
    """Upcoming scheduled runs with the seconds left until each."""
    return R.upcoming_runs(_runs(spark, tables_dir), ts_literal(now), name)


def runs_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run log, newest first."""
    return R.newest_first(_runs(spark, tables_dir))


def runs_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most recent runs of every task."""
    return R.most_recent_per_task(_runs(spark, tables_dir), k)


def task_run_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start delays and durations per task."""
    return R.run_latency(_runs(spark, tables_dir))


def task_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outcomes and failure rate per task."""
    return R.daily_outcomes(_runs(spark, tables_dir))


def task_suspension_gaps(spark: SparkSession, tables_dir: str, threshold_s: int = 1800) -> DataFrame:
    """Stretches in which a task did not run."""
    return R.suspension_gaps(_runs(spark, tables_dir), threshold_s)


# Quantiles reported for change-log latency.
LATENCY_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_log_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of the delay between a commit and its log entry.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    the rank error is at most N / ``accuracy``."""
    log = read_table(spark, tables_dir, "customer_changes")
    lag = exact_seconds_between(F.col("commit_ts"), F.col("logged_at"))
    qs = F.array(*[F.lit(q) for q in LATENCY_QUANTILES])
    est = log.agg(F.percentile_approx(lag, qs, accuracy).alias("_tm_v"))
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("_tm_v").alias("lag_seconds"))
    return est.select(F.explode(pairs).alias("_tm_p")).select(
        F.col("_tm_p.quantile").cast("double").alias("quantile"), F.col("_tm_p.lag_seconds").alias("lag_seconds")
    )
