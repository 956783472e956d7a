"""Type 2 jobs: change sets from the change log, their apply, and audits of
the history and current tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null
from tidemark.functions.timefn import DEFAULT_AT, ts_literal
from tidemark.operators import audit as A
from tidemark.operators import changes as C
from tidemark.operators import history as H
from tidemark.plans.store import TableStore, shared_root
from tidemark.sources.tables import WORKLOAD_TABLES, read_table
from tidemark.spec import ACTION, CUSTOMER, IS_UPDATE

DIM = CUSTOMER


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_history").select(*DIM.history_columns)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_current").select(*DIM.current_columns)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_changes")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The netted change log without NULL-key rows (those are quarantined)."""
    log = _log(spark, tables_dir).where(all_not_null(DIM.keys))
    return C.net_changes(log, DIM)


# --- change sets and the apply ---------------------------------------------


def scd2_insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-set rows for plain inserts of the netted log."""
    return H.insert_rows(_feed(spark, tables_dir), DIM)


def scd2_update_rows(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Change-set rows for updates: new versions and closing rows."""
    return H.update_rows(_feed(spark, tables_dir), _history(spark, tables_dir), DIM, ts_literal(at))


def scd2_delete_rows(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Change-set rows closing the open versions of deleted keys."""
    return H.delete_rows(_feed(spark, tables_dir), _history(spark, tables_dir), DIM, ts_literal(at))


def scd2_change_set(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """The distinct union of insert, update and delete change-set rows."""
    return H.change_set(_feed(spark, tables_dir), _history(spark, tables_dir), DIM, ts_literal(at))


def scd2_merge(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """History after applying the change set of the whole change log."""
    history = _history(spark, tables_dir)
    changes = H.change_set(_feed(spark, tables_dir), history, DIM, ts_literal(at))
    return H.apply_change_set(history, changes, DIM)


def join_deleted_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged plain delete paired with its key's open versions."""
    opened = H.open_versions(_history(spark, tables_dir), DIM).select(*DIM.keys, DIM.start)
    dels = _log(spark, tables_dir).where((F.col(ACTION) == "DELETE") & ~F.col(IS_UPDATE)).select(*DIM.keys, "commit_seq")
    return opened.join(dels, list(DIM.keys), "inner")


def semi_join_updated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions whose key has an update before-image in the log."""
    olds = _log(spark, tables_dir).where((F.col(ACTION) == "DELETE") & F.col(IS_UPDATE)).select(*DIM.keys)
    return H.open_versions(_history(spark, tables_dir), DIM).join(olds, list(DIM.keys), "left_semi")


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key, city) pairs of the current table and the open versions."""
    cur = _current(spark, tables_dir).select(*DIM.keys, "city")
    opn = H.open_versions(_history(spark, tables_dir), DIM).select(*DIM.keys, "city")
    return cur.unionByName(opn).distinct()


def next_version_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version with the start of the key's next later version."""
    hist = _history(spark, tables_dir).select(*DIM.keys, DIM.start, DIM.end)
    return A.next_version_start(hist, DIM)


def validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged new row images chained into validity intervals per key."""
    log = C.dedupe_log(_log(spark, tables_dir))
    rows = log.where((F.col(ACTION) == "INSERT") & all_not_null(DIM.keys))
    return H.validity_intervals(rows, DIM, DIM.stamp)


# --- audits of history and the current table -------------------------------


def history_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions."""
    return H.open_versions(_history(spark, tables_dir), DIM)


def history_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed versions, superseded or deleted."""
    return H.closed_versions(_history(spark, tables_dir), DIM)


def lookup_by_key(spark: SparkSession, tables_dir: str, key: int = 0) -> DataFrame:
    """All versions of one customer (by default the shared walk-in account)."""
    return _history(spark, tables_dir).where(F.col(DIM.keys[0]) == F.lit(key).cast("bigint"))


def lookup_in_list(spark: SparkSession, tables_dir: str,
                   keys: Sequence[int] = (0, 1, 2, 3, 1099511627777)) -> DataFrame:
    """Current rows for a literal list of keys."""
    return _current(spark, tables_dir).where(F.col(DIM.keys[0]).isin([int(k) for k in keys]))


def deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with only closed versions, when they ended and their last values."""
    return A.deleted_keys(_history(spark, tables_dir), DIM, ["email", "city"])


def scd2_version_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History versions numbered from 1 per key, oldest first."""
    return H.version_numbers(_history(spark, tables_dir), DIM)


def scd2_date_ranges(spark: SparkSession, tables_dir: str, open_end: str | None = None) -> DataFrame:
    """History as inclusive date ranges, one version per key and day."""
    end = F.lit(open_end).cast("date") if open_end else F.lit(None).cast("date")
    return A.date_ranges(_history(spark, tables_dir), DIM, end)


def point_in_time_snapshot(spark: SparkSession, tables_dir: str, t: str = "2024-01-01 00:00:00") -> DataFrame:
    """The dimension as it was at instant ``t``."""
    valid = A.point_in_time(_history(spark, tables_dir), DIM, ts_literal(t))
    return valid.select(*DIM.keys, *DIM.attributes, DIM.start)


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose history breaks the Type 2 rules."""
    return A.integrity_problems(_history(spark, tables_dir), _current(spark, tables_dir), DIM)


def history_current_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the current table and the open versions disagree."""
    return A.reconcile_current(_current(spark, tables_dir), _history(spark, tables_dir), DIM)


def most_changed_customers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most versions."""
    return A.most_versions(_history(spark, tables_dir), DIM, k)


def attribute_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each attribute changes between consecutive versions."""
    return A.attribute_change_counts(_history(spark, tables_dir), DIM)


def unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-table keys occurring exactly once."""
    return A.key_multiplicity(_current(spark, tables_dir), list(DIM.keys), unique=True)


def duplicated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-table keys occurring more than once, with how often."""
    return A.key_multiplicity(_current(spark, tables_dir), list(DIM.keys), unique=False)


def row_count(spark: SparkSession, tables_dir: str, tables: Sequence[str] = WORKLOAD_TABLES) -> DataFrame:
    """Row counts of the workload tables (footer-only scans)."""
    parts = [read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few staged rows."""
    cols = [*DIM.keys, *DIM.attributes, "file_path", "file_row"]
    return read_table(spark, tables_dir, "customer_raw").select(*cols).limit(n)


def history_versions_in_range(
    spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00", end: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Versions valid at any instant from ``start`` up to but not including ``end``."""
    begins, ends = F.col(DIM.start), F.col(DIM.end)
    return _history(spark, tables_dir).where((begins < ends) & (begins < ts_literal(end)) & (ends > ts_literal(start)))


def deleted_version_lookup(spark: SparkSession, tables_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Versions whose key and first name both equal those of one of ``pairs``
    (customer_id, first_name), by default those of all deletes in the log."""
    on = [*DIM.keys, DIM.attributes[0]]
    if pairs is None:
        pairs = _log(spark, tables_dir).where((F.col(ACTION) == "DELETE") & ~F.col(IS_UPDATE))
    return _history(spark, tables_dir).join(pairs.select(*on), on, "left_semi").select(*DIM.history_columns)


def current_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table rebuilt from the open versions and written, with each
    key's status against the stored current table."""
    values = [*DIM.attributes, DIM.stamp]
    opened = H.open_versions(_history(spark, tables_dir), DIM).where(all_not_null(DIM.keys))
    last = F.max(F.struct(F.col(DIM.start).alias(DIM.stamp), *DIM.attributes))  # NULL is lowest
    rebuilt = opened.groupBy(*DIM.keys).agg(last.alias("v")).select(*DIM.keys, *(F.col(f"v.{c}").alias(c) for c in values))
    rebuilt = TableStore(spark, shared_root(spark, "current_from_history")).write("current", 1, rebuilt)
    stored = _current(spark, tables_dir).where(all_not_null(DIM.keys))
    stored = stored.groupBy(*DIM.keys).agg(F.count("*").alias("_tm_n"), F.max(F.struct(*values)).alias("_tm_stored"))
    both = rebuilt.withColumn("_tm_rebuilt", F.struct(*values)).join(stored, list(DIM.keys), "full")
    status = (
        F.when(F.col("_tm_rebuilt").isNull(), "missing_in_history").when(F.col("_tm_n").isNull(), "missing_in_current")
        .when((F.col("_tm_n") == 1) & F.col("_tm_rebuilt").eqNullSafe(F.col("_tm_stored")), "same").otherwise("different")
    )
    return both.select(*DIM.keys, *values, status.alias("status"))


def history_repair(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """The history as one chain of versions per customer without overlaps; the
    current table decides which version is open."""
    return H.repaired_history(_history(spark, tables_dir), _current(spark, tables_dir), DIM, ts_literal(at))
