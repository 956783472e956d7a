"""Type 1 jobs over the customer tables: merges and their building blocks.

Each job reads the workload tables from ``tables_dir`` and returns a lazy
DataFrame.  The merge source is the latest staged row per key in delivery
order (batch label, file path, file row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefn import DEFAULT_AT, ts_literal
from tidemark.operators import merge as M
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMER

DIM = CUSTOMER
RAW_COLUMNS = [*DIM.keys, *DIM.attributes, "file_path", "file_row"]


def _inputs(spark: SparkSession, tables_dir: str):
    current = read_table(spark, tables_dir, "customer_current").select(*DIM.current_columns)
    staged = read_table(spark, tables_dir, "customer_raw").select(*RAW_COLUMNS)
    return current, staged


def scd1_merge(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT, null_safe: bool = False) -> DataFrame:
    """Type 1 upsert of staging into the current table.

    Changed rows take every staged attribute and the load time, new keys are
    inserted, staged rows with a NULL key are inserted as they are, and all
    other current rows are kept."""
    current, staged = _inputs(spark, tables_dir)
    source = M.latest_staged(staged, DIM)
    return M.scd1_merge(
        current, source, DIM, ts_literal(at), null_safe=null_safe,
        broadcast_source=M.source_is_small(staged), null_key_inserts=M.null_key_rows(staged, DIM),
    )


def scd1_merge_null_safe(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Type 1 upsert where a change to or from NULL also counts as a change."""
    return scd1_merge(spark, tables_dir, at, null_safe=True)


def merge_duplicate_source(spark: SparkSession, tables_dir: str, on_duplicate: str = "latest") -> DataFrame:
    """One staged row per key, the latest delivery, with the key's row count.
    With ``on_duplicate='error'`` a key with several rows fails the job."""
    _, staged = _inputs(spark, tables_dir)
    if on_duplicate == "error":
        return M.one_per_key_or_fail(staged, DIM)
    return M.latest_staged(staged, DIM, carry=("file_path", "file_row"), count_as="rows_for_key")


def merge_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outer pairing a merge performs: matched, source-only and
    target-only rows with the side each comes from."""
    current, staged = _inputs(spark, tables_dir)
    source = M.latest_staged(staged, DIM, carry=("file_path",))
    m = M.match_rows(current, source, DIM.keys, M.source_is_small(staged))
    return m.select(
        *DIM.keys, M.side_of(m).alias("side"), F.col("t")[DIM.stamp].alias("target_update_timestamp"),
        F.col("s")["file_path"].alias("source_file_path"),
    )


def anti_join_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged keys not yet in the current table, with their staged row count."""
    current, staged = _inputs(spark, tables_dir)
    return M.new_keys(staged, current, DIM)


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched staged key: whether and in which attributes it changes."""
    current, staged = _inputs(spark, tables_dir)
    return M.changed_pairs(current, M.latest_staged(staged, DIM), DIM, M.source_is_small(staged))


def merge_clauses(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """A general merge with three ordered clauses: delete a matched row whose
    staged email is NULL, update a changed matched row, and insert a new key
    whose staged country is known."""
    current, staged = _inputs(spark, tables_dir)
    source = M.latest_staged(staged, DIM)
    attrs = DIM.attributes
    clauses = [
        M.Clause("delete", lambda t, s: s["email"].isNull()),
        M.Clause("update", lambda t, s: M.any_differs([t[a] for a in attrs], [s[a] for a in attrs])),
        M.Clause("insert", lambda t, s: s["country"].isNotNull()),
    ]
    return M.merge_with_clauses(current, source, DIM, clauses, ts_literal(at), broadcast_source=M.source_is_small(staged))


def scd1_merge_with_delete(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Type 1 merge of the newest staged file as a full snapshot: current
    rows whose key the snapshot lacks are deleted."""
    current, staged = _inputs(spark, tables_dir)
    labelled = M.with_batch_label(staged)
    newest = labelled.agg(F.max(F.struct(M.LABEL, "file_path")).alias("_tm_f")).select(
        F.col("_tm_f.file_path").alias("_tm_newest")
    )
    snap_rows = labelled.join(F.broadcast(newest), F.col("file_path") == F.col("_tm_newest"), "left_semi")
    snapshot = M.latest_per_key(snap_rows, DIM, order=("file_row",))
    return M.scd1_merge_with_delete(current, snapshot, DIM, ts_literal(at), broadcast_source=M.source_is_small(staged))


def scd3_merge(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Type 3 merge on city: the current and the previous city per row."""
    current, staged = _inputs(spark, tables_dir)
    start = current.select(
        *DIM.keys, F.col("city").alias("current_city"), F.lit(None).cast("string").alias("old_city"), DIM.stamp
    )
    source = M.latest_staged(staged, DIM)
    return M.scd3_merge(start, source, DIM, "city", ts_literal(at), broadcast_source=M.source_is_small(staged))
