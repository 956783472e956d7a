"""Jobs on the stage and the staging table: parsing, loading, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest as I
from tidemark.operators import quality as Q
from tidemark.operators.scan import position
from tidemark.plans.loads import load_new_files
from tidemark.plans.store import TableStore, shared_root
from tidemark.sources.csv_lines import parse_lines
from tidemark.sources.tables import read_table
from tidemark.spec import CUSTOMER

DIM = CUSTOMER
RAW_COLUMNS = [*DIM.keys, *DIM.attributes, "file_path", "file_row"]


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_raw").select(*RAW_COLUMNS)


def csv_stage_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CSV lines parsed into typed columns, with a reason for bad lines."""
    return parse_lines(read_table(spark, tables_dir, "raw_lines"), DIM)


def number_good_rows(parsed: DataFrame) -> DataFrame:
    """Good parsed lines with ``file_row``, their 1-based position among the
    good data lines of their file (a chunked scan, so one huge file is not
    numbered by a single task)."""
    good = parsed.where(F.col("bad").isNull())
    numbered = position(good, ["file_path"], [F.col("line_no").asc()], "file_row")
    return numbered.select(*RAW_COLUMNS)


def csv_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after loading every staged file once; bad lines go
    to a quarantine, and the loaded files are recorded."""
    store = TableStore(spark, shared_root(spark, "csv_batch_load"))
    return load_new_files(store, read_table(spark, tables_dir, "raw_lines"), lambda x: parse_lines(x, DIM), number_good_rows)


def bad_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per file and reason, with the file's data lines."""
    parsed = csv_stage_scan(spark, tables_dir)
    per_file = parsed.groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"))
    bad = parsed.where(F.col("bad").isNotNull()).groupBy("file_path", F.col("bad").alias("reason")).agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no")
    )
    return bad.join(per_file, "file_path", "left").select(
        "file_path", "reason", "bad_lines", "first_line_no", "data_lines"
    )


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage file: loaded or not, and how many rows it gave."""
    return I.load_status(read_table(spark, tables_dir, "landing_files"), _staged(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Files that arrived long after their label and how many later batches overtook each."""
    return I.late_files(read_table(spark, tables_dir, "landing_files"), threshold_s)


def staged_row_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with double loads and retry deliveries collapsed."""
    return Q.dedupe_deliveries(_staged(spark, tables_dir), DIM)


def staged_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged column: NULL, empty, untrimmed, long and distinct counts."""
    return Q.column_profile(_staged(spark, tables_dir), [*DIM.keys, *DIM.attributes])


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated inside one staged file, with their variants."""
    return Q.duplicate_keys_in_file(_staged(spark, tables_dir), DIM)


def batch_change_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: new, changed and unchanged keys against the current table."""
    current = read_table(spark, tables_dir, "customer_current")
    return Q.change_profile(_staged(spark, tables_dir), current, DIM)


def hot_key_detection(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys carrying more than ``share`` of the staged rows."""
    return Q.hot_keys(_staged(spark, tables_dir), DIM, share)


def approx_distinct_customers_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per staged file."""
    return Q.distinct_keys_per_file(_staged(spark, tables_dir), DIM)
