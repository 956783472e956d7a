"""Profiles of the staging table: duplicates, value quality, skew and the
change rate a load has to absorb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import all_not_null, any_differs
from tidemark.spec import Dimension


def duplicate_keys_in_file(staged: DataFrame, dim: Dimension) -> DataFrame:
    """(file, key) pairs carried by several rows of one file, with the number
    of rows and of distinct attribute combinations."""
    keyed = staged.where(all_not_null(dim.keys))
    images = keyed.groupBy("file_path", *dim.keys, *dim.attributes).agg(F.count(F.lit(1)).alias("_tm_n"))
    per_key = images.groupBy("file_path", *dim.keys).agg(
        F.sum("_tm_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("rows") > 1)


def delivery_path(path):
    """A file path without a ``_retry<digits>`` marker right before ``.csv``."""
    return F.regexp_replace(path, r"_retry[0-9]+(\.csv)$", "$1")


def dedupe_deliveries(staged: DataFrame, dim: Dimension) -> DataFrame:
    """One row per (delivery path, file row), with the number of copies:
    rows loaded twice and files re-delivered under a retry name collapse."""
    with_path = staged.withColumn("_tm_delivery", delivery_path(F.col("file_path")))
    cols = [*dim.keys, *dim.attributes]
    agg = with_path.groupBy("_tm_delivery", "file_row").agg(
        F.any_value(F.struct(*cols)).alias("_tm_row"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(F.col("_tm_delivery").alias("file_path"), "file_row", "_tm_row.*", "copies")


def column_profile(staged: DataFrame, columns: list[str], long_limit: int = 256) -> DataFrame:
    """Per column: rows, NULLs, empty strings, untrimmed values, values longer
    than ``long_limit`` code points and distinct non-NULL values.

    The columns are unpivoted into (column, value) pairs and aggregated per
    distinct pair first, so the distinct counts come from a map-side combined
    aggregate rather than one expanded distinct per column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns
    ]))
    values = staged.select(pairs.alias("_tm_p")).select("_tm_p.*")
    per_value = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_tm_n"))
    v = F.col("v")
    untrimmed = (v != "") & v.rlike(r"^[ \t\r\n]|[ \t\r\n]\z")
    prof = per_value.groupBy("column_name").agg(
        F.sum("_tm_n").cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("_tm_n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(v == "", F.col("_tm_n")).otherwise(0)).cast("long").alias("empties"),
        F.sum(F.when(untrimmed, F.col("_tm_n")).otherwise(0)).cast("long").alias("untrimmed"),
        F.sum(F.when(F.char_length(v) > long_limit, F.col("_tm_n")).otherwise(0)).cast("long").alias("long_values"),
        F.count(v).alias("distinct_values"),
    )
    return prof


def key_counts(staged: DataFrame, dim: Dimension) -> DataFrame:
    """Rows per non-NULL key (combined map-side, so hot keys cost nothing extra)."""
    return staged.where(all_not_null(dim.keys)).groupBy(*dim.keys).agg(F.count(F.lit(1)).alias("approx_rows"))


def hot_keys(staged: DataFrame, dim: Dimension, share: float) -> DataFrame:
    """Keys carrying more than ``share`` of all staged rows, with their counts."""
    total = staged.count()
    return key_counts(staged, dim).where(F.col("approx_rows") > F.lit(share * total))


def distinct_keys_per_file(staged: DataFrame, dim: Dimension) -> DataFrame:
    """Per file: exact rows and the number of distinct non-NULL keys.

    Counting distinct (file, key) pairs first keeps every group small and is
    exact, so it is within any error bound an estimate would need."""
    rows = staged.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    pairs = staged.where(all_not_null(dim.keys)).select("file_path", *dim.keys).distinct()
    keys = pairs.groupBy("file_path").agg(F.count(F.lit(1)).alias("approx_customers"))
    return rows.join(keys, "file_path", "left").select(
        "file_path", "rows", F.coalesce("approx_customers", F.lit(0)).cast("long").alias("approx_customers")
    )


def change_profile(staged: DataFrame, current: DataFrame, dim: Dimension) -> DataFrame:
    """Per staged file, compared alone with the current table: rows, NULL-key
    rows and how many distinct keys are new, changed or unchanged."""
    totals = staged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~all_not_null(dim.keys), 1)).alias("null_keys"),
    )
    latest = (
        staged.where(all_not_null(dim.keys))
        .groupBy("file_path", *dim.keys)
        .agg(F.max_by(F.struct(*dim.attributes), F.col("file_row")).alias("s"))
    )
    cur = current.where(all_not_null(dim.keys)).select(*dim.keys, F.struct(*dim.attributes).alias("t"))
    paired = latest.join(cur, list(dim.keys), "left")
    differs = any_differs([F.col("t")[a] for a in dim.attributes], [F.col("s")[a] for a in dim.attributes])
    per_key = paired.groupBy("file_path", *dim.keys).agg(
        F.max(F.col("t").isNotNull().cast("int")).alias("_tm_has"),
        F.max((F.col("t").isNotNull() & differs).cast("int")).alias("_tm_chg"),
    )
    kinds = per_key.groupBy("file_path").agg(
        F.count(F.when(F.col("_tm_has") == 0, 1)).alias("new_keys"),
        F.count(F.when(F.col("_tm_chg") == 1, 1)).alias("changed_keys"),
        F.count(F.when((F.col("_tm_has") == 1) & (F.col("_tm_chg") == 0), 1)).alias("unchanged_keys"),
    )
    out = totals.join(kinds, "file_path", "left")
    return out.select(
        "file_path", "rows", "null_keys",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_keys", "changed_keys", "unchanged_keys")],
    )
