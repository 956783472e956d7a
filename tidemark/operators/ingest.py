"""Reports on the stage: which files loaded, and which arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefn import label_time, last_batch_label_digits, seconds_between
from tidemark.operators.scan import running_sum


def load_status(inventory: DataFrame, staged: DataFrame) -> DataFrame:
    """Per inventory file: staged rows, distinct file rows and a loaded flag."""
    per_row = staged.groupBy("file_path", "file_row").agg(F.count(F.lit(1)).alias("_tm_n"))
    per_file = per_row.groupBy("file_path").agg(
        F.sum("_tm_n").cast("long").alias("rows_loaded"), F.count("file_row").alias("distinct_rows")
    )
    out = inventory.join(per_file, "file_path", "left")
    rows = F.coalesce("rows_loaded", F.lit(0)).cast("long")
    return out.select(
        "file_path", "size_bytes", "modified_at", rows.alias("rows_loaded"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"), (rows > 0).alias("loaded"),
    )


def _labelled(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("batch_label", label_time(last_batch_label_digits(F.col("file_path")))).where(
        F.col("batch_label").isNotNull()
    )


def late_files(inventory: DataFrame, threshold_s: int) -> DataFrame:
    """Files that arrived more than ``threshold_s`` seconds after their batch
    label, with how many files of a later label arrived before each.

    Files are numbered by arrival and counted as in a merge sort, without
    pairing them. Of two numbers the smaller has a 0 and the larger a 1 at the
    highest bit in which they differ. So for each bit, files that agree in all
    higher bits form a group, and a late file with a 1 adds up the group's files
    with a 0 and a later label: a running count in order of the labels. Each file
    takes part once per bit, and large groups are counted in chunks."""
    files = _labelled(inventory).where(F.col("modified_at").isNotNull())
    files = files.withColumn("lag_seconds", seconds_between(F.col("batch_label"), F.col("modified_at")))
    # Of files that arrived at one time, none overtakes another: later labels come last.
    arrival = [F.col("modified_at").asc(), F.col("batch_label").asc()]
    files = running_sum(files, [], arrival, F.lit(1), "_tm_number")
    bits = F.sequence(F.lit(0), F.lit(max(inventory.count().bit_length() - 1, 0)))
    rows = files.withColumn("_tm_bit", F.explode(bits)).select(
        "*", F.expr("shiftright(_tm_number, _tm_bit + 1)").alias("_tm_higher"),
        F.expr("shiftright(_tm_number, _tm_bit) % 2 = 0").alias("_tm_before"),
    )
    is_late = F.col("lag_seconds") > threshold_s
    # Of equal labels, the counting files come first, so none counts an equal label.
    by_label = [F.col("batch_label").desc(), F.col("_tm_before").asc()]
    counted = running_sum(rows.where(F.col("_tm_before") | is_late), ["_tm_bit", "_tm_higher"], by_label,
                          F.col("_tm_before").cast("long"), "_tm_overtaking")
    report = ["file_path", "batch_label", "modified_at", "lag_seconds"]
    return counted.where(is_late & ~F.col("_tm_before")).groupBy("_tm_number", *report).agg(
        F.sum("_tm_overtaking").alias("overtaken_by")).select(*report, "overtaken_by")
